"""Helpers that pass Arrow batches to NumPy code in blocks sized independently of the corpus."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tillsight.llm.arrays import lengths_to_offsets, run_offsets

# Approximate amount of text processed at once. A longer text is still processed whole.
BLOCK_BYTES = 2 << 20

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * BLOCK_BYTES


def limit_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size to a few blocks, unless it is already configured.

    Each task holds several off-heap copies of a batch, and the default batch size is 64 MB.
    The batch size does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, BATCH_BYTES)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding the last row, is below ``limit``."""
    bounds = run_offsets(lengths_to_offsets(sizes)[:-1] // limit)
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))


def blocks(texts: pa.Array) -> Iterator[slice]:
    """Split a text column into slices of about ``BLOCK_BYTES``."""
    return split_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), BLOCK_BYTES)


def make_blockwise_udf(
    function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` per block. The first column must be text."""

    def apply_blockwise(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(*(column[block] for column in columns))
                for block in blocks(columns[0])
            ]
        )

    return arrow_udf(apply_blockwise, result_type)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer key so that no key is split across batches."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_key_start = np.searchsorted(keys, keys[-1])
        if last_key_start or pending and pending[-1][key][0].as_py() != keys[0]:
            yield pa.concat_batches([*pending, batch[:last_key_start]])
            pending = []
        pending.append(batch[last_key_start:])
    if pending:
        yield pa.concat_batches(pending)
