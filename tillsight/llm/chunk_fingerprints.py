"""Document fingerprints based on content-defined chunking.

A gear hash of the last few bytes determines chunk boundaries, so an insertion or deletion only
moves nearby boundaries. Chunk sizes are normalised as in FastCDC (Xia et al., 2016): the boundary
condition is stricter before the target size and looser after it. A fingerprint is the set of chunk
digests and lengths. Containment is the fraction of a text's bytes in chunks shared with another.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    coalesce,
    lit,
    lower,
    lpad,
    size,
    transform,
    try_divide,
)

from tillsight.llm.arrays import group_by_parent_index, run_offsets
from tillsight.llm.batches import make_blockwise_udf
from tillsight.llm.frames import select_id_and_text
from tillsight.llm.hashing import mix64, xxh64_ranges
from tillsight.llm.texts import TextBuffer

TARGET_CHUNK_BYTES = 64

# Each fingerprint element packs the chunk length in these low bits and the digest in the rest.
_LENGTH_MASK = 0xFFFF

# Each byte shifts the 32-bit hash by two bits, so it depends on the last 16 bytes. Only a text's
# final chunk can be shorter than that, so no boundary depends on the previous text in the batch.
_WINDOW = 16
_GEAR_TABLE = (mix64(np.arange(1, 257, dtype=np.uint64)) >> 32).astype(np.uint32)


def chunk_fingerprint(
    text: Column | str, usual_bytes: int = TARGET_CHUNK_BYTES
) -> Column:
    """Encode a text's distinct chunks as a sorted array of 64-bit integers, empty for null text.

    ``usual_bytes`` is the target chunk size and must be a power of two from 64 to 8192. Chunks
    range from a quarter to four times that size. Fingerprints are only comparable if they use the
    same target size.
    """
    if usual_bytes not in [1 << bits for bits in range(6, 14)]:
        raise ValueError("usual_bytes must be a power of two from 64 to 8192")
    return make_blockwise_udf(
        partial(_compute_fingerprints, usual_bytes=usual_bytes), "array<bigint>"
    )(text)


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the fraction (0 to 1) of ``query`` bytes in chunks that also occur in ``reference``.

    An empty query fingerprint scores 1 against an empty reference and 0 against any other.
    """
    fraction = try_divide(
        _total_chunk_bytes(array_intersect(query, reference)), _total_chunk_bytes(query)
    )
    return coalesce(fraction, (size(reference) == 0).cast("double"))


def to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as hex, with 12 digits for each chunk's digest and 4 for its length."""
    hex_chunks = transform(fingerprint, lambda chunk: lpad(F.hex(chunk), 16, "0"))
    return lower(array_join(hex_chunks, ""))


def fingerprint_documents(
    docs_df: DataFrame, usual_bytes: int = TARGET_CHUNK_BYTES
) -> DataFrame:
    """Return ``doc_id`` and the :func:`chunk_fingerprint` of each full text, without a shuffle.

    All rows are kept, including duplicates and rows with a null id. Null and empty texts get an
    empty fingerprint. Other columns are dropped.
    """
    fingerprint = chunk_fingerprint("text", usual_bytes).alias("fingerprint")
    return select_id_and_text(docs_df).select("doc_id", fingerprint)


def chunk_offsets(
    texts: TextBuffer, usual_bytes: int = TARGET_CHUNK_BYTES
) -> np.ndarray:
    """Return the start offset of each chunk, followed by the end offset of the last."""
    hashes, width = _GEAR_TABLE[texts.data], 1
    while width < _WINDOW:
        hashes[width:] += hashes[:-width] << 2 * width
        width *= 2
    # Byte i of each mask flags a candidate chunk boundary after byte i of the text buffer.
    strict, loose = (
        (hashes < (factor << 30) // usual_bytes).tobytes() for factor in (2, 8)
    )
    min_bytes = usual_bytes // 4
    max_bytes = usual_bytes * 4

    offsets = [0]
    for start, end in pairwise(texts.offsets.tolist()):
        while start < end:
            last_byte = strict.find(1, start + min_bytes - 1, start + usual_bytes)
            if last_byte < 0:
                last_byte = loose.find(1, start + usual_bytes, start + max_bytes)
            start = min(last_byte + 1 or start + max_bytes, end)
            offsets.append(start)
    return np.array(offsets)


def _compute_fingerprints(column: pa.Array, usual_bytes: int) -> pa.ListArray:
    texts = TextBuffer.of(column)
    offsets = chunk_offsets(texts, usual_bytes)
    digests = xxh64_ranges(texts.data, offsets[:-1], offsets[1:]).view(np.int64)
    chunks = digests & ~_LENGTH_MASK | np.diff(offsets)
    text_indices = texts.owners(offsets[:-1])
    chunks = chunks[np.lexsort((chunks, text_indices))]
    distinct = run_offsets(text_indices, chunks)[:-1]
    return group_by_parent_index(
        pa.array(chunks[distinct]), text_indices[distinct], len(texts)
    )


def _total_chunk_bytes(chunks: Column | str) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(
        chunks, zero, lambda acc, chunk: acc + chunk.bitwiseAND(_LENGTH_MASK)
    )
