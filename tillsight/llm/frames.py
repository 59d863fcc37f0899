"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, xxhash64

from tillsight.operators.joins import HotKeys


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with internal columns."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, with all columns, partitioned by ``doc_id``.

    Among duplicates, the row whose text has the highest XXH64 digest is kept. Every column is used
    to break ties, so all references to the result within a query reuse one shuffle. If there are
    hot keys, each task deduplicates its own rows before that shuffle.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if not HotKeys(docs.select("doc_id"), "doc_id").hashes("doc_id"):
        # Repartition first to avoid the map-side sort Spark uses to find each task's top rows.
        docs = docs.repartition("doc_id")
    tiebreaker = struct("*").dropFields("text").cast("string")
    window = Window.partitionBy("doc_id").orderBy(xxhash64("text").desc(), tiebreaker)
    rank_col = unique_column_name(docs, "rank")
    return (
        docs.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def aggregate_counts(
    df: DataFrame, count_fn: Callable[[pa.RecordBatch], np.ndarray], num_counters: int
) -> np.ndarray:
    """Apply ``count_fn`` to each batch and sum the resulting arrays of ``num_counters`` counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum(map(count_fn, batches), np.zeros(num_counters, np.int64))
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"counter": nonzero_indices, "total": totals[nonzero_indices]}
        )

    partial_counts = df.mapInArrow(count_partition, "counter bigint, total bigint")
    merged_counts = (
        partial_counts.groupBy("counter").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros(num_counters, np.int64)
    totals[merged_counts["counter"].to_numpy()] = merged_counts["total"].to_numpy()
    return totals
