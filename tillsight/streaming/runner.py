"""Helpers for running streaming queries with ``foreachBatch``."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillsight.functions.constants import isin_literals
from tillsight.sources.stored import KeyedTable

FILES_PER_BATCH = 10_000
MAX_LISTED_VALUES = 10_000

BatchHandler = Callable[[DataFrame, int], None]


def run(
    stream_df: DataFrame, target: str, handler: BatchHandler, every: str | None
) -> None:
    """Call ``handler`` on each micro-batch of new or updated rows, checkpointing under ``target``.

    If ``every`` is set, such as ``"10 minutes"``, the query polls for files at that interval.
    Otherwise it processes the available files and stops. An interrupted batch is replayed with the
    same id and rows, so ``handler`` must be idempotent.

    Spark cannot prune columns through ``handler``, so the stream should select only those it needs.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", f"{target}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a batch, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def filter_by_batch_keys(
    table: DataFrame | KeyedTable, batch_df: DataFrame, key_column: str
) -> DataFrame:
    """Return the rows of ``table`` whose key appears in the batch, using null-safe matching.

    The keys are pushed down to the scan as literals so that non-matching files and pages are
    skipped. Falls back to a semi join if the batch has too many distinct keys.
    """
    read_filtered = table.where if isinstance(table, DataFrame) else table.read
    keys_df = batch_df.select(col(key_column).alias("_value")).distinct()
    keys = {key for (key,) in keys_df.take(MAX_LISTED_VALUES + 1)}
    if len(keys) > MAX_LISTED_VALUES:
        return read_filtered("true").join(
            keys_df, col(key_column).eqNullSafe(col("_value")), "left_semi"
        )
    key_filter = isin_literals(key_column, sorted(keys - {None}))
    return read_filtered(
        key_filter | col(key_column).isNull() if None in keys else key_filter
    )
