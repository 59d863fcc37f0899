"""Nightly load that validates the extract feed and merges it into the sales fact."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tillsight.operators.joins import (
    NO_HOT_KEYS,
    can_broadcast,
    lookup_join,
    size_in_bytes,
)
from tillsight.plans.run_log import ReconciliationError, logged_run
from tillsight.session import SMALL_TASK_BYTES, small_tasks
from tillsight.sources.feed import (
    QUARANTINE_SCHEMA,
    RECORD_SCHEMA,
    UPSERT,
    parse_valid_records,
    get_latest_versions,
    get_rejected_records,
)
from tillsight.sources.schemas import (
    LINE_KEY,
    SALES_LINE_SCHEMA,
    SOURCE_SCHEMAS,
    Schema,
)
from tillsight.sources.scratch import materialize, create_scratch_folder
from tillsight.sources.stored import KeyedTable, PartitionedTable, StoredTable
from tillsight.sources.warehouse import Source, Warehouse

log = logging.getLogger(__name__)

APPLIED_FILES_SCHEMA: Schema = {
    "file_name": "string",
    "records": "bigint",
    "first_feed_id": "bigint",
    "last_feed_id": "bigint",
}

# The latest record for each sales line in the most recently applied extracts.
LAST_CHANGES_SCHEMA: Schema = {**RECORD_SCHEMA, "received_at": "timestamp"}

# Maps each block of consecutive ticket numbers to its partitions and their min/max tickets.
# Every load appends its own ranges. An entry with a null range covers the whole block.
TICKET_INDEX_SCHEMA: Schema = {
    "ticket_block": "bigint",
    "part": "string",
    "first_ticket": "bigint",
    "last_ticket": "bigint",
}
TICKETS_PER_BLOCK = 64

DAILY_PARTITIONING_MIN_BYTES = 2 << 30

# Each merge adds a small file to a partition. Compact when the average count exceeds this limit.
SMALL_FILES_PER_PART = 8


def sales_feed_quarantine(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Validate the extract feed and return each rejected record with its reason.

    Overwrites the ``accepted`` (with typed columns) and ``quarantine`` tables under ``target``.
    Raises ``ReconciliationError`` if their combined row count differs from the feed's for any file.
    """
    feed = Warehouse.open(spark, source).feed
    target = target or create_scratch_folder(spark, "feed-validation")
    accepted = StoredTable(spark, f"{target}/accepted").replace(
        parse_valid_records(feed)
    )

    def reconcile_record_counts(rejected: DataFrame) -> None:
        written = accepted.select("file_name").union(rejected.select("file_name"))
        count_diffs = (
            feed.selectExpr("file_name", "1 AS missing")
            .union(written.withColumn("missing", lit(-1)))
            .groupBy("file_name")
            .agg(F.sum("missing").alias("missing"))
        )
        if mismatch := count_diffs.filter("missing != 0").first():
            raise ReconciliationError(
                f"{mismatch.missing} records of {mismatch.file_name} are missing"
            )

    quarantine = StoredTable(spark, f"{target}/quarantine")
    return quarantine.replace(
        get_rejected_records(feed), verify=reconcile_record_counts
    )


def get_sales_table(spark: SparkSession, target: str) -> PartitionedTable:
    """Return the sales table that :func:`daily_sales_refresh` maintains under ``target``."""
    return PartitionedTable(spark, f"{target}/sales", SOURCE_SCHEMAS["fact_sales"])


def read_last_changes(spark: SparkSession, target: str) -> tuple[DataFrame, DataFrame]:
    """Return the changed keys (including deletes) and upserted lines of a just-completed merge."""
    latest_records = (
        StoredTable(spark, f"{target}/last_changes", LAST_CHANGES_SCHEMA)
        .required()
        .read()
    )
    return latest_records.select(*LINE_KEY), _select_upserts(latest_records)


def get_partition_column(sales: PartitionedTable) -> Column:
    """The name of the part of the stored sales in which a ``transaction_date_key`` lies."""
    return _date_partition_expr(
        by_day=any(len(name) == len("yyyymmdd") for name in sales.parts())
    )


def daily_sales_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    feed: str | None = None,
    by_day: bool | None = None,
) -> DataFrame:
    """Merge inserts, updates and deletes from the daily extracts into the stored sales fact.

    The first run bootstraps from the warehouse's sales. Later runs use ``ticket_index`` to prune
    partitions by the new files' ticket numbers, and rewrite only the partitions that change.
    Invalid records go to ``quarantine``, and the records to apply overwrite ``last_changes``.
    Every step is idempotent and files are recorded in ``applied_files`` last, so an interrupted
    run can safely be retried.

    A late-arriving file triggers a replay of the feed from its first record onward, so that it
    cannot overwrite a later correction.

    Args:
        spark: The Spark session.
        source: The source warehouse.
        target: The output directory for the five tables.
        feed: The Parquet path of the feed. Defaults to the warehouse's ``sales_feed``.
        by_day: Whether the first run partitions by day instead of by month. Defaults to daily
            partitions if the sales are large enough to give each day a reasonably sized file.

    Returns:
        The full stored sales table.
    """
    warehouse = Warehouse.open(spark, source)
    if feed:
        warehouse = warehouse.with_tables(sales_feed=spark.read.parquet(feed))
    target = target or create_scratch_folder(spark, "daily-sales")
    sales = get_sales_table(spark, target)
    index = KeyedTable(
        spark, f"{target}/ticket_index", TICKET_INDEX_SCHEMA, list(TICKET_INDEX_SCHEMA)
    )
    quarantine = KeyedTable(
        spark, f"{target}/quarantine", QUARANTINE_SCHEMA, ["feed_id"]
    )
    applied_files = KeyedTable(
        spark, f"{target}/applied_files", APPLIED_FILES_SCHEMA, ["file_name"]
    )
    changes_table = StoredTable(spark, f"{target}/last_changes", LAST_CHANGES_SCHEMA)

    with logged_run("Daily sales refresh"):
        warehouse.check_schemas("sales_feed", "fact_sales")
        files = _build_file_inventory(warehouse.feed, applied_files)
        new_files = materialize(
            files.join(applied_files.read(), list(APPLIED_FILES_SCHEMA), "left_anti")
        )
        file_count, min_feed_id = new_files.agg(
            count("*"), F.min("first_feed_id")
        ).first()
        log.info("%d extract files to apply", file_count)
        if file_count or not sales.exists():
            records = warehouse.feed.filter(col("feed_id") >= min_feed_id)
            quarantine.merge(get_rejected_records(records))
            latest_records = changes_table.replace(
                get_latest_versions(parse_valid_records(records))
            )
            if sales.exists():
                _merge_changes(latest_records, sales, index)
            else:
                _bulk_load(latest_records, sales, index, warehouse.sales, by_day)
            applied_files.merge(new_files)
    return sales.read()


def _build_file_inventory(feed: DataFrame, applied_files: KeyedTable) -> DataFrame:
    """Return the record count and feed ID range of each file.

    Applied records are not rescanned if the feed still contains the first one and their count is
    unchanged, which can be checked from Parquet footers. The ``applied_files`` entries are reused
    instead.
    """
    entries = feed.selectExpr(
        "file_name",
        "1 AS records",
        "feed_id AS first_feed_id",
        "feed_id AS last_feed_id",
    )
    agg_exprs = [
        F.sum("records").alias("records"),
        F.min("first_feed_id").alias("first_feed_id"),
        F.max("last_feed_id").alias("last_feed_id"),
    ]
    if applied_files.exists():
        applied_count, first_id, last_id = applied_files.read().agg(*agg_exprs).first()
        new_entries = entries.filter(col("first_feed_id") > last_id)
        has_first_record = not feed.filter(col("feed_id") == first_id).isEmpty()
        if has_first_record and feed.count() == applied_count + new_entries.count():
            entries = applied_files.read().unionByName(new_entries)
    return entries.groupBy("file_name").agg(*agg_exprs)


def _date_partition_expr(by_day: bool) -> Column:
    """Return the partition name expression: ``yyyymmdd`` or ``yyyymm``.

    Date keys are not validated, so all out-of-range keys go to a single ``other`` partition.
    """
    name_expr = f"string(transaction_date_key DIV {1 if by_day else 100})"
    return expr(
        f"if(transaction_date_key BETWEEN 19700101 AND 20991231, {name_expr}, 'other')"
    )


def _bulk_load(
    latest_records: DataFrame,
    sales: PartitionedTable,
    index: KeyedTable,
    existing_lines: DataFrame,
    by_day: bool | None,
) -> None:
    partition_expr = _date_partition_expr(
        size_in_bytes(existing_lines) >= DAILY_PARTITIONING_MIN_BYTES
        if by_day is None
        else by_day
    )
    index_entries = materialize(_build_index_entries(existing_lines, partition_expr))
    upserts = _select_upserts(latest_records)
    index.merge(
        index_entries.union(_build_index_entries(upserts, partition_expr)).distinct()
    )
    unchanged_lines = lookup_join(
        existing_lines,
        _filter_indexed_keys(latest_records, index_entries),
        LINE_KEY,
        "left_anti",
        NO_HOT_KEYS,
    )
    # Without the shuffle, each task would sort its split by partition and write to most partitions.
    sales.write_parts(
        unchanged_lines.unionByName(upserts), partition_expr, regroup=True
    )


def _merge_changes(
    latest_records: DataFrame, sales: PartitionedTable, index: KeyedTable
) -> None:
    partition_expr = get_partition_column(sales)
    upserts = _select_upserts(latest_records)
    if not index.exists():
        index.merge(_build_index_entries(sales.read(), partition_expr))
    # The index is append-only, and duplicate entries are harmless.
    index_entries = index.read_unmerged()
    keys = _filter_indexed_keys(latest_records, index_entries)
    # An update can move a line to another day, so its old partition must be looked up by key.
    # Partitions that receive upserts are rewritten anyway and do not need to be searched.
    upsert_partitions = _collect_partition_names(upserts.select(partition_expr))
    candidate_lines = sales.read_parts(
        set(_find_matching_partitions(index_entries, keys)) - set(upsert_partitions)
    )
    matched_lines = lookup_join(
        candidate_lines, keys, LINE_KEY, "left_semi", NO_HOT_KEYS
    )
    affected_partitions = upsert_partitions + _collect_partition_names(
        matched_lines.select(partition_expr)
    )
    # Update the index first: after a failure it may list extra partitions, but never misses one.
    index.merge(_build_index_entries(upserts, partition_expr))
    _rewrite_partitions(sales, partition_expr, affected_partitions, keys, upserts)


def _rewrite_partitions(
    sales: PartitionedTable,
    partition_expr: Column,
    partitions: list[str],
    keys: DataFrame,
    upserts: DataFrame,
) -> None:
    """Rewrite the given partitions, removing lines that match ``keys`` and adding ``upserts``."""
    existing_lines = sales.read_parts(partitions)
    unchanged_lines = lookup_join(
        existing_lines, keys, LINE_KEY, "left_anti", NO_HOT_KEYS
    )
    small_file_count = (
        len(existing_lines.inputFiles())
        - size_in_bytes(existing_lines) // SMALL_TASK_BYTES
    )
    if not can_broadcast(keys) or small_file_count > SMALL_FILES_PER_PART * len(
        partitions
    ):
        sales.write_parts(
            unchanged_lines.unionByName(upserts),
            partition_expr,
            partitions,
            regroup=True,
        )
        return
    # The keys are small enough to broadcast, so existing lines are copied without a shuffle.
    rebalanced_upserts = (
        upserts.withColumn("part", partition_expr)
        .hint("rebalance", "part")
        .drop("part")
    )
    with small_tasks(sales.spark):
        sales.write_parts(
            unchanged_lines.unionByName(rebalanced_upserts), partition_expr, partitions
        )


def _filter_indexed_keys(
    latest_records: DataFrame, index_entries: DataFrame
) -> DataFrame:
    """Return the keys whose ticket block is indexed, since only these can match existing lines."""
    keys = latest_records.select(*LINE_KEY, _ticket_block())
    return materialize(
        keys.join(index_entries, "ticket_block", "left_semi").select(*LINE_KEY)
    )


def _find_matching_partitions(index_entries: DataFrame, keys: DataFrame) -> list[str]:
    """Return the partitions with an indexed ticket range that contains a ticket from ``keys``."""
    tickets = keys.select("transaction_id", _ticket_block().alias("block")).distinct()
    in_range = (
        "first_ticket IS NULL OR transaction_id BETWEEN first_ticket AND last_ticket"
    )
    matched_entries = index_entries.join(
        tickets, expr(f"ticket_block = block AND ({in_range})"), "left_semi"
    )
    return _collect_partition_names(matched_entries.select("part"))


def _select_upserts(latest_records: DataFrame) -> DataFrame:
    upserts = latest_records.filter(col("action") == UPSERT)
    return upserts.select(*SALES_LINE_SCHEMA, col("received_at").alias("loaded_at"))


def _build_index_entries(lines: DataFrame, partition_expr: Column) -> DataFrame:
    return lines.groupBy(_ticket_block(), partition_expr.alias("part")).agg(
        F.min("transaction_id").alias("first_ticket"),
        F.max("transaction_id").alias("last_ticket"),
    )


def _ticket_block() -> Column:
    return expr(f"transaction_id DIV {TICKETS_PER_BLOCK} AS ticket_block")


def _collect_partition_names(df: DataFrame) -> list[str]:
    """Collect the distinct partition names (at most one per day) from a single-column DataFrame."""
    return [name for (name,) in df.distinct().collect()]
