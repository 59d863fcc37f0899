"""Streaming jobs that update sales tables as sales lines and extract records arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    row_number,
)

from tillsight.functions.channels import store_channel
from tillsight.functions.money import MONEY, to_euros
from tillsight.functions.periods import utc_date
from tillsight.operators.joins import get_shuffle_partitions
from tillsight.operators.purchases import read_purchases
from tillsight.session import TASK_SIZE_SETTINGS, sizes_at_most
from tillsight.sources.feed import (
    QUARANTINE_SCHEMA,
    parse_valid_records,
    get_latest_versions,
    get_rejected_records,
)
from tillsight.sources.schemas import LINE_KEY, SALES_LINE_SCHEMA, Schema
from tillsight.sources.scratch import create_scratch_folder
from tillsight.sources.stored import BatchLog, KeyedTable
from tillsight.sources.warehouse import Source, Warehouse
from tillsight.streaming.runner import FILES_PER_BATCH, kept, filter_by_batch_keys, run

DAILY_SALES_SCHEMA: Schema = {
    "sale_date": "date",
    "side": "string",
    "lines": "bigint",
    "revenue": MONEY,
    "items": "bigint",
    "active": "bigint",
    "tickets": "bigint",
    "late_lines": "bigint",
}
LINE_VERSIONS_SCHEMA: Schema = {
    **SALES_LINE_SCHEMA,
    "action": "string",
    "feed_id": "bigint",
    "versions": "bigint",
}

# Per-task input limits for sorting full sales lines, equal to about 100 MB of memory. The file open
# cost is scaled down with the task size so that small files are still combined into one partition.
LINES_PER_SORT = 750_000
LINE_SORT_SETTINGS = {
    **dict.fromkeys(TASK_SIZE_SETTINGS, 8 << 20),
    "spark.sql.files.openCostInBytes": 256 << 10,
}


def stream_daily_sales(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain daily online and offline totals, correcting past days for late-arriving lines.

    Distinct customer and ticket counts are not additive across batches. Each batch therefore
    appends its per-ticket totals, and the affected days are recomputed from the stored tickets.
    """
    warehouse = Warehouse.open(spark, source).streaming("fact_sales", files_per_batch)
    target = target or create_scratch_folder(spark, "daily-totals")
    ticket_log = BatchLog(spark, f"{target}/tickets")
    daily_table = KeyedTable(
        spark, f"{target}/daily", DAILY_SALES_SCHEMA, ["sale_date", "side"]
    )
    ticket_key = ["sale_date", "online", "customer_id", "transaction_id"]

    def update_daily_totals(batch_df: DataFrame, batch_id: int) -> None:
        is_late = datediff(utc_date("loaded_at"), "sale_date") > 1
        ticket_totals_df = batch_df.groupBy(*ticket_key).agg(
            count("*").alias("lines"),
            F.sum("cents").alias("cents"),
            F.sum("quantity").alias("items"),
            count_if(is_late).alias("late_lines"),
        )
        appended_df = ticket_log.append(
            ticket_totals_df.sortWithinPartitions("sale_date"), batch_id
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("lines", "cents", "items", "late_lines")
        ]
        daily_table.merge(
            filter_by_batch_keys(ticket_log.read(), appended_df, "sale_date")
            .groupBy("sale_date", "online", "customer_id")
            .agg(*sum_exprs, count_distinct("transaction_id").alias("tickets"))
            .groupBy("sale_date", store_channel().alias("side"))
            .agg(
                *sum_exprs,
                F.sum("tickets").alias("tickets"),
                count("*").alias("active"),
            )
            .withColumn("revenue", to_euros("cents"))
        )

    lines_df = read_purchases(warehouse).select(
        *ticket_key, "cents", "quantity", "loaded_at"
    )
    run(lines_df, target, update_daily_totals, every)
    return daily_table.read()


def stream_deduplicated_sales(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate incoming sales lines, regardless of how late the duplicates arrive.

    Tracking every line in the state store would replicate the sales fact table. Each batch is
    deduplicated against the output table instead, reading only the dates present in the batch.

    Duplicates are rare, so a task holds nearly all of its input. The session therefore uses small
    input partitions while the stream runs, and larger batches get more shuffle partitions.
    """
    warehouse = Warehouse.open(spark, source).streaming("fact_sales", files_per_batch)
    target = target or create_scratch_folder(spark, "deduplicated-sales")
    output_table = BatchLog(spark, f"{target}/lines", SALES_LINE_SCHEMA)

    def append_new_lines(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = batch_df.withColumn("is_new", lit(True))
        num_partitions = batch_df.rdd.getNumPartitions()
        if output_table.exists():
            existing_df = filter_by_batch_keys(
                output_table.read(), batch_df, "transaction_date_key"
            )
            lines_df = lines_df.unionByName(
                existing_df.withColumn("is_new", lit(False))
            )
            num_partitions += existing_df.count() // LINES_PER_SORT
        # Batches run in the stream's cloned session, so this setting does not affect other queries.
        num_partitions = max(num_partitions, get_shuffle_partitions(warehouse.sales))
        batch_df.sparkSession.conf.set("spark.sql.shuffle.partitions", num_partitions)
        output_table.append(_deduplicate_new_lines(lines_df), batch_id)

    with sizes_at_most(spark, LINE_SORT_SETTINGS):
        run(warehouse.sales.select(*SALES_LINE_SCHEMA), target, append_new_lines, every)
    return output_table.read()


def _deduplicate_new_lines(lines_df: DataFrame) -> DataFrame:
    """Return distinct lines whose occurrences are all ``is_new``, sorted by date within partitions.

    The date is the window's first partition key, so the window's sort already produces that order.
    """
    date_column = "transaction_date_key"
    dedup_window = Window.partitionBy(
        date_column, *(name for name in SALES_LINE_SCHEMA if name != date_column)
    )
    ranked_df = lines_df.withColumn(
        "copy", row_number().over(dedup_window.orderBy("is_new"))
    )
    return (
        ranked_df.filter("copy = 1 AND is_new")
        .select(*SALES_LINE_SCHEMA)
        .sortWithinPartitions(date_column)
    )


def stream_feed_upsert(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the extract feed and upsert the latest version of each sales line.

    If the latest version is a delete, it is retained as a tombstone so that an older, late-arriving
    upsert cannot restore the line. The stored table is the stream's only state, and each batch
    reads only its own transactions from it. Invalid records are appended to ``quarantine``.
    """
    feed_df = (
        Warehouse.open(spark, source).streaming("sales_feed", files_per_batch).feed
    )
    target = target or create_scratch_folder(spark, "line-versions")
    lines_table = KeyedTable(spark, f"{target}/lines", LINE_VERSIONS_SCHEMA, LINE_KEY)
    quarantine_log = BatchLog(spark, f"{target}/quarantine", QUARANTINE_SCHEMA)

    def upsert_lines(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_log.append(get_rejected_records(batch_df), batch_id)
        incoming_df = get_latest_versions(
            parse_valid_records(batch_df).drop("file_name", "received_at")
        )
        with kept(incoming_df):
            existing_df = filter_by_batch_keys(
                lines_table, incoming_df, "transaction_id"
            )
            lines_table.merge(
                get_latest_versions(existing_df.unionByName(incoming_df)), batch_id
            )

    run(feed_df, target, upsert_lines, every)
    return lines_table.read()
