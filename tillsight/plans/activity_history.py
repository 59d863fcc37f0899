"""Monthly customer activity history, used for cohort analysis without scanning historical sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lag, trunc, xxhash64

from tillsight.functions.constants import isin_literals
from tillsight.functions.money import MONEY, to_euros
from tillsight.operators.grids import create_literal_df
from tillsight.operators.purchases import (
    read_purchases,
    get_sales_calendar,
    get_store_channels,
)
from tillsight.operators.totals import (
    first_date,
    last_date,
    online_revenue,
    aggregate_measures,
    trade_totals,
)
from tillsight.plans.daily_sales import get_partition_column, get_sales_table
from tillsight.plans.run_log import logged_run
from tillsight.sources.schemas import Schema, conform_to_schema
from tillsight.sources.scratch import create_scratch_folder
from tillsight.sources.stored import PartitionedTable, StoredTable
from tillsight.sources.warehouse import Source, Warehouse

MONTHLY_ACTIVITY_SCHEMA: Schema = {
    "customer_id": "bigint",
    "month_start": "date",
    "revenue": MONEY,
    "online_revenue": MONEY,
    "items": "bigint",
    "tickets": "bigint",
    "first_date": "date",
    "last_date": "date",
}

# Lineage of a history version: the source sales table, its version and the dependency hash.
LINEAGE_SCHEMA: Schema = {
    "sales_table": "string",
    "sales_version": "bigint",
    "version": "bigint",
    "basis": "string",
}


def activity_history_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    view: str | None = None,
    sales_table: str | None = None,
) -> DataFrame:
    """Rebuild the activity history: each customer's purchases per calendar month.

    ``previous_active_month`` holds the customer's previous month with a purchase, which
    distinguishes retained from reactivated customers. A ticket that spans two months counts in
    both. Overwrites the table at ``target`` and replaces its catalog ``view``.

    If ``sales_table`` is set, sales are read from it incrementally: only months with partitions
    rewritten since the last refresh are scanned. Updated, moved and deleted lines all rewrite their
    partitions, so the result matches a full rebuild. A change to the stores, calendar or rules
    triggers a full rebuild.
    """
    warehouse = Warehouse.open(spark, source)
    target = target or create_scratch_folder(spark, "activity-history")
    table = StoredTable(spark, target)
    with logged_run("Activity history refresh"):
        if not sales_table:
            return table.replace(
                _linked(aggregate_monthly_activity(read_purchases(warehouse))),
                view=view,
            )

        sales = get_sales_table(spark, sales_table).required()
        lineage_table = StoredTable(spark, f"{target}/built_from", LINEAGE_SCHEMA)
        dependency_hash = _hash_dependencies(warehouse)
        lineage = {
            "sales_table": sales_table,
            "sales_version": sales.version(),
            "basis": dependency_hash,
        }
        last_run = lineage_table.read().filter(col("basis") == dependency_hash).first()
        lineage_matches = last_run and (last_run.sales_table, last_run.version) == (
            sales_table,
            table.version(),
        )
        changed_partitions = (
            sales.parts_written_after(last_run.sales_version)
            if lineage_matches
            else None
        )
        monthly_activity = _recompute_changed_months(
            warehouse, sales, table, changed_partitions
        )
        history = table.replace(_linked(monthly_activity), view=view)
        lineage_table.replace(
            create_literal_df(spark, [{**lineage, "version": table.version()}])
        )
        return history


def aggregate_monthly_activity(lines: DataFrame) -> DataFrame:
    """Aggregate sales lines to one row per customer and calendar month with a purchase."""
    monthly_totals = aggregate_measures(
        lines.withColumn("month_start", trunc("sale_date", "month")),
        keys=["customer_id", "month_start"],
        **trade_totals(),
        online_cents=online_revenue(),
        first_date=first_date(),
        last_date=last_date(),
    )
    revenue_columns = {
        "revenue": to_euros("cents"),
        "online_revenue": to_euros("online_cents"),
    }
    return conform_to_schema(
        monthly_totals.withColumns(revenue_columns), MONTHLY_ACTIVITY_SCHEMA
    )


def _hash_dependencies(warehouse: Warehouse) -> str:
    """Return a fingerprint of the history's non-sales inputs: calendar, stores and rules."""
    day_hashes = get_sales_calendar(warehouse).select(
        xxhash64("transaction_date_key", "sale_date")
    )
    store_hashes = get_store_channels(warehouse).select(xxhash64("store_id", "online"))
    (digest,) = (
        day_hashes.union(store_hashes)
        .toDF("hash")
        .agg(expr("sum(hash::decimal(20))"))
        .first()
    )
    return f"{digest} {warehouse.rules.lenient_codes} {warehouse.rules.excluded_source}"


def _linked(monthly_activity: DataFrame) -> DataFrame:
    previous_month = lag("month_start").over(
        Window.partitionBy("customer_id").orderBy("month_start")
    )
    return monthly_activity.withColumn("previous_active_month", previous_month)


def _recompute_changed_months(
    warehouse: Warehouse,
    sales: PartitionedTable,
    history: StoredTable,
    changed_partitions: list[str] | None,
) -> DataFrame:
    """Return the history, recomputing the months of ``changed_partitions`` (all months if None)."""
    if changed_partitions is None:
        return aggregate_monthly_activity(
            read_purchases(warehouse.with_tables(fact_sales=sales.read()))
        )
    days = get_sales_calendar(warehouse).withColumn(
        "month_start", trunc("sale_date", "month")
    )
    partition_months = (
        days.select(get_partition_column(sales), "month_start").distinct().collect()
    )
    changed_months = {
        month
        for partition, month in partition_months
        if partition in changed_partitions
    }
    lines = sales.read_parts(
        {partition for partition, month in partition_months if month in changed_months}
    )
    recomputed = aggregate_monthly_activity(
        read_purchases(warehouse.with_tables(fact_sales=lines))
    )
    is_changed = isin_literals("month_start", changed_months)
    return (
        conform_to_schema(history.read(), MONTHLY_ACTIVITY_SCHEMA)
        .filter(~is_changed)
        .union(recomputed.filter(is_changed))
    )
