"""Duplicate, reconciliation, coverage and completeness checks for the sales fact table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    lead,
    lit,
    struct,
    trunc,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from tillsight.functions.money import MONEY, to_euros, safe_divide, to_cents, sum_if
from tillsight.functions.periods import DateRange, trailing_months_range
from tillsight.operators.joins import apply_bloom_filter, lookup_join
from tillsight.operators.purchases import (
    get_valid_sales_lines,
    with_sale_dates,
    get_sales_calendar,
    get_store_channels,
)
from tillsight.operators.totals import (
    revenue,
    distinct_ticket_count,
    aggregate_measures,
)
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.session import small_tasks
from tillsight.sources.schemas import SALES_LINE_SCHEMA
from tillsight.sources.scratch import materialize
from tillsight.sources.warehouse import Source, Warehouse


def repeated_sales_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate sales lines and the amount by which they inflate revenue.

    Duplicates match on every column except the load time. A first pass counts only row hashes to
    filter out most unique lines. The remaining candidates are compared in full.
    """
    lines = Warehouse.open(spark, source).sales.withColumn(
        "line_hash", xxhash64(*SALES_LINE_SCHEMA)
    )
    with small_tasks(spark):
        duplicate_hashes = materialize(
            lines.groupBy("line_hash").count().filter("count > 1").drop("count")
        )
        return materialize(
            _copies(apply_bloom_filter(lines, duplicate_hashes, "line_hash"))
        )


def _copies(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy(*SALES_LINE_SCHEMA)
        .agg(
            count("*").alias("copies"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter("copies > 1")
        .withColumn("excess_amount", expr("net_amount * (copies - 1)").cast(MONEY))
    )


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the sales fact total with dashboard revenue, by season and exclusion reason.

    Each line is assigned to the first matching bucket. The ``counted`` bucket holds the purchases.
    """
    warehouse = Warehouse.open(spark, source)
    lines = lookup_join(
        warehouse.sales, get_sales_calendar(warehouse), "transaction_date_key", "left"
    )
    lines = lookup_join(lines, get_store_channels(warehouse), "store_id", "left")
    bucket = (
        when(col("sale_date").isNull(), "unlisted_date")
        .when(col("customer_id") <= 0, "anonymous")
        .when(col("quantity") < 0, "return")
        .when(zeroifnull("quantity") == 0, "no_quantity")
        .when(col("data_source").isNull(), "null_source")
        .when(col("data_source") == warehouse.rules.excluded_source, "excluded_source")
        .when(col("online").isNull(), "unlisted_store")
        .otherwise("counted")
    )
    bucket_totals = lines.groupBy("season_id", bucket.alias("bucket")).agg(
        count("*").alias("lines"),
        count_if(col("net_amount").isNull()).alias("null_amounts"),
        to_euros(F.sum(to_cents("net_amount"))).alias("amount"),
    )
    season_lines = F.sum("lines").over(Window.partitionBy("season_id"))
    return bucket_totals.withColumn("line_share", safe_divide("lines", season_lines))


def identified_sales_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the identified and top-customer ticket shares for each store and month."""
    warehouse = Warehouse.open(spark, source)
    lines = get_valid_sales_lines(warehouse, warehouse.sales.filter("quantity > 0"))
    customer_totals = aggregate_measures(
        lines.withColumn("month_start", trunc("sale_date", "month")),
        ["store_id", "month_start", "customer_id"],
        cents=revenue(),
        tickets=distinct_ticket_count(),
    )
    is_identified = col("customer_id") > 0
    sort_key = struct(
        (-col("tickets")).alias("fewer_tickets"), "customer_id", "tickets"
    )
    monthly_totals = customer_totals.groupBy("store_id", "month_start").agg(
        F.sum("tickets").alias("tickets"),
        sum_if(is_identified, "tickets").alias("identified_tickets"),
        to_euros(F.sum("cents")).alias("revenue"),
        to_euros(sum_if(is_identified, "cents")).alias("identified_revenue"),
        F.min(when(is_identified, sort_key)).alias("top"),
    )
    return monthly_totals.withColumns(
        {
            "identified_share": safe_divide("identified_tickets", "tickets"),
            "top_customer_id": col("top.customer_id"),
            "top_customer_share": safe_divide("top.tickets", "identified_tickets"),
        }
    ).drop("top")


def store_trading_gaps(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    min_lines: int = 10,
) -> DataFrame:
    """Find unexpected gaps in each store's daily sales over the past year.

    A missing extract looks like a sharp drop in the KPIs. Any line with a known date and store
    counts as activity. A gap starts after a day with activity and is reported in full if it overlaps
    the year. ``expected_lines`` is the chain-wide line count during the gap times the store's share
    while it traded in the preceding year, so holidays do not cause false positives. Gaps with fewer
    than ``min_lines`` expected lines are treated as noise.
    """
    warehouse = Warehouse.open(spark, source)
    lines = with_sale_dates(warehouse, warehouse.sales, DateRange(end=run_date))
    lines = lookup_join(lines, warehouse.stores, "store_id", "left_semi")
    daily_store_counts = materialize(lines.groupBy("store_id", "sale_date").count())

    # Chain-wide counts have one row per calendar day, so a single-partition window is safe.
    running_total = F.sum("chain").over(Window.orderBy("sale_date"))
    daily_chain_counts = (
        daily_store_counts.groupBy("sale_date")
        .agg(F.sum("count").alias("chain"))
        .withColumns(
            {
                "through": running_total,
                "in_all": F.sum("chain").over(Window.partitionBy()),
            }
        )
        .withColumn("before", col("through") - col("chain"))
    )
    store_window = Window.partitionBy("store_id").orderBy(unix_date("sale_date"))
    trailing_year = store_window.rangeBetween(-365, 0)
    chain_lines = col("through") - F.min("before").over(trailing_year)
    chain_lines_in_gap = coalesce(lead("before").over(store_window), "in_all") - col(
        "through"
    )
    expected_lines = safe_divide(
        F.sum("count").over(trailing_year) * chain_lines_in_gap.cast("double"),
        chain_lines,
    )
    gap_end = coalesce(lead("sale_date").over(store_window) - 1, lit(run_date))
    gaps = daily_store_counts.join(daily_chain_counts, "sale_date").select(
        "store_id",
        (col("sale_date") + 1).alias("gap_start"),
        gap_end.alias("gap_end"),
        datediff(gap_end, "sale_date").cast("bigint").alias("days"),
        expected_lines.alias("expected_lines"),
        (gap_end == run_date).alias("is_ongoing"),
    )
    is_recent = trailing_months_range(run_date, 12).covers("gap_end")
    return gaps.filter(
        is_recent & (col("days") > 0) & (col("expected_lines") >= min_lines)
    )
