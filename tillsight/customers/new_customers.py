"""New customer qualification, validation funnel, acquisition and value metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    expr,
    struct,
    when,
)

from tillsight.functions.money import CENTS_PER_EURO, MONEY, to_euros, safe_divide
from tillsight.functions.periods import trailing_months_range, period
from tillsight.operators.first_season import (
    SEGMENT_COLUMNS,
    aggregate_accounts,
    get_first_season_lines,
    get_first_time_customers,
    get_qualifying_customers,
    summarise_tickets,
    get_valid_accounts,
    with_first_season,
)
from tillsight.operators.grids import explode_axes
from tillsight.operators.totals import (
    first_date,
    last_date,
    revenue,
    aggregate_measures,
)
from tillsight.plans.customer_kpis import load_or_build_kpis
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.warehouse import Source, Warehouse

SWEEP_THRESHOLDS = tuple(range(0, 101, 5))


def qualifying_new_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers with a first-season transaction whose net amount meets the threshold.

    Any first-season transaction can qualify. Amounts are not summed across transactions.
    """
    warehouse = Warehouse.open(spark, source)
    return get_qualifying_customers(
        get_first_season_lines(warehouse), warehouse.rules
    ).select("customer_id", "first_purchase_season", "qualifying_transactions")


def first_season_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each valid new customer's first-season sales by channel, department and baby range."""
    return get_valid_accounts(Warehouse.open(spark, source)).drop(*SEGMENT_COLUMNS)


def first_season_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Assign family and channel segments to each valid new customer from their first-season sales.

    The family segment concatenates the letters of departments with positive net revenue, such as
    ``KW``.
    """
    return get_valid_accounts(Warehouse.open(spark, source)).select(
        "customer_id", "customer_code", "first_purchase_season", *SEGMENT_COLUMNS
    )


def new_customer_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers by first season and new-customer validation outcome.

    Each customer in the customer master is labelled with the first rule they fail, or ``valid``.
    """
    warehouse = Warehouse.open(spark, source)
    rules = warehouse.rules
    first_season_lines = get_first_season_lines(warehouse, reused=True)
    ticket_summary = summarise_tickets(first_season_lines, rules).select(
        "customer_id", "qualifying_transactions"
    )
    account_flags = (
        aggregate_accounts(warehouse, first_season_lines)
        .groupBy("customer_id")
        .agg(
            bool_and("on_repeated_card").alias("all_on_repeated_cards"),
            bool_or(expr("cents > 0 AND NOT on_repeated_card")).alias(
                "has_valid_account"
            ),
        )
    )
    season = col("first_purchase_season")
    outcome = (
        when(col("customer_id") <= 0, "anonymous")
        .when(~col("data_source").eqNullSafe(rules.main_source), "other_source")
        .when(season.isNull(), "no_first_season")
        .when(season < rules.first_valid_season, "too_early")
        .when(col("qualifying_transactions").isNull(), "no_sales")
        .when(col("qualifying_transactions") == 0, "below_threshold")
        .when(col("all_on_repeated_cards").isNull(), "no_usable_lines")
        .when(col("all_on_repeated_cards"), "duplicate_card")
        .when(~col("has_valid_account"), "not_positive")
        .otherwise("valid")
    )
    return (
        with_first_season(warehouse, warehouse.customers, "left")
        .join(ticket_summary, "customer_id", "left")
        .join(account_flags, "customer_id", "left")
        .groupBy(season, outcome.alias("outcome"))
        .agg(count("*").alias("customers"))
    )


def new_customer_threshold_sweep(
    spark: SparkSession, source: Source, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count the buyers per first season who would qualify at each threshold, given in euros."""
    warehouse = Warehouse.open(spark, source)
    ticket_summary = summarise_tickets(
        get_first_season_lines(warehouse), warehouse.rules
    )
    meets_threshold = col("best_cents") >= col("threshold") * CENTS_PER_EURO
    return (
        explode_axes(ticket_summary, threshold=sorted(set(thresholds)))
        .groupBy("first_purchase_season", "threshold")
        .agg(count("*").alias("buyers"), count_if(meets_threshold).alias("qualifying"))
        .withColumn("qualifying_share", safe_divide("qualifying", "buyers"))
    )


def acquisition_by_store(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    period_name: str = "L12M",
) -> DataFrame:
    """Compute per-store acquisition metrics for a period's first-time customers.

    Each customer, with their period revenue across all stores, is attributed to the store of their
    earliest purchase in the period. Ties go to the lowest store id. ``new_customers`` passed
    first-season validation, and ``repeat_customers`` purchased again on a later day.
    """
    warehouse = Warehouse.open(spark, source)
    reporting_period = period(period_name, run_date, warehouse.rules)
    customer_store_totals = aggregate_measures(
        warehouse,
        ["customer_id", "store_id"],
        first=first_date(reporting_period),
        last=last_date(reporting_period),
        cents=revenue(reporting_period),
    )
    customer_totals = customer_store_totals.groupBy("customer_id").agg(
        F.min(struct("first", "store_id"))["store_id"].alias("store_id"),
        (F.max("last") > F.min("first")).alias("came_back"),
        F.sum("cents").alias("cents"),
    )
    return (
        customer_totals.join(
            get_first_time_customers(warehouse, reporting_period), "customer_id"
        )
        .groupBy("store_id")
        .agg(
            count("*").alias("recruits"),
            count("first_season_revenue").alias("new_customers"),
            count_if("came_back").alias("repeat_customers"),
            to_euros(F.sum("cents")).alias("revenue"),
        )
        .withColumns(
            {
                "new_share": safe_divide("new_customers", "recruits"),
                "repeat_share": safe_divide("repeat_customers", "recruits"),
                "revenue_per_recruit": safe_divide("revenue", "recruits"),
            }
        )
    )


def family_segment_value(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    kpi_table: str | None = None,
) -> DataFrame:
    """Compute active customers and revenue over the last twelve months by first-season segment.

    A customer with several valid accounts counts once per distinct (family, channel) segment pair.
    """
    warehouse = Warehouse.open(spark, source)
    first_season_aggs = [
        F.sum(col_name).cast(MONEY).alias(col_name)
        for col_name in ("first_season_revenue", "baby_revenue")
    ]
    segment_members = (
        load_or_build_kpis(warehouse, run_date, kpi_table)
        .filter("is_valid_new_customer = 1")
        .fillna({"family_segment": "none"})
        .groupBy("customer_id", *SEGMENT_COLUMNS)
        .agg(*first_season_aggs)
    )
    customer_revenue = aggregate_measures(
        warehouse, cents=revenue(trailing_months_range(run_date, 12))
    )
    return (
        segment_members.join(customer_revenue, "customer_id", "left")
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            count("*").alias("customers"),
            *first_season_aggs,
            count("cents").alias("active"),
            to_euros(F.sum("cents")).alias("revenue"),
        )
        .withColumns(
            {
                "active_share": safe_divide("active", "customers"),
                "revenue_per_active": safe_divide("revenue", "active"),
            }
        )
    )
