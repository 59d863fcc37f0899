"""Approximate metrics for interactive use, computed from bounded-size sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
    when,
)

from tillsight.functions.channels import UNCLASSIFIED, channel_class
from tillsight.functions.money import to_euros, sum_if
from tillsight.functions.periods import (
    LOOKBACK_MONTHS,
    get_current_and_prior_periods,
    bounding_range,
    disjoint_range_start,
    get_year_periods,
)
from tillsight.operators.grids import explode_axes
from tillsight.operators.purchases import read_purchases
from tillsight.operators.totals import (
    revenue_by_side,
    stack_layouts,
    aggregate_by_period,
)
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.scratch import create_scratch_folder
from tillsight.sources.stored import StoredTable
from tillsight.sources.warehouse import Source, Warehouse

# A HyperLogLog sketch with 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_PRECISION = 14

SPEND_PERCENTILES = (10, 25, 50, 75, 90, 99)


def approx_active_customers(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate active and known customers per store, period and year. Revenue is exact.

    Window boundaries split dates into disjoint ranges, each fully inside or outside every window.
    Each sales line updates only the sketch for its store and range, so Spark shuffles sketches
    instead of customer rows.
    """
    warehouse = Warehouse.open(spark, source)
    periods = get_current_and_prior_periods(run_date, warehouse.rules)
    windows = [*periods, *(period.known for period in periods)]
    sketches = (
        read_purchases(warehouse, bounding_range(windows))
        .groupBy("store_id", disjoint_range_start(windows).alias("sale_date"))
        .agg(_customer_sketch(), F.sum("cents").alias("cents"))
    )
    layouts = [
        {**p.labels, "in_period": p.covers(), "in_known": p.known.covers()}
        for p in periods
    ]
    return (
        stack_layouts(sketches, layouts, keep=["store_id", "customers", "cents"])
        .filter("in_known")
        .groupBy("store_id", "year_code", "period")
        .agg(
            _approx_customer_count_if(col("in_period")).alias("active_estimate"),
            _approx_customer_count_if(col("in_known")).alias("known_estimate"),
            to_euros(sum_if("in_period", "cents")).alias("revenue"),
        )
    )


def approx_rolling_actives(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate distinct customers per region by month and over rolling 12- and 24-month windows.

    One sketch per region and month is written to ``target``. The estimates use only these sketches.
    """
    monthly_sketches = (
        read_purchases(Warehouse.open(spark, source))
        .groupBy("store_region", trunc("sale_date", "month").alias("month_start"))
        .agg(count("*").alias("lines"), _customer_sketch())
    )
    table = StoredTable(
        spark, target or create_scratch_folder(spark, "monthly-sketches")
    )
    return compute_rolling_estimates(table.replace(monthly_sketches))


def compute_rolling_estimates(monthly_sketches: DataFrame) -> DataFrame:
    """Merge the sketches written by :func:`approx_rolling_actives` into rolling customer counts."""
    month_offset = col("age")
    return (
        explode_axes(
            monthly_sketches.repartition("store_region"),
            age=range(12 + LOOKBACK_MONTHS),
        )
        .groupBy(
            "store_region", add_months("month_start", month_offset).alias("month_start")
        )
        .agg(
            sum_if(month_offset == 0, "lines").alias("lines"),
            _approx_customer_count_if(month_offset == 0).alias("month_estimate"),
            _approx_customer_count_if(month_offset < 12).alias("active_estimate"),
            _approx_customer_count_if(lit(True)).alias("known_estimate"),
        )
        .filter("lines > 0")
    )


def approx_spend_percentiles(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate percentiles of revenue per active customer, by period and channel class.

    Unlike the mean, percentiles are robust to a few very large accounts. Each value is an actual
    customer's spend, with a rank error of at most 1/10,000 of the class size.
    """
    warehouse = Warehouse.open(spark, source)
    probabilities = [percentile / 100 for percentile in SPEND_PERCENTILES]
    return (
        aggregate_by_period(
            warehouse, get_year_periods(run_date, warehouse.rules), revenue_by_side
        )
        .filter("cents IS NOT NULL")
        .groupBy("period", channel_class(otherwise=UNCLASSIFIED).alias("channel"))
        .agg(
            count("*").alias("customers"),
            percentile_approx("cents", probabilities, accuracy=10_000).alias("spends"),
        )
        .select(
            "*",
            explode(map_from_arrays(lit(list(SPEND_PERCENTILES)), "spends")).alias(
                "percentile", "cents"
            ),
        )
        .select(
            "period",
            "channel",
            "percentile",
            "customers",
            to_euros("cents").alias("spend"),
        )
    )


def _customer_sketch() -> Column:
    return hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers")


def _approx_customer_count_if(condition: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(when(condition, col("customers"))))
