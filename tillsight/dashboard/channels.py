"""Customers and revenue by channel class."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from tillsight.functions.channels import (
    ALL,
    CHANNEL_CHOICES,
    CLASSES,
    ONLINE,
    UNCLASSIFIED,
    channel_class,
    channel_status,
    matches_channel_filter,
)
from tillsight.functions.money import to_euros, safe_divide, sum_if
from tillsight.functions.periods import (
    CURRENT_YEAR,
    PERIOD_NAMES,
    PRIOR_YEAR,
    YEAR_CODES,
    Period,
    get_current_and_prior_periods,
    get_year_periods,
)
from tillsight.operators.channel_classes import (
    compute_channel_classes,
    known_windows,
    aggregate_with_master_flag,
    regular_windows,
)
from tillsight.operators.figures import value_for_year, build_ratio_columns
from tillsight.operators.grids import build_grid, group_on_grid
from tillsight.operators.totals import (
    RowLayout,
    revenue_by_side,
    aggregate_stacked,
    aggregate_by_period,
)
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.warehouse import Source, Warehouse

# Last day of the previous fiscal year, relative to the default run date.
DEFAULT_FISCAL_YEAR_END = date(2020, 1, 31)


def channel_matrix(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Classify every buyer as Online, Offline or Omni in all sixteen reporting windows."""
    warehouse = Warehouse.open(spark, source)
    periods = get_current_and_prior_periods(run_date, warehouse.rules)
    return compute_channel_classes(
        warehouse, regular_windows(periods) | known_windows(periods)
    )


def channel_by_period(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    year_code: str = CURRENT_YEAR,
    known: bool = False,
) -> DataFrame:
    """Classify buyers by channel over one year's four periods, or over their known windows.

    ``year_code`` is CY or PY, and ``known`` extends each period by its lookback. This computes four
    of the :func:`channel_matrix` columns while scanning less sales data.
    """
    warehouse = Warehouse.open(spark, source)
    build_windows = known_windows if known else regular_windows
    return compute_channel_classes(
        warehouse, build_windows(get_year_periods(run_date, warehouse.rules, year_code))
    )


def channel_window_revenue(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_FISCAL_YEAR_END
) -> DataFrame:
    """Return online and offline revenue and channel class per customer and window with purchases."""
    warehouse = Warehouse.open(spark, source)
    layouts = [
        {**period.labels, "window_kind": window_kind, **revenue_by_side(date_range)}
        for period in get_current_and_prior_periods(run_date, warehouse.rules)
        for window_kind, date_range in (("regular", period), ("known", period.known))
    ]
    return (
        aggregate_stacked(warehouse, layouts)
        .filter("cents IS NOT NULL")
        .select(
            "customer_id",
            "year_code",
            "period",
            "window_kind",
            to_euros("online_cents").alias("online_revenue"),
            to_euros(col("cents") - col("online_cents")).alias("offline_revenue"),
            channel_class().alias("channel"),
        )
    )


def channel_selection_view(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    channel: str = ONLINE,
) -> DataFrame:
    """Return each period's KPIs for one channel: Online, Offline, Omni or All.

    ``channel`` filters the regular and known windows of both years, which prevents comparing
    mismatched channels. A customer can be Online in a period and Omni over its known window, so a
    single channel's loyalty rate may exceed 1.
    """
    if channel not in CHANNEL_CHOICES:
        raise ValueError(
            f"channel must be one of {', '.join(CHANNEL_CHOICES)}, not {channel!r}"
        )
    warehouse = Warehouse.open(spark, source)
    customers = aggregate_with_master_flag(
        warehouse,
        get_current_and_prior_periods(run_date, warehouse.rules),
        _period_and_known_revenue_layout,
    )
    is_active, is_known = (
        col(f"{prefix}cents").isNotNull()
        & matches_channel_filter(
            lit(channel),
            when(
                col("is_listed"),
                channel_class(f"{prefix}cents", f"{prefix}online_cents"),
            ),
        )
        for prefix in ("", "known_")
    )
    kpis_by_year = (
        group_on_grid(
            customers, build_grid(spark, year_code=YEAR_CODES, period=PERIOD_NAMES)
        )
        .agg(
            count_if(is_active).alias("active"),
            count_if(is_known).alias("known"),
            to_euros(sum_if(is_active, "cents")).alias("revenue"),
        )
        .withColumns({"channel": lit(channel), **build_ratio_columns("loyalty_rate")})
    )
    return kpis_by_year.groupBy("period", "channel").agg(
        *(
            value_for_year(year_code, measure).alias(f"{prefix}{measure}")
            for year_code, prefix in ((CURRENT_YEAR, ""), (PRIOR_YEAR, "py_"))
            for measure in ("active", "known", "loyalty_rate", "revenue")
        )
    )


def channel_breakdown(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate active customers and their revenue by channel class, with a total for All.

    Customers are Unclassified if they are missing from the customer master or have no positive
    revenue in either channel.
    """
    warehouse = Warehouse.open(spark, source)
    customers = aggregate_with_master_flag(
        warehouse,
        get_current_and_prior_periods(run_date, warehouse.rules),
        revenue_by_side,
    )
    customer_class = coalesce(
        when(col("is_listed"), channel_class()), lit(UNCLASSIFIED)
    )
    exploded_customers = customers.filter("cents IS NOT NULL").withColumn(
        "channel", explode(array(customer_class, lit(ALL)))
    )
    channels = (*CLASSES, UNCLASSIFIED, ALL)
    grid = build_grid(
        spark, year_code=YEAR_CODES, period=PERIOD_NAMES, channel=channels
    )
    breakdown = group_on_grid(exploded_customers, grid).agg(
        count("cents").alias("active"),
        to_euros(F.sum("cents")).alias("revenue"),
        to_euros(F.sum("online_cents")).alias("online_revenue"),
    )
    total_revenue = F.max(when(col("channel") == ALL, col("revenue")))
    period_window = Window.partitionBy("year_code", "period")
    return breakdown.withColumn(
        "revenue_share", safe_divide("revenue", total_revenue.over(period_window))
    )


def known_channel_crosstab(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Cross-tabulate known customers by their channel class in the known window and in the period.

    This shows lost customers per channel, and why a channel's loyalty rate can exceed 100%.
    """
    warehouse = Warehouse.open(spark, source)
    return (
        aggregate_by_period(
            warehouse,
            get_year_periods(run_date, warehouse.rules),
            _period_and_known_revenue_layout,
        )
        .filter("known_cents IS NOT NULL")
        .groupBy(
            "period",
            channel_status("known_", absent=None).alias("known_channel"),
            channel_status("", absent="Lost").alias("channel"),
        )
        .agg(count("*").alias("customers"), to_euros(F.sum("cents")).alias("revenue"))
    )


def _period_and_known_revenue_layout(period: Period) -> RowLayout:
    return revenue_by_side(period) | revenue_by_side(period.known, "known_")
