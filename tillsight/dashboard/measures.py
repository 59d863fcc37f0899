"""Dashboard customer and revenue metrics per period, for the current and prior year."""

from datetime import date
from math import prod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    nullifzero,
    when,
)

from tillsight.functions.money import MONEY, total
from tillsight.functions.periods import (
    CURRENT_YEAR,
    LOOKBACK_MONTHS,
    PERIOD_NAMES,
    PRIOR_YEAR,
    YEAR_CODES,
    get_current_and_prior_periods,
    bounding_range,
    period_start,
)
from tillsight.operators.cohorts import build_loyalty_layouts
from tillsight.operators.figures import (
    SALES_RATIOS,
    value_for_year,
    build_ratio_columns,
    aggregate_sales_by_period,
    sales_aggregates,
)
from tillsight.operators.first_season import get_first_time_customers
from tillsight.operators.grids import (
    create_literal_df,
    build_grid,
    group_on_grid,
    explode_axes,
)
from tillsight.operators.totals import stack_layouts, aggregate_stacked
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.warehouse import Source, Warehouse

# Revenue is the product of these factors. Each effect is the revenue change from replacing one
# factor's prior-year value with its current-year value.
REVENUE_FACTORS = {
    "active_effect": "active",
    "frequency_effect": "tickets_per_active",
    "basket_effect": "items_per_ticket",
    "price_effect": "revenue_per_item",
}


def period_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Return the bounds of the sixteen reporting windows, using each calendar day as a run date."""
    warehouse = Warehouse.open(spark, source)
    run_dates = explode_axes(
        warehouse.calendar.selectExpr("date_value AS run_date"),
        year_code=YEAR_CODES,
        window_kind=("regular", "known"),
    )
    year_offset_months = when(col("year_code") == PRIOR_YEAR, -12).otherwise(0)
    lookback_offset_months = when(
        col("window_kind") == "known", -LOOKBACK_MONTHS
    ).otherwise(0)
    start_layouts = [
        {
            "period": period_name,
            "start_date": add_months(
                period_start(period_name, "end_date", warehouse.rules),
                lookback_offset_months,
            ),
        }
        for period_name in PERIOD_NAMES
    ]
    end_dates = run_dates.withColumn(
        "end_date", add_months("run_date", year_offset_months)
    )
    return stack_layouts(end_dates, start_layouts, keep=end_dates.columns).select(
        "run_date",
        "year_code",
        "period",
        "window_kind",
        "start_date",
        "end_date",
        (datediff("end_date", "start_date") + 1).alias("days"),
    )


def loyalty_by_period(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count active, known and lost customers, and compute the loyalty rate (active / known)."""
    warehouse = Warehouse.open(spark, source)
    periods = get_current_and_prior_periods(run_date, warehouse.rules)
    bounds = [{**p.labels, "start_date": p.start, "end_date": p.end} for p in periods]
    customers = aggregate_stacked(warehouse, build_loyalty_layouts(periods))
    return (
        group_on_grid(customers, create_literal_df(spark, bounds))
        .agg(
            count_if(col("last_date") >= col("start_date")).alias("active"),
            count_if(col("last_date") >= col("known_start")).alias("known"),
        )
        .withColumns(
            {
                "lost": col("known") - col("active"),
                **build_ratio_columns("loyalty_rate"),
            }
        )
    )


def new_customers_by_period(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count first-time and valid new customers, and sum the new customers' first-season revenue.

    Revenue covers the entire first season, even if it extends beyond the period.
    """
    warehouse = Warehouse.open(spark, source)
    periods = get_current_and_prior_periods(run_date, warehouse.rules)
    layouts = [
        {**p.labels, "started_in": p.covers("first_purchase_date")} for p in periods
    ]
    first_time_customers = stack_layouts(
        get_first_time_customers(warehouse, bounding_range(periods)),
        layouts,
        keep=["customer_id", "first_season_revenue"],
    )
    grid = build_grid(spark, year_code=YEAR_CODES, period=PERIOD_NAMES)
    return group_on_grid(first_time_customers.filter("started_in"), grid).agg(
        count("customer_id").alias("first_time_customers"),
        count("first_season_revenue").alias("new_customers"),
        total("first_season_revenue").cast(MONEY).alias("first_season_revenue"),
    )


def revenue_metrics(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate revenue, items, tickets and active customers, and derive the five sales ratios."""
    warehouse = Warehouse.open(spark, source)
    period_sales = aggregate_sales_by_period(
        warehouse, get_current_and_prior_periods(run_date, warehouse.rules)
    )
    return (
        group_on_grid(
            period_sales, build_grid(spark, year_code=YEAR_CODES, period=PERIOD_NAMES)
        )
        .agg(*sales_aggregates())
        .select("year_code", "period", "revenue", "items", "tickets", "active")
        .withColumns(build_ratio_columns(*SALES_RATIOS))
    )


def revenue_driver_split(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Decompose each period's revenue change into customer, frequency, basket and price effects.

    Current-year values replace prior-year values one factor at a time, so the effects sum to the
    total change. The effects are null if either year has no purchases.
    """
    cy_factors = [
        value_for_year(CURRENT_YEAR, factor) for factor in REVENUE_FACTORS.values()
    ]
    py_factors = [
        value_for_year(PRIOR_YEAR, factor) for factor in REVENUE_FACTORS.values()
    ]
    effects = [
        prod(
            [*cy_factors[:i], *py_factors[i + 1 :]], start=cy_factors[i] - py_factors[i]
        ).alias(effect)
        for i, effect in enumerate(REVENUE_FACTORS)
    ]
    return (
        revenue_metrics(spark, source, run_date)
        .withColumn("active", nullifzero("active"))
        .groupBy("period")
        .agg(
            value_for_year(CURRENT_YEAR, "revenue").alias("cy_revenue"),
            value_for_year(PRIOR_YEAR, "revenue").alias("py_revenue"),
            *effects,
        )
    )
