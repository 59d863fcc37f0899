"""KPIs per store and region."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, least, lit, stddev_samp, trunc, when

from tillsight.functions.money import to_euros, percent_change, safe_divide, total
from tillsight.functions.periods import (
    ONE_DAY,
    ONE_WEEK,
    PERIOD_NAMES,
    YEAR_CODES,
    DateRange,
    add_months,
    get_current_and_prior_periods,
    last_sunday,
    month_count,
    get_prior_year_period,
    get_year_periods,
)
from tillsight.operators.figures import (
    compare_with_prior_year,
    build_ratio_columns,
    aggregate_sales_by_period,
    sales_aggregates,
)
from tillsight.operators.grids import group_on_grid, explode_axes
from tillsight.operators.purchases import read_purchases
from tillsight.operators.rollups import roll_up_by_level, build_flagged_customer_cells
from tillsight.operators.store_weeks import WEEKS_PER_YEAR, aggregate_store_weeks
from tillsight.operators.totals import (
    collect_measures,
    revenue,
    stack_layouts,
    aggregate_stacked,
)
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.warehouse import Source, Warehouse

STORE_LEVELS = {
    "store": ("store_region", "store_id"),
    "region": ("store_region",),
    "total": (),
}

BASELINE_WEEKS = 8
ALERT_LEVEL = Decimal("0.70")


def yoy_variance_by_store(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare every store's customers, tickets, items and revenue with the prior year."""
    warehouse = Warehouse.open(spark, source)
    periods = get_current_and_prior_periods(run_date, warehouse.rules)
    grid = explode_axes(
        warehouse.stores.select("store_id"), year_code=YEAR_CODES, period=PERIOD_NAMES
    )
    yearly_sales = (
        group_on_grid(aggregate_sales_by_period(warehouse, periods, ["store_id"]), grid)
        .agg(*sales_aggregates())
        .withColumns(build_ratio_columns("revenue_per_ticket"))
    )
    measures = ["active", "tickets", "items", "revenue", "revenue_per_ticket"]
    return compare_with_prior_year(yearly_sales, ["store_id", "period"], measures)


def like_for_like_growth(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Split each period's revenue change between comparable and non-comparable stores.

    A store is ``comparable`` if it had purchases in every full calendar month of the period in
    both years. A period with no full month yet is evaluated on the last complete month. A store is
    ``opened`` if it had no purchases last year, ``closed`` if it has none this year, and
    ``interrupted`` otherwise.
    """
    warehouse = Warehouse.open(spark, source)
    layouts = []
    for current in get_year_periods(run_date, warehouse.rules):
        start, end_exclusive = _get_evaluation_bounds(current)
        cy_eval_range = DateRange(start, end_exclusive - ONE_DAY)
        py_eval_range = DateRange(
            add_months(start, -12), add_months(end_exclusive, -12) - ONE_DAY
        )
        layouts.append(
            {
                "period": current.name,
                "months": month_count(cy_eval_range.start, cy_eval_range.end),
                "cy": revenue(current),
                "py": revenue(get_prior_year_period(current, warehouse.rules)),
                "judged_cy": revenue(cy_eval_range),
                "judged_py": revenue(py_eval_range),
            }
        )
    lines = read_purchases(
        warehouse, *(measure.span for measure in collect_measures(layouts))
    )
    lines = lines.withColumn("month_start", trunc("sale_date", "month"))
    store_months = aggregate_stacked(lines, layouts, keys=["store_id", "month_start"])
    status = (
        when(count("py") + count("judged_py") == 0, "opened")
        .when(count("cy") + count("judged_cy") == 0, "closed")
        .when(
            least(count("judged_cy"), count("judged_py")) == col("months"), "comparable"
        )
        .otherwise("interrupted")
    )
    cy, py = total("cy"), total("py")
    return (
        store_months.filter("coalesce(cy, py, judged_cy, judged_py) IS NOT NULL")
        .groupBy("period", "months", "store_id")
        .agg(status.alias("store_status"), cy.alias("cy"), py.alias("py"))
        .groupBy("period", "store_status")
        .agg(
            count("*").alias("stores"),
            to_euros(cy).alias("cy_revenue"),
            to_euros(py).alias("py_revenue"),
            to_euros(cy - py).alias("variance"),
            percent_change(cy, py).alias("variance_pct"),
        )
    )


def _get_evaluation_bounds(date_range: DateRange) -> tuple[date, date]:
    """Return [start, end) for a range's full months, falling back to the last complete month."""
    end_exclusive = (date_range.end + ONE_DAY).replace(day=1)
    start = add_months((date_range.start - ONE_DAY).replace(day=1), 1)
    return min(start, add_months(end_exclusive, -1)), end_exclusive


def store_kpi_rollup(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report each period's KPIs per store, per region and in total.

    Customers and tickets are exact distinct counts at each level, so unlike revenue they are not
    additive. Stores with a null region form their own group, which ``level`` distinguishes from
    the grand total.
    """
    warehouse = Warehouse.open(spark, source)
    periods = get_year_periods(run_date, warehouse.rules)
    cells = build_flagged_customer_cells(
        read_purchases(warehouse, *periods), STORE_LEVELS, periods
    )
    level_totals = roll_up_by_level(cells, STORE_LEVELS, ["sale_date"])
    layouts = [
        {"period": period.name, "in_period": period.covers()} for period in periods
    ]
    return (
        stack_layouts(level_totals, layouts, keep=level_totals.columns)
        .filter("in_period")
        .groupBy("period", "level", "store_region", "store_id")
        .agg(*sales_aggregates())
        .withColumns(build_ratio_columns("revenue_per_active", "revenue_per_ticket"))
    )


def weekly_kpi_alerts(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Flag store weeks in the past year with unusually low revenue.

    A week raises an alert if its revenue is below 70% of both the mean of the previous eight weeks
    and the same week a year earlier. Requiring both avoids false positives from seasonal dips.
    """
    last_week = last_sunday(run_date)
    first_week = last_week - WEEKS_PER_YEAR * ONE_WEEK
    store_weeks = aggregate_store_weeks(
        Warehouse.open(spark, source), first_week - WEEKS_PER_YEAR * ONE_WEEK, last_week
    )
    store_window = Window.partitionBy("store_id").orderBy("week_end")
    baseline_window = store_window.rowsBetween(-BASELINE_WEEKS, -1)
    weekly_stats = store_weeks.withColumns(
        {
            "recent_revenue": F.sum("revenue").over(baseline_window),
            "deviation": stddev_samp("revenue").over(baseline_window),
            "varies": F.min("revenue").over(baseline_window)
            < F.max("revenue").over(baseline_window),
            "py_revenue": lag("revenue", WEEKS_PER_YEAR).over(store_window),
        }
    )
    actual, py_revenue, recent_sum = map(
        col, ("revenue", "py_revenue", "recent_revenue")
    )
    baseline = safe_divide(recent_sum, lit(BASELINE_WEEKS))
    below_baseline = (recent_sum > 0) & (
        actual * BASELINE_WEEKS < recent_sum * ALERT_LEVEL
    )
    below_prior_year = (py_revenue > 0) & (actual < py_revenue * ALERT_LEVEL)
    return weekly_stats.filter(col("week_end") >= first_week).select(
        "store_id",
        "week_end",
        "revenue",
        "active",
        baseline.alias("baseline"),
        "py_revenue",
        when(col("varies"), safe_divide(actual - baseline, "deviation")).alias(
            "z_score"
        ),
        (below_baseline & below_prior_year).alias("alert"),
    )
