"""KPI time series.

Distinct customer counts over rolling or expanding windows are computed from each customer's entry
and exit events, which avoids duplicating purchases for every report date.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    lit,
    when,
)

from tillsight.functions.money import to_euros, percent_change
from tillsight.functions.periods import (
    LOOKBACK_MONTHS,
    ONE_WEEK,
    DateRange,
    add_months,
    first_date_months_after,
    last_sunday,
    period,
    get_prior_year_period,
    week_end,
)
from tillsight.operators.figures import build_ratio_columns
from tillsight.operators.grids import days, compute_running_totals
from tillsight.operators.purchases import (
    aggregate_daily_purchases,
    read_purchases,
    get_sales_calendar,
    filter_by_sale_days,
)
from tillsight.operators.totals import (
    revenue,
    stack_layouts,
    distinct_ticket_count,
    aggregate_measures,
)
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.warehouse import Source, Warehouse


def fytd_daily_pacing(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Track cumulative revenue and customers through the fiscal year, against the prior year.

    Each day is compared with the same day a year earlier, and 29 February with 28 February.
    """
    warehouse = Warehouse.open(spark, source)
    current = period("FYTD", run_date, warehouse.rules)
    prior = get_prior_year_period(current, warehouse.rules)
    lines = read_purchases(warehouse, prior, current).withColumn(
        "in_current", current.covers()
    )

    # Compute daily revenue and each customer's first purchase date per year in one aggregation.
    days_and_customers = lines.groupingSets(
        [["in_current", "sale_date"], ["in_current", "customer_id"]],
        "in_current",
        "sale_date",
        "customer_id",
    ).agg(F.min("sale_date").alias("day"), F.sum("cents").alias("cents"))
    in_current = col("in_current")
    day = col("day")
    is_daily_total = col("customer_id").isNull()
    deltas = days_and_customers.select(
        when(in_current, day)
        .otherwise(first_date_months_after(day, 12))
        .alias("report_date"),
        when(in_current & is_daily_total, col("cents")).alias("cents"),
        when(in_current & ~is_daily_total, 1).alias("active"),
        when(~in_current & is_daily_total, col("cents")).alias("py_cents"),
        when(~in_current & ~is_daily_total, 1).alias("py_active"),
    )
    return compute_running_totals(
        deltas, "report_date", days(current.start, current.end)
    ).select(
        "report_date",
        to_euros("cents_change").alias("day_revenue"),
        to_euros("cents").alias("revenue"),
        "active",
        to_euros("py_cents").alias("py_revenue"),
        "py_active",
        percent_change("cents", "py_cents").alias("revenue_variance_pct"),
    )


def rolling_l12m_trend(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    weeks: int = 150,
) -> DataFrame:
    """Recompute the last-twelve-month KPIs as of each past Sunday, with exact customer counts.

    The trend covers the given number of ``weeks`` up to the run date.
    """
    last_run = last_sunday(run_date)
    first_run = last_run - (weeks - 1) * ONE_WEEK
    known_months = 12 + LOOKBACK_MONTHS
    history_range = DateRange(add_months(first_run, -known_months), last_run)

    previous_date = lag("sale_date").over(
        Window.partitionBy("customer_id").orderBy("sale_date")
    )
    # Later steps depend only on the sale date and previous date, so pre-aggregate across customers.
    visits = (
        aggregate_daily_purchases(
            read_purchases(Warehouse.open(spark, source), history_range)
        )
        .select(
            week_end("sale_date").alias("enters"),
            *(
                week_end(first_date_months_after(day + 1, months)).alias(
                    f"{prefix}{window}_ends"
                )
                for prefix, day in (
                    ("", col("sale_date")),
                    ("previous_", previous_date),
                )
                for window, months in (("active", 12), ("known", known_months))
            ),
            "cents",
        )
        .groupBy(
            "enters",
            "active_ends",
            "known_ends",
            "previous_active_ends",
            "previous_known_ends",
        )
        .agg(F.sum("cents").alias("cents"), count("*").alias("customers"))
    )

    # To count each customer once, a purchase's interval cannot start before the previous one ends.
    zero = lit(0).cast("bigint")
    intervals = [
        ("cents", "cents", col("enters"), "active_ends"),
        (
            "active",
            "customers",
            greatest("enters", "previous_active_ends"),
            "active_ends",
        ),
        ("known", "customers", greatest("enters", "previous_known_ends"), "known_ends"),
    ]
    events = [
        {
            "run_date": day,
            "cents": zero,
            "active": zero,
            "known": zero,
            measure: col(value_column) * sign,
        }
        for measure, value_column, start, end in intervals
        for day, sign in ((start, 1), (col(end), -1))
    ]
    weekly_totals = compute_running_totals(
        stack_layouts(visits, events, keep=()), "run_date", days(first_run, last_run, 7)
    )
    return weekly_totals.withColumns(build_ratio_columns("loyalty_rate")).select(
        "run_date",
        "active",
        "known",
        "loyalty_rate",
        to_euros("cents").alias("revenue"),
        when(col("run_date") > first_run, col("active_change")).alias("active_change"),
    )


def season_over_season(
    spark: SparkSession, source: Source, run_date: date | None = None
) -> DataFrame:
    """Compare each season with the previous season and the same season a year earlier.

    For a like-for-like comparison, every season is truncated to the days elapsed in the current
    one. Sales after ``run_date`` are excluded. If it is omitted, all seasons are included and the
    elapsed days are based on the default run date.
    """
    warehouse = Warehouse.open(spark, source)
    history_range = DateRange(end=run_date)
    run_date = run_date or DEFAULT_RUN_DATE
    elapsed_days = (run_date - period("STD", run_date, warehouse.rules).start).days
    season_start = F.min("sale_date").over(Window.partitionBy("season_id"))
    calendar = get_sales_calendar(warehouse).withColumn(
        "days_in", datediff("sale_date", season_start)
    )
    comparable_days = calendar.filter(
        history_range.covers() & (col("days_in") <= elapsed_days)
    )
    comparable_sales = filter_by_sale_days(warehouse.sales, comparable_days)
    lines = read_purchases(warehouse.with_tables(fact_sales=comparable_sales))

    # Season ids are yyyy01 and yyyy02.
    season = col("season_id")
    next_season = season + when(season % 100 == 1, 1).otherwise(99)
    customer_window = Window.partitionBy("customer_id").orderBy("season_id")
    season_totals = (
        aggregate_measures(
            lines,
            ["customer_id", "season_id"],
            cents=revenue(),
            tickets=distinct_ticket_count(),
        )
        .withColumn("is_returning", lag(next_season).over(customer_window) == season)
        .groupBy("season_id")
        .agg(
            count("*").alias("active"),
            F.sum("tickets").alias("tickets"),
            F.sum("cents").alias("cents"),
            count_if("is_returning").alias("returning"),
        )
    )

    layouts = [
        {"season_id": season, "role": "own"},
        {"season_id": next_season, "role": "previous"},
        {"season_id": season + 100, "role": "last_year"},
    ]
    measures = ["active", "tickets", "cents", "returning"]
    return (
        stack_layouts(season_totals, layouts, keep=measures)
        .groupBy("season_id")
        .pivot("role", [layout["role"] for layout in layouts])
        .agg(*(F.max(measure).alias(measure) for measure in measures))
        .filter("own_active IS NOT NULL")
        .select(
            "season_id",
            col("own_active").alias("active"),
            col("own_tickets").alias("tickets"),
            to_euros("own_cents").alias("revenue"),
            percent_change("own_cents", "previous_cents").alias("vs_previous_pct"),
            percent_change("own_cents", "last_year_cents").alias("vs_last_year_pct"),
            col("own_returning").alias("returning_customers"),
        )
    )
