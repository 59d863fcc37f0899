"""A forecast of each store's weekly revenue."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, greatest, lag, lit, when

from tillsight.functions.money import safe_divide
from tillsight.functions.periods import ONE_DAY, ONE_WEEK, last_sunday, season_end
from tillsight.models.backtest import report_backtest_metrics
from tillsight.operators.grids import explode_axes
from tillsight.operators.store_weeks import WEEKS_PER_YEAR, aggregate_store_weeks
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.scratch import create_scratch_folder
from tillsight.sources.stored import PartitionedTable
from tillsight.sources.warehouse import Source, Warehouse

# Trailing weeks used to estimate the chain's revenue level, and years used to estimate seasonality.
LEVEL_WEEKS = 13
SEASONAL_YEARS = 3


def season_revenue_forecast(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Forecast each store's weekly revenue to the end of the season, and backtest a year earlier.

    Weekly store revenue is too noisy to extrapolate, so the forecast is top-down. The chain's
    latest quarter is scaled by each week's ratio to that quarter in prior years, then allocated to
    stores by their share of revenue over the last 52 weeks. Writes the ``forecasts`` table,
    partitioned by cutoff, and the ``backtest`` table under ``target``.
    """
    warehouse = Warehouse.open(spark, source)
    target = target or create_scratch_folder(spark, "store-forecast")
    year = WEEKS_PER_YEAR * ONE_WEEK
    live_cutoff = last_sunday(run_date)
    cutoffs = [live_cutoff - year, live_cutoff]
    weeks_ahead = math.ceil(
        (season_end(live_cutoff + ONE_DAY, warehouse.rules) - live_cutoff) / ONE_WEEK
    )
    history_start = cutoffs[0] - SEASONAL_YEARS * year - (LEVEL_WEEKS - 1) * ONE_WEEK

    store_window = Window.partitionBy("store_id").orderBy("week_end")
    weeks = aggregate_store_weeks(
        warehouse, history_start, live_cutoff + weeks_ahead * ONE_WEEK
    ).withColumn("py_revenue", lag("revenue", WEEKS_PER_YEAR).over(store_window))
    forecasts = _forecast_revenue(
        explode_axes(weeks, cutoff_date=cutoffs), weeks_ahead
    ).select(
        "cutoff_date",
        "store_id",
        "week_end",
        "forecast_revenue",
        when(col("cutoff_date") < live_cutoff, col("revenue")).alias("actual_revenue"),
        "py_revenue",
    )
    table = PartitionedTable(spark, f"{target}/forecasts")
    partition_names = [str(cutoff) for cutoff in cutoffs]
    table.write_parts(forecasts, col("cutoff_date"), partition_names)
    stored_forecasts = table.read_parts(partition_names)

    metrics = stored_forecasts.filter("actual_revenue IS NOT NULL").selectExpr(
        "sqrt(avg(pow(forecast_revenue - actual_revenue, 2))) AS error",
        "sqrt(avg(pow(py_revenue - actual_revenue, 2))) AS error_of_last_year",
        "try_divide(sum(forecast_revenue), sum(actual_revenue)) AS forecast_over_actual",
    )
    report_backtest_metrics(spark, target, metrics.first().asDict())
    return stored_forecasts


def _forecast_revenue(weeks: DataFrame, weeks_ahead: int) -> DataFrame:
    """Return the weeks after each cutoff with a ``forecast_revenue`` column.

    Each window partition is bounded by the number of stores times the number of weeks.
    """
    offset = expr("datediff(week_end, cutoff_date) DIV 7")
    years_ago = floor((weeks_ahead - offset) / WEEKS_PER_YEAR)
    aligned_weeks = weeks.withColumns(
        {
            "offset": offset,
            "years_ago": years_ago,
            "step": offset + years_ago * WEEKS_PER_YEAR,
        }
    ).filter(col("years_ago").between(0, SEASONAL_YEARS))

    def sum_past_revenue(condition: Column, *partition_cols: str) -> Column:
        past_revenue = when(
            condition & (col("offset") <= 0), col("revenue").cast("double")
        )
        return F.sum(past_revenue).over(
            Window.partitionBy("cutoff_date", *partition_cols)
        )

    is_level_week = col("step").between(1 - LEVEL_WEEKS, 0)
    with_levels = aligned_weeks.withColumn(
        "year_level", sum_past_revenue(is_level_week, "years_ago")
    )
    is_training = (col("years_ago") > 0) & (col("year_level") > 0)
    seasonality = safe_divide(
        sum_past_revenue(is_training, "step"),
        sum_past_revenue(is_training & is_level_week),
    )
    level = sum_past_revenue(col("offset") > -LEVEL_WEEKS)
    in_last_year = col("offset") > -WEEKS_PER_YEAR
    share = safe_divide(
        sum_past_revenue(in_last_year, "store_id"), sum_past_revenue(in_last_year)
    )
    forecast = level * coalesce(seasonality, lit(1 / LEVEL_WEEKS)) * share
    return with_levels.withColumn(
        "forecast_revenue", greatest(forecast, lit(0.0))
    ).filter("offset > 0")
