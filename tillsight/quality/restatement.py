"""Impact of late-arriving sales on previously reported metrics."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lag, lit

from tillsight.functions.channels import channel_class
from tillsight.functions.money import to_euros, sum_if
from tillsight.functions.periods import last_sunday, period, utc_date, week_end
from tillsight.operators.grids import days, compute_running_totals
from tillsight.operators.purchases import read_purchases
from tillsight.operators.totals import stack_layouts
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.warehouse import Source, Warehouse

# Each Sunday's run includes data loaded before this UTC time on the following Monday.
RUN_TIME = timedelta(hours=6)

_VIEWS = ("reported", "final")


def late_sales_restatement(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare the year-to-date metrics reported by each Sunday's run with their restated values.

    A line is included in the final view from the first run on or after its sale date, and in the
    reported view once it has also been loaded. Customer status is evaluated only for runs that add
    one of the customer's lines, and the status deltas are accumulated over the year.
    """
    warehouse = Warehouse.open(spark, source)
    ytd = period("YTD", last_sunday(run_date), warehouse.rules)
    sale_run_date = week_end("sale_date")
    load_run_date = week_end(utc_date(col("loaded_at"), day_starts=RUN_TIME))
    views = [
        {"view": "final", "run_date": sale_run_date},
        {"view": "reported", "run_date": greatest(sale_run_date, load_run_date)},
    ]
    lines = read_purchases(warehouse, ytd).withColumn("lines", lit(1))
    view_lines = stack_layouts(
        lines, views, keep=["customer_id", "lines", "cents", "online_cents"]
    )
    measures = {
        f"{view}_{amount}": sum_if(col("view") == view, amount)
        for view in _VIEWS
        for amount in ("lines", "cents", "online_cents")
    }
    weekly_totals = (
        view_lines.filter(ytd.covers("run_date"))
        .groupBy("customer_id", "run_date")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )

    customer_window = Window.partitionBy("customer_id").orderBy("run_date")
    running_totals = weekly_totals.withColumns(
        {f"{name}_so_far": F.sum(name).over(customer_window) for name in measures}
    )
    reported_class, final_class = (
        channel_class(f"{view}_cents_so_far", f"{view}_online_cents_so_far")
        for view in _VIEWS
    )
    status_flags = {
        "reported_active": expr("int(reported_lines_so_far > 0)"),
        "final_active": expr("int(final_lines_so_far > 0)"),
        "reclassified": (~reported_class.eqNullSafe(final_class)).cast("int"),
    }
    deltas = running_totals.withColumns(status_flags).select(
        "run_date",
        "reported_cents",
        "final_cents",
        (col("final_lines") - col("reported_lines")).alias("late_lines"),
        *(
            (col(name) - lag(name, default=0).over(customer_window)).alias(name)
            for name in status_flags
        ),
    )

    first_run_date = last_sunday(ytd.start + timedelta(days=6))
    return compute_running_totals(
        deltas, "run_date", days(first_run_date, ytd.end, 7)
    ).select(
        "run_date",
        "reported_active",
        "final_active",
        to_euros("reported_cents").alias("reported_revenue"),
        to_euros("final_cents").alias("final_revenue"),
        "late_lines",
        "reclassified",
    )
