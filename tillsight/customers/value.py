"""Customer value rankings: RFM scores and revenue deciles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    datediff,
    desc,
    expr,
    lit,
    unix_date,
)

from tillsight.functions.channels import UNCLASSIFIED, channel_class
from tillsight.functions.money import to_euros, safe_divide
from tillsight.functions.periods import trailing_months_range, period
from tillsight.operators.ranking import (
    compute_cumulative_counts,
    exact_percentile,
    with_positions,
)
from tillsight.operators.totals import (
    last_date,
    revenue,
    revenue_by_side,
    stack_layouts,
    distinct_ticket_count,
    aggregate_measures,
)
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.scratch import materialize
from tillsight.sources.warehouse import Source, Warehouse

QUINTILES = (20, 40, 60, 80)


def rfm_scores(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Score every known customer from 1 to 5 on recency, frequency and monetary value.

    A score is ``1 + floor(5 * p)``, where ``p`` is the fraction of customers ranked strictly lower,
    so ties share a score. This equals 1 plus the number of exact quintile boundaries the value
    exceeds, so twelve boundaries replace three global rankings.
    """
    warehouse = Warehouse.open(spark, source)
    known_range = period("L12M", run_date, warehouse.rules).known
    customers = materialize(
        aggregate_measures(
            warehouse,
            last=last_date(known_range),
            frequency=distinct_ticket_count(known_range),
            cents=revenue(known_range),
        )
    )
    metrics = {
        "r_score": unix_date("last").cast("bigint"),
        "f_score": col("frequency"),
        "m_score": col("cents"),
    }
    layouts = [
        {"score": score_name, "merit": metric} for score_name, metric in metrics.items()
    ]
    quintiles = dict(
        compute_cumulative_counts(
            stack_layouts(customers, layouts, keep=()), ["score"], "merit"
        )
        .groupBy("score")
        .agg(
            array(*(exact_percentile("merit", percentile) for percentile in QUINTILES))
        )
        .collect()
    )
    score_cols = []
    for score_name, metric in metrics.items():
        exceeded_flags = [
            (metric > quintile).cast("int")
            for quintile in quintiles.get(score_name, ())
        ]
        score_cols.append(sum(exceeded_flags, lit(1)).alias(score_name))
    return customers.select(
        "customer_id",
        datediff(lit(run_date), "last").alias("recency_days"),
        "frequency",
        to_euros("cents").alias("monetary"),
        *score_cols,
    ).withColumn("rfm_code", concat_ws("", *metrics))


def revenue_deciles(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate the last twelve months' revenue by customer decile within each channel class."""
    customer_revenue = aggregate_measures(
        Warehouse.open(spark, source),
        **revenue_by_side(trailing_months_range(run_date, 12)),
    )
    customers = customer_revenue.select(
        channel_class(otherwise=UNCLASSIFIED).alias("channel"), "cents", "customer_id"
    )
    deciles = (
        with_positions(customers, ["channel"], [desc("cents"), "customer_id"])
        .groupBy(
            "channel",
            expr("int(1 + 10 * (position - 1) DIV group_size)").alias("decile"),
        )
        .agg(
            count("*").alias("customers"),
            to_euros(F.sum("cents")).alias("revenue"),
            to_euros(F.min("cents")).alias("lowest_revenue"),
            to_euros(F.max("cents")).alias("highest_revenue"),
        )
    )
    channel_window = Window.partitionBy("channel")
    cumulative_revenue = F.sum("revenue").over(channel_window.orderBy("decile"))
    return deciles.withColumn(
        "cumulative_share",
        safe_divide(cumulative_revenue, F.sum("revenue").over(channel_window)),
    )
