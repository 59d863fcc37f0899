"""Ticket value distribution and market basket analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, col, explode, expr, posexplode

from tillsight.functions.channels import store_channel
from tillsight.functions.money import to_euros, safe_divide, sum_if
from tillsight.functions.periods import trailing_months_range
from tillsight.operators.baskets import get_categorised_purchases, collect_category_sets
from tillsight.operators.purchases import read_purchases
from tillsight.operators.ranking import compute_cumulative_counts, exact_percentile
from tillsight.operators.totals import revenue, aggregate_measures
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.warehouse import Source, Warehouse

TICKET_PERCENTILES = (10, 50, 90, 99)

# Sentinel category added to every ticket. It sorts first, since real categories contain a slash.
_ANY = ""


def ticket_value_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact ticket value percentiles and the micro-ticket share per season and channel.

    A micro ticket is one below the minimum spend that qualifies a new customer.
    """
    warehouse = Warehouse.open(spark, source)
    group_cols = ["season_id", "online"]
    tickets = aggregate_measures(
        read_purchases(warehouse),
        [*group_cols, "customer_id", "transaction_id"],
        cents=revenue(),
    )
    ticket_count = F.sum("occurrences")
    is_micro = col("cents") < warehouse.rules.qualifying_cents
    return (
        compute_cumulative_counts(tickets, group_cols, "cents")
        .groupBy("season_id", store_channel().alias("side"))
        .agg(
            ticket_count.alias("tickets"),
            safe_divide(to_euros(expr("sum(cents * occurrences)")), ticket_count).alias(
                "mean_value"
            ),
            *(
                to_euros(exact_percentile("cents", p)).alias(f"p{p}")
                for p in TICKET_PERCENTILES
            ),
            to_euros(F.max("cents")).alias("max_value"),
            safe_divide(sum_if(is_micro, "occurrences"), ticket_count).alias(
                "micro_share"
            ),
        )
    )


def category_cross_sell(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute ticket co-occurrence counts and lift for category pairs over the last twelve months.

    To avoid a self-join on sales lines, each ticket is reduced to its category set and identical
    sets are counted together. Each set is then exploded into its sorted suffixes, which merges sets
    with a common suffix and distributes very large sets across tasks.
    """
    lines = get_categorised_purchases(
        Warehouse.open(spark, source), trailing_months_range(run_date, 12)
    )
    baskets = (
        collect_category_sets(lines, ["transaction_id", "customer_id"])
        .groupBy("categories")
        .count()
    )

    # Adding the sentinel to every set and pairing each category with itself lets one aggregation
    # count tickets per category pair, per category, and overall.
    pair_counts = (
        baskets.select(array_prepend("categories", _ANY).alias("members"), "count")
        .select("*", posexplode("members").alias("place", "category_a"))
        .groupBy(
            "category_a", expr("slice(members, place + 1, size(members)) AS partners")
        )
        .agg(F.sum("count").alias("count"))
        .select("category_a", explode("partners").alias("category_b"), "count")
        .groupBy("category_a", "category_b")
        .agg(F.sum("count").alias("tickets_both"))
    )
    category_a = col("category_a")
    category_b = col("category_b")
    return (
        pair_counts.withColumn(
            "tickets_a", F.max("tickets_both").over(Window.partitionBy(category_a))
        )
        .withColumns(
            {
                "tickets_b": F.max("tickets_both").over(Window.partitionBy(category_b)),
                "all_tickets": F.max("tickets_a").over(Window.partitionBy(category_b)),
            }
        )
        .filter((category_a != _ANY) & (category_a < category_b))
        .select(
            category_a,
            category_b,
            "tickets_a",
            "tickets_b",
            "tickets_both",
            (
                safe_divide("tickets_both", "tickets_a")
                * safe_divide("all_tickets", "tickets_b")
            ).alias("lift"),
        )
    )
