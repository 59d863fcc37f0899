"""Product category recommendations for each customer."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_union,
    col,
    collect_list,
    count,
    explode,
    expr,
    posexplode,
    size,
    sort_array,
    struct,
)

from tillsight.functions.money import total
from tillsight.functions.periods import DateRange, add_months, trailing_months_range
from tillsight.models.backtest import report_backtest_metrics
from tillsight.models.features import HORIZON_MONTHS, get_prediction_horizon
from tillsight.operators.baskets import get_categorised_purchases
from tillsight.operators.joins import lookup_join
from tillsight.operators.totals import line_count, stack_layouts, aggregate_wide
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.scratch import materialize, create_scratch_folder
from tillsight.sources.stored import PartitionedTable
from tillsight.sources.warehouse import Source, Warehouse


def next_category_recommendations(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    suggestions: int = 3,
    target: str | None = None,
) -> DataFrame:
    """Recommend categories that each active customer has not bought, and backtest the results.

    Peers are customers with the same favourite category. Categories are ranked by buyer count among
    peers, falling back to overall popularity. One ranking is computed per favourite category, which
    avoids comparing customers pairwise or cross joining them with every category. Writes the
    ``suggestions`` table, partitioned by cutoff, and the ``backtest`` table under ``target``.
    """
    target = target or create_scratch_folder(spark, "recommendations")
    cutoffs = [add_months(run_date, -HORIZON_MONTHS), run_date]
    profiles = materialize(
        _build_customer_profiles(Warehouse.open(spark, source), cutoffs)
    )
    buyer_counts = materialize(
        profiles.select("cutoff_date", "favourite", explode("bought").alias("category"))
        .groupBy("cutoff_date", "favourite", "category")
        .agg(count("*").alias("buyers"))
    )
    ranked = profiles.filter("is_active")
    for name, group_keys in (
        ("by_peers", ["cutoff_date", "favourite"]),
        ("by_all", ["cutoff_date"]),
    ):
        ranked = lookup_join(
            ranked, _rank_categories(buyer_counts, group_keys, name), group_keys
        )

    def get_top_unpurchased(ranking_col: str) -> Column:
        # Each purchased category excludes at most one candidate, so this prefix is sufficient.
        candidates = F.slice(ranking_col, 1, size("bought") + suggestions)
        return F.slice(array_except(candidates, "bought"), 1, suggestions)

    top_k = F.slice(
        array_union(get_top_unpurchased("by_peers"), get_top_unpurchased("by_all")),
        1,
        suggestions,
    )
    recommendations = ranked.select(
        "cutoff_date", "customer_id", posexplode(top_k)
    ).selectExpr(
        "cutoff_date", "customer_id", "pos + 1 AS suggestion_rank", "col AS category"
    )
    table = PartitionedTable(spark, f"{target}/suggestions")
    partition_names = [str(cutoff) for cutoff in cutoffs]
    table.write_parts(recommendations, col("cutoff_date"), partition_names)

    metrics = ranked.filter(col("cutoff_date") == cutoffs[0]).agg(
        count("*").alias("customers"),
        *(
            total(size(array_intersect(suggested, "future"))).alias(name)
            for name, suggested in (
                ("hits", top_k),
                ("hits_of_best_sellers", get_top_unpurchased("by_all")),
            )
        ),
    )
    report_backtest_metrics(spark, target, metrics.first().asDict())
    return table.read_parts(partition_names)


def _build_customer_profiles(
    warehouse: Warehouse, cutoffs: Sequence[date]
) -> DataFrame:
    """Return each customer's purchased, favourite and future categories at each cutoff.

    Array sizes are bounded by the number of product categories, regardless of purchase volume.
    """
    counts = {
        cutoff: (
            line_count(DateRange(end=cutoff)),
            line_count(trailing_months_range(cutoff, 12)),
            line_count(get_prediction_horizon(cutoff)),
        )
        for cutoff in cutoffs
    }
    per_category = aggregate_wide(
        get_categorised_purchases(warehouse, DateRange(end=max(cutoffs))),
        [measure for measures in counts.values() for measure in measures],
        keys=["customer_id", "category"],
    )
    # A customer's categories are spread across tasks, so map-side aggregation would save nothing.
    histories = (
        per_category.repartition("customer_id")
        .groupBy("customer_id")
        .agg(collect_list(struct(*per_category.columns[1:])).alias("history"))
    )
    layouts = [
        {
            "cutoff_date": cutoff,
            "bought": expr(f"filter(history, entry -> entry.{past.name} > 0).category"),
            "future": expr(
                f"filter(history, entry -> entry.{future.name} > 0).category"
            ),
            "favourite": expr(
                f"array_max(arrays_zip(history.{past.name}, history.category)).category"
            ),
            "is_active": expr(f"array_max(history.{recent.name}) > 0"),
        }
        for cutoff, (past, recent, future) in counts.items()
    ]
    return stack_layouts(histories, layouts)


def _rank_categories(
    buyer_counts: DataFrame, group_keys: Sequence[str], output_col: str
) -> DataFrame:
    """Return each peer group's categories as an array sorted by descending buyer count."""
    ordered = sort_array(collect_list(struct("fewer_buyers", "category")))
    return (
        buyer_counts.groupBy(*group_keys, "category")
        .agg((-F.sum("buyers")).alias("fewer_buyers"))
        .groupBy(*group_keys)
        .agg(ordered["category"].alias(output_col))
    )
