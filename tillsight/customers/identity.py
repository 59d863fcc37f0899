"""Identity resolution for customer IDs that belong to the same person or household."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillsight.functions.money import safe_divide, total
from tillsight.functions.periods import PERIOD_NAMES, bounding_range, get_year_periods
from tillsight.operators.cards import get_card_holders
from tillsight.operators.components import with_group_id
from tillsight.operators.grids import build_grid, group_on_grid
from tillsight.operators.joins import lookup_join
from tillsight.operators.totals import (
    last_date,
    line_count,
    aggregate_measures,
    aggregate_by_period,
)
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.scratch import materialize
from tillsight.sources.warehouse import Source, Warehouse


def shared_card_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group customer IDs linked directly or transitively by shared loyalty cards.

    The group ID is the group's lowest customer ID. A customer with no shared cards forms a
    single-member group.
    """
    card_holders = materialize(get_card_holders(Warehouse.open(spark, source).cards))
    # All holders of a card are in the same group, so count it only for the lowest customer ID.
    card_counts = card_holders.groupBy("customer_id").agg(
        count_if(col("customer_id") == col("lowest_holder")).alias("cards")
    )
    members = materialize(
        with_group_id(card_counts, card_holders.select("customer_id", "lowest_holder"))
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("cards").alias("group_cards")
    )
    return lookup_join(members, groups, "group_id").select(
        "customer_id", *groups.columns
    )


def merged_customer_loyalty(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Recalculate active and known customer counts and the loyalty rate after merging linked IDs.

    IDs are linked when they share a card or one purchases on the other's account at the point of
    sale.
    """
    warehouse = Warehouse.open(spark, source)
    periods = get_year_periods(run_date, warehouse.rules)
    card_links = get_card_holders(warehouse.cards).select(
        "customer_id", "lowest_holder"
    )
    account_links = warehouse.sales.filter(
        "customer_id > 0 AND customer_code > 0"
    ).select("customer_id", "customer_code")
    last_purchases = aggregate_measures(
        warehouse,
        sale_date=last_date(bounding_range(period.known for period in periods)),
    )
    members = with_group_id(last_purchases, card_links.union(account_links))
    # Each customer ID has one row, dated at its last purchase, so line counts equal ID counts.
    groups = aggregate_by_period(
        members,
        periods,
        lambda p: {"active_ids": line_count(p), "known_ids": line_count(p.known)},
        keys=["group_id"],
    )
    return (
        group_on_grid(groups, build_grid(spark, period=PERIOD_NAMES))
        .agg(
            total("active_ids").alias("active"),
            total("known_ids").alias("known"),
            count("active_ids").alias("merged_active"),
            count("known_ids").alias("merged_known"),
        )
        .withColumns(
            {
                "loyalty_rate": safe_divide("active", "known"),
                "merged_loyalty_rate": safe_divide("merged_active", "merged_known"),
            }
        )
    )
