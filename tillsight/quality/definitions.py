"""Checks for customers whose channel class differs between two plausible rule definitions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from tillsight.functions import as_column
from tillsight.functions.channels import channel_class
from tillsight.functions.money import to_euros, sum_if
from tillsight.functions.periods import trailing_months_range
from tillsight.functions.text import fold_code
from tillsight.operators.joins import lookup_join
from tillsight.operators.purchases import with_sale_dates, read_purchases
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.warehouse import Source, Warehouse


def collation_impact(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find customers whose class or revenue changes if codes ignore case and trailing spaces.

    Source databases often use such a collation. Both comparison modes are evaluated in one scan of
    the last twelve months to show the impact of the ``lenient_codes`` rule.
    """
    warehouse = Warehouse.open(spark, source)
    rules = warehouse.rules
    identified_sales = warehouse.sales.filter("customer_id > 0 AND quantity > 0")
    lines = with_sale_dates(
        warehouse, identified_sales, trailing_months_range(run_date, 12)
    )

    normalizers = {"exact": as_column, "lenient": fold_code}
    aggregations = []
    for mode, normalize in normalizers.items():
        store_col = f"{mode}_store"
        online_col = f"{mode}_online"
        online_store_ids = [
            normalize(lit(store_id)) for store_id in rules.online_stores
        ]
        stores = (
            warehouse.stores.select(normalize("store_id").alias(store_col))
            .distinct()
            .withColumn(online_col, col(store_col).isin(online_store_ids))
        )
        lines = lookup_join(
            lines.withColumn(store_col, normalize("store_id")),
            stores,
            store_col,
            "left",
        )
        is_valid_source = normalize("data_source") != normalize(
            lit(rules.excluded_source)
        )
        aggregations += [
            sum_if(is_valid_source & col(online_col).isNotNull(), "cents").alias(
                f"{mode}_cents"
            ),
            sum_if(is_valid_source & col(online_col), "cents").alias(
                f"{mode}_online_cents"
            ),
        ]

    classes = {
        f"{m}_channel": channel_class(f"{m}_cents", f"{m}_online_cents")
        for m in normalizers
    }
    revenues = {f"{mode}_revenue": to_euros(f"{mode}_cents") for mode in normalizers}
    return (
        lines.groupBy("customer_id")
        .agg(*aggregations)
        .withColumns(classes | revenues)
        .filter(
            "exact_channel IS DISTINCT FROM lenient_channel OR exact_cents != lenient_cents"
        )
        .select("customer_id", *classes, *revenues)
    )


def online_rule_conflicts(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find customers whose class changes if online stores are matched by id prefix, not by list.

    Channel classes use the online store list, while first-season segments use the prefix, which
    some outlets share. The last twelve months are classified under both rules.
    """
    warehouse = Warehouse.open(spark, source)
    has_prefix = col("store_id").startswith(warehouse.rules.online_prefix)
    has_conflict = has_prefix & ~col("online")
    return (
        read_purchases(warehouse, trailing_months_range(run_date, 12))
        .groupBy("customer_id")
        .agg(
            F.sum("cents").alias("cents"),
            F.sum("online_cents").alias("list_cents"),
            sum_if(has_prefix, "cents").alias("prefix_cents"),
            sum_if(has_conflict, "cents").alias("disputed_cents"),
            count_distinct(when(has_conflict, col("store_id"))).alias(
                "disputed_stores"
            ),
        )
        .select(
            "customer_id",
            channel_class("cents", "list_cents").alias("list_channel"),
            channel_class("cents", "prefix_cents").alias("prefix_channel"),
            to_euros("disputed_cents").alias("disputed_revenue"),
            "disputed_stores",
        )
        .filter("list_channel IS DISTINCT FROM prefix_channel")
    )
