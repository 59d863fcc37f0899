"""Checks for orphan, duplicate and skewed keys that would drop, fan out or distort KPI rows."""

from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    grouping,
    lit,
    spark_partition_id,
    when,
)

from tillsight.sources.schemas import STAR_TABLES
from tillsight.sources.scratch import materialize
from tillsight.sources.warehouse import Source, Warehouse

# Sketch size as a multiple of ``one_in``. Keeps the overestimate below a third of the threshold.
COUNTERS_PER_HEAVY_HITTER = 8

# Per-task sketches are first merged into this many groups so that no single task merges them all.
MERGE_GROUPS = 512


def key_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphan keys, duplicate dimension keys and customers with multiple customer codes.

    Validates the table schemas first and raises on a mismatch. ``occurrences`` is the number of
    offending rows, or of distinct codes for a customer.
    """
    warehouse = Warehouse.open(spark, source)
    warehouse.check_schemas(*STAR_TABLES)
    line_counts = _count_lines_per_key(warehouse.sales)
    customers = warehouse.customers.select("customer_id")
    dates = warehouse.calendar.select("date_key")
    stores = warehouse.stores.select("store_id")
    products = warehouse.products.select("product_id")
    first_purchases = _count_occurrences(
        warehouse.customers.select("first_purchase_date_key").dropna()
    )
    card_holders = _count_occurrences(warehouse.cards.select("customer_id").dropna())

    def count_sales_by(key: str) -> DataFrame:
        grouped = line_counts.filter(col("counted_by") == key).groupBy(
            col(key).alias("key")
        )
        return grouped.agg(F.sum("lines").alias("occurrences"))

    checks = {
        "unlisted_customer": _find_orphan_keys(
            count_sales_by("customer_id"), customers
        ),
        "unlisted_date": _find_orphan_keys(
            count_sales_by("transaction_date_key"), dates
        ),
        "unlisted_store": _find_orphan_keys(count_sales_by("store_id"), stores),
        "unlisted_product": _find_orphan_keys(count_sales_by("product_id"), products),
        "unlisted_first_purchase": _find_orphan_keys(first_purchases, dates),
        "unlisted_card_holder": _find_orphan_keys(card_holders, customers),
        "repeated_customer": _find_duplicate_keys(customers),
        "repeated_date": _find_duplicate_keys(dates),
        "repeated_store": _find_duplicate_keys(stores),
        "repeated_product": _find_duplicate_keys(products),
        "multi_code_customer": _find_duplicate_keys(
            line_counts.filter("customer_id > 0").select("customer_id")
        ),
    }
    violations = (
        df.selectExpr(
            f"'{name}' AS check_name", "string(key) AS key_value", "occurrences"
        )
        for name, df in checks.items()
    )
    return reduce(DataFrame.union, violations)


def _count_lines_per_key(sales: DataFrame) -> DataFrame:
    """Count sales lines by date, by store, by product and by customer id and code in one scan."""
    customer_keys = ["customer_id", "customer_code"]
    grouping_sets = [
        ["transaction_date_key"],
        ["store_id"],
        ["product_id"],
        customer_keys,
    ]
    counted_by = coalesce(*(when(grouping(key) == 0, key) for key, *_ in grouping_sets))
    grouped = sales.groupingSets(grouping_sets, *chain(*grouping_sets))
    return materialize(
        grouped.agg(counted_by.alias("counted_by"), count("*").alias("lines"))
    )


def _count_occurrences(keys: DataFrame) -> DataFrame:
    return keys.toDF("key").groupBy("key").agg(count("*").alias("occurrences"))


def _find_orphan_keys(key_counts: DataFrame, dimension: DataFrame) -> DataFrame:
    return key_counts.join(dimension.toDF("key"), "key", "left_anti")


def _find_duplicate_keys(keys: DataFrame) -> DataFrame:
    return _count_occurrences(keys).filter("occurrences > 1")


def heavy_customer_ids(
    spark: SparkSession, source: Source, one_in: int = 500
) -> DataFrame:
    """Find likely house cards and placeholder ids: those on at least 1/``one_in`` of sales lines.

    Each task aggregates its lines into a bounded frequent-items sketch, which avoids shuffling one
    row per customer. The sketch never underestimates, so no heavy hitter is missed.
    """
    sketch_size = COUNTERS_PER_HEAVY_HITTER * one_in
    return (
        Warehouse.open(spark, source)
        .sales.select(
            "customer_id", (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(customer_id, {sketch_size}) AS sketch"),
            count("*").alias("lines"),
        )
        # Spark cannot combine zero sketches. Grouping by a constant yields no group on empty input.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
            F.sum("lines").alias("lines"),
        )
        .selectExpr("lines", f"inline(approx_top_k_estimate(sketch, {sketch_size}))")
        .filter(col("count") * one_in >= col("lines"))
        .selectExpr(
            "item AS customer_id",
            "count AS estimated_lines",
            "lines AS total_lines",
            "item <= 0 AS is_anonymous",
        )
    )
