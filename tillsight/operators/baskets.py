"""Product category lookups and category sets for basket analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, concat, lit, sort_array

from tillsight.functions.periods import DateRange
from tillsight.operators.joins import lookup_join
from tillsight.operators.purchases import read_purchases
from tillsight.sources.warehouse import Warehouse


def get_categorised_purchases(warehouse: Warehouse, date_range: DateRange) -> DataFrame:
    """Return purchases of products with a department and a category, labelled like ``K/Socks``."""
    category = concat("department_code", lit("/"), "category_name").alias("category")
    categories = warehouse.products.select("product_id", category).filter(
        "category IS NOT NULL"
    )
    return lookup_join(read_purchases(warehouse, date_range), categories, "product_id")


def collect_category_sets(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each key's distinct categories into a sorted ``categories`` array.

    Array size is bounded by the number of product categories, regardless of the key's row count.
    """
    return lines.groupBy(*keys).agg(
        sort_array(collect_set("category")).alias("categories")
    )
