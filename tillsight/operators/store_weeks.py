"""Weekly sales per store, with weeks running from Monday to Sunday."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tillsight.functions.money import to_euros
from tillsight.functions.periods import ONE_DAY, ONE_WEEK, DateRange, week_end
from tillsight.operators.grids import days, group_on_grid, explode_axes
from tillsight.operators.purchases import read_purchases
from tillsight.sources.warehouse import Warehouse

WEEKS_PER_YEAR = 52


def aggregate_store_weeks(
    warehouse: Warehouse, first_sunday: date, last_sunday: date
) -> DataFrame:
    """Compute ``revenue`` and ``active`` customers per store and ``week_end``, even with no sales."""
    lines = read_purchases(
        warehouse, DateRange(first_sunday - ONE_WEEK + ONE_DAY, last_sunday)
    )
    grid = explode_axes(
        warehouse.stores.select("store_id"), week_end=days(first_sunday, last_sunday, 7)
    )
    return group_on_grid(lines.withColumn("week_end", week_end("sale_date")), grid).agg(
        to_euros(F.sum("cents")).alias("revenue"),
        count_distinct("customer_id").alias("active"),
    )
