"""Select the sales lines included in the KPIs.

A *purchase* is a line with a positive customer id and quantity, a known date and store, and a data
source that is neither null nor excluded. Lines are not deduplicated, and null amounts do not
contribute to totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, expr

from tillsight.functions.constants import isin_literals
from tillsight.functions.money import to_cents
from tillsight.functions.periods import DateRange
from tillsight.operators.joins import lookup_join
from tillsight.sources.warehouse import Warehouse


def get_sales_calendar(warehouse: Warehouse) -> DataFrame:
    """Return the calendar renamed for sales joins: ``sale_date`` and ``season_id`` by date key."""
    return warehouse.calendar.withColumnsRenamed(
        {"date_key": "transaction_date_key", "date_value": "sale_date"}
    )


def get_store_channels(warehouse: Warehouse) -> DataFrame:
    """Return each store's ``store_region`` and an ``online`` flag."""
    is_online = col("store_id").isin(*warehouse.rules.online_stores)
    return warehouse.stores.select(
        "store_id", "store_region", is_online.alias("online")
    )


def filter_by_sale_days(sales: DataFrame, days: DataFrame) -> DataFrame:
    """Filter sales lines to ``days``, a subset of :func:`get_sales_calendar`.

    The date keys, bounded in number by the calendar, are pushed down to the scan as an IN list, so
    partitions and row groups for other days are pruned. A range predicate would not achieve that: a
    few outlier keys such as 19000101 and 99991231 widen the min/max statistics of every row group,
    whereas an IN list is checked against the row group's dictionary.
    """
    date_keys = [key for (key,) in days.select("transaction_date_key").collect()]
    return sales.filter(isin_literals("transaction_date_key", date_keys))


def with_sale_dates(
    warehouse: Warehouse, sales: DataFrame, *spans: DateRange
) -> DataFrame:
    """Keep lines with a known date and add ``sale_date``, ``season_id`` and ``cents``.

    If date ranges are given, only their days are read.
    """
    days = get_sales_calendar(warehouse).filter(
        " OR ".join(span.condition() for span in spans) or "true"
    )
    if spans and all(span.start for span in spans):
        sales = filter_by_sale_days(sales, days)
    return lookup_join(sales, days, "transaction_date_key").withColumn(
        "cents", to_cents("net_amount")
    )


def get_valid_sales_lines(
    warehouse: Warehouse, sales: DataFrame, *spans: DateRange
) -> DataFrame:
    """Return lines with a known date and store and a valid source, for any customer or quantity.

    Adds the columns of :func:`with_sale_dates` and :func:`get_store_channels`, and ``online_cents``.
    """
    valid_sales = sales.filter(col("data_source") != warehouse.rules.excluded_source)
    lines = lookup_join(
        with_sale_dates(warehouse, valid_sales, *spans),
        get_store_channels(warehouse),
        "store_id",
    )
    return lines.withColumn("online_cents", expr("if(online, cents, 0)"))


def read_purchases(warehouse: Warehouse, *spans: DateRange) -> DataFrame:
    """Read purchases, optionally by date range, with the :func:`get_valid_sales_lines` columns."""
    purchase_lines = warehouse.sales.filter("customer_id > 0 AND quantity > 0")
    return get_valid_sales_lines(warehouse, purchase_lines, *spans)


def aggregate_daily_purchases(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per customer and day, with ``cents`` and flags for the channels used.

    Even a high-volume customer has at most one row per calendar day, so a window partitioned by
    customer is safe on the result.
    """
    return lines.groupBy("customer_id", "sale_date").agg(
        F.sum("cents").alias("cents"),
        bool_or("online").alias("any_online"),
        (~bool_and("online")).alias("any_offline"),
    )
