"""Refund metrics and purchase matching for returns, which the dashboard excludes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    datediff,
    last,
    struct,
)

from tillsight.functions.channels import (
    INACTIVE,
    channel_class,
    channel_status,
    store_channel,
)
from tillsight.functions.money import to_euros, safe_divide, total
from tillsight.functions.periods import get_year_periods
from tillsight.operators.joins import lookup_join
from tillsight.operators.purchases import get_valid_sales_lines, read_purchases
from tillsight.operators.totals import Measure, revenue_by_side, aggregate_by_period
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.scratch import materialize
from tillsight.sources.warehouse import Source, Warehouse

_ITEM_KEY = ("customer_id", "product_id")
_ITEM_DAY_KEY = (*_ITEM_KEY, "sale_date")


def returns_by_channel(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute refunds against dashboard revenue for each period and channel class.

    Customers are classified by their purchases alone, so those with only returns are Inactive.
    ``reclassified`` counts the customers whose class would change if based on net revenue.
    """
    warehouse = Warehouse.open(spark, source)
    periods = get_year_periods(run_date, warehouse.rules)
    sales_and_returns = warehouse.sales.filter("customer_id > 0 AND quantity != 0")
    customers = aggregate_by_period(
        get_valid_sales_lines(warehouse, sales_and_returns, *periods),
        periods,
        lambda p: {
            "cents": Measure("bought", "sum", "if(quantity > 0, cents, null)", p),
            "online_cents": Measure(
                "bought_online", "sum", "if(quantity > 0, online_cents, 0)", p
            ),
            "has_returned": Measure("has_returned", "max", "quantity < 0", p),
            **revenue_by_side(p, "net_"),
        },
    )
    refunds = total("cents") - total("net_cents")
    is_class_unchanged = channel_class().eqNullSafe(
        channel_class("net_cents", "net_online_cents")
    )
    return (
        customers.filter("net_cents IS NOT NULL")
        .groupBy("period", channel_status("", absent=INACTIVE).alias("channel"))
        .agg(
            count("*").alias("customers"),
            count_if("has_returned").alias("customers_with_returns"),
            to_euros(total("cents")).alias("revenue"),
            to_euros(refunds).alias("refunds"),
            to_euros(total("net_cents")).alias("net_revenue"),
            safe_divide(refunds, total("cents")).alias("refund_rate"),
            count_if(~is_class_unchanged).alias("reclassified"),
        )
    )


def return_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Match each return to the customer's latest purchase of that product on or before its date.

    Ties are broken by highest transaction id, then highest store id. One purchase may match several
    returns, and unmatched returns are kept. Compare ``return_side`` with ``purchase_side`` to
    identify cross-channel returns.
    """
    warehouse = Warehouse.open(spark, source)
    raw_returns = warehouse.sales.filter("customer_id > 0 AND quantity < 0")
    returns = materialize(
        get_valid_sales_lines(warehouse, raw_returns).select(
            *_ITEM_DAY_KEY, "transaction_id", "line_number", "net_amount", "online"
        )
    )
    matches = materialize(_match_latest_purchases(read_purchases(warehouse), returns))
    return lookup_join(returns, matches, _ITEM_DAY_KEY, "left").select(
        "transaction_id",
        "line_number",
        *_ITEM_KEY,
        "net_amount",
        col("sale_date").alias("return_date"),
        store_channel().alias("return_side"),
        col("purchase.transaction_id").alias("purchase_transaction_id"),
        col("purchase.sale_date").alias("purchase_date"),
        store_channel("purchase.online").alias("purchase_side"),
        datediff("sale_date", "purchase.sale_date").alias("days_held"),
    )


def _match_latest_purchases(purchases: DataFrame, returns: DataFrame) -> DataFrame:
    """Find the latest ``purchase`` for each customer, product and return date.

    This as-of join unions both sides and forward-fills the latest purchase per customer and
    product. Each side is first reduced to at most one row per day and store, which bounds the window
    partition size even for hot keys, such as carrier bags bought on the house card.
    """
    candidates = (
        lookup_join(
            purchases, returns.select(*_ITEM_KEY).distinct(), _ITEM_KEY, "left_semi"
        )
        .groupBy(*_ITEM_DAY_KEY, "store_id", "online")
        .agg(F.max("transaction_id").alias("transaction_id"))
    )
    purchase = struct("sale_date", "transaction_id", "store_id", "online").alias(
        "purchase"
    )
    events = candidates.select(*_ITEM_DAY_KEY, purchase).unionByName(
        returns.select(*_ITEM_DAY_KEY).distinct(), allowMissingColumns=True
    )
    as_of_window = (
        Window.partitionBy(*_ITEM_KEY)
        .orderBy("sale_date", asc_nulls_last("purchase"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.withColumn(
            "latest", last("purchase", ignorenulls=True).over(as_of_window)
        )
        .filter("purchase IS NULL")
        .select(*_ITEM_DAY_KEY, col("latest").alias("purchase"))
    )
