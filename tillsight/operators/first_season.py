"""Validate new customers based on their first-season purchases.

These rules select different sales lines than the purchase KPIs. Returns are netted against sales,
the line's own data source is ignored, and online stores are identified by their id prefix rather
than by the list of online stores.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    nullif,
    when,
)

from tillsight.functions.channels import channel_class
from tillsight.functions.money import to_euros, sum_if
from tillsight.functions.periods import DateRange
from tillsight.operators.cards import repeated_cards
from tillsight.operators.joins import (
    HotKeys,
    can_broadcast,
    apply_bloom_filter,
    lookup_join,
)
from tillsight.operators.purchases import (
    with_sale_dates,
    get_sales_calendar,
    filter_by_sale_days,
)
from tillsight.rules import Rules
from tillsight.sources.schemas import Schema
from tillsight.sources.scratch import materialize
from tillsight.sources.warehouse import Warehouse

NEW_CUSTOMER_KEY = ("customer_id", "first_purchase_season")
SEGMENT_COLUMNS = ("family_segment", "omni_segment")

FIRST_SEASON_LINE_SCHEMA: Schema = {
    "transaction_id": "bigint",
    "line_number": "int",
    "customer_id": "bigint",
    "customer_code": "bigint",
    "transaction_date_key": "bigint",
    "store_id": "string",
    "product_id": "bigint",
    "cents": "bigint",
    "first_purchase_date_key": "bigint",
    "first_purchase_season": "int",
}


def with_first_season(
    warehouse: Warehouse, df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``first_purchase_season``, the season of each row's ``first_purchase_date_key``."""
    seasons = warehouse.calendar.selectExpr(
        "date_key AS first_purchase_date_key", "season_id AS first_purchase_season"
    )
    return lookup_join(df, seasons, "first_purchase_date_key", how)


def get_first_season_days(warehouse: Warehouse) -> DataFrame:
    """Return the :func:`get_sales_calendar` rows in any main-source customer's first season."""
    first_seasons = with_first_season(warehouse, _get_main_source_customers(warehouse))
    seasons = first_seasons.selectExpr("first_purchase_season AS season_id").distinct()
    return get_sales_calendar(warehouse).join(
        broadcast(seasons), "season_id", "left_semi"
    )


def get_eligible_lines(warehouse: Warehouse) -> DataFrame:
    """Return the sales lines of identified customers from the first valid season onward."""
    lines = with_sale_dates(warehouse, warehouse.sales.filter("customer_id > 0"))
    return lines.filter(col("season_id") >= warehouse.rules.first_valid_season)


def filter_to_first_season(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Filter :func:`get_eligible_lines` output to each main-source customer's first season."""
    customer_lines = lookup_join(
        lines, _get_main_source_customers(warehouse), "customer_id"
    )
    return with_first_season(warehouse, customer_lines).filter(
        "season_id = first_purchase_season"
    )


def get_first_season_lines(
    warehouse: Warehouse, reused: bool = False, numbered: bool = False
) -> DataFrame:
    """Return the sales lines used to validate customers, with ``line_number`` if ``numbered``.

    Only the calendar's valid seasons are read. If the customer table is too large to broadcast, a
    Bloom filter on customer and season drops most unrelated lines before the shuffle. Set
    ``reused`` if the lines feed several aggregations: they are then materialized after that
    shuffle, so it runs only once.
    """
    is_valid_season = col("season_id") >= warehouse.rules.first_valid_season
    sales = filter_by_sale_days(
        warehouse.sales, get_sales_calendar(warehouse).filter(is_valid_season)
    )
    lines = get_eligible_lines(warehouse.with_tables(fact_sales=sales)).select(
        "customer_id",
        "season_id",
        "customer_code",
        "transaction_id",
        *(["line_number"] if numbered else []),
        "transaction_date_key",
        "store_id",
        "product_id",
        "cents",
    )
    customers = _get_main_source_customers(warehouse)
    if can_broadcast(customers):
        return filter_to_first_season(warehouse, lines)
    first_seasons = with_first_season(warehouse, customers).select(*NEW_CUSTOMER_KEY)
    first_seasons = first_seasons.toDF("customer_id", "season_id").filter(
        is_valid_season
    )
    lines = materialize(apply_bloom_filter(lines, first_seasons, first_seasons.columns))
    lines = filter_to_first_season(warehouse, lines)
    return materialize(lines) if reused else lines


def aggregate_tickets(lines: DataFrame) -> DataFrame:
    """Sum the net amount per first-season transaction. Also accepts partial ticket totals."""
    return lines.groupBy(*NEW_CUSTOMER_KEY, "transaction_id").agg(
        F.sum("cents").alias("cents")
    )


def summarise_tickets(lines: DataFrame, rules: Rules) -> DataFrame:
    """Count total and qualifying first-season transactions per customer, and find the largest."""
    return (
        aggregate_tickets(lines)
        .groupBy(*NEW_CUSTOMER_KEY)
        .agg(
            count("*").alias("transactions"),
            count_if(col("cents") >= rules.qualifying_cents).alias(
                "qualifying_transactions"
            ),
            F.max("cents").alias("best_cents"),
        )
    )


def get_qualifying_customers(lines: DataFrame, rules: Rules) -> DataFrame:
    """Return customers with a first-season transaction whose net amount meets the threshold."""
    return summarise_tickets(lines, rules).filter("qualifying_transactions > 0")


def aggregate_accounts(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Aggregate first-season totals in cents per customer and account used at checkout.

    Only lines from main-source stores with a known product are included. ``on_repeated_card`` flags
    accounts that are excluded because of a duplicate loyalty card.
    """
    rules = warehouse.rules
    stores = warehouse.stores.filter(col("data_source") == rules.main_source).select(
        "store_id"
    )
    products = warehouse.products.select(
        "product_id",
        "department_code",
        col("category_age_desc").contains(rules.baby_marker).alias("is_baby"),
    )
    main_store_lines = lookup_join(lines, stores, "store_id", "left_semi")
    hot = HotKeys(lines, "product_id", "customer_code")
    valid_lines = lookup_join(main_store_lines, products, "product_id", hot=hot)
    accounts = valid_lines.groupBy(
        *NEW_CUSTOMER_KEY, "first_purchase_date_key", "customer_code"
    ).agg(
        F.min("transaction_date_key").alias("first_season_purchase_key"),
        F.max("transaction_date_key").alias("last_season_purchase_key"),
        F.sum("cents").alias("cents"),
        sum_if(col("store_id").startswith(rules.online_prefix), "cents").alias(
            "online_cents"
        ),
        sum_if("is_baby", "cents").alias("baby_cents"),
        *(
            sum_if(col("department_code") == code, "cents").alias(f"{name}_cents")
            for name, code in _get_department_codes(rules).items()
        ),
    )
    excluded_accounts = (
        repeated_cards(warehouse.cards)
        .selectExpr("dedupe_id AS customer_code", "true AS on_repeated_card")
        .distinct()
    )
    flagged_accounts = lookup_join(
        accounts, excluded_accounts, "customer_code", "left", hot
    )
    return flagged_accounts.fillna({"on_repeated_card": False})


def get_valid_accounts(
    warehouse: Warehouse, lines: DataFrame | None = None
) -> DataFrame:
    """Return first-season revenue in euros and both segments for each valid new customer.

    An account is valid if its customer qualifies, it is not excluded by a duplicate card, and its
    net revenue for the season is positive. A customer with several valid accounts has a row for each.

    Pass the output of :func:`get_first_season_lines` as ``lines`` to avoid reading the sales table.
    """
    rules = warehouse.rules
    if lines is None:
        lines = get_first_season_lines(warehouse, reused=True)
    valid_accounts = (
        aggregate_accounts(warehouse, lines)
        .filter("cents > 0 AND NOT on_repeated_card")
        .join(get_qualifying_customers(lines, rules), "customer_id", "left_semi")
    )
    return valid_accounts.select(
        "customer_id",
        "customer_code",
        "first_purchase_date_key",
        "first_purchase_season",
        "first_season_purchase_key",
        "last_season_purchase_key",
        to_euros("cents").alias("first_season_revenue"),
        to_euros("online_cents").alias("revenue_online"),
        to_euros(col("cents") - col("online_cents")).alias("revenue_offline"),
        *(
            to_euros(f"{n}_cents").alias(f"{n}_revenue")
            for n in ("baby", *_get_department_codes(rules))
        ),
        _family_segment(rules).alias("family_segment"),
        channel_class().alias("omni_segment"),
    )


def get_first_time_customers(warehouse: Warehouse, span: DateRange) -> DataFrame:
    """Return the identified customers whose ``first_purchase_date`` falls in a date range.

    ``first_season_revenue`` is the sum over their valid accounts, or null if they have none.
    """
    new_customers = warehouse.customers.filter(
        (col("customer_id") > 0) & span.covers("first_purchase_date")
    )
    # Restrict the calendar to their first seasons so that other sales are pruned from the scan.
    seasons = (
        with_first_season(warehouse, new_customers)
        .select("first_purchase_season")
        .distinct()
    )
    days = warehouse.calendar.filter(
        col("season_id").isin([s for (s,) in seasons.collect()])
    )
    customer_revenue = (
        get_valid_accounts(
            warehouse.with_tables(dim_customer=new_customers, dim_date=days)
        )
        .groupBy("customer_id")
        .agg(F.sum("first_season_revenue").alias("first_season_revenue"))
    )
    return new_customers.join(customer_revenue, "customer_id", "left")


def _get_main_source_customers(warehouse: Warehouse) -> DataFrame:
    customers = warehouse.customers.filter(
        col("data_source") == warehouse.rules.main_source
    )
    return customers.select("customer_id", "first_purchase_date_key")


def _get_department_codes(rules: Rules) -> dict[str, str]:
    return {
        "kids": rules.kids_department,
        "womens": rules.womens_department,
        "mens": rules.mens_department,
    }


def _family_segment(rules: Rules) -> Column:
    purchased_codes = [
        when(col(f"{n}_cents") > 0, code)
        for n, code in _get_department_codes(rules).items()
    ]
    return nullif(concat_ws("", *purchased_codes), lit(""))
