"""Product sales reports: department KPIs, top products, and price-volume-mix analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, when, zeroifnull

from tillsight.functions.channels import UNCLASSIFIED, channel_class
from tillsight.functions.money import (
    CENTS_PER_EURO,
    to_euros,
    safe_divide,
    total,
    sum_if,
)
from tillsight.functions.periods import period, get_prior_year_period, get_year_periods
from tillsight.operators.channel_classes import compute_channel_classes, regular_windows
from tillsight.operators.figures import sales_aggregates
from tillsight.operators.grids import explode_axes
from tillsight.operators.joins import NO_HOT_KEYS, HotKeys, can_broadcast, lookup_join
from tillsight.operators.purchases import read_purchases
from tillsight.operators.rollups import (
    TICKET_KEY,
    roll_up_by_level,
    build_flagged_customer_cells,
)
from tillsight.operators.totals import (
    items,
    collect_measures,
    revenue,
    revenue_by_side,
    stack_layouts,
    aggregate_measures,
    aggregate_wide,
)
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.scratch import materialize
from tillsight.sources.warehouse import Source, Warehouse

PRODUCT_LEVELS = {
    "both": ("department_code", "category_age_desc"),
    "department": ("department_code",),
    "age": ("category_age_desc",),
    "neither": (),
}


def department_kpi_cube(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build a last-twelve-month KPI cube over channel class, department and age band.

    The ``by_`` flags identify each row's grouping dimensions, since null is a valid dimension value.
    Distinct customer and ticket counts are exact in every cell. Each customer has exactly one
    channel class, so the counts are additive across classes.
    """
    warehouse = Warehouse.open(spark, source)
    trailing_year = period("L12M", run_date, warehouse.rules)
    products = warehouse.products.select("product_id", *PRODUCT_LEVELS["both"])
    # No KPI depends on the exact sale date, so replace it with a constant to avoid shuffling it.
    purchases = read_purchases(warehouse, trailing_year).withColumn(
        "sale_date", lit(trailing_year.start)
    )
    # If the join needs skew detection for products, find hot customers and tickets in the same pass.
    skew_keys = ("product_id", "customer_id", TICKET_KEY)
    hot_keys = (
        NO_HOT_KEYS if can_broadcast(products) else HotKeys(purchases, *skew_keys)
    )
    lines = lookup_join(purchases, products, "product_id", "left", hot_keys)

    customer_window = Window.partitionBy("customer_id")
    cells = (
        build_flagged_customer_cells(lines, PRODUCT_LEVELS, [trailing_year], hot_keys)
        .withColumns(
            {
                f"all_{name}": F.sum(name).over(customer_window)
                for name in revenue_by_side()
            }
        )
        .withColumn(
            "channel", channel_class("all_cents", "all_online_cents", UNCLASSIFIED)
        )
    )
    return (
        explode_axes(
            roll_up_by_level(cells, PRODUCT_LEVELS, ["channel"]),
            by_channel=(True, False),
        )
        .groupBy(
            "by_channel",
            col("level").isin("both", "department").alias("by_department"),
            col("level").isin("both", "age").alias("by_age"),
            when(col("by_channel"), col("channel")).alias("channel"),
            *PRODUCT_LEVELS["both"],
        )
        .agg(*sales_aggregates())
    )


def top_products_by_channel(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    top: int = 20,
) -> DataFrame:
    """List the best-selling products among Online, Offline and Omni customers in each period.

    The ``top`` products by revenue are kept for each group, with ties broken by lowest product id.
    """
    warehouse = Warehouse.open(spark, source)
    periods = get_year_periods(run_date, warehouse.rules)
    customer_classes = materialize(
        compute_channel_classes(warehouse, regular_windows(periods))
    )
    layouts = [
        {
            "period": report_period.name,
            "channel": col(report_period.class_column()),
            "cents": revenue(report_period),
            "items": items(report_period),
        }
        for report_period in periods
    ]
    lines = read_purchases(warehouse, *periods)
    customer_sales = aggregate_wide(
        lines, collect_measures(layouts), ["customer_id", "product_id"]
    )
    classified_sales = lookup_join(
        customer_sales,
        customer_classes,
        "customer_id",
        hot=HotKeys(lines, "customer_id"),
    )
    product_sales = (
        stack_layouts(classified_sales, layouts, keep=["product_id"])
        .filter("cents IS NOT NULL AND channel IS NOT NULL")
        .groupBy("period", "channel", "product_id")
        .agg(
            F.sum("cents").alias("cents"),
            F.sum("items").alias("items"),
            count("*").alias("buyers"),
        )
        .join(warehouse.products, "product_id", "left_semi")
    )
    # Spark applies the rank filter in each task before the shuffle, so no task sorts a whole class.
    rank_window = Window.partitionBy("period", "channel").orderBy(
        desc("cents"), "product_id"
    )
    ranked_products = product_sales.withColumn(
        "product_rank", row_number().over(rank_window)
    )
    # Materialize so Spark knows the result is small and can join without shuffling product names.
    top_products = materialize(ranked_products.filter(col("product_rank") <= top))
    return top_products.join(warehouse.products, "product_id").select(
        "period",
        "channel",
        "product_rank",
        "product_id",
        "product_name",
        to_euros("cents").alias("revenue"),
        "items",
        "buyers",
    )


def price_mix_split(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Decompose each department's FYTD revenue change into volume, price, mix and assortment.

    The volume, price and mix effects cover products sold in both years. Volume is the change in
    units at the prior year's average price, price is each product's price change times current-year
    units, and mix is the residual: the shift between lower- and higher-priced products.
    """
    warehouse = Warehouse.open(spark, source)
    current = period("FYTD", run_date, warehouse.rules)
    prior = get_prior_year_period(current, warehouse.rules)
    product_sales = aggregate_measures(
        warehouse,
        ["product_id"],
        cents=revenue(current),
        items=items(current),
        py_cents=revenue(prior),
        py_items=items(prior),
    ).filter("cents IS NOT NULL OR py_cents IS NOT NULL")

    cents = col("cents")
    py_cents = col("py_cents")
    sold_both_years = cents.isNotNull() & py_cents.isNotNull()
    py_average_price = safe_divide(
        sum_if(sold_both_years, py_cents), sum_if(sold_both_years, "py_items")
    )
    volume_effect = zeroifnull(total(col("items") - col("py_items")) * py_average_price)
    price_effect = total(cents - col("items") * safe_divide(py_cents, "py_items"))
    mix_effect = total(cents - py_cents) - volume_effect - price_effect
    return (
        product_sales.join(warehouse.products, "product_id")
        .groupBy("department_code")
        .agg(
            to_euros(total(cents) - total(py_cents)).alias("revenue_change"),
            (volume_effect / CENTS_PER_EURO).alias("volume_effect"),
            (price_effect / CENTS_PER_EURO).alias("price_effect"),
            (mix_effect / CENTS_PER_EURO).alias("mix_effect"),
            to_euros(sum_if(py_cents.isNull(), cents)).alias("added_revenue"),
            to_euros(sum_if(cents.isNull(), py_cents)).alias("dropped_revenue"),
        )
    )
