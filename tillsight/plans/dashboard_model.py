"""Denormalized view of the sales star schema for the dashboard."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tillsight.functions.channels import store_channel
from tillsight.functions.periods import fiscal_year
from tillsight.operators.first_season import with_first_season
from tillsight.operators.joins import HotKeys, lookup_join
from tillsight.operators.purchases import get_sales_calendar, get_store_channels
from tillsight.plans.run_log import ReconciliationError, logged_run
from tillsight.sources.scratch import create_scratch_folder
from tillsight.sources.stored import StoredTable
from tillsight.sources.warehouse import Source, Warehouse

CONTROL_TOTAL_EXPRS = ("count(*) AS lines", "sum(net_amount) AS amount")


def build_star_view(
    warehouse: Warehouse, observation: Observation | None = None
) -> DataFrame:
    """Join every sales line to its dimension attributes, which are null for unmatched keys.

    If given, ``observation`` collects the control totals of the sales lines during the scan.
    """
    sales = warehouse.sales.withColumnRenamed("data_source", "sale_source").drop(
        "loaded_at"
    )
    hot_keys = HotKeys(sales, "customer_id", "product_id")
    if observation:
        sales = sales.observe(observation, *map(expr, CONTROL_TOTAL_EXPRS))
    customers = warehouse.customers.selectExpr(
        "customer_id",
        "first_purchase_date",
        "first_purchase_date_key",
        "data_source AS customer_source",
        "true AS customer_listed",
    )
    products = warehouse.products.selectExpr(
        "product_id", "department_code", "category_age_desc", "true AS product_listed"
    )
    # Run the two joins that may shuffle first, while the rows are still narrow.
    lines = lookup_join(sales, customers, "customer_id", "left", hot_keys)
    lines = lookup_join(lines, products, "product_id", "left", hot_keys)
    lines = lookup_join(
        lines, get_sales_calendar(warehouse), "transaction_date_key", "left"
    )
    lines = lookup_join(lines, get_store_channels(warehouse), "store_id", "left")
    all_keys_matched = expr(
        "sale_date IS NOT NULL AND online IS NOT NULL"
        " AND customer_listed IS NOT NULL AND product_listed IS NOT NULL"
    )
    return with_first_season(warehouse, lines, "left").select(
        "transaction_id",
        "line_number",
        "customer_id",
        "customer_code",
        "store_id",
        "product_id",
        "quantity",
        "net_amount",
        "sale_source",
        "sale_date",
        "season_id",
        fiscal_year("sale_date", warehouse.rules).alias("fiscal_year"),
        "first_purchase_date",
        "customer_source",
        "first_purchase_season",
        "store_region",
        "department_code",
        "category_age_desc",
        store_channel().alias("side"),
        all_keys_matched.alias("keys_listed"),
    )


def dashboard_model_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Publish every sales line with its date, customer, store and product attributes.

    No rows are filtered out. The table at ``target`` and its catalog ``view`` are replaced only if
    the written row count and total amount reconcile with the sales fact.
    """
    warehouse = Warehouse.open(spark, source)
    observation = Observation()

    def reconcile_control_totals(written: DataFrame) -> None:
        actual = _compute_control_totals(written)
        if actual["lines"] and actual == observation.get:
            return
        # Observed metrics double-count re-executed tasks, so recount the source before failing.
        if actual != (expected := _compute_control_totals(warehouse.sales)):
            raise ReconciliationError(
                f"The sales fact has {expected} but the view has {actual}"
            )

    table = StoredTable(spark, target or create_scratch_folder(spark, "star-view"))
    with logged_run("Dashboard model refresh"):
        return table.replace(
            build_star_view(warehouse, observation),
            verify=reconcile_control_totals,
            view=view,
        )


def _compute_control_totals(lines: DataFrame) -> dict:
    return lines.selectExpr(*CONTROL_TOTAL_EXPRS).first().asDict()
