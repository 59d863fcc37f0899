"""Weekly refresh of the customer KPI table and its validation reports."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit

from tillsight.functions.money import MONEY, safe_divide, total
from tillsight.functions.periods import (
    PERIOD_NAMES,
    get_current_and_prior_periods,
    utc_date,
    utc_midnight,
)
from tillsight.operators.cards import repeated_cards
from tillsight.operators.channel_classes import (
    compute_channel_classes,
    known_windows,
    regular_windows,
)
from tillsight.operators.first_season import (
    FIRST_SEASON_LINE_SCHEMA,
    SEGMENT_COLUMNS,
    get_valid_accounts,
)
from tillsight.operators.grids import build_grid, group_on_grid
from tillsight.plans.run_log import log_periods, logged_run
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.schemas import (
    OPTIONAL_COLUMNS,
    STAR_TABLES,
    Schema,
    conform_to_schema,
)
from tillsight.sources.scratch import create_scratch_folder
from tillsight.sources.stored import StoredTable
from tillsight.sources.warehouse import Source, Warehouse

log = logging.getLogger(__name__)

CLASS_COLUMNS = [
    f"{prefix}channel_{name.lower()}"
    for prefix in ("", "py_", "known_", "py_known_")
    for name in PERIOD_NAMES
]

KPI_TABLE_SCHEMA: Schema = {
    "customer_id": "bigint",
    "first_purchase_date": "date",
    "first_purchase_season": "int",
    "first_season_purchase_key": "bigint",
    "first_season_revenue": MONEY,
    "family_segment": "string",
    "omni_segment": "string",
    "baby_revenue": MONEY,
    "is_valid_new_customer": "int",
    **dict.fromkeys(CLASS_COLUMNS, "string"),
    "last_updated": "timestamp",
}

PREVIEW_ROWS = 10


def build_customer_kpis(
    warehouse: Warehouse,
    run_date: date,
    history_table: str | None = None,
    first_season_table: str | None = None,
) -> DataFrame:
    """Build the KPI table rows for a run date.

    Each customer in the master gets one row per valid first-season account or, if there is none, a
    single row with null first-season facts. ``last_updated`` is set to the run date, so reruns are
    deterministic.
    """
    periods = get_current_and_prior_periods(run_date, warehouse.rules)
    windows = regular_windows(periods) | known_windows(periods)
    classes = compute_channel_classes(warehouse, windows, history_table)
    first_season_lines = None
    if first_season_table:
        table = StoredTable(
            warehouse.spark, first_season_table, FIRST_SEASON_LINE_SCHEMA
        )
        first_season_lines = table.required().read()
    kpis = (
        warehouse.customers.select("customer_id", "first_purchase_date")
        .join(classes, "customer_id", "left")
        .join(get_valid_accounts(warehouse, first_season_lines), "customer_id", "left")
        .withColumns(
            {
                "is_valid_new_customer": col("first_purchase_season").isNotNull(),
                "last_updated": lit(utc_midnight(run_date)),
            }
        )
    )
    return conform_to_schema(kpis, KPI_TABLE_SCHEMA)


def weekly_kpi_refresh(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
    view: str | None = None,
    history_table: str | None = None,
    first_season_table: str | None = None,
) -> DataFrame:
    """Rebuild the customer KPI table: first-season facts, segments and sixteen channel classes.

    The table at ``target`` is replaced atomically, so an interrupted run leaves last week's table
    in place. ``view`` names a catalog view that exposes it to SQL clients. Returns the stored
    table.

    If ``history_table`` is set, the classes read full-month revenue from that activity history,
    which must be built from the same sales. If ``first_season_table`` is set, first-season lines
    are read from it instead of scanning sales. It must be built from the same sales and customers.
    """
    warehouse = Warehouse.open(spark, source)
    table = StoredTable(spark, target or create_scratch_folder(spark, "customer-kpis"))
    with logged_run("Weekly KPI refresh"):
        # A missing column would be read as null and silently produce an incomplete table.
        warehouse.check_schemas(*STAR_TABLES, ignore=OPTIONAL_COLUMNS)
        log_periods(get_current_and_prior_periods(run_date, warehouse.rules))
        log.info(
            "%d loyalty cards are repeated", repeated_cards(warehouse.cards).count()
        )
        kpis = build_customer_kpis(
            warehouse, run_date, history_table, first_season_table
        )
        stored_kpis = table.replace(kpis, view=view)
        log.info("%d rows written", stored_kpis.count())
        for row in stored_kpis.take(PREVIEW_ROWS):
            log.info("Read back: %s", ", ".join(map(str, row)))
    return stored_kpis


def load_or_build_kpis(
    warehouse: Warehouse, run_date: date, kpi_table: str | None
) -> DataFrame:
    """Load the KPI table from ``kpi_table``, or build it in scratch storage if no path is given.

    An existing table keeps the flags and classes as of its own refresh date, which is logged.
    """
    spark = warehouse.spark
    if not kpi_table:
        table = StoredTable(spark, create_scratch_folder(spark, "customer-kpis"))
        return table.replace(build_customer_kpis(warehouse, run_date))
    kpis = StoredTable(spark, kpi_table, KPI_TABLE_SCHEMA).required().read()
    log.info(
        "Reporting on %s from the KPI table of %s", run_date, get_refresh_date(kpis)
    )
    return kpis


def get_refresh_date(kpis: DataFrame) -> date | None:
    """Return the run date in a KPI table's ``last_updated``, or None if the table is empty."""
    row = kpis.select(utc_date("last_updated")).first()
    return row and row[0]


def kpi_table_preview(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    kpi_table: str | None = None,
) -> DataFrame:
    """Return the ten most recently updated rows of the stored KPI table.

    All rows from one run share a timestamp, so the remaining columns act as tiebreakers.
    """
    return _get_latest_rows(
        load_or_build_kpis(Warehouse.open(spark, source), run_date, kpi_table)
    )


def refresh_run_summary(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    kpi_table: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Count the stored KPI table's rows and customers, overall and by segment, flag and class.

    Null values are reported as ``none``. Row counts exceed customer counts when a customer has
    multiple valid first-season accounts. Overwrites the report at ``target``.
    """
    warehouse = Warehouse.open(spark, source)
    report_table = StoredTable(
        spark, target or create_scratch_folder(spark, "refresh-summary")
    )
    with logged_run("Refresh summary"):
        kpis = load_or_build_kpis(warehouse, run_date, kpi_table)
        log_periods(
            get_current_and_prior_periods(
                get_refresh_date(kpis) or run_date, warehouse.rules
            )
        )
        return report_table.replace(_value_counts(kpis))


def _value_counts(kpis: DataFrame) -> DataFrame:
    count_exprs = [
        count("*").alias("rows"),
        count_distinct("customer_id").alias("customers"),
    ]
    # The flag and classes are constant per customer, so distinct customer counts are additive
    # across their combinations. Pre-aggregate so that only the combinations need unpivoting.
    customer_columns = ["is_valid_new_customer", *CLASS_COLUMNS]
    combination_counts = (
        kpis.groupBy(*customer_columns).agg(*count_exprs).withColumn("all", lit("all"))
    )
    segment_groups = _unpivot_columns(kpis, SEGMENT_COLUMNS, ["customer_id"]).groupBy(
        "column_name", "column_value"
    )
    partial_counts = _unpivot_columns(
        combination_counts, ["all", *customer_columns], ["rows", "customers"]
    ).unionByName(segment_groups.agg(*count_exprs))

    grand_total_grid = build_grid(
        kpis.sparkSession, column_name=["all"], column_value=["all"]
    )
    total_rows = F.sum("row_count").over(Window.partitionBy("column_name"))
    return (
        group_on_grid(partial_counts, grand_total_grid)
        .agg(total("rows").alias("row_count"), total("customers").alias("customers"))
        .withColumn("row_share", safe_divide("row_count", total_rows))
    )


def _unpivot_columns(
    df: DataFrame, value_columns: Sequence[str], id_columns: list[str]
) -> DataFrame:
    string_exprs = [
        f"coalesce(string(`{column}`), 'none') AS `{column}`"
        for column in value_columns
    ]
    return df.selectExpr(*id_columns, *string_exprs).unpivot(
        id_columns, None, "column_name", "column_value"
    )


def _get_latest_rows(kpis: DataFrame) -> DataFrame:
    tiebreakers = [column for column in KPI_TABLE_SCHEMA if column != "last_updated"]
    return kpis.orderBy(desc("last_updated"), *tiebreakers).limit(PREVIEW_ROWS)
