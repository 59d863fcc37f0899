"""Synchronization of the customer master with sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, xxhash64

from tillsight.operators.joins import lookup_join
from tillsight.operators.totals import first_date, aggregate_measures
from tillsight.plans.run_log import logged_run
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.schemas import SOURCE_SCHEMAS, Schema
from tillsight.sources.scratch import materialize, create_scratch_folder
from tillsight.sources.stored import DELETED_COLUMN, KeyedTable, StoredTable
from tillsight.sources.warehouse import Source, Warehouse

# The source columns, plus a hash of the last seen source row (null for customers missing from the
# source) and the action and run date of the latest correction.
CUSTOMER_MASTER_SCHEMA: Schema = {
    **SOURCE_SCHEMAS["dim_customer"],
    "source_digest": "bigint",
    "action": "string",
    "corrected_on": "date",
}


def get_master_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the copy of the customer master maintained by :func:`first_purchase_upsert`."""
    return KeyedTable(spark, path, CUSTOMER_MASTER_SCHEMA, ["customer_id"])


def first_purchase_upsert(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    history_table: str | None = None,
) -> DataFrame:
    """Correct first purchase dates and insert missing customers in a copy of the customer master.

    Source inserts, updates and deletes since the last run are merged first. A recorded date is then
    replaced if it is null, missing from the calendar, or later than the customer's earliest
    purchase. Earlier dates are kept because the master has a longer history than the sales fact.
    Corrections are stamped with the run date. Returns the resulting master with this run's
    ``action``: insert, update or keep.

    If ``history_table`` is set, that activity history is read instead of the sales fact. It must be
    built from the same sales.
    """
    warehouse = Warehouse.open(spark, source)
    master = get_master_table(
        spark, target or create_scratch_folder(spark, "customer-master")
    )
    with logged_run("First purchase upsert"):
        master.merge(_compute_source_changes(warehouse.customers, master.read()))
        corrections = materialize(
            _find_first_purchase_corrections(warehouse, master.read(), history_table)
        )
        master.merge(corrections.withColumn("corrected_on", lit(run_date)))
    actions = corrections.select("customer_id", "action")
    customers = master.read().select(warehouse.customers.columns)
    return customers.join(actions, "customer_id", "left").fillna({"action": "keep"})


def _compute_source_changes(customers: DataFrame, master: DataFrame) -> DataFrame:
    """Detect source changes by row hash, so that merging keeps corrections to unchanged rows."""
    source_rows = customers.withColumn("source_digest", xxhash64(to_json(struct("*"))))
    previous_digests = master.selectExpr("customer_id", "source_digest AS seen_digest")
    return (
        source_rows.join(previous_digests, "customer_id", "full")
        .filter("source_digest IS DISTINCT FROM seen_digest")
        .withColumn(DELETED_COLUMN, col("source_digest").isNull())
        .withColumns(dict.fromkeys(["action", "corrected_on"], lit(None)))
    )


def _get_first_purchases(warehouse: Warehouse, history_table: str | None) -> DataFrame:
    if not history_table:
        return aggregate_measures(warehouse, first_purchase_date=first_date())
    monthly_activity = StoredTable(warehouse.spark, history_table).required().read()
    monthly_first_dates = monthly_activity.selectExpr(
        "customer_id", "first_date AS sale_date"
    )
    return aggregate_measures(monthly_first_dates, first_purchase_date=first_date())


def _find_first_purchase_corrections(
    warehouse: Warehouse, master: DataFrame, history_table: str | None
) -> DataFrame:
    date_keys = warehouse.calendar.groupBy(
        col("date_value").alias("first_purchase_date")
    ).agg(F.min("date_key").alias("first_purchase_date_key"))
    observed_dates = lookup_join(
        _get_first_purchases(warehouse, history_table), date_keys, "first_purchase_date"
    )
    recorded_dates = lookup_join(
        master.selectExpr(
            "customer_id",
            "first_purchase_date AS recorded",
            "data_source",
            "source_digest",
            "'update' AS action",
        ),
        date_keys.selectExpr(
            "first_purchase_date AS recorded", "true AS is_calendar_day"
        ),
        "recorded",
        "left",
    )
    return (
        observed_dates.join(recorded_dates, "customer_id", "left")
        .filter("is_calendar_day IS NULL OR recorded > first_purchase_date")
        .drop("recorded", "is_calendar_day")
        .fillna({"action": "insert"})
    )
