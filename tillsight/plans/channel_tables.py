"""Channel class tables: historical snapshots and a current table that is upserted weekly."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.functions.channels import channel_class
from tillsight.functions.periods import (
    ONE_WEEK,
    PERIOD_NAMES,
    add_months,
    bounding_range,
    month_ends,
    disjoint_range_start,
    get_year_periods,
)
from tillsight.operators.changes import compute_row_changes
from tillsight.operators.channel_classes import compute_period_classes
from tillsight.operators.purchases import read_purchases
from tillsight.operators.totals import (
    revenue_by_side,
    stack_layouts,
    aggregate_measures,
)
from tillsight.plans.run_log import logged_run
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.schemas import Schema
from tillsight.sources.scratch import materialize, create_scratch_folder
from tillsight.sources.stored import KeyedTable, PartitionedTable
from tillsight.sources.warehouse import Source, Warehouse

log = logging.getLogger(__name__)

CURRENT_CLASS_COLUMNS = [f"channel_{name.lower()}" for name in PERIOD_NAMES]
CLASS_TABLE_SCHEMA: Schema = {
    "customer_id": "bigint",
    **dict.fromkeys(CURRENT_CLASS_COLUMNS, "string"),
}
SNAPSHOT_SCHEMA: Schema = {"run_date": "date", **CLASS_TABLE_SCHEMA}

DEFAULT_FIRST_RUN_DATE = add_months(DEFAULT_RUN_DATE, -12)


def build_class_snapshots(warehouse: Warehouse, run_dates: Sequence[date]) -> DataFrame:
    """Compute the four current-year channel classes per customer for each run date.

    Each snapshot covers customers with a purchase in the 12 months up to its run date. All run
    dates share one scan. Lines are pre-aggregated by customer and interval between period
    boundaries, and the totals are exploded per run date only after the last shuffle.
    """
    periods_by_date = {
        run_date: get_year_periods(run_date, warehouse.rules) for run_date in run_dates
    }
    periods = [
        period for run_periods in periods_by_date.values() for period in run_periods
    ]
    lines = read_purchases(warehouse, bounding_range(periods)).withColumn(
        "sale_date", disjoint_range_start(periods)
    )
    revenue = aggregate_measures(
        lines, ["customer_id", "sale_date"], **revenue_by_side()
    )
    period_bounds = [
        {
            "run_date": run_date,
            **{f"{p.class_column()}_start": p.start for p in run_periods},
        }
        for run_date, run_periods in periods_by_date.items()
    ]

    def classify_since(start_column: str) -> Column:
        return channel_class(
            *(
                f"sum(if(sale_date >= {start_column}, {c}, 0))"
                for c in revenue_by_side()
            )
        )

    return (
        stack_layouts(
            revenue.repartition("customer_id"), period_bounds, keep=revenue.columns
        )
        .filter("sale_date BETWEEN channel_l12m_start AND run_date")
        .groupBy("run_date", "customer_id")
        .agg(
            *(
                classify_since(f"{column}_start").alias(column)
                for column in CURRENT_CLASS_COLUMNS
            )
        )
    )


def channel_snapshot_backfill(
    spark: SparkSession,
    source: Source,
    first_run_date: date = DEFAULT_FIRST_RUN_DATE,
    last_run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
    dates_per_scan: int = 12,
    recompute: bool = False,
) -> DataFrame:
    """Backfill and return channel class snapshots for each month end in a date range.

    The range is ``first_run_date`` to ``last_run_date``, inclusive. Dates already in ``target`` are
    skipped, so rerunning an interrupted backfill resumes it. ``recompute`` also overwrites existing
    snapshots, but only within the range. ``dates_per_scan`` is the batch size: larger batches need
    fewer scans of the sales fact but lose more work if interrupted.
    """
    warehouse = Warehouse.open(spark, source)
    table = get_snapshot_table(
        spark, target or create_scratch_folder(spark, "channel-snapshots")
    )
    run_dates = month_ends(first_run_date, last_run_date)
    completed_dates = () if recompute else table.parts()
    pending_dates = [
        run_date for run_date in run_dates if str(run_date) not in completed_dates
    ]
    with logged_run("Channel snapshot backfill"):
        log.info(
            "%d of %d run dates are still to do", len(pending_dates), len(run_dates)
        )
        for start in range(0, len(pending_dates), dates_per_scan):
            batch_dates = pending_dates[start : start + dates_per_scan]
            snapshots = build_class_snapshots(warehouse, batch_dates)
            table.write_parts(snapshots, col("run_date"), map(str, batch_dates))
    return table.read_parts(map(str, run_dates))


def get_snapshot_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the snapshot table, partitioned by run date."""
    return PartitionedTable(spark, path, SNAPSHOT_SCHEMA)


def get_class_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of current channel classes, keyed by customer."""
    return KeyedTable(spark, path, CLASS_TABLE_SCHEMA, ["customer_id"])


def channel_weekly_upsert(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Upsert the channel classes as of a run date and return the customers whose classes changed.

    An empty ``target`` is first seeded with the previous week's classes. Only inserts, updates and
    deletes are written, and the result matches a full refresh. A rerun finds no changes.
    """
    warehouse = Warehouse.open(spark, source)
    table = get_class_table(
        spark, target or create_scratch_folder(spark, "channel-classes")
    )
    with logged_run("Weekly channel upsert"):
        if not table.exists():
            table.replace(compute_period_classes(warehouse, run_date - ONE_WEEK))
        current_classes = compute_period_classes(warehouse, run_date)
        changes = materialize(
            compute_row_changes(table.read(), current_classes, table.key)
        )
        table.merge(changes)
    return changes.selectExpr(
        "customer_id",
        "action",
        "old.channel_l12m AS old_channel_l12m",
        *CURRENT_CLASS_COLUMNS,
    )
