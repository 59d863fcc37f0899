"""Weekly end-to-end warehouse refresh, from the daily extracts to the KPI table."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillsight.functions.channels import CLASSES
from tillsight.functions.money import MONEY, total
from tillsight.functions.periods import ONE_WEEK, utc_midnight
from tillsight.plans.activity_history import activity_history_refresh
from tillsight.plans.customer_kpis import KPI_TABLE_SCHEMA, weekly_kpi_refresh
from tillsight.plans.customer_master import first_purchase_upsert, get_master_table
from tillsight.plans.daily_sales import (
    daily_sales_refresh,
    get_partition_column,
    get_sales_table,
)
from tillsight.plans.first_season_table import FirstSeasonTable
from tillsight.plans.run_log import logged_run
from tillsight.sources.schemas import Schema, to_ddl
from tillsight.sources.scratch import materialize, create_scratch_folder
from tillsight.sources.stored import BatchLog, PartitionedTable, StoredTable
from tillsight.sources.warehouse import Source, Warehouse

# Cutoff for the extracts included in a run, as an offset from 00:00 UTC on the run date.
EXTRACT_DEADLINE = timedelta(days=1, hours=6)

METRICS_SCHEMA: Schema = {
    "sales_lines": "bigint",
    "sales_amount": MONEY,
    "master_inserts": "bigint",
    "master_updates": "bigint",
    "history_rows": "bigint",
    "history_revenue": MONEY,
    "kpi_rows": "bigint",
    "valid_new": "bigint",
    **{name.lower(): "bigint" for name in CLASSES},
    "reclassified": "bigint",
}
CONTROL_TOTALS_SCHEMA: Schema = {
    "run_date": "date",
    **METRICS_SCHEMA,
    "kpi_folder": "string",
}


def scheduled_refresh_cycle(
    spark: SparkSession,
    source: Source,
    first_sunday: date = date(2020, 12, 6),
    last_sunday: date = date(2020, 12, 27),
    target: str | None = None,
) -> DataFrame:
    """Run all refresh jobs for each week and return the control totals of each run.

    Runs are scheduled every seven days from ``first_sunday`` through ``last_sunday``. Each run
    applies the extracts received before 06:00 UTC the next day, then refreshes the activity
    history, customer master and KPI table from the previous run's output under ``target``. The
    last two read first purchases and monthly revenue from the refreshed history. Within one call,
    each run reuses the previous run's first-season lines.

    A run is complete once its control totals are written, and completed runs are skipped. All
    earlier steps are idempotent, so an interrupted cycle can be restarted. ``reclassified`` counts
    customers whose twelve-month class changed since the previous run and is null for the first run.
    """
    warehouse = Warehouse.open(spark, source)
    target = target or create_scratch_folder(spark, "refresh-cycle")
    control_totals = BatchLog(spark, f"{target}/control_totals", CONTROL_TOTALS_SCHEMA)
    kpi_folders = dict(control_totals.read().select("run_date", "kpi_folder").collect())
    sales_totals = _SalesTotals(get_sales_table(spark, target))
    first_season = FirstSeasonTable(
        spark, target, get_master_table(spark, f"{target}/master")
    )
    weeks = range((last_sunday - first_sunday) // ONE_WEEK + 1)
    for run_date in sorted(
        {first_sunday + week * ONE_WEEK for week in weeks} - kpi_folders.keys()
    ):
        latest = max(kpi_folders, default=date.min)
        if run_date < latest:
            raise ValueError(
                f"The tables have moved on to {latest}, so {run_date} cannot be run"
            )
        with logged_run(f"Refresh cycle of {run_date}"):
            previous_kpi_folder = kpi_folders.get(latest)
            metrics = _run(
                warehouse,
                run_date,
                target,
                previous_kpi_folder,
                sales_totals,
                first_season,
            )
            (kpi_folders[run_date],) = StoredTable(spark, f"{target}/kpis").folders()
            metadata = {
                "run_date": lit(run_date),
                "kpi_folder": lit(kpi_folders[run_date]),
            }
            control_totals.append(metrics.withColumns(metadata), run_date.toordinal())
    in_date_range = col("run_date").between(first_sunday, last_sunday)
    return control_totals.read().filter(in_date_range).drop("kpi_folder")


class _SalesTotals:
    """Per-partition sales totals. After an initial full scan, only rewritten partitions are read."""

    def __init__(self, sales: PartitionedTable):
        self._sales = sales
        self._version = 0
        self._totals: DataFrame | None = None

    def current(self) -> DataFrame:
        """Return the current ``sales_lines`` and ``sales_amount`` for each partition."""
        sales = self._sales
        changed_partitions = sales.parts_written_after(self._version)
        lines = (
            sales.read()
            if changed_partitions is None
            else sales.read_parts(changed_partitions)
        )
        totals = lines.groupBy(get_partition_column(sales).alias("part")).agg(
            count("*").alias("sales_lines"), F.sum("net_amount").alias("sales_amount")
        )
        if changed_partitions is not None:
            totals = totals.union(
                self._totals.filter(~col("part").isin(changed_partitions))
            )
        self._version, self._totals = sales.version(), materialize(totals)
        return self._totals.drop("part")


def _run(
    warehouse: Warehouse,
    run_date: date,
    target: str,
    previous_kpi_folder: str | None,
    sales_totals: _SalesTotals,
    first_season: FirstSeasonTable,
) -> DataFrame:
    """Refresh the sales, history, master and KPI tables and return one row of control totals."""
    spark = warehouse.spark
    deadline = utc_midnight(run_date) + EXTRACT_DEADLINE
    received = warehouse.feed.filter(col("received_at") < deadline)
    sales = daily_sales_refresh(
        spark, warehouse.with_tables(sales_feed=received), target
    )
    warehouse = warehouse.with_tables(fact_sales=sales)
    history_table = f"{target}/history"
    history = activity_history_refresh(
        spark, warehouse, history_table, sales_table=target
    )
    first_purchase_upsert(spark, warehouse, f"{target}/master", run_date, history_table)
    # Materialize the master so that each consumer below does not repeat the merge-on-read.
    master = materialize(get_master_table(spark, f"{target}/master").read())
    warehouse = warehouse.with_tables(dim_customer=master)
    first_season.refresh(warehouse)
    kpis = weekly_kpi_refresh(
        spark,
        warehouse,
        run_date,
        f"{target}/kpis",
        history_table=history_table,
        first_season_table=first_season.path,
    )

    previous_kpis = (
        spark.read.schema(to_ddl(KPI_TABLE_SCHEMA)).parquet(previous_kpi_folder)
        if previous_kpi_folder
        else kpis.limit(0)
    )
    table_metrics = [
        sales_totals.current(),
        master.filter(col("corrected_on") == run_date).selectExpr(
            "count_if(action = 'insert') AS master_inserts",
            "count_if(action = 'update') AS master_updates",
        ),
        history.selectExpr(
            "count(*) AS history_rows", "sum(revenue) AS history_revenue"
        ),
        _compute_kpi_metrics(kpis, previous_kpis),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), table_metrics
    )
    metrics = combined.agg(*(total(name).alias(name) for name in METRICS_SCHEMA))
    return (
        metrics
        if previous_kpi_folder
        else metrics.withColumn("reclassified", lit(None))
    )


def _compute_kpi_metrics(kpis: DataFrame, previous_kpis: DataFrame) -> DataFrame:
    """Compute KPI control totals. Flag and class are constant per customer, so ``max`` is safe."""
    current = kpis.groupBy("customer_id").agg(
        count("*").alias("rows"),
        F.max("is_valid_new_customer").alias("is_valid"),
        F.max("channel_l12m").alias("channel"),
    )
    previous = previous_kpis.groupBy("customer_id").agg(
        F.max("channel_l12m").alias("channel_before")
    )
    return current.join(previous, "customer_id", "full").selectExpr(
        "sum(rows) AS kpi_rows",
        "sum(is_valid) AS valid_new",
        *(f"count_if(channel = '{name}') AS {name.lower()}" for name in CLASSES),
        "count_if(channel IS DISTINCT FROM channel_before) AS reclassified",
    )
