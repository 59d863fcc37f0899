"""Atomic publishing of all dashboard datasets under stable view names."""

from collections.abc import Mapping
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, initcap, lit, zeroifnull

from tillsight.dashboard.summary import (
    LISTED_COHORTS,
    cohort_members,
    build_summary_rows,
)
from tillsight.functions.channels import ALL, CHANNEL_CHOICES, matches_channel_filter
from tillsight.functions.money import MONEY
from tillsight.functions.periods import (
    CURRENT_YEAR,
    PRIOR_YEAR,
    get_current_and_prior_periods,
)
from tillsight.operators.cohorts import classify_cohorts, read_purchase_history
from tillsight.operators.grids import explode_axes
from tillsight.operators.totals import stack_layouts, trade_totals
from tillsight.plans.customer_kpis import build_customer_kpis
from tillsight.plans.run_log import ReconciliationError, logged_run
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources import folders, views
from tillsight.sources.schemas import OPTIONAL_COLUMNS, STAR_TABLES
from tillsight.sources.scratch import materialize, create_scratch_folder
from tillsight.sources.warehouse import Source, Warehouse

RECONCILIATION_KEYS = ["year_code", "period", "cohort", "channel"]


def dashboard_release(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
    name: str | None = None,
    history_table: str | None = None,
) -> DataFrame:
    """Publish the KPI table, the summary and both years' cohort lists, and reconcile the last two.

    Each release is written to a new folder under ``target``. It is published only if every cohort
    count matches the size of its list, except for buyers missing from the customer master. These
    are counted in All but cannot be listed, and are reported as ``not_in_list``.

    SQL clients read the views ``<name>_kpis``, ``<name>_summary`` and ``<name>_cohorts``, which
    include a ``run_date`` column. All three select from ``<name>_release``, the only view that is
    updated, so they expose one complete release even if a run is interrupted. ``name`` may be
    database-qualified. It defaults to ``dashboard``, or to ``dashboard_trial`` if there is no
    ``target`` to persist the files.
    """
    warehouse = Warehouse.open(spark, source)
    name = name or ("dashboard" if target else "dashboard_trial")
    folder = f"{target or create_scratch_folder(spark, 'releases')}/{run_date}-{uuid4().hex[:8]}"
    contents = {}

    def write_dataset(dataset: str, df: DataFrame) -> DataFrame:
        df = df.select(lit(run_date).alias("run_date"), "*")
        df.write.parquet(f"{folder}/{dataset}")
        contents[dataset] = spark.read.schema(df.schema).parquet(f"{folder}/{dataset}")
        return contents[dataset]

    with logged_run("Dashboard release"):
        warehouse.check_schemas(*STAR_TABLES, ignore=OPTIONAL_COLUMNS)
        kpis = write_dataset("kpis", build_customer_kpis(warehouse, run_date))
        periods = get_current_and_prior_periods(run_date, warehouse.rules)
        lines = read_purchase_history(warehouse, periods, history_table)
        customers = classify_cohorts(lines, kpis, periods, trade_totals)
        customers = materialize(customers.filter("is_known OR is_new"))
        summary = write_dataset("summary", build_summary_rows(customers))
        _validate_reconciliation(
            _build_reconciliation(
                summary, write_dataset("cohorts", cohort_members(customers))
            )
        )
        _publish(spark, name, folders.qualify_path(spark, folder), contents)
    return _build_reconciliation(
        spark.table(f"{name}_summary"), spark.table(f"{name}_cohorts")
    )


def _build_reconciliation(summary: DataFrame, cohorts: DataFrame) -> DataFrame:
    year_layouts = [
        {"year_code": CURRENT_YEAR, "figure": col("cy_value").cast("bigint")},
        {"year_code": PRIOR_YEAR, "figure": col("py_value").cast("bigint")},
    ]
    counts = summary.filter(col("measure").isin(*LISTED_COHORTS))
    counts = counts.withColumn("cohort", initcap("measure"))
    summary_counts = stack_layouts(
        counts, year_layouts, keep=["run_date", "period", "cohort", "channel"]
    )
    by_class = cohorts.groupBy(*RECONCILIATION_KEYS).agg(
        count("*").alias("size"), F.sum("revenue").alias("sum")
    )
    list_totals = (
        explode_axes(by_class, choice=CHANNEL_CHOICES)
        .filter(matches_channel_filter("choice", "channel"))
        .withColumn("channel", col("choice"))
        .groupBy(*RECONCILIATION_KEYS)
        .agg(F.sum("size").alias("size"), F.sum("sum").alias("sum"))
    )
    return summary_counts.join(list_totals, RECONCILIATION_KEYS, "left").select(
        "run_date",
        *RECONCILIATION_KEYS,
        "figure",
        zeroifnull("size").alias("members"),
        (col("figure") - zeroifnull("size")).alias("not_in_list"),
        zeroifnull("sum").cast(MONEY).alias("revenue"),
    )


def _validate_reconciliation(reconciliation: DataFrame) -> None:
    may_be_unlisted = (col("channel") == ALL) & (col("cohort") != "New")
    missing = col("not_in_list")
    if mismatch := reconciliation.filter(
        (missing < 0) | (missing > 0) & ~may_be_unlisted
    ).first():
        label = " ".join(mismatch[column] for column in RECONCILIATION_KEYS)
        raise ReconciliationError(
            f"{label} counts {mismatch.figure} but lists {mismatch.members}"
        )


def _publish(
    spark: SparkSession, name: str, folder: str, contents: Mapping[str, DataFrame]
) -> None:
    """Point the release view at a union of all datasets. Queries prune the unused branches."""
    null_exprs = {}
    for df in contents.values():
        null_exprs |= views.null_column_exprs(df.schema)
    union_query = " UNION ALL ".join(
        f"SELECT '{dataset}' AS content, "
        + ", ".join(
            column if column in df.columns else null_expr
            for column, null_expr in null_exprs.items()
        )
        + f" FROM ({views.build_parquet_query(df.schema, f'{folder}/{dataset}')})"
        for dataset, df in contents.items()
    )
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {name}_release AS SELECT * FROM ({union_query}) WHERE false"
    )
    for dataset, df in contents.items():
        dataset_query = f"SELECT {', '.join(df.columns)} FROM {name}_release WHERE content = '{dataset}'"
        spark.sql(f"CREATE VIEW IF NOT EXISTS {name}_{dataset} AS {dataset_query}")
    views.create_or_alter_view(spark, f"{name}_release", union_query)
