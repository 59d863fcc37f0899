"""The executive dashboard and its drill-downs, which combine the latest sales with the KPI table.

``kpi_table`` and ``history_table`` are the targets of the weekly KPI refresh and of the activity
history refresh. Without ``kpi_table``, the KPI table is built on demand. Without ``history_table``,
the full sales history is scanned to distinguish reactivated customers from first-time ones.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, count_if, lit

from tillsight.functions.channels import (
    CHANNEL_CHOICES,
    UNCLASSIFIED,
    matches_channel_filter,
)
from tillsight.functions.money import to_euros, sum_if
from tillsight.functions.periods import (
    CURRENT_YEAR,
    ONE_DAY,
    PERIOD_NAMES,
    YEAR_CODES,
    DateRange,
    get_current_and_prior_periods,
    last_sunday,
    get_year_periods,
)
from tillsight.operators.channel_classes import compute_period_classes
from tillsight.operators.cohorts import (
    classify_cohorts,
    deduplicate_customers,
    read_purchase_history,
)
from tillsight.operators.figures import (
    RATIOS,
    compare_with_prior_year,
    build_ratio_columns,
)
from tillsight.operators.grids import build_grid, group_on_grid, explode_axes
from tillsight.operators.totals import (
    collect_measures,
    revenue,
    stack_layouts,
    trade_totals,
    aggregate_wide,
)
from tillsight.plans.customer_kpis import get_refresh_date, load_or_build_kpis
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.scratch import materialize, create_scratch_folder
from tillsight.sources.stored import PartitionedTable
from tillsight.sources.warehouse import Source, Warehouse

# The class column that the channel filter uses for each cohort. Lost customers have no class in the
# period itself, so the lost and known cohorts use the class over the known window.
COHORT_CLASSES = {
    "active": "channel",
    "known": "known_channel",
    "lost": "known_channel",
    "reactivated": "channel",
    "new": "channel",
}
LISTED_COHORTS = ("new", "lost", "reactivated", "known")

DEFAULT_MEASURE_DATE = DEFAULT_RUN_DATE + timedelta(days=5)


def executive_summary(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    kpi_table: str | None = None,
    history_table: str | None = None,
    target: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Compute twelve KPIs for four periods and four channel filters, against the prior year.

    A channel filter selects the customers with that class in the KPI table for that year and
    period, with all their purchases. All includes every customer, so it exceeds the sum of the
    three classes. The partitions at ``target``, one per period, are replaced together, as is the
    catalog ``view`` over them.
    """
    warehouse = Warehouse.open(spark, source)
    periods = get_current_and_prior_periods(run_date, warehouse.rules)
    lines = read_purchase_history(warehouse, periods, history_table)
    kpis = load_or_build_kpis(warehouse, run_date, kpi_table)
    summary = build_summary_rows(classify_cohorts(lines, kpis, periods, trade_totals))
    table = PartitionedTable(
        spark, target or create_scratch_folder(spark, "executive-summary")
    )
    table.write_parts(summary, col("period"))
    table.publish(view)
    return table.read()


def build_summary_rows(customers: DataFrame) -> DataFrame:
    """Build the executive summary from both years' classified cohorts and their sales totals."""
    sum_columns = ("cents", "items", "tickets")
    by_class = customers.groupBy("year_code", "period", "channel", "known_channel").agg(
        *(count_if(f"is_{cohort}").alias(cohort) for cohort in COHORT_CLASSES),
        *(F.sum(name).alias(name) for name in sum_columns),
    )

    filter_columns = COHORT_CLASSES | dict.fromkeys(sum_columns, "channel")
    spark = customers.sparkSession
    grid = build_grid(
        spark, year_code=YEAR_CODES, period=PERIOD_NAMES, choice=CHANNEL_CHOICES
    )
    by_channel = (
        group_on_grid(explode_axes(by_class, choice=CHANNEL_CHOICES), grid)
        .agg(
            *(
                sum_if(matches_channel_filter("choice", column), name).alias(name)
                for name, column in filter_columns.items()
            )
        )
        .withColumns({"channel": col("choice"), "revenue": to_euros("cents")})
        .withColumns(build_ratio_columns(*RATIOS))
    )
    measures = [*COHORT_CLASSES, "revenue", *RATIOS]
    return compare_with_prior_year(by_channel, ["period", "channel"], measures)


def cohort_drilldown(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    kpi_table: str | None = None,
    history_table: str | None = None,
    target: str | None = None,
    view: str | None = None,
    year_code: str = CURRENT_YEAR,
) -> DataFrame:
    """Export the listed customers in each period's New, Lost, Reactivated and Known cohorts.

    ``year_code`` is CY for the current year or PY for the prior year. The partitions at ``target``,
    one per period and cohort such as ``L12M-Lost``, are replaced together, as is the catalog
    ``view`` over them. A customer can appear in several partitions.
    """
    warehouse = Warehouse.open(spark, source)
    periods = get_year_periods(run_date, warehouse.rules, year_code)
    lines = read_purchase_history(warehouse, periods, history_table)
    customers = classify_cohorts(
        lines, load_or_build_kpis(warehouse, run_date, kpi_table), periods
    )
    members = cohort_members(customers).drop("year_code")
    table = PartitionedTable(
        spark, target or create_scratch_folder(spark, "cohort-lists")
    )
    table.write_parts(members, concat_ws("-", "period", "cohort"))
    table.publish(view)
    return table.read()


def cohort_members(customers: DataFrame) -> DataFrame:
    """Unpivot the cohort flags into one row per year, period, cohort and listed member."""
    layouts = [
        {
            "cohort": cohort.capitalize(),
            "is_member": col(f"is_{cohort}"),
            "channel": col(COHORT_CLASSES[cohort]),
        }
        for cohort in LISTED_COHORTS
    ]
    period_keys = ["year_code", "period"]
    passthrough_columns = [*period_keys, "customer_id", "first_purchase_date", "cents"]
    return (
        stack_layouts(customers.filter("is_listed"), layouts, passthrough_columns)
        .filter("is_member")
        .withColumn("revenue", to_euros("cents"))
        .select(
            *period_keys,
            "cohort",
            "customer_id",
            "channel",
            "first_purchase_date",
            "revenue",
        )
    )


def midweek_kpis(
    spark: SparkSession,
    source: Source,
    measure_date: date = DEFAULT_MEASURE_DATE,
    refresh_date: date | None = None,
    kpi_table: str | None = None,
) -> DataFrame:
    """Compute current KPIs between weekly refreshes, using the last refresh's channel classes.

    Periods end on ``measure_date``. Customers who have only purchased since the refresh are
    Unclassified until the next one. The refresh date is read from ``kpi_table``, and a conflicting
    ``refresh_date`` raises a ValueError. Without a table, only the four required classes are
    materialized, as of ``refresh_date`` or, by default, the last Sunday.
    """
    warehouse = Warehouse.open(spark, source)
    refresh_date, classes = _get_class_snapshot(
        warehouse, measure_date, refresh_date, kpi_table
    )
    layouts = [
        {
            "period": period.name,
            "channel": coalesce(period.class_column(), lit(UNCLASSIFIED)),
            **trade_totals(period),
            "fresh_cents": revenue(
                DateRange(max(period.start, refresh_date + ONE_DAY), period.end)
            ),
        }
        for period in get_year_periods(measure_date, warehouse.rules)
    ]
    customers = aggregate_wide(warehouse, collect_measures(layouts)).join(
        classes, "customer_id", "left"
    )
    return (
        stack_layouts(customers, layouts)
        .filter("cents IS NOT NULL")
        .groupBy("period", "channel")
        .agg(
            count("*").alias("active"),
            to_euros(F.sum("cents")).alias("revenue"),
            F.sum("items").alias("items"),
            F.sum("tickets").alias("tickets"),
            to_euros(F.sum("fresh_cents")).alias("revenue_since_refresh"),
        )
    )


def _get_class_snapshot(
    warehouse: Warehouse,
    measure_date: date,
    refresh_date: date | None,
    kpi_table: str | None,
) -> tuple[date, DataFrame]:
    """Return the last refresh date and the channel classes as of that date."""
    fallback_date = refresh_date or last_sunday(measure_date)
    if not kpi_table:
        classes = compute_period_classes(warehouse, fallback_date)
        return fallback_date, materialize(
            classes.join(warehouse.customers, "customer_id", "left_semi")
        )
    kpis = load_or_build_kpis(warehouse, measure_date, kpi_table)
    snapshot_date = get_refresh_date(kpis) or fallback_date
    if refresh_date not in (None, snapshot_date):
        raise ValueError(
            f"{kpi_table} was refreshed on {snapshot_date}, not on {refresh_date}"
        )
    return snapshot_date, deduplicate_customers(kpis)
