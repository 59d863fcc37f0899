"""Customer cohort classification per period.

*Active* customers purchased in the period. *Known* customers purchased in it or in the twelve-month
lookback before it. Known customers who are not active are *lost*. *Reactivated* customers are
active and purchased before the lookback, but not during it. *New* customers passed first-season
validation and have their first purchase date in the period.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillsight.functions.periods import Period, DateRange, bounding_range
from tillsight.operators.purchases import read_purchases
from tillsight.operators.totals import (
    RowLayout,
    last_date,
    collect_measures,
    revenue,
    stack_layouts,
    aggregate_wide,
)
from tillsight.sources.stored import StoredTable
from tillsight.sources.warehouse import Warehouse


def build_loyalty_layouts(periods: Sequence[Period]) -> list[RowLayout]:
    """Build a layout per period with its bounds and the customer's ``last_date`` up to its end.

    The customer is active if that date is on or after ``start_date``, and known if it is on or
    after ``known_start``. Periods with the same end date share a single aggregate.
    """
    return [
        {
            **period.labels,
            "start_date": period.start,
            "end_date": period.end,
            "known_start": period.known.start,
            "last_date": last_date(
                bounding_range(p.known for p in periods if p.end == period.end)
            ),
        }
        for period in periods
    ]


def read_purchase_history(
    warehouse: Warehouse, periods: Sequence[Period], history_table: str | None
) -> DataFrame:
    """Read all purchases up to the latest period end, for cohort classification.

    Only purchase dates are needed before the known windows. If ``history_table`` is the path of the
    activity history, each customer's last date per month is used instead of scanning those sales.
    """
    known_range = bounding_range(period.known for period in periods)
    if not history_table:
        return read_purchases(warehouse, DateRange(end=known_range.end))
    recent_range = DateRange(known_range.start.replace(day=1), known_range.end)
    monthly_history = StoredTable(warehouse.spark, history_table).required().read()
    earlier_months = monthly_history.filter(col("month_start") < recent_range.start)
    return read_purchases(warehouse, recent_range).unionByName(
        earlier_months.selectExpr("customer_id", "last_date AS sale_date"),
        allowMissingColumns=True,
    )


def build_history_layout(period: Period) -> RowLayout:
    """Build the layout of columns that :func:`with_cohort_flags` requires for a period."""
    return {
        "cents": revenue(period),
        "last_date_before": last_date(period.before),
        "known_start": period.known.start,
    }


def with_cohort_flags(history: DataFrame) -> DataFrame:
    """Add the non-null flags ``is_active``, ``is_known``, ``is_lost`` and ``is_reactivated``."""
    is_active = col("cents").isNotNull()
    has_prior_purchase = col("last_date_before").isNotNull()
    in_lookback = has_prior_purchase & (col("last_date_before") >= col("known_start"))
    return history.withColumns(
        {
            "is_active": is_active,
            "is_known": is_active | in_lookback,
            "is_lost": ~is_active & in_lookback,
            "is_reactivated": is_active & has_prior_purchase & ~in_lookback,
        }
    )


def deduplicate_customers(kpis: DataFrame) -> DataFrame:
    """Keep one arbitrary KPI row per customer, as all their rows have the same flag and classes.

    Spark also applies the row number filter in each task before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy("customer_id").orderBy("customer_id")
    )
    return kpis.withColumn("_number", row_number).filter("_number = 1").drop("_number")


def classify_cohorts(
    lines: DataFrame,
    kpis: DataFrame,
    periods: Sequence[Period],
    build_extra_layout: Callable[[Period], RowLayout] = lambda period: {},
) -> DataFrame:
    """Return cohort flags per period for each customer who has purchases or is in the KPI table.

    Activity comes from the output of :func:`read_purchase_history`. ``is_new``, ``channel`` and
    ``known_channel`` come from the KPI table, and ``is_listed`` flags the customers present in it.
    """
    is_valid = col("is_valid_new_customer") == 1
    layouts = [
        {
            **period.labels,
            **build_history_layout(period),
            **build_extra_layout(period),
            "is_new": is_valid & period.covers("first_purchase_date"),
            "channel": col(period.class_column()),
            "known_channel": col(period.class_column(known=True)),
        }
        for period in periods
    ]
    customers = deduplicate_customers(kpis).withColumn("is_listed", lit(True))
    wide = aggregate_wide(lines, collect_measures(layouts)).join(
        customers, "customer_id", "full"
    )
    return with_cohort_flags(
        stack_layouts(
            wide, layouts, keep=["customer_id", "first_purchase_date", "is_listed"]
        )
    )
