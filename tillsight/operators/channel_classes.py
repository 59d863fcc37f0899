"""Classification of customers as Online, Offline or Omni over any number of windows at once."""

from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillsight.functions.channels import channel_class
from tillsight.functions.constants import isin_literals
from tillsight.functions.money import to_cents
from tillsight.functions.periods import (
    ONE_DAY,
    Period,
    DateRange,
    add_months,
    get_year_periods,
)
from tillsight.operators.purchases import read_purchases
from tillsight.operators.totals import (
    Measure,
    RowLayout,
    collect_measures,
    online_revenue,
    revenue,
    stack_layouts,
    aggregate_wide,
)
from tillsight.sources.stored import StoredTable
from tillsight.sources.warehouse import Warehouse


def regular_windows(periods: Iterable[Period]) -> dict[str, DateRange]:
    """Map each period's class column name to its date range."""
    return {period.class_column(): period for period in periods}


def known_windows(periods: Iterable[Period]) -> dict[str, DateRange]:
    """Map each period's known-class column name to its date range including the lookback."""
    return {period.class_column(known=True): period.known for period in periods}


def channel_class_measures(date_ranges: Iterable[DateRange]) -> list[Measure]:
    """Return the measures that :func:`classify_channel` requires for these date ranges."""
    return [
        measure(date_range)
        for date_range in date_ranges
        for measure in (revenue, online_revenue)
    ]


def classify_channel(date_range: DateRange) -> Column:
    """Derive a customer's channel class for a date range from its measures in a wide aggregate."""
    return channel_class(revenue(date_range).name, online_revenue(date_range).name)


def compute_channel_classes(
    warehouse: Warehouse,
    windows: Mapping[str, DateRange],
    history_table: str | None = None,
) -> DataFrame:
    """Return one row per customer with a purchase in any window, and a class column per window.

    Windows are classified independently in a single scan. If ``history_table`` is the path of an
    activity history of the same sales, only months in which a window starts or ends are scanned.
    """
    date_ranges = windows.values()
    source = (
        _get_revenue_rows(warehouse, date_ranges, history_table)
        if history_table
        else warehouse
    )
    wide = aggregate_wide(source, channel_class_measures(date_ranges))
    return wide.select(
        "customer_id", *(classify_channel(r).alias(name) for name, r in windows.items())
    )


def compute_period_classes(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Compute the four current-year classes for buyers in the twelve months up to the run date."""
    return compute_channel_classes(
        warehouse, regular_windows(get_year_periods(run_date, warehouse.rules))
    )


def aggregate_with_master_flag(
    warehouse: Warehouse,
    periods: Iterable[Period],
    build_layout: Callable[[Period], RowLayout],
) -> DataFrame:
    """Aggregate per customer and period, flagging ids that are in the customer master.

    ``is_listed`` is true for those ids and null otherwise. The dashboard only has channel classes
    for customers in the master.
    """
    layouts = [{**period.labels, **build_layout(period)} for period in periods]
    master_ids = warehouse.customers.select("customer_id", lit(True).alias("is_listed"))
    wide = aggregate_wide(warehouse, collect_measures(layouts)).join(
        master_ids, "customer_id", "left"
    )
    return stack_layouts(wide, layouts, keep=["customer_id", "is_listed"])


def _get_revenue_rows(
    warehouse: Warehouse, date_ranges: Collection[DateRange], history_table: str
) -> DataFrame:
    """Return rows whose revenue totals match the purchases per customer, date range and channel.

    A month that no range boundary splits is either fully included or fully excluded, so its monthly
    aggregates replace its purchase lines.
    """
    boundaries = {date_range.start for date_range in date_ranges if date_range.start}
    boundaries |= {
        date_range.end + ONE_DAY for date_range in date_ranges if date_range.end
    }
    partial_months = sorted(
        {boundary.replace(day=1) for boundary in boundaries if boundary.day != 1}
    )
    monthly_history = StoredTable(warehouse.spark, history_table).required().read()
    full_month_rows = monthly_history.filter(
        ~isin_literals("month_start", partial_months)
    ).select(
        "customer_id",
        col("month_start").alias("sale_date"),
        to_cents("revenue").alias("cents"),
        to_cents("online_revenue").alias("online_cents"),
    )
    in_any_range = " OR ".join(date_range.condition() for date_range in date_ranges)
    if not partial_months:
        return full_month_rows.filter(in_any_range)
    lines = read_purchases(
        warehouse,
        *(DateRange(start, add_months(start, 1) - ONE_DAY) for start in partial_months)
    )
    return full_month_rows.union(lines.select(full_month_rows.columns)).filter(
        in_any_range
    )
