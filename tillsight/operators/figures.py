"""Dashboard metrics, ratio KPIs and year-over-year comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, grouping, when

from tillsight.functions import ColumnOrName, as_column
from tillsight.functions.money import to_euros, percent_change, safe_divide, total
from tillsight.functions.periods import (
    CURRENT_YEAR,
    PRIOR_YEAR,
    Period,
    has_range_bit,
    date_range_bitmask,
)
from tillsight.operators.purchases import read_purchases
from tillsight.operators.totals import stack_layouts
from tillsight.sources.warehouse import Warehouse

# Numerator and denominator of each ratio KPI.
SALES_RATIOS = {
    "revenue_per_active": ("revenue", "active"),
    "tickets_per_active": ("tickets", "active"),
    "revenue_per_ticket": ("revenue", "tickets"),
    "items_per_ticket": ("items", "tickets"),
    "revenue_per_item": ("revenue", "items"),
}
RATIOS = {"loyalty_rate": ("active", "known"), **SALES_RATIOS}

# Key columns of each distinct count, ordered from the finest to the coarsest grain.
_DISTINCT_COUNT_KEYS = {
    "tickets": ("customer_id", "transaction_id"),
    "active": ("customer_id",),
}


def aggregate_sales_by_period(
    warehouse: Warehouse, periods: Sequence[Period], keys: Sequence[str] = ()
) -> DataFrame:
    """Return partial aggregates per key, ``year_code`` and ``period`` for :func:`sales_aggregates`.

    Amounts are summed without grouping by customer. For distinct counts, only a bitmask of periods
    is shuffled per ticket and then per customer, and both are counted per bitmask.
    """
    lines = read_purchases(warehouse, *periods).withColumn(
        "span_set", date_range_bitmask(periods)
    )
    partials = lines.withColumnRenamed("quantity", "items")
    sum_cols = ["cents", "items"]
    for count_col, entity_keys in _DISTINCT_COUNT_KEYS.items():
        # Each row with a customer id represents one entity. The other rows hold the partial sums.
        is_sum_row = grouping("span_set") == 0
        partials = (
            partials.groupingSets(
                [[*keys, "span_set"], [*keys, *entity_keys]],
                *keys,
                "span_set",
                *entity_keys,
            )
            .agg(
                bit_or("span_set").alias("reached"),
                when(col("customer_id").isNotNull(), 1).alias(count_col),
                *(when(is_sum_row, F.sum(name)).alias(name) for name in sum_cols),
            )
            .withColumn("span_set", col("reached"))
        )
        sum_cols.append(count_col)

    per_bitmask = partials.groupBy(*keys, "span_set").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    layouts = [
        {**p.labels, "in_period": expr(has_range_bit(i))} for i, p in enumerate(periods)
    ]
    return stack_layouts(per_bitmask, layouts, keep=[*keys, *sum_cols]).filter(
        "in_period"
    )


def sales_aggregates() -> list[Column]:
    """Return expressions summing partials into ``active``, ``tickets``, ``items`` and ``revenue``."""
    counts = [total(name).alias(name) for name in ("active", "tickets", "items")]
    return [*counts, to_euros(F.sum("cents")).alias("revenue")]


def build_ratio_columns(*names: str) -> dict[str, Column]:
    """Build the named ratio KPIs from the numerator and denominator columns given in ``RATIOS``."""
    return {name: safe_divide(*RATIOS[name]) for name in names}


def value_for_year(year_code: str, value: ColumnOrName) -> Column:
    """Return an aggregate selecting one year's value from a group with a row per ``year_code``."""
    return F.max(when(col("year_code") == year_code, as_column(value)))


def compare_with_prior_year(
    yearly_df: DataFrame, keys: Sequence[str], measures: list[str]
) -> DataFrame:
    """Reshape one row per key and ``year_code`` into one row per key and measure with both years.

    ``variance`` is ``cy_value`` minus ``py_value``, and ``variance_pct`` is that difference as a
    percentage of ``py_value``.
    """
    return (
        yearly_df.selectExpr(
            *keys, "year_code", *(f"double({name}) AS {name}" for name in measures)
        )
        .unpivot([*keys, "year_code"], measures, "measure", "value")
        .groupBy(*keys, "measure")
        .agg(
            value_for_year(CURRENT_YEAR, "value").alias("cy_value"),
            value_for_year(PRIOR_YEAR, "value").alias("py_value"),
        )
        .withColumns(
            {
                "variance": col("cy_value") - col("py_value"),
                "variance_pct": percent_change("cy_value", "py_value"),
            }
        )
    )
