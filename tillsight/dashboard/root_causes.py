"""Root cause analysis of a KPI's year-over-year change by segment.

The baseline assumes that every segment grew at the same rate. A greedy search selects the segment
that deviates most significantly from it, excludes that segment's purchases, and repeats on the
remainder. The segments are therefore disjoint and, together with the remainder, sum to the total
change.
"""

from datetime import date
from functools import reduce
from operator import and_, sub
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from tillsight.functions.channels import UNCLASSIFIED, channel_class
from tillsight.functions.money import CENTS_PER_EURO, percent_change, safe_divide, total
from tillsight.functions.periods import Period, period, get_prior_year_period
from tillsight.operators.joins import HotKeys, lookup_join
from tillsight.operators.purchases import read_purchases
from tillsight.operators.totals import (
    items,
    line_count,
    revenue,
    revenue_by_side,
    aggregate_measures,
)
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.scratch import materialize
from tillsight.sources.warehouse import Source, Warehouse

DIMENSIONS = (
    "store_region",
    "store_id",
    "department_code",
    "category_age_desc",
    "channel",
)

# KPIs that are additive across segments, each with the divisor that converts it to reporting units.
KPIS = {
    "revenue": (revenue, CENTS_PER_EURO),
    "items": (items, 1),
    "lines": (line_count, 1),
}

# Each additional condition in a segment's definition must raise its score by this factor.
CONDITION_PENALTY = 1.1

Segment = dict[str, str | None]


class _KpiTotals(NamedTuple):
    """Both years' KPI totals over a set of cells. ``size`` sums the cells' absolute values."""

    cy: int
    py: int
    size: int


def kpi_change_root_causes(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    kpi: str = "revenue",
    period_name: str = "FYTD",
    segments: int = 5,
    min_strength: float = 30.0,
) -> DataFrame:
    """Find the segments that best explain the year-over-year change in revenue, items or lines.

    A segment is any combination of region, store, department, age band and customer class. Up to
    ``segments`` of them are ranked by strength, each excluding those before it, and the last row is
    the remainder. ``excess`` is a segment's ``kpi`` minus the value expected at the remainder's
    growth rate.

    The search stops when the best segment scores less than ``min_strength`` times the cell-level
    noise. Across thousands of segments, pure noise reaches a strength of about 20.
    """
    if kpi not in KPIS:
        raise ValueError(f"kpi must be one of {', '.join(KPIS)}, not {kpi!r}")
    warehouse = Warehouse.open(spark, source)
    cells = materialize(
        _aggregate_by_dimensions(
            warehouse, kpi, period(period_name, run_date, warehouse.rules)
        )
    )
    overall = _KpiTotals(*cells.agg(*map(total, _KpiTotals._fields)).first())

    selected: list[Segment] = []
    remaining_cells, remainder = cells, overall
    while len(selected) < segments and (
        best := _find_most_significant_segment(remaining_cells, remainder, min_strength)
    ):
        segment, segment_totals = best
        selected.append(segment)
        remaining_cells = remaining_cells.filter(~_segment_predicate(segment))
        remainder = _KpiTotals(*map(sub, remainder, segment_totals))

    causes = [
        when(_segment_predicate(s), _segment_label(rank, s))
        for rank, s in enumerate([*selected, {}], 1)
    ]
    divisor = KPIS[kpi][1]
    cy_value = col("cy") / divisor
    py_value = col("py") / divisor
    baseline_growth = safe_divide(lit(remainder.cy), lit(remainder.py))
    return (
        cells.groupBy(coalesce(*causes).alias("cause"))
        .agg(F.sum("cy").alias("cy"), F.sum("py").alias("py"))
        .select(
            lit(kpi).alias("kpi"),
            lit(period_name).alias("period"),
            "cause.*",
            cy_value.alias("cy_value"),
            py_value.alias("py_value"),
            (cy_value - py_value).alias("variance"),
            percent_change("cy", "py").alias("variance_pct"),
            safe_divide(col("cy") - col("py"), lit(overall.cy - overall.py)).alias(
                "share_of_change"
            ),
            (cy_value - py_value * baseline_growth).alias("excess"),
        )
    )


def _aggregate_by_dimensions(
    warehouse: Warehouse, kpi: str, current: Period
) -> DataFrame:
    """Aggregate the KPI for both years into one cell per combination of all dimensions.

    Each customer is classified once, over both years' periods. Classifying each year separately
    would report customers who only changed class as a loss in one segment and a gain in another.
    """
    prior = get_prior_year_period(current, warehouse.rules)
    measure = KPIS[kpi][0]
    lines = read_purchases(warehouse, prior, current)
    classes = aggregate_measures(lines, **revenue_by_side()).select(
        "customer_id", channel_class(otherwise=UNCLASSIFIED).alias("channel")
    )
    products = warehouse.products.select(
        "product_id", "department_code", "category_age_desc"
    )
    hot_keys = HotKeys(lines, "customer_id", "product_id")
    enriched = lookup_join(lines, materialize(classes), "customer_id", hot=hot_keys)
    enriched = lookup_join(enriched, products, "product_id", "left", hot_keys)
    cells = aggregate_measures(
        enriched, DIMENSIONS, cy=measure(current), py=measure(prior)
    ).fillna(0)
    return cells.withColumn("size", F.abs("cy") + F.abs("py"))


def _find_most_significant_segment(
    cells: DataFrame, totals: _KpiTotals, min_strength: float
) -> tuple[Segment, _KpiTotals] | None:
    """Return the segment with the most anomalous growth and its totals, or None if insignificant.

    The score is the chi-squared statistic of segment against year, up to a constant factor. It
    scales the deviation by segment size, so that neither a tiny volatile segment nor a huge one
    that merely contains the cause ranks first. Noise is estimated as the same statistic over all
    individual cells, minus the segment's contribution, per degree of freedom.
    """
    conditions = ", ".join(f"if(grouping({d}) = 0, '{d}', null)" for d in DIMENSIONS)
    candidates = cells.cube(*DIMENSIONS).agg(
        *(F.sum(name).alias(name) for name in _KpiTotals._fields),
        expr(f"array_compact(array({conditions})) AS conditions"),
    )
    deviation = col("cy") * float(totals.py) - col("py") * float(totals.cy)
    size = col("size").cast("double")
    score = safe_divide(F.pow(deviation, 2) * totals.size, size * (totals.size - size))
    penalized_score = col("score") / F.pow(CONDITION_PENALTY, F.size("conditions"))
    best = (
        candidates.withColumn("score", score)
        .filter("score > 0")
        .orderBy(penalized_score.desc(), "size", "conditions", *DIMENSIONS)
        .first()
    )
    if best is None:
        return None
    cell_score = safe_divide(F.pow(deviation, 2), size)
    total_score, cell_count = cells.agg(F.sum(cell_score), count(cell_score)).first()
    if best.score * (cell_count - 2) < min_strength * (total_score - best.score):
        return None
    return {name: best[name] for name in best.conditions}, _KpiTotals(
        best.cy, best.py, best.size
    )


def _segment_predicate(segment: Segment) -> Column:
    return reduce(
        and_, (col(d).eqNullSafe(value) for d, value in segment.items()), lit(True)
    )


def _segment_label(rank: int, segment: Segment) -> Column:
    label = ", ".join(
        f"{d} = {'null' if v is None else repr(v)}" for d, v in segment.items()
    )
    return struct(
        lit(rank).alias("cause_rank"),
        lit(label or "everything else").alias("segment"),
        *(lit(segment.get(name)).cast("string").alias(name) for name in DIMENSIONS),
    )
