"""Aggregate purchases over many date ranges (spans) in a single scan.

Reporting periods overlap heavily. Rather than duplicating each line per period, every measure
becomes a conditional aggregate in one ``groupBy``, and the periods are unpivoted afterwards.
A measure is null if the group has no purchase in its span.

A task sees few lines per customer, so with dozens of measures it would shuffle a wide row for
nearly every ticket. In that case, lines are pre-aggregated to a narrow row per key and set of
spans, and the wide row is built only after the last shuffle.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr, lit, stack, when

from tillsight.functions.periods import (
    ALL_TIME,
    MAX_DATE_RANGES,
    Period,
    DateRange,
    has_range_bit,
    bounding_range,
    date_range_bitmask,
)
from tillsight.operators.purchases import read_purchases
from tillsight.sources.warehouse import Warehouse

CUSTOMER_KEY = ("customer_id",)

# Up to this many measures, rows are too narrow for pre-aggregation to justify an extra shuffle.
FEW_MEASURES = 8

# Weeks are indexed from 1970 and stored as bitmaps, one per block of 64 weeks.
_WEEK_INDEX_SQL = "int(floor(unix_date(sale_date) / 7))"


@dataclass(frozen=True)
class Measure:
    """An aggregate over the purchases in a span. The same function merges partial results."""

    kind: str
    aggregate: str
    value: str
    span: DateRange

    @property
    def name(self) -> str:
        """The measure's column name in :func:`aggregate_wide`. Equal measures share a column."""
        return f"{self.kind}_{self.span.start}_{self.span.end}".replace("-", "")

    @property
    def counts_tickets(self) -> bool:
        """Whether the value is counted once per ticket instead of once per line."""
        return self.kind == "tickets"

    @property
    def counts_weeks(self) -> bool:
        """Whether the value is a bitmap of weeks whose set bits are counted."""
        return self.kind == "weeks"

    def over_lines(self) -> Column:
        """Aggregate purchase lines. Ticket counts are correct only when grouped by ticket."""
        aggregate = "max" if self.counts_tickets else self.aggregate
        condition = f"WHERE {self.span.condition()}"
        return expr(f"{aggregate}({self.value}) FILTER ({condition}) AS {self.name}")

    def merged(self) -> Column:
        """Merge the partial aggregates produced by :meth:`over_lines`."""
        return expr(f"{self.aggregate}({self.name}) AS {self.name}")


def revenue(span: DateRange = ALL_TIME) -> Measure:
    """Revenue in cents."""
    return Measure("cents", "sum", "cents", span)


def online_revenue(span: DateRange = ALL_TIME) -> Measure:
    """Revenue from online stores, in cents."""
    return Measure("online_cents", "sum", "online_cents", span)


def items(span: DateRange = ALL_TIME) -> Measure:
    """The total quantity purchased."""
    return Measure("items", "sum", "quantity", span)


def line_count(span: DateRange = ALL_TIME) -> Measure:
    """The number of purchase lines."""
    return Measure("lines", "sum", "1", span)


def online_line_count(span: DateRange = ALL_TIME) -> Measure:
    """The number of purchase lines from online stores."""
    return Measure("online_lines", "sum", "int(online)", span)


def distinct_ticket_count(span: DateRange = ALL_TIME) -> Measure:
    """The exact number of distinct (customer, transaction) pairs."""
    return Measure("tickets", "sum", "1", span)


def distinct_week_count(span: DateRange = ALL_TIME) -> Measure:
    """The exact number of distinct weeks with a purchase."""
    return Measure("weeks", "bit_or", f"shiftleft(1L, {_WEEK_INDEX_SQL} & 63)", span)


def first_date(span: DateRange = ALL_TIME) -> Measure:
    """The earliest purchase date."""
    return Measure("first_date", "min", "sale_date", span)


def last_date(span: DateRange = ALL_TIME) -> Measure:
    """The latest purchase date."""
    return Measure("last_date", "max", "sale_date", span)


def revenue_by_side(span: DateRange = ALL_TIME, prefix: str = "") -> dict[str, Measure]:
    """Return the measures that determine the channel class: ``cents`` and ``online_cents``."""
    return {
        f"{prefix}cents": revenue(span),
        f"{prefix}online_cents": online_revenue(span),
    }


def trade_totals(span: DateRange = ALL_TIME, prefix: str = "") -> dict[str, Measure]:
    """Return the base measures for the revenue KPIs: ``cents``, ``items`` and ``tickets``."""
    return {
        f"{prefix}{m.kind}": m
        for m in (revenue(span), items(span), distinct_ticket_count(span))
    }


RowLayout = Mapping[str, Measure | Column | str | int | date]


def collect_measures(layouts: Iterable[RowLayout]) -> list[Measure]:
    """Return the measures used in the given row layouts."""
    return [
        cell
        for layout in layouts
        for cell in layout.values()
        if isinstance(cell, Measure)
    ]


def aggregate_wide(
    source: Warehouse | DataFrame,
    measures: Iterable[Measure],
    keys: Sequence[str] = CUSTOMER_KEY,
) -> DataFrame:
    """Aggregate to one row per key, with a ``measure.name`` column for each measure.

    ``source`` is a DataFrame of purchases, or a warehouse from which only the required days are
    read. Every shuffle follows a partial aggregation, and tickets are deduplicated before they are
    aggregated per key, so a hot customer, such as a house card, is spread across all tasks.
    """
    unique_measures = list({measure.name: measure for measure in measures}.values())
    spans = list(dict.fromkeys(map(_get_measure_span, unique_measures)))
    lines = read_purchases(source, *spans) if isinstance(source, Warehouse) else source
    ticket_spans = [
        measure.span for measure in unique_measures if measure.counts_tickets
    ]
    if ticket_spans:
        # On days when no measure counts tickets, a customer's lines can collapse into one row.
        ticket_id = when(bounding_range(ticket_spans).covers(), col("transaction_id"))
        lines = lines.withColumn("transaction_id", ticket_id)
    is_wide = len(unique_measures) > FEW_MEASURES and 1 < len(spans) <= MAX_DATE_RANGES
    if is_wide or any(measure.counts_weeks for measure in unique_measures):
        return _aggregate_via_span_sets(lines, unique_measures, spans, keys)

    line_aggs = [measure.over_lines() for measure in unique_measures]
    if not ticket_spans:
        return lines.groupBy(*keys).agg(*line_aggs)
    per_ticket = lines.groupBy(*_ticket_keys(keys)).agg(*line_aggs)
    return per_ticket.groupBy(*keys).agg(
        *(measure.merged() for measure in unique_measures)
    )


def stack_layouts(
    wide_df: DataFrame, layouts: Sequence[RowLayout], keep: Sequence[str] = CUSTOMER_KEY
) -> DataFrame:
    """Unpivot each row into one row per layout. A cell is a measure, a column or a literal."""
    names = list(layouts[0])
    cells = [layout[name] for layout in layouts for name in names]
    values = [
        expr(cell.name) if isinstance(cell, Measure) else lit(cell) for cell in cells
    ]
    return wide_df.select(*keep, stack(lit(len(layouts)), *values).alias(*names))


def aggregate_measures(
    source: Warehouse | DataFrame,
    keys: Sequence[str] = CUSTOMER_KEY,
    **measures: Measure,
) -> DataFrame:
    """Aggregate to one row per key, aliasing each measure to its keyword name."""
    wide_df = aggregate_wide(source, measures.values(), keys)
    return wide_df.selectExpr(
        *keys, *(f"{m.name} AS {name}" for name, m in measures.items())
    )


def aggregate_stacked(
    source: Warehouse | DataFrame,
    layouts: Sequence[RowLayout],
    keys: Sequence[str] = CUSTOMER_KEY,
) -> DataFrame:
    """Return one row per key and layout, even if the key has no purchase in that layout's spans."""
    return stack_layouts(
        aggregate_wide(source, collect_measures(layouts), keys), layouts, keys
    )


def aggregate_by_period(
    source: Warehouse | DataFrame,
    periods: Sequence[Period],
    build_layout: Callable[[Period], RowLayout],
    keys: Sequence[str] = CUSTOMER_KEY,
) -> DataFrame:
    """Return one row per key and period, with ``year_code``, ``period`` and the layout's columns."""
    return aggregate_stacked(
        source, [{**period.labels, **build_layout(period)} for period in periods], keys
    )


def _get_measure_span(measure: Measure) -> DateRange:
    return DateRange(measure.span.start, measure.span.end)


def _ticket_keys(keys: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*keys, "customer_id", "transaction_id"]))


def _aggregate_via_span_sets(
    lines: DataFrame,
    measures: Sequence[Measure],
    spans: Sequence[DateRange],
    keys: Sequence[str],
) -> DataFrame:
    def aggregate_in_span(measure: Measure) -> Column:
        condition = f"WHERE {has_range_bit(spans.index(_get_measure_span(measure)))}"
        return expr(
            f"{measure.aggregate}({measure.kind}) FILTER ({condition}) AS {measure.name}"
        )

    def merge_week_blocks(measure: Measure) -> Column:
        week_count = F.sum(bit_count(measure.name)).alias(measure.name)
        return week_count if measure.counts_weeks else measure.merged()

    block_cols = (
        ["week_block"] if any(measure.counts_weeks for measure in measures) else []
    )
    lines = lines.withColumns(
        {
            "span_set": date_range_bitmask(spans),
            "week_block": expr(f"{_WEEK_INDEX_SQL} >> 6"),
        }
    )
    pre_aggregated = _pre_aggregate(lines, measures, keys, block_cols).repartition(
        *keys
    )
    wide_df = pre_aggregated.groupBy(*keys, *block_cols).agg(
        *map(aggregate_in_span, measures)
    )
    return (
        wide_df.groupBy(*keys).agg(*map(merge_week_blocks, measures))
        if block_cols
        else wide_df
    )


def _pre_aggregate(
    lines: DataFrame,
    measures: Sequence[Measure],
    keys: Sequence[str],
    block_cols: Sequence[str],
) -> DataFrame:
    """Aggregate to one row per key, week block and ``span_set``, with a column per measure kind.

    A line's amounts are assigned to the set of spans that contain it. A ticket may cover several
    days, so it is counted once, under the union of its lines' span sets.
    """
    kind_measures = {measure.kind: measure for measure in measures}.values()
    line_measures = [measure for measure in kind_measures if not measure.counts_tickets]
    span_set_keys = [*keys, *block_cols, "span_set"]
    if len(line_measures) == len(kind_measures):
        line_aggs = (
            expr(f"{m.aggregate}({m.value}) AS {m.kind}") for m in line_measures
        )
        return lines.groupBy(*span_set_keys).agg(*line_aggs)

    ticket_keys = _ticket_keys(keys)
    is_ticket = "grouping(span_set) = 1"
    line_aggs = (
        f"if({is_ticket}, null, {m.aggregate}({m.value})) AS {m.kind}"
        for m in line_measures
    )
    return (
        lines.groupingSets(
            [span_set_keys, ticket_keys], *ticket_keys, *block_cols, "span_set"
        )
        .agg(
            expr("bit_or(span_set) AS reached"),
            expr(f"if({is_ticket}, 1, null) AS tickets"),
            *map(expr, line_aggs),
        )
        .groupBy(*keys, *block_cols, expr("reached AS span_set"))
        .agg(*(expr(f"{m.aggregate}({m.kind}) AS {m.kind}") for m in kind_measures))
    )
