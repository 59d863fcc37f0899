"""Exact distinct customer and ticket counts for several groupings, without duplicating lines.

Distinct counts are not additive from stores to regions, so a cube normally replicates every line
for each grouping. Instead, each grouping flags one row per ticket and one row per customer in each
of its groups. The flags are additive, like revenue.

The latest row is flagged. It falls in a period if and only if any of the rows does, provided that
all periods end on the same day.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, when, xxhash64

from tillsight.functions.periods import ALL_TIME, Period, disjoint_range_start
from tillsight.operators.joins import NO_HOT_KEYS, HotKeys, get_shuffle_partitions
from tillsight.operators.totals import (
    CUSTOMER_KEY,
    Measure,
    items,
    revenue_by_side,
    stack_layouts,
    aggregate_measures,
)

Groupings = Mapping[str, Sequence[str]]

TICKET_KEY = ("transaction_id", "customer_id")

_SALTED_CUSTOMER_KEY = ("customer_id", "_salt")
_COUNT_COLUMNS = ("active", "tickets")


def build_flagged_customer_cells(
    lines: DataFrame,
    groupings: Groupings,
    periods: Sequence[Period],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute totals and flags per customer and cell, partitioned by customer.

    A cell is a combination of all grouping columns and a disjoint date range. Every line must fall
    in one of the periods. Lines are aggregated per ticket and then per customer, so a window over
    either has at most one row per cell. This takes four shuffles.

    Passing ``hot``, the hot keys for ``customer_id`` and ``TICKET_KEY``, reduces that to two unless
    a ticket is hot. Whole tickets are then shuffled directly to a task, where their lines are
    flagged and aggregated. A hot customer, such as a house card, thus has at most one row per cell
    and task.
    """
    cell_cols = [*_grouping_columns(groupings), "sale_date"]
    amounts = {**revenue_by_side(), "items": items()}
    flag_cols = [f"tickets_{level}" for level in groupings]
    binned_lines = lines.withColumn("sale_date", disjoint_range_start(periods))
    if hot is None or hot.hashes(TICKET_KEY):
        ticket_cells = aggregate_measures(
            binned_lines, [*TICKET_KEY, *cell_cols], **amounts
        ).repartition(*TICKET_KEY)
        cells = (
            _flag_latest_rows(ticket_cells, TICKET_KEY, groupings, periods, "tickets")
            .groupBy(*CUSTOMER_KEY, *cell_cols)
            .agg(*(F.sum(name).alias(name) for name in (*amounts, *flag_cols)))
        )
    else:
        salted = _repartition_with_salt(binned_lines, hot)
        flagged = _flag_latest_rows(
            salted,
            [*_SALTED_CUSTOMER_KEY, "transaction_id"],
            groupings,
            periods,
            "tickets",
        )
        counts = {name: Measure(name, "sum", name, ALL_TIME) for name in flag_cols}
        cells = aggregate_measures(
            flagged, [*_SALTED_CUSTOMER_KEY, *cell_cols], **amounts, **counts
        )
    return _flag_latest_rows(
        cells.repartition(*CUSTOMER_KEY), CUSTOMER_KEY, groupings, periods, "active"
    )


def roll_up_by_level(
    cells: DataFrame, groupings: Groupings, keys: Sequence[str]
) -> DataFrame:
    """Sum flagged cells per key and repeat the small result for each grouping, named in ``level``.

    Attributes that are not part of a grouping are null. Callers should sum ``active``, ``tickets``,
    ``items`` and ``cents`` per level and group.
    """
    attributes = _grouping_columns(groupings)
    sum_cols = [
        "cents",
        "items",
        *(f"{count}_{level}" for count in _COUNT_COLUMNS for level in groupings),
    ]
    layouts = [
        {
            "level": level,
            **{name: when(lit(name in level_cols), col(name)) for name in attributes},
            **{count: col(f"{count}_{level}") for count in _COUNT_COLUMNS},
        }
        for level, level_cols in groupings.items()
    ]
    totals = cells.groupBy(*keys, *attributes).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    return stack_layouts(totals, layouts, keep=[*keys, "items", "cents"])


def _grouping_columns(groupings: Groupings) -> list[str]:
    return list(
        dict.fromkeys(name for level_cols in groupings.values() for name in level_cols)
    )


def _repartition_with_salt(lines: DataFrame, hot: HotKeys) -> DataFrame:
    """Repartition lines by customer, salting hot customers by ticket across all partitions.

    If the lines were not sampled for hot keys, every customer is salted.
    """
    num_salts = lit(get_shuffle_partitions(lines))
    if hot is not NO_HOT_KEYS:
        num_salts = when(hot.is_frequent(CUSTOMER_KEY), num_salts).otherwise(1)
    salt = pmod(xxhash64("transaction_id"), num_salts)
    return lines.repartition(*CUSTOMER_KEY, salt).withColumn("_salt", salt)


def _flag_latest_rows(
    df: DataFrame,
    entity_key: Sequence[str],
    groupings: Groupings,
    periods: Sequence[Period],
    flag_prefix: str,
) -> DataFrame:
    """Flag one row per entity in each group, processing groupings from coarsest to finest.

    With a single period, any row can be flagged. Each grouping then reuses the previous sort order
    as far as possible to avoid an extra sort.
    """
    columns = [*_grouping_columns(groupings), "sale_date"]
    for level, level_cols in sorted(
        groupings.items(), key=lambda grouping: len(grouping[1])
    ):
        group_cols = [name for name in columns if name in level_cols]
        other_cols = [name for name in columns if name not in level_cols]
        order_by = other_cols if len(periods) == 1 else [desc("sale_date")]
        is_first = (
            row_number().over(
                Window.partitionBy(*entity_key, *group_cols).orderBy(*order_by)
            )
            == 1
        )
        df = df.withColumn(f"{flag_prefix}_{level}", is_first.cast("int"))
        columns = group_cols + other_cols
    return df
