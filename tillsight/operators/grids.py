"""Dense grids that keep report rows with no sales, and running totals along a time axis."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    inline,
    lit,
    sequence,
    struct,
    transform,
)

from tillsight.functions.money import total, sum_if

Axis = Sequence | Column


def days(start: date, end: date, step: int = 1) -> Column:
    """Return an array of dates ``step`` days apart, from ``start`` to ``end`` inclusive."""
    if start > end:
        raise ValueError(f"The first day {start} lies after the last day {end}")
    offsets = sequence(lit(0), lit((end - start).days), lit(step))
    return transform(offsets, lambda offset: date_add(lit(start), offset))


def explode_axes(rows: DataFrame, **axes: Axis) -> DataFrame:
    """Repeat each row for every combination of axis values. Intended for a few small axes."""
    for name, values in axes.items():
        array = values if isinstance(values, Column) else lit(list(values))
        rows = rows.withColumn(name, explode(array))
    return rows


def build_grid(spark: SparkSession, **axes: Axis) -> DataFrame:
    """Build a DataFrame with one row for every combination of axis values."""
    return explode_axes(spark.range(0, 1, numPartitions=1), **axes).drop("id")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small literal DataFrame. Unlike ``createDataFrame``, this starts no Python worker."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in r.items())) for r in rows
    ]
    return build_grid(spark).select(inline(F.array(*structs)))


def group_on_grid(rows: DataFrame, grid: DataFrame) -> GroupedData:
    """Group rows by a grid's columns so that every cell of the grid has a group.

    Each cell adds a row of nulls, so count a column rather than using ``count(*)``.
    """
    return rows.unionByName(grid, allowMissingColumns=True).groupBy(*grid.columns)


def compute_running_totals(changes: DataFrame, axis: str, points: Column) -> DataFrame:
    """Compute running totals at each point of a time axis.

    A change applies to every point on or after its ``axis`` value. Every other column is returned
    as a running total, along with ``<column>_change`` for the changes at exactly that point. Changes
    are pre-aggregated per axis value, so later steps scale with the calendar, not the data volume.
    """
    columns = [column for column in changes.columns if column != axis]
    change_totals = changes.groupBy(col(axis).alias("_since")).agg(
        *(total(c).alias(c) for c in columns)
    )
    effective_changes = explode_axes(change_totals, **{axis: points}).filter(
        col("_since") <= col(axis)
    )
    is_new = col("_since") == col(axis)
    return group_on_grid(
        effective_changes, build_grid(changes.sparkSession, **{axis: points})
    ).agg(
        *(total(column).alias(column) for column in columns),
        *(sum_if(is_new, column).alias(f"{column}_change") for column in columns),
    )
