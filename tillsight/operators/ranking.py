"""Exact ranks and percentiles within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from tillsight.functions import ColumnOrName
from tillsight.sources.scratch import materialize


def with_positions(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight: str | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    A window over a whole group would sort it in one task. Instead, the rows are range-partitioned,
    numbered within each partition, and offset by the sizes of the preceding partitions. The
    partitions are materialized because their bounds would change on recomputation.

    Args:
        df: The rows to number.
        group_by: The grouping columns, which must not contain nulls.
        order_by: A sort order without ties within a group.
        weight: A column holding the number of rows that each row represents. The position is then
            that of the last represented row.
    """
    row_count = F.sum(weight or lit(1))
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_by)
    offsets = (
        partitioned.groupBy(*group_by, "_range")
        .agg(row_count.alias("_size"))
        .select(
            *group_by,
            "_range",
            (F.sum("_size").over(group_window.orderBy("_range")) - col("_size")).alias(
                "_offset"
            ),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    running_window = (
        Window.partitionBy(*group_by, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(offsets, [*group_by, "_range"])
        .withColumn("position", col("_offset") + row_count.over(running_window))
        .select(*df.columns, "position", "group_size")
    )


def compute_cumulative_counts(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``occurrences``, ``position`` and ``group_size`` per group and distinct value.

    ``position`` is the number of rows in the group at or below the value.
    """
    counts = df.groupBy(*group_by, value_col).agg(count("*").alias("occurrences"))
    return with_positions(counts, group_by, [value_col], weight="occurrences")


def exact_percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value with at least ``percent`` percent of the rows at or below it.

    Use as an aggregate over the output of :func:`compute_cumulative_counts`.
    """
    return F.min(
        when(col("position") * 100 >= col("group_size") * percent, col(value_col))
    )
