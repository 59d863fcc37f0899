"""Row-level change detection between two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tillsight.sources.stored import DELETED_COLUMN


def compute_row_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per inserted, updated or deleted key, ready to merge into a keyed table.

    The result has the key, the new values (null for a delete), ``action``, ``is_deleted``, and the
    previous values in the ``old`` struct. Keys must not be null. Value comparison is null-safe.
    """
    values = struct(*(column for column in new_df.columns if column not in keys))
    joined = old_df.select(*keys, values.alias("old")).join(
        new_df.select(*keys, values.alias("new")), list(keys), "full"
    )
    is_deleted = col("new").isNull()
    action = (
        when(col("old").isNull(), "insert")
        .when(is_deleted, "delete")
        .otherwise("update")
    )
    return joined.filter(~col("old").eqNullSafe(col("new"))).select(
        *keys, "new.*", action.alias("action"), is_deleted.alias(DELETED_COLUMN), "old"
    )
