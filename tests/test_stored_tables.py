"""Tests for persisted result tables that survive job interruptions."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.compare import collect_rows
from tillsight.plans.run_log import ReconciliationError
from tillsight.sources.stored import BatchLog, KeyedTable, PartitionedTable, StoredTable

KEY_VALUE_SCHEMA = {"key": "bigint", "value": "string"}


def make_key_value_df(spark, values, columns="key, value"):
    return spark.sql(f"FROM VALUES {values} AS pairs({columns})")


def test_unwritten_table_reads_as_empty_only_with_declared_schema(spark, target):
    assert collect_rows(StoredTable(spark, target, KEY_VALUE_SCHEMA).read()) == []
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, target).read()


def test_replace_supports_self_referencing_query(spark, target):
    table = StoredTable(spark, target)
    original_df = table.replace(spark.range(3))
    old_folders = table.folders()
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert collect_rows(StoredTable(spark, target).read()) == [(10,), (11,), (12,)]
    assert collect_rows(original_df) == [(0,), (1,), (2,)]
    assert table.superseded() == old_folders


def test_failed_verification_does_not_commit_rows(spark, target):
    def fail_verification(written_df):
        raise ReconciliationError(f"{written_df.count()} rows")

    table = StoredTable(spark, target)
    table.replace(spark.range(1))
    with pytest.raises(ReconciliationError, match="5 rows"):
        table.replace(spark.range(5), verify=fail_verification)
    assert collect_rows(table.read()) == [(0,)]
    assert table.superseded() == []
    table.replace(spark.range(2))
    assert len(table.superseded()) == 2


def test_replace_preserves_unrelated_files_in_target(spark, tmp_path):
    unrelated_file = Path(tmp_path, "note.txt")
    unrelated_file.write_text("keep")
    StoredTable(spark, str(tmp_path)).replace(spark.range(1))
    assert unrelated_file.read_text() == "keep"


def test_partitions_are_overwritten_and_cleared_independently(spark, target):
    table = PartitionedTable(spark, target, KEY_VALUE_SCHEMA)
    table.write_parts(
        make_key_value_df(spark, "(1, 'a'), (2, 'b'), (3, 'c')"), col("key")
    )
    table.write_parts(
        make_key_value_df(spark, "(2, 'new')"), col("key"), names=["2", "3"]
    )
    assert collect_rows(table.read()) == [(1, "a"), (2, "new")]
    assert collect_rows(table.read_parts(["3", "4"])) == []
    assert table.superseded() == []


@pytest.mark.parametrize("max_merges", [1, 8])
def test_merges_apply_in_order_with_or_without_compaction(spark, target, max_merges):
    table = KeyedTable(spark, target, KEY_VALUE_SCHEMA, ["key"], max_merges)
    for changes in (
        "(1, 'a', false), (2, 'b', false), (null, 'c', false), (9, 'never', true)",
        "(1, null, true), (2, 'changed', false), (3, 'd', false)",
        "(1, 'back', false), (3, null, true)",
        "(null, 'changed', false)",
    ):
        table.merge(make_key_value_df(spark, changes, "key, value, is_deleted"))
    assert collect_rows(table.read()) == [
        (None, "changed"),
        (1, "back"),
        (2, "changed"),
    ]
    assert len(table.folders()) <= max_merges + 1


def test_change_history_is_available_until_compaction(spark, target):
    table = KeyedTable(spark, target, KEY_VALUE_SCHEMA, ["key"], max_merges=2)
    for changes in ("(1, 'a', false)", "(2, 'b', false)", "(1, null, true)"):
        table.merge(make_key_value_df(spark, changes, "key, value, is_deleted"))
    assert table.changes_after(0) is None
    assert [collect_rows(table.changes_after(v), "key") for v in (1, 2, 3)] == [
        [(1,), (2,)],
        [(1,)],
        [],
    ]
    table.merge(make_key_value_df(spark, "(3, 'c')"))
    assert table.changes_after(3) is None


def test_batch_append_is_idempotent_across_compaction(spark, target, monkeypatch):
    monkeypatch.setattr("tillsight.sources.stored.BATCHES_PER_PACK", 2)
    table = BatchLog(spark, target, KEY_VALUE_SCHEMA)
    for batch_id in (0, 1, 1, 2, 2, 3, 4, 4):
        assert collect_rows(
            table.append(make_key_value_df(spark, f"({batch_id}, 'a')"), batch_id)
        ) == [(batch_id, "a")]
    assert collect_rows(table.read()) == [(batch_id, "a") for batch_id in range(5)]
    assert (len(table.folders()), len(table.superseded())) == (3, 4)


def test_batch_merge_is_idempotent_across_compaction(spark, target):
    table = KeyedTable(spark, target, KEY_VALUE_SCHEMA, ["key"], max_merges=1)
    for batch_id in range(3):
        for value in ("first", "again"):
            table.merge(make_key_value_df(spark, f"({batch_id}, '{value}')"), batch_id)
    assert collect_rows(table.read(), "value") == [("first",)] * 3


def test_large_table_is_rewritten_only_for_large_changes(spark, target):
    def make_hashed_df(start, end, salt):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "id AS key", f"sha1(concat(id, '{salt}')) AS value"
        )

    table = KeyedTable(spark, target, KEY_VALUE_SCHEMA, ["key"], max_merges=3)
    table.merge(make_hashed_df(0, 20_000, "old"))
    (base_folder,) = table.folders()
    for batch_id in range(20):
        change = f"({batch_id}, 'new', {batch_id % 2 == 0})"
        table.merge(
            make_key_value_df(spark, change, "key, value, is_deleted"), batch_id
        )
        assert table.folders()[0] == base_folder and len(table.folders()) <= 4
    reopened = KeyedTable(spark, target, KEY_VALUE_SCHEMA, ["key"], max_merges=1)
    assert collect_rows(reopened.read("key < 20")) == [
        (key, "new") for key in range(1, 20, 2)
    ]

    reopened.merge(make_hashed_df(20, 20_000, "new"))
    assert len(table.folders()) == 1
    assert table.read().count() == 19_990
