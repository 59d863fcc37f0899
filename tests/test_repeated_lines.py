"""Tests for duplicate sales line detection: shuffle size, hash collisions and partition size."""

from tests.compare import collect_rows
from tests.sessions import configured, inspecting_actions, collect_job_metrics
from tests.tables import make_sale
from tillsight.quality import repeated_sales_lines


def test_avoids_shuffling_full_rows_for_unique_lines(spark, tables):
    lines = [
        make_sale(customer_id, "2020-03-10", transaction_id=customer_id)
        for customer_id in range(500)
    ]
    source = tables(fact_sales=[*lines, lines[7]])
    metrics = collect_job_metrics(lambda: repeated_sales_lines(spark, source).collect())
    assert max(metrics.rows_shuffled("net_amount")) < 10


def test_hash_collisions_are_not_reported_as_duplicates(spark, tables):
    # Spark's hash skips nulls, so these two lines hash to the same value.
    line = make_sale(
        1, "2020-03-10", None, "A", product_id=None, quantity=None, data_source=None
    )
    colliding_line = {**line, "store_id": None, "data_source": "A"}
    duplicates_df = repeated_sales_lines(
        spark, tables(fact_sales=[line, line, colliding_line])
    )
    assert collect_rows(duplicates_df, "store_id", "copies", "excess_amount") == [
        ("A", 2, None)
    ]


def test_max_partition_bytes_is_lowered_during_count_then_restored(spark, empty_tables):
    config_key = "spark.sql.files.maxPartitionBytes"
    observed_values = set()
    with configured(spark, {config_key: "1g"}):
        with inspecting_actions(
            lambda df: observed_values.add(spark.conf.get(config_key))
        ):
            repeated_sales_lines(spark, empty_tables)
        assert observed_values == {str(16 << 20)}
        assert spark.conf.get(config_key) == "1g"
