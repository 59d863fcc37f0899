"""Tests for streaming jobs across multiple micro-batches and restarts."""

import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.compare import assert_matches_sql, collect_rows
from tests.sessions import configured, inspecting_actions, get_physical_plan
from tests.tables import (
    append_parquet_file,
    make_card,
    make_customer,
    make_feed_record,
    raw_line,
    make_sale,
)
from tillsight.sources.schemas import SALES_LINE_SCHEMA
from tillsight.sources.stored import BatchLog
from tillsight.streaming import (
    runner,
    stream_card_exclusions,
    stream_channel_state,
    stream_daily_sales,
    stream_deduplicated_sales,
    stream_feed_upsert,
    stream_new_customer_validation,
    stream_reactivations,
)
from tillsight.streaming.sales import LINE_SORT_SETTINGS

# Each stream's source table and the output table it writes last in a micro-batch.
STREAMS = {
    stream_card_exclusions: ("customer_cards", "repeated_cards"),
    stream_channel_state: ("fact_sales", "classes"),
    stream_daily_sales: ("fact_sales", "daily"),
    stream_deduplicated_sales: ("fact_sales", "lines"),
    stream_feed_upsert: ("sales_feed", "lines"),
    stream_new_customer_validation: ("fact_sales", "status"),
    stream_reactivations: ("fact_sales", "spells"),
}


@pytest.fixture(autouse=True)
def few_state_stores_and_early_packing(spark, monkeypatch):
    monkeypatch.setattr("tillsight.sources.stored.BATCHES_PER_PACK", 2)
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize("job", STREAMS)
def test_result_is_independent_of_order_batching_and_restarts(
    spark, tables, awkward_rows, target, outage, job
):
    input_table, output_table = STREAMS[job]
    shuffled_rows = random.Random(5).sample(
        awkward_rows[input_table], len(awkward_rows[input_table])
    )
    source = tables(**{**awkward_rows, input_table: shuffled_rows[0::3]})
    append_parquet_file(source, input_table, shuffled_rows[1::3])

    with outage(f"{target}/{output_table}", write=2):
        job(spark, source, target, files_per_batch=1)
    with outage(f"{target}/{output_table}", after_commit=True):
        job(spark, source, target, files_per_batch=1)
    append_parquet_file(source, input_table, shuffled_rows[2::3])
    assert_matches_sql(job(spark, source, target), job, source)


def test_late_sales_retract_one_reactivation_and_create_another(spark, tables, target):
    source = tables(fact_sales=[make_sale(1, "2018-01-10"), make_sale(1, "2019-06-01")])
    assert collect_rows(
        stream_reactivations(spark, source, target), "dormant_days"
    ) == [(507,)]
    append_parquet_file(
        source, "fact_sales", [make_sale(1, "2018-06-01"), make_sale(1, "2016-02-29")]
    )
    actual = collect_rows(
        stream_reactivations(spark, source, target), "previous_date", "comeback_date"
    )
    assert actual == [(date(2016, 2, 29), date(2018, 1, 10))]


def test_late_return_disqualifies_new_customer(spark, tables, target):
    line = make_sale(1, "2020-03-10", "20.00")
    source = tables(fact_sales=[line], dim_customer=[make_customer(1, "2020-03-10")])
    assert stream_new_customer_validation(spark, source, target).first().is_qualified
    refund = make_sale(1, "2020-07-31", "-0.01", transaction_id=line["transaction_id"])
    append_parquet_file(source, "fact_sales", [refund])
    assert (
        not stream_new_customer_validation(spark, source, target).first().is_qualified
    )


def test_card_exclusion_moves_to_highest_customer_id(spark, tables, target):
    source = tables(customer_cards=[make_card(None, 1), make_card(None, 2)])
    assert collect_rows(stream_card_exclusions(spark, source, target)) == [(2, 1, 2)]
    append_parquet_file(source, "customer_cards", [make_card(None, 3)])
    assert collect_rows(stream_card_exclusions(spark, source, target)) == [(3, 1, 3)]


def test_stale_upsert_does_not_restore_deleted_line(spark, tables, target):
    line = make_sale(1, "2020-12-01")
    source = tables(
        sales_feed=[make_feed_record(5, raw_line("D", line)), make_feed_record(6, "")]
    )
    stream_feed_upsert(spark, source, target)
    append_parquet_file(
        source,
        "sales_feed",
        [make_feed_record(4, raw_line("U", line)), make_feed_record(7, None)],
    )
    assert collect_rows(
        stream_feed_upsert(spark, source, target), "action", "versions"
    ) == [("D", 2)]
    assert collect_rows(BatchLog(spark, f"{target}/quarantine").read(), "feed_id") == [
        (6,),
        (7,),
    ]


def test_deduplicates_when_batch_dates_exceed_max_listed_values(
    spark, tables, awkward_rows, target, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_LISTED_VALUES", 3)
    source = tables(fact_sales=awkward_rows["fact_sales"])
    append_parquet_file(source, "fact_sales", awkward_rows["fact_sales"])
    result = stream_deduplicated_sales(spark, source, target, files_per_batch=1)
    assert_matches_sql(result, stream_deduplicated_sales, source)


def run_and_get_last_batch_plan(spark, source, target):
    """Run the deduplication stream and return the physical plan of its last batch write."""
    plans = []
    with inspecting_actions(lambda df: plans.append(get_physical_plan(df))):
        stream_deduplicated_sales(spark, source, target)
    return plans[-1]


def test_plan_sorts_once_per_stage_and_deduplicates_before_shuffle(
    spark, tables, target
):
    source = tables()
    for _ in range(2):
        append_parquet_file(source, "fact_sales", [make_sale(1, "2020-12-01")])
        plan = run_and_get_last_batch_plan(spark, source, target)
        after_shuffle, before_shuffle = plan.split("Exchange")
        assert "Aggregate" not in plan
        assert after_shuffle.count("Sort [") == before_shuffle.count("Sort [") == 1
        assert "WindowGroupLimit" in before_shuffle


def test_shuffle_partitions_scale_with_row_count(spark, tables, target, monkeypatch):
    monkeypatch.setitem(
        LINE_SORT_SETTINGS, "spark.sql.files.maxPartitionBytes", 100_000
    )
    monkeypatch.setattr("tillsight.streaming.sales.LINES_PER_SORT", 1)
    source = tables(fact_sales=[make_sale(1, "2020-12-01")])
    original_conf = spark.conf.getAll

    def run_and_count_partitions(*days):
        for day in days:
            append_parquet_file(source, "fact_sales", [make_sale(1, day)])
        plan = run_and_get_last_batch_plan(spark, source, target)
        return int(re.search(r"hashpartitioning\(.*, (\d+)\)", plan)[1])

    original_sort_conf = {key: spark.conf.get(key) for key in LINE_SORT_SETTINGS}
    assert run_and_count_partitions(*["2020-12-01"] * 4) == 5
    assert run_and_count_partitions("2020-12-01") == 6
    assert run_and_count_partitions("2020-12-02") == 2
    assert spark.conf.getAll == original_conf | original_sort_conf


def test_deduplication_uses_exact_null_safe_equality(spark, tables, target):
    line = make_sale(1, "2020-12-01", None, None)
    overrides = [
        {},
        {"store_id": ""},
        {"data_source": "MAIN "},
        dict.fromkeys(SALES_LINE_SCHEMA),
    ]
    lines = [{**line, **override} for override in overrides]
    source = tables()
    assert stream_deduplicated_sales(spark, source, target).count() == 0
    for batch_rows, expected_count in ((lines[1:] * 2, 3), (lines * 2, 4)):
        append_parquet_file(source, "fact_sales", batch_rows)
        result = stream_deduplicated_sales(spark, source, target)
        assert result.count() == expected_count
    assert_matches_sql(result, stream_deduplicated_sales, source)


def test_running_stream_picks_up_new_files(spark, tables, target):
    source = tables()
    output_table = BatchLog(spark, f"{target}/lines", SALES_LINE_SCHEMA)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_deduplicated_sales, spark, source, target, every="1 second"
        )
        try:
            wait_until(output_table.exists)
            append_parquet_file(source, "fact_sales", [make_sale(1, "2020-12-01")] * 2)
            wait_until(lambda: len(output_table.folders()) == 2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().count() == 1


def wait_until(condition, timeout_seconds=60):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)
