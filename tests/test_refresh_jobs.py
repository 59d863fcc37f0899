"""Tests for incremental refreshes: idempotency, failure recovery and partition pruning."""

from datetime import date
from decimal import Decimal

import pytest

from tests.compare import assert_matches_sql, collect_rows
from tests.sessions import collect_job_metrics
from tests.tables import (
    WEB,
    append_parquet_file,
    make_customer,
    make_feed_record,
    raw_line,
    make_sale,
)
from tillsight.dashboard import channel_by_period
from tillsight.plans import (
    activity_history_refresh,
    channel_snapshot_backfill,
    channel_weekly_upsert,
    daily_sales_refresh,
    dashboard_model_refresh,
    first_purchase_upsert,
    sales_feed_quarantine,
    weekly_kpi_refresh,
)
from tillsight.plans.channel_tables import get_class_table, get_snapshot_table
from tillsight.plans.daily_sales import APPLIED_FILES_SCHEMA, get_sales_table
from tillsight.plans.run_log import ReconciliationError
from tillsight.sources.feed import QUARANTINE_SCHEMA
from tillsight.sources.stored import KeyedTable, StoredTable
from tillsight.sources.warehouse import Warehouse


def test_incremental_feed_loads_match_full_load(spark, tables, awkward_rows, target):
    feed = awkward_rows["sales_feed"]
    source = tables(fact_sales=awkward_rows["fact_sales"][:120])
    for records in (feed[:150], feed[150:], []):
        append_parquet_file(source, "sales_feed", records)
        assert_matches_sql(
            daily_sales_refresh(spark, source, target), daily_sales_refresh, source
        )

    quarantine = KeyedTable(
        spark, f"{target}/quarantine", QUARANTINE_SCHEMA, ["feed_id"]
    )
    assert_matches_sql(quarantine.read(), sales_feed_quarantine, source)
    applied_files = KeyedTable(
        spark, f"{target}/applied_files", APPLIED_FILES_SCHEMA, ["file_name"]
    )
    assert collect_rows(applied_files.read(), "file_name", "records") == [
        (f"sales_{i}.csv", 100) for i in range(4)
    ]


@pytest.mark.parametrize("table", ["quarantine", "sales", "applied_files"])
def test_rerun_completes_interrupted_load(spark, tables, target, outage, table):
    unchanged, deleted, inserted = (
        make_sale(customer_id, "2020-11-03") for customer_id in (1, 2, 3)
    )
    raw_lines = [raw_line("D", deleted), raw_line("U", inserted), ""]
    source = tables(
        fact_sales=[unchanged, unchanged, deleted, deleted],
        sales_feed=[
            make_feed_record(feed_id, raw_line)
            for feed_id, raw_line in enumerate(raw_lines)
        ],
    )
    with outage(f"{target}/{table}"):
        daily_sales_refresh(spark, source, target)
    assert collect_rows(daily_sales_refresh(spark, source, target), "customer_id") == [
        (1,),
        (1,),
        (3,),
    ]


def test_correction_rewrites_only_affected_month_partitions(spark, tables, target):
    lines = [make_sale(1, day) for day in ("2020-09-30", "2020-10-31", "2020-11-01")]
    source = tables(fact_sales=lines)
    daily_sales_refresh(spark, source, target)
    before = get_sales_table(spark, target).parts()

    moved_line = raw_line("U", {**lines[1], "transaction_date_key": 20201102})
    feed_path = (
        f"{tables(sales_feed=[make_feed_record(1, moved_line)])}/sales_feed.parquet"
    )
    result_df = daily_sales_refresh(spark, source, target, feed_path)
    after = get_sales_table(spark, target).parts()
    assert collect_rows(result_df, "transaction_date_key") == [
        (20200930,),
        (20201101,),
        (20201102,),
    ]
    assert [month for month in before if after[month] != before[month]] == [
        "202010",
        "202011",
    ]


def test_late_arriving_file_does_not_overwrite_newer_correction(spark, tables, target):
    line = make_sale(1, "2020-12-01", "1.00")
    newer_record = make_feed_record(
        2, raw_line("U", {**line, "net_amount": "2.00"}), "sales_2.csv"
    )
    source = tables(sales_feed=[newer_record])
    daily_sales_refresh(spark, source, target)
    append_parquet_file(
        source, "sales_feed", [make_feed_record(1, raw_line("U", line), "sales_1.csv")]
    )
    assert collect_rows(daily_sales_refresh(spark, source, target), "net_amount") == [
        (Decimal("2.00"),)
    ]


def test_feed_revalidation_overwrites_accepted_and_rejected_tables(
    spark, awkward_tables, target
):
    for _ in range(2):
        rejected_df = sales_feed_quarantine(spark, awkward_tables, target)
    accepted_df = StoredTable(spark, f"{target}/accepted").read()
    feed_ids = collect_rows(accepted_df, "feed_id") + collect_rows(
        rejected_df, "feed_id"
    )
    assert sorted(feed_ids) == collect_rows(
        Warehouse(spark, awkward_tables).feed, "feed_id"
    )


def test_interrupted_backfill_resumes_with_missing_dates(
    spark, awkward_tables, target, outage
):
    with outage(target, write=2):
        channel_snapshot_backfill(
            spark, awkward_tables, target=target, dates_per_scan=5
        )
    committed_partitions = get_snapshot_table(spark, target).parts()
    assert len(committed_partitions) == 5

    result_df = channel_snapshot_backfill(spark, awkward_tables, target=target)
    assert_matches_sql(result_df, channel_snapshot_backfill, awkward_tables)
    assert (
        committed_partitions.items() < get_snapshot_table(spark, target).parts().items()
    )


def test_recompute_overwrites_only_requested_snapshot(spark, tables, target):
    january = date(2020, 1, 31)
    february = date(2020, 2, 29)
    source = tables(fact_sales=[make_sale(1, "2020-01-10")])
    channel_snapshot_backfill(spark, source, january, february, target)
    append_parquet_file(
        source, "fact_sales", [make_sale(1, "2020-01-11", store_id=WEB)]
    )
    channel_snapshot_backfill(spark, source, february, february, target, recompute=True)
    stored_df = get_snapshot_table(spark, target).read()
    assert collect_rows(stored_df, "run_date", "channel_ytd") == [
        (january, "Offline"),
        (february, "Omni"),
    ]


def test_channel_upsert_matches_full_refresh(spark, awkward_tables, target, outage):
    with outage(target, write=2):
        channel_weekly_upsert(spark, awkward_tables, target=target)
    changes_df = channel_weekly_upsert(spark, awkward_tables, target=target)
    assert_matches_sql(changes_df, channel_weekly_upsert, awkward_tables)

    table = get_class_table(spark, target)
    expected = collect_rows(channel_by_period(spark, awkward_tables))
    assert collect_rows(table.read()) == expected
    table.merge(changes_df.selectExpr("*", "action = 'delete' AS is_deleted"))
    assert collect_rows(table.read()) == expected
    assert (
        collect_rows(channel_weekly_upsert(spark, awkward_tables, target=target)) == []
    )


def test_first_purchase_upsert_is_idempotent(spark, awkward_tables, target, outage):
    with outage(target, write=2):
        first_purchase_upsert(spark, awkward_tables, target)
    first_run_df = first_purchase_upsert(spark, awkward_tables, target)
    assert_matches_sql(first_run_df, first_purchase_upsert, awkward_tables)
    second_run_df = first_purchase_upsert(spark, awkward_tables, target)
    assert collect_rows(second_run_df) == [
        (*row[:-1], "keep") for row in collect_rows(first_run_df)
    ]


def test_star_view_with_join_fanout_is_not_published(spark, tables, target):
    source = tables(
        fact_sales=[make_sale(1, "2020-01-10")], dim_customer=[make_customer(1)]
    )
    dashboard_model_refresh(spark, source, target, view="star")
    append_parquet_file(source, "dim_customer", [make_customer(1)])
    with pytest.raises(ReconciliationError):
        dashboard_model_refresh(spark, source, target, view="star")
    assert StoredTable(spark, target).read().count() == spark.table("star").count() == 1


def test_history_rerun_does_not_duplicate_months(spark, awkward_tables, target, outage):
    with outage(target, after_commit=True):
        activity_history_refresh(spark, awkward_tables, target)
    activity_history_refresh(spark, awkward_tables, target)
    stored_df = StoredTable(spark, target).read()
    assert_matches_sql(stored_df, activity_history_refresh, awkward_tables)


@pytest.mark.parametrize("by_day", [False, True])
def test_history_applies_late_inserts_date_changes_and_deletes(
    spark, tables, target, by_day
):
    days = ("2019-01-10", "2020-03-10", "2020-04-10", "2020-04-11", "2020-06-10")
    unchanged, deleted, moved, *_ = lines = [make_sale(1, day) for day in days]
    source = tables(fact_sales=lines)
    history_path = f"{target}/history"
    daily_sales_refresh(spark, source, target, by_day=by_day)
    activity_history_refresh(spark, source, history_path, sales_table=target)

    changes = [("D", deleted), ("U", {**moved, "transaction_date_key": 20200501})]
    changes += [("U", make_sale(2, "2020-02-11"))]
    append_parquet_file(
        source,
        "sales_feed",
        [make_feed_record(i, raw_line(*change)) for i, change in enumerate(changes)],
    )
    updated_warehouse = Warehouse(spark, source).with_tables(
        fact_sales=daily_sales_refresh(spark, source, target)
    )
    metrics = collect_job_metrics(
        activity_history_refresh, spark, source, history_path, None, target
    )
    expected_df = activity_history_refresh(spark, updated_warehouse)
    assert collect_rows(StoredTable(spark, history_path).read()) == collect_rows(
        expected_df
    )
    assert not metrics.rows_scanned(f"part={unchanged['transaction_date_key'] // 100}")


def test_incremental_load_scans_and_rewrites_only_affected_partitions(
    spark, huge, tables, target
):
    lines = [
        make_sale(1, f"2020-11-{day}", transaction_id=day * 1000)
        for day in range(10, 20)
    ]
    source = tables(fact_sales=lines, sales_feed=[make_feed_record(0, "")])
    append_parquet_file(
        source,
        "sales_feed",
        [make_feed_record(feed_id, "") for feed_id in range(1, 100)],
    )
    daily_sales_refresh(spark, source, target, by_day=True)
    before = get_sales_table(spark, target).parts()

    moved_line = raw_line("U", {**lines[2], "transaction_date_key": 20201115})
    append_parquet_file(
        source, "sales_feed", [make_feed_record(100, moved_line, "sales_2.csv")]
    )
    metrics = collect_job_metrics(daily_sales_refresh, spark, source, target)
    after = get_sales_table(spark, target).parts()
    assert [day for day in before if after[day] != before[day]] == [
        "20201112",
        "20201115",
    ]
    assert [day for day in before if metrics.rows_scanned(f"part={day}")] == [
        "20201112",
        "20201115",
    ]
    assert max(metrics.rows_scanned("sales_feed")) == 1
    assert_matches_sql(
        get_sales_table(spark, target).read(), daily_sales_refresh, source
    )


def test_customer_master_syncs_source_changes(spark, tables, target):
    sales = [make_sale(customer_id, "2020-03-10") for customer_id in (1, 2, 3)]
    customers = [
        make_customer(1, "2020-05-01"),
        make_customer(2, "2020-05-01"),
        make_customer(6),
    ]
    first_purchase_upsert(
        spark, tables(fact_sales=sales, dim_customer=customers), target
    )

    customers = [
        customers[0],
        {**customers[1], "data_source": "LEGACY"},
        make_customer(3, "2020-03-10"),
    ]
    customers += [make_customer(4, "2020-10-01"), make_customer(5)]
    source = tables(
        fact_sales=[*sales, make_sale(4, "2020-10-01")], dim_customer=customers
    )
    master_df = first_purchase_upsert(spark, source, target)
    assert collect_rows(master_df.drop("first_purchase_date")) == [
        (1, 20200310, "MAIN", "keep"),
        (2, 20200310, "LEGACY", "update"),
        (3, 20200310, "MAIN", "keep"),
        (4, 20201001, "MAIN", "keep"),
        (5, None, "MAIN", "keep"),
    ]
    kpis_df = weekly_kpi_refresh(
        spark, Warehouse(spark, source).with_tables(dim_customer=master_df)
    )
    assert collect_rows(kpis_df.filter("is_valid_new_customer = 1"), "customer_id") == [
        (1,),
        (3,),
        (4,),
    ]


def test_load_writes_one_file_per_partition_and_compacts_small_files(
    spark, tables, target, monkeypatch
):
    source = tables()
    for customer_id in (1, 2, 3):
        append_parquet_file(
            source,
            "fact_sales",
            [
                make_sale(customer_id, "2020-10-05"),
                make_sale(customer_id, "2020-11-05"),
            ],
        )
    assert len(daily_sales_refresh(spark, source, target).inputFiles()) == 2

    monkeypatch.setattr("tillsight.plans.daily_sales.SMALL_FILES_PER_PART", 1)
    for batch_id, expected_file_count in enumerate((3, 2)):
        late_line = raw_line("U", make_sale(4, "2020-11-06"))
        append_parquet_file(
            source,
            "sales_feed",
            [make_feed_record(batch_id, late_line, f"sales_{batch_id}.csv")],
        )
        stored_df = daily_sales_refresh(spark, source, target)
        assert len(stored_df.inputFiles()) == expected_file_count
    assert_matches_sql(stored_df, daily_sales_refresh, source)
