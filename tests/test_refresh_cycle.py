"""Test a three-week refresh cycle with injected failures against hand-computed results."""

from contextlib import nullcontext
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_matches_sql, collect_rows
from tests.sessions import ExecutionMetrics, as_if_huge, get_physical_plan
from tests.tables import (
    WEB,
    append_parquet_file,
    make_customer,
    make_feed_record,
    raw_line,
    make_sale,
)
from tillsight.functions.periods import get_current_and_prior_periods
from tillsight.operators.channel_classes import (
    compute_channel_classes,
    known_windows,
    regular_windows,
)
from tillsight.operators.first_season import (
    FIRST_SEASON_LINE_SCHEMA,
    get_first_season_lines,
)
from tillsight.plans import (
    activity_history_refresh,
    daily_sales_refresh,
    first_purchase_upsert,
    scheduled_refresh_cycle,
)
from tillsight.plans.customer_master import get_master_table
from tillsight.plans.daily_sales import get_sales_table
from tillsight.plans.first_season_table import FirstSeasonTable
from tillsight.sources.stored import StoredTable
from tillsight.sources.warehouse import Warehouse

SUNDAYS = [date(2020, 12, day) for day in (6, 13, 20)]


def make_cdc_record(feed_id, day, hour, action, line):
    record = make_feed_record(feed_id, raw_line(action, line), f"sales_{day}.csv")
    return {**record, "received_at": datetime(2020, 12, day, hour, tzinfo=UTC)}


def test_refresh_cycle_resumes_after_failures(spark, tables, target, outage):
    only_purchase = make_sale(2, "2020-06-01", "30.00")
    new_customer_sale = make_sale(3, "2020-12-05", "10.00")
    source = tables(
        fact_sales=[make_sale(1, "2020-03-01", "25.00"), only_purchase],
        dim_customer=[make_customer(1, "2020-03-01"), make_customer(2, "2020-07-01")],
        sales_feed=[
            make_cdc_record(1, 7, 5, "U", new_customer_sale),
            make_cdc_record(2, 7, 6, "U", make_sale(1, "2020-02-10", "5.00", WEB)),
            make_cdc_record(3, 9, 1, "D", only_purchase),
            make_cdc_record(4, 9, 1, "X", new_customer_sale),
            make_cdc_record(5, 21, 6, "D", new_customer_sale),
        ],
    )

    def run_cycle(last_sunday):
        return collect_rows(
            scheduled_refresh_cycle(spark, source, SUNDAYS[0], last_sunday, target)
        )

    run_cycle(SUNDAYS[0])
    for table, failing_write in (
        ("sales", 1),
        ("master", 2),
        ("history", 1),
        ("kpis", 1),
    ):
        with outage(f"{target}/{table}", failing_write, after_commit=True):
            run_cycle(SUNDAYS[2])
    expected = [
        (SUNDAYS[0], 3, 65, 1, 1, 3, 65, 3, 2, 0, 3, 0, None),
        (SUNDAYS[1], 3, 40, 0, 1, 3, 40, 3, 1, 0, 1, 1, 2),
        (SUNDAYS[2], 3, 40, 0, 0, 3, 40, 3, 1, 0, 1, 1, 0),
    ]
    assert run_cycle(SUNDAYS[2]) == expected

    version = StoredTable(spark, f"{target}/kpis").version()
    assert run_cycle(SUNDAYS[1]) == expected[:2]
    assert StoredTable(spark, f"{target}/kpis").version() == version
    with pytest.raises(ValueError, match="moved on to 2020-12-20"):
        scheduled_refresh_cycle(spark, source, date(2020, 11, 29), SUNDAYS[2], target)


def test_incremental_runs_skip_unchanged_past_seasons(
    spark, tables, target, monkeypatch
):
    old_lines = [make_sale(1, "2016-03-10") for _ in range(50)]
    source = tables(
        fact_sales=old_lines,
        dim_customer=[make_customer(1, "2016-03-10"), make_customer(2)],
        sales_feed=[make_cdc_record(1, 9, 1, "U", make_sale(2, "2020-12-08"))],
    )
    incremental_metrics = ExecutionMetrics()
    original_write = DataFrameWriter.parquet

    def record_metrics_and_write(writer, path):
        if StoredTable(spark, f"{target}/control_totals").exists():
            incremental_metrics.add(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_metrics_and_write)
    runs_df = scheduled_refresh_cycle(spark, source, SUNDAYS[0], SUNDAYS[1], target)
    assert collect_rows(runs_df, "valid_new") == [(1,), (2,)]
    assert max(incremental_metrics.rows_scanned(f"{target}/sales")) == 1


def test_merge_scans_ticket_index_once(spark, tables, target, monkeypatch):
    line = make_sale(1, "2020-12-01", None)
    source = tables()
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    for day, action, expected_count in ((7, "U", 1), (8, "U", 1), (9, "D", 0)):
        append_parquet_file(
            source, "sales_feed", [make_cdc_record(day, day, 1, action, line)]
        )
        assert daily_sales_refresh(spark, source, target).count() == expected_count
    assert max(plan.count("FileScan parquet [ticket_block") for plan in plans) == 1


@pytest.mark.parametrize("session", [nullcontext, as_if_huge])
def test_incremental_first_season_lines_match_full_recompute(
    spark, tables, target, session
):
    duplicated, moved, reassigned, deleted = (
        make_sale(1, "2018-03-10") for _ in range(4)
    )
    null_line = make_sale(
        1, "2018-03-11", None, None, customer_code=None, product_id=None, quantity=None
    )
    other_lines = [
        make_sale(customer_id, day)
        for customer_id in (2, 3, 4, 0)
        for day in ("2017-09-01", "2019-03-10")
    ]
    customers = [
        make_customer(1, "2018-03-10"),
        make_customer(2, "2017-09-01"),
        make_customer(3, "2017-09-01"),
    ]
    source = tables(
        fact_sales=[
            duplicated,
            duplicated,
            moved,
            reassigned,
            deleted,
            null_line,
            null_line,
            *other_lines,
        ],
        dim_customer=[
            *customers,
            make_customer(4, data_source=None),
            make_customer(0, "2017-09-01"),
        ],
    )
    other_source = tables(
        dim_customer=[*customers[:2], make_customer(4), make_customer(5)]
    )
    master = get_master_table(spark, f"{target}/master")
    table = FirstSeasonTable(spark, target, master)

    def merge_records(*records):
        append_parquet_file(source, "sales_feed", list(records))
        daily_sales_refresh(spark, source, target)

    def refresh_and_get_customer_ids(master_source):
        warehouse = Warehouse(spark, master_source).with_tables(
            fact_sales=get_sales_table(spark, target).read()
        )
        first_purchase_upsert(spark, warehouse, master.path)
        warehouse = warehouse.with_tables(dim_customer=master.read())
        with session(spark):
            table.refresh(warehouse)
        expected_df = get_first_season_lines(warehouse, numbered=True)
        assert collect_rows(table.read()) == collect_rows(
            expected_df, *FIRST_SEASON_LINE_SCHEMA
        )
        return [
            customer_id for (customer_id,) in collect_rows(table.read(), "customer_id")
        ]

    merge_records()
    assert refresh_and_get_customer_ids(source) == [1] * 7 + [2, 3]
    merge_records(
        make_cdc_record(1, 8, 1, "U", {**duplicated, "net_amount": None}),
        make_cdc_record(2, 8, 1, "U", {**moved, "transaction_date_key": 20180801}),
        make_cdc_record(3, 8, 1, "U", {**reassigned, "customer_id": 3}),
        make_cdc_record(4, 8, 1, "D", {**deleted, "customer_id": 3}),
        make_cdc_record(5, 8, 1, "U", make_sale(2, "2016-05-01")),
        make_cdc_record(6, 8, 1, "U", make_sale(3, "2017-08-15")),
    )
    assert refresh_and_get_customer_ids(source) == [1, 1, 1, 2, 3, 3]
    assert refresh_and_get_customer_ids(other_source) == [1, 1, 1, 2, 4]
    merge_records(make_cdc_record(7, 9, 1, "D", null_line))
    merge_records(make_cdc_record(8, 10, 1, "U", make_sale(4, "2018-01-31")))
    assert refresh_and_get_customer_ids(other_source) == [1, 2, 4, 4]


def test_history_substitutes_for_sales_in_complete_months(
    spark, awkward_tables, target
):
    warehouse = Warehouse(spark, awkward_tables)
    activity_history_refresh(spark, warehouse, target)
    without_sales = warehouse.with_tables(fact_sales=warehouse.sales.limit(0))
    master_df = first_purchase_upsert(spark, without_sales, history_table=target)
    assert_matches_sql(master_df, first_purchase_upsert, awkward_tables)

    for run_date in (date(2020, 11, 15), date(2020, 2, 29), date(2020, 8, 1)):
        periods = get_current_and_prior_periods(run_date, warehouse.rules)
        windows = regular_windows(periods) | known_windows(periods)
        boundary_months_df = warehouse.sales.filter(
            f"transaction_date_key DIV 100 % 100 = {run_date.month}"
        )
        classes_df = compute_channel_classes(
            warehouse.with_tables(fact_sales=boundary_months_df), windows, target
        )
        assert collect_rows(classes_df) == collect_rows(
            compute_channel_classes(warehouse, windows)
        )


def test_history_backfills_sales_for_late_arriving_store(spark, tables, target):
    lines = [make_sale(1, "2019-01-10", store_id=WEB), make_sale(1, "2020-03-10")]
    warehouse = Warehouse(spark, tables(fact_sales=lines))
    history_path = f"{target}/history"
    daily_sales_refresh(spark, warehouse, target)
    without_web_store = warehouse.with_tables(
        dim_store=warehouse.stores.filter(f"store_id != '{WEB}'")
    )
    assert (
        activity_history_refresh(
            spark, without_web_store, history_path, sales_table=target
        ).count()
        == 1
    )
    assert (
        activity_history_refresh(
            spark, warehouse, history_path, sales_table=target
        ).count()
        == 2
    )
