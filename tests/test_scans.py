"""Tests for predicate pushdown, column pruning and scan volume on a large sales fact table."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_rows
from tests.sessions import configured, get_physical_plan, collect_job_metrics
from tests.tables import append_parquet_file, make_customer, make_sale
from tillsight.customers import time_to_omni
from tillsight.dashboard import (
    channel_matrix,
    loyalty_by_period,
    new_customers_by_period,
    revenue_metrics,
    rolling_l12m_trend,
)
from tillsight.merchandise import department_kpi_cube, top_products_by_channel
from tillsight.plans import dashboard_model_refresh, weekly_kpi_refresh
from tillsight.sources.schemas import SALES_LINE_SCHEMA

pytestmark = pytest.mark.usefixtures("huge")


def get_sales_scans(spark, df):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
        return [
            line
            for line in get_physical_plan(df).splitlines()
            if "/fact_sales.parquet" in line
        ]


@pytest.mark.parametrize(
    "job", [channel_matrix, revenue_metrics, rolling_l12m_trend, department_kpi_cube]
)
def test_all_windows_share_one_scan_with_predicate_pushdown(spark, awkward_tables, job):
    (scan,) = get_sales_scans(spark, job(spark, awkward_tables))
    pushed_filters = scan.partition("PushedFilters")[2]
    for predicate in (
        "In(transaction_date_key",
        "GreaterThan(customer_id",
        "GreaterThan(quantity",
    ):
        assert predicate in pushed_filters


def test_customer_counts_prune_amount_columns(spark, awkward_tables):
    (scan,) = get_sales_scans(spark, loyalty_by_period(spark, awkward_tables))
    read_columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert read_columns == [
        "customer_id",
        "transaction_date_key",
        "store_id",
        "quantity",
        "data_source",
    ]


def test_old_row_groups_are_skipped_despite_outlier_date_keys(spark, tables):
    date_keys = (20160101, 19000101, 99991231)
    source = tables(
        fact_sales=[
            make_sale(1, "2016-01-01", transaction_date_key=key) for key in date_keys
        ]
    )

    # Deliberately corrupt the old file's net_amount column so that reading it fails.
    (old_file,) = Path(source, "fact_sales.parquet").iterdir()
    amount_chunk = (
        pq.read_metadata(old_file)
        .row_group(0)
        .column(list(SALES_LINE_SCHEMA).index("net_amount"))
    )
    with old_file.open("r+b") as file:
        file.seek(amount_chunk.dictionary_page_offset)
        file.write(bytes(amount_chunk.total_compressed_size))
    append_parquet_file(source, "fact_sales", [make_sale(2, "2020-11-01")])

    assert collect_rows(channel_matrix(spark, source), "customer_id") == [(2,)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        time_to_omni(spark, source).collect()


@pytest.fixture
def five_years(tables, monkeypatch):
    """Create five yearly files of 200 sales lines each.

    Half of the lines belong to a house card (a hot key), and a fifth are first-season lines.
    As in a real warehouse, the date and store dimensions are small enough to broadcast.
    """

    def mock_size_in_bytes(df):
        is_small = all(
            re.search("dim_date|dim_store", file) for file in df.inputFiles()
        )
        return -1 if is_small else 10**12

    monkeypatch.setattr("tillsight.operators.joins.size_in_bytes", mock_size_in_bytes)
    customers = [
        make_customer(customer_id, f"{2016 + customer_id % 5}-03-10")
        for customer_id in range(1, 101)
    ]
    source = tables(dim_customer=customers)
    for year in range(2016, 2021):
        customer_ids = [1] * 100 + list(range(1, 101))
        append_parquet_file(
            source,
            "fact_sales",
            [make_sale(customer_id, f"{year}-03-10") for customer_id in customer_ids],
        )
    return source


def test_weekly_refresh_shuffles_mostly_first_season_lines(spark, five_years):
    metrics = collect_job_metrics(weekly_kpi_refresh, spark, five_years)
    assert sorted(metrics.rows_scanned("fact_sales")) == [600, 1000]
    assert 200 <= max(metrics.rows_shuffled("transaction_id")) < 220
    assert any(
        {"_salt", "customer_id", "transaction_id"} <= set(columns)
        for columns, _ in metrics.shuffles
    )


def test_new_customer_validation_scans_only_their_first_seasons(spark, five_years):
    assert collect_job_metrics(new_customers_by_period, spark, five_years).rows_scanned(
        "fact_sales"
    ) == [400]


def test_star_view_uses_one_probe_scan_and_one_main_scan(spark, five_years):
    metrics = collect_job_metrics(dashboard_model_refresh, spark, five_years)
    assert metrics.rows_scanned("fact_sales") == [1000, 1000]


def test_top_products_scans_only_reporting_year(spark, five_years):
    metrics = collect_job_metrics(top_products_by_channel, spark, five_years)
    assert set(metrics.rows_scanned("fact_sales")) == {200}
