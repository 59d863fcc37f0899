"""Tests for reading the star schema and sales feed, and resolving the checkpoint directory."""

import shutil
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, xxhash64

from tests.compare import assert_matches_sql, collect_rows
from tests.tables import DEFAULT_ROWS, make_customer, make_feed_record
from tillsight import Rules
from tillsight.dashboard import (
    channel_by_period,
    channel_matrix,
    loyalty_by_period,
    revenue_metrics,
)
from tillsight.plans import daily_sales_refresh, weekly_kpi_refresh
from tillsight.quality import collation_impact, key_checks
from tillsight.sources.feed import (
    RECORD_SCHEMA,
    parse_valid_records,
    get_rejected_records,
)
from tillsight.sources.schemas import OPTIONAL_COLUMNS, STAR_TABLES, SchemaMismatchError
from tillsight.sources.scratch import get_shared_folder
from tillsight.sources.warehouse import Warehouse
from tillsight.streaming import stream_channel_state, stream_daily_sales

VALID_LINE = "U;1;2;3;;20201201;801;4;1;9.5;MAIN"

# Synthetic, deliberately malformed records mapped to their expected rejection reasons.
INVALID_LINES = {
    None: "empty",
    "": "empty",
    " ": "field_count",
    f"{VALID_LINE};": "field_count",
    VALID_LINE.replace("U", "u"): "bad_action",
    VALID_LINE.replace(";3;", ";;"): "missing_key",
    VALID_LINE.replace(";3;", "; 3;"): "bad_number",
    VALID_LINE.replace(";3;", ";3\n;"): "bad_number",
    VALID_LINE.replace(";3;", ";٣;"): "bad_number",
    VALID_LINE.replace(";2;", ";1234567890;"): "bad_number",
    VALID_LINE.replace("9.5", "9,5"): "bad_number",
    VALID_LINE.replace("9.5", "9.505"): "bad_number",
    VALID_LINE.replace("9.5", "9."): "bad_number",
    VALID_LINE.replace("9.5", "NaN"): "bad_number",
}


def test_records_are_accepted_or_rejected_with_first_validation_error(spark, tables):
    records = [
        make_feed_record(feed_id, raw_line)
        for feed_id, raw_line in enumerate([VALID_LINE, *INVALID_LINES])
    ]
    feed_df = Warehouse(spark, tables(sales_feed=records)).feed
    assert (
        dict(collect_rows(get_rejected_records(feed_df), "raw_line", "reason"))
        == INVALID_LINES
    )
    assert collect_rows(parse_valid_records(feed_df), *RECORD_SCHEMA) == [
        ("U", 1, 2, 3, None, 20201201, "801", 4, 1, Decimal("9.50"), "MAIN")
    ]


def test_reads_tables_from_catalog(spark, awkward_tables):
    spark.sql("CREATE DATABASE retail")
    for table in ("fact_sales", "dim_date", "dim_store"):
        source_df = spark.read.parquet(f"{awkward_tables}/{table}.parquet")
        uppercase_df = source_df.toDF(*map(str.upper, source_df.columns))
        uppercase_df.write.format("orc").saveAsTable(f"retail.{table}")
    for job in (channel_matrix, stream_channel_state):
        assert_matches_sql(job(spark, "catalog:retail"), job, awkward_tables)


def test_reads_partitioned_sales_fact(spark, awkward_tables, tmp_path):
    source = str(tmp_path / "partitioned")
    shutil.copytree(
        awkward_tables, source, ignore=shutil.ignore_patterns("fact_sales.parquet")
    )
    year = expr("transaction_date_key DIV 10000")
    sales_df = Warehouse(spark, awkward_tables).sales.withColumn("year", year)
    sales_df.write.partitionBy("year").parquet(f"{source}/fact_sales.parquet")
    for job in (revenue_metrics, daily_sales_refresh, stream_daily_sales):
        assert_matches_sql(job(spark, source), job, awkward_tables)


def test_supports_non_chronological_date_keys(spark, awkward_tables):
    warehouse = Warehouse(spark, awkward_tables)
    with_hashed_keys = warehouse.with_tables(
        dim_date=warehouse.calendar.withColumn("date_key", xxhash64("date_key")),
        fact_sales=warehouse.sales.withColumn(
            "transaction_date_key", xxhash64("transaction_date_key")
        ),
    )
    assert_matches_sql(
        revenue_metrics(spark, with_hashed_keys), revenue_metrics, awkward_tables
    )


def test_run_date_beyond_calendar_returns_zero_counts(spark, awkward_tables):
    result_df = loyalty_by_period(spark, awkward_tables, date(2030, 1, 1))
    assert (
        collect_rows(result_df, "active", "known", "loyalty_rate") == [(0, 0, None)] * 8
    )


def test_schema_error_lists_type_mismatches_and_missing_columns(spark, awkward_tables):
    warehouse = Warehouse(spark, awkward_tables)
    invalid_cards_df = warehouse.cards.selectExpr(
        "string(card_number)", "int(customer_id)"
    )
    with pytest.raises(SchemaMismatchError) as exc_info:
        key_checks(spark, warehouse.with_tables(customer_cards=invalid_cards_df))
    assert str(exc_info.value) == (
        "customer_cards.card_number should be bigint but is string;"
        " customer_cards.valid_from should be date but is missing"
    )


def test_kpi_refresh_allows_only_optional_columns_to_be_missing(spark, awkward_tables):
    minimal_tables = {
        name: spark.read.parquet(f"{awkward_tables}/{name}.parquet").drop(
            *OPTIONAL_COLUMNS
        )
        for name in STAR_TABLES
    }
    warehouse = Warehouse(spark, awkward_tables, overrides=minimal_tables)
    assert_matches_sql(
        weekly_kpi_refresh(spark, warehouse), weekly_kpi_refresh, awkward_tables
    )

    without_codes = warehouse.with_tables(
        fact_sales=minimal_tables["fact_sales"].drop("customer_code")
    )
    with pytest.raises(SchemaMismatchError, match="customer_code"):
        weekly_kpi_refresh(spark, without_codes)
    with pytest.raises(SchemaMismatchError, match="line_number"):
        daily_sales_refresh(spark, warehouse)


def test_detects_duplicate_dimension_keys(spark, tables):
    with_duplicates = {table: [*rows, rows[0]] for table, rows in DEFAULT_ROWS.items()}
    assert collect_rows(
        key_checks(
            spark, tables(dim_customer=[make_customer(7)] * 3, **with_duplicates)
        )
    ) == [
        ("repeated_customer", "7", 3),
        ("repeated_date", "20150201", 2),
        ("repeated_product", "1", 2),
        ("repeated_store", "801", 2),
    ]


def test_lenient_code_classification_matches_collation_report(spark, awkward_tables):
    lenient_warehouse = Warehouse(spark, awkward_tables, Rules(lenient_codes=True))
    channel_by_customer = dict(
        collect_rows(
            channel_by_period(spark, lenient_warehouse), "customer_id", "channel_l12m"
        )
    )
    report_rows = collation_impact(spark, awkward_tables).collect()
    assert any(row.exact_channel != row.lenient_channel for row in report_rows)
    assert all(
        channel_by_customer.get(row.customer_id) == row.lenient_channel
        for row in report_rows
    )


def make_mock_session(master, checkpoint_dir):
    """Return a mock SparkSession with the given master and checkpoint directory setting."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_local_session_creates_checkpoint_dir_when_unset():
    session = make_mock_session("local[2]", None)
    assert get_shared_folder(session) == get_shared_folder(session)
    assert Path(get_shared_folder(session)).is_dir()


def test_cluster_session_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(make_mock_session("yarn", "hdfs:///scratch"))
        == "hdfs:///scratch"
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn", None))
