"""Tests for the KPI table, using one hand-built customer per business rule."""

import logging
from datetime import date
from decimal import Decimal

import pytest

from tests.compare import collect_by_key, collect_rows
from tests.tables import (
    BABY,
    FRANCHISE,
    HOME,
    MENS,
    OUTLET,
    WEB,
    make_card,
    make_customer,
    make_sale,
)
from tillsight import Rules
from tillsight.plans import kpi_table_preview, refresh_run_summary, weekly_kpi_refresh
from tillsight.sources.stored import StoredTable
from tillsight.sources.warehouse import Warehouse

DAY = "2020-03-10"

SALES = [
    make_sale(-1, DAY),
    make_sale(10, "2019-11-15"),
    make_sale(11, "2020-11-15"),
    make_sale(11, "2020-11-16", store_id=WEB),
    make_sale(12, DAY, "20.00"),
    make_sale(13, DAY, "19.99"),
    make_sale(13, DAY, "19.99"),
    make_sale(14, DAY, "30.00", transaction_id=1),
    make_sale(14, DAY, "-10.01", transaction_id=1, quantity=-1),
    make_sale(15, DAY, "30.00"),
    make_sale(15, DAY, "-30.00", quantity=-1),
    make_sale(16, DAY, "30.00"),
    make_sale(16, DAY, "5.00", customer_code=None, product_id=MENS),
    make_sale(17, DAY, data_source=None),
    make_sale(17, DAY, data_source="EXCLUDE"),
    make_sale(18, DAY, "50.00", WEB),
    make_sale(18, DAY, "-10.00"),
    make_sale(19, DAY, "0.00"),
    make_sale(20, DAY, store_id=OUTLET),
    make_sale(21, DAY, product_id=HOME),
    make_sale(22, "2016-01-31"),
    make_sale(23, "2016-02-01"),
    make_sale(24, DAY, product_id=99),
    make_sale(24, DAY, "1.00"),
    make_sale(25, DAY, store_id=FRANCHISE),
    make_sale(26, "2020-07-31", "25.00", WEB, product_id=BABY),
    make_sale(26, "2020-02-01", "7.00", product_id=MENS),
    make_sale(26, "2020-08-01", "90.00"),
    *(make_sale(customer_id, DAY) for customer_id in range(30, 35)),
    make_sale(35, DAY, customer_code=31),
    make_sale(99, DAY),
]
FIRST_PURCHASES = {22: "2016-01-31", 23: "2016-02-01"}
CUSTOMER_MASTER = [
    make_customer(i, FIRST_PURCHASES.get(i, DAY)) for i in (-1, *range(10, 36))
]
CARDS = [
    make_card(1, 30),
    make_card(1, 31),
    make_card(2, 32),
    make_card(2, 32),
    make_card(None, 33),
    make_card(None, 34),
]

NEW = {"is_valid_new_customer": 1}
NOT_NEW = {"is_valid_new_customer": 0}
CASES = {
    "an anonymous id has an empty row": (-1, {**NOT_NEW, "channel_l12m": None}),
    "a year ago is in both years": (
        10,
        {"channel_l12m": "Offline", "py_channel_l12m": "Offline"},
    ),
    "tomorrow counts nowhere": (
        11,
        {"channel_std": "Offline", "known_channel_std": "Offline"},
    ),
    "the threshold itself qualifies": (12, NEW),
    "transactions do not add up": (13, NOT_NEW),
    "a transaction is netted": (14, NOT_NEW),
    "returns count for the first season only": (
        15,
        {**NOT_NEW, "channel_l12m": "Offline"},
    ),
    "sources count for classes only": (
        17,
        {"first_season_revenue": 50, "channel_l12m": None},
    ),
    "a negative side does not count": (
        18,
        {"channel_l12m": "Online", "omni_segment": "Online"},
    ),
    "gifts give no class": (19, {"channel_l12m": None}),
    "outlets are online by prefix": (
        20,
        {"omni_segment": "Online", "channel_l12m": "Offline"},
    ),
    "home goods give no family segment": (21, {**NEW, "family_segment": None}),
    "early starters are never new": (22, NOT_NEW),
    "the first valid season counts": (23, {**NEW, "first_purchase_season": 201601}),
    "unlisted products qualify but add nothing": (
        24,
        {**NEW, "first_season_revenue": 1},
    ),
    "franchise lines are not usable": (25, {**NOT_NEW, "channel_l12m": "Offline"}),
    "both ends of the season count": (
        26,
        {
            "first_season_purchase_key": 20200201,
            "first_season_revenue": 32,
            "baby_revenue": 25,
            "family_segment": "KM",
            "omni_segment": "Omni",
        },
    ),
    "who never bought has an empty row": (27, {**NOT_NEW, "known_channel_l12m": None}),
    "the lower holder of a shared card stays": (30, NEW),
    "the higher holder of a shared card goes": (31, NOT_NEW),
    "a renewed card is repeated": (32, NOT_NEW),
    "the lower holder of the null card stays": (33, NEW),
    "the higher holder of the null card goes": (34, NOT_NEW),
    "exclusion goes by the code at the till": (35, NOT_NEW),
}


@pytest.fixture(scope="module")
def source(tables):
    return tables(fact_sales=SALES, dim_customer=CUSTOMER_MASTER, customer_cards=CARDS)


@pytest.fixture(scope="module")
def kpis(spark, source):
    return weekly_kpi_refresh(spark, source).collect()


@pytest.mark.parametrize("case", CASES)
def test_applies_business_rule(kpis, case):
    customer_id, expected = CASES[case]
    (row,) = [row for row in kpis if row.customer_id == customer_id]
    assert {column: row[column] for column in expected} == expected


def test_returns_one_row_per_valid_customer_account(kpis):
    actual = [
        (r.family_segment, r.first_season_revenue) for r in kpis if r.customer_id == 16
    ]
    assert sorted(actual) == [("M", Decimal("5.00")), ("W", Decimal("30.00"))]


def test_customer_ids_match_customer_master(kpis):
    assert {row.customer_id for row in kpis} == {
        row["customer_id"] for row in CUSTOMER_MASTER
    }
    assert len(kpis[0]) == 26


def test_logs_period_bounds_checks_row_count_and_duration(spark, source, caplog):
    with caplog.at_level(logging.INFO, "tillsight"):
        weekly_kpi_refresh(spark, source, date(2020, 1, 31))
    assert "CY STD runs from 2019-08-01 through 2020-01-31" in caplog.text
    assert "3 loyalty cards are repeated" in caplog.text
    assert f"{len(CUSTOMER_MASTER) + 1} rows written" in caplog.text
    assert caplog.text.count("Read back") == 10
    assert "Weekly KPI refresh finished" in caplog.text
    assert "whole minutes" in caplog.text


def test_failed_refresh_preserves_previous_table_and_view(
    spark, source, target, outage
):
    last_week = collect_rows(
        weekly_kpi_refresh(spark, source, date(2020, 11, 8), target, "kpis")
    )
    with outage(target):
        weekly_kpi_refresh(spark, source, target=target, view="kpis")
    assert (
        collect_rows(StoredTable(spark, target).read())
        == collect_rows(spark.table("kpis"))
        == last_week
    )

    this_week = collect_rows(
        weekly_kpi_refresh(spark, source, target=target, view="kpis")
    )
    assert (
        collect_rows(StoredTable(spark, target).read())
        == collect_rows(spark.table("kpis"))
        == this_week
    )
    assert this_week != last_week
    assert len(this_week) == len(last_week)


def test_reports_read_stored_table_instead_of_sales(
    spark, source, empty_tables, target
):
    weekly_kpi_refresh(spark, source, target=target)
    preview = kpi_table_preview(spark, empty_tables, kpi_table=target).collect()
    assert [row.customer_id for row in preview] == [
        -1,
        10,
        11,
        12,
        13,
        14,
        15,
        16,
        16,
        17,
    ]
    summary_df = refresh_run_summary(spark, empty_tables, kpi_table=target)
    assert collect_rows(summary_df.filter("column_name = 'all'")) == [
        ("all", "all", 28, 27, 1.0)
    ]


def test_custom_rules_override_defaults(spark, source):
    rules = Rules(
        online_stores=(OUTLET,), qualifying_cents=1999, first_valid_season=201502
    )
    kpi_df = weekly_kpi_refresh(spark, Warehouse(spark, source, rules))
    actual = collect_by_key(kpi_df.filter("customer_id != 16"), "customer_id")
    assert actual[13].is_valid_new_customer == actual[22].is_valid_new_customer == 1
    assert (actual[18].channel_l12m, actual[20].channel_l12m) == ("Offline", "Online")
