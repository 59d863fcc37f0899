"""Tests for win-back campaign control group sampling and lift measurement."""

import math
from collections import Counter
from datetime import date

import pytest

from tests.by_hand import (
    get_buyers_in_range,
    classify_channel,
    purchases_by_customer,
    spend_of,
)
from tests.compare import assert_same_rows, collect_rows
from tests.sessions import as_if_huge
from tests.tables import append_parquet_file, make_sale
from tillsight import DEFAULT_RUN_DATE
from tillsight.customers import winback_campaign_lift, winback_control_sample
from tillsight.sources.stored import PartitionedTable


@pytest.fixture(scope="module")
def lost_sales():
    return [
        make_sale(customer_id, "2019-03-01", f"{customer_id * 7919 % 500 + 1}.00")
        for customer_id in range(1, 4002)
    ]


def test_holds_out_ten_percent_of_lost_customers_per_channel(
    spark, awkward_tables, awkward_rows, target
):
    purchases = purchases_by_customer(awkward_rows["fact_sales"])
    active_customers = get_buyers_in_range(
        purchases, date(2019, 11, 15), date(2020, 11, 15)
    )
    lost_customers = sorted(
        (customer_id, classify_channel(lines) or "Unclassified", spend_of(lines))
        for customer_id, lines in get_buyers_in_range(
            purchases, date(2018, 11, 15), date(2019, 11, 14)
        ).items()
        if customer_id not in active_customers
    )
    assignments = collect_rows(
        winback_control_sample(spark, awkward_tables, target=target)
    )
    assert [row[:3] for row in assignments] == lost_customers

    controls = [row for row in assignments if row[3]]
    channel_counts = Counter(row[1] for row in lost_customers)
    assert Counter(row[1] for row in controls) == {
        c: math.ceil(n / 10) for c, n in channel_counts.items()
    }
    assert (
        collect_rows(PartitionedTable(spark, target).read_parts(["control"]))
        == controls
    )


def test_control_sample_is_balanced_and_deterministic_per_seed(
    spark, tables, lost_sales
):
    source = tables(fact_sales=lost_sales)
    assignments = collect_rows(winback_control_sample(spark, source, seed=1))
    for column_index in (0, 2):
        lower_half = sorted(assignments, key=lambda row: row[column_index])[:2000]
        assert 140 <= sum(row[3] for row in lower_half) <= 260

    assert collect_rows(winback_control_sample(spark, source, seed=2)) != assignments
    with as_if_huge(spark):
        reordered_source = tables(fact_sales=lost_sales[::-1])
        assert (
            collect_rows(winback_control_sample(spark, reordered_source, seed=1))
            == assignments
        )


def test_effective_campaign_has_positive_lift(spark, tables, lost_sales, target):
    source = tables(fact_sales=lost_sales[:1000])
    assignments = winback_control_sample(spark, source, target=target).collect()
    contacts = [row.customer_id for row in assignments if not row.is_control]
    controls = [row.customer_id for row in assignments if row.is_control]
    reactivation_sales = [
        make_sale(customer_id, "2020-12-01", "10.00")
        for customer_id in contacts[:270] + controls[:10]
    ]
    append_parquet_file(
        source,
        "fact_sales",
        [*reactivation_sales, make_sale(controls[-1], "2021-01-01")],
    )

    lift = winback_campaign_lift(
        spark, source, date(2020, 12, 31), DEFAULT_RUN_DATE, target
    )
    z_score = 0.2 / math.sqrt(0.28 * 0.72 * (1 / 900 + 1 / 100))
    assert_same_rows(
        collect_rows(lift),
        [("Offline", 900, 0.3, 3.0, 100, 0.1, 1.0, 0.2, z_score, False)],
    )


def test_lift_is_null_for_channel_without_contacts(spark, tables):
    source = tables(
        fact_sales=[make_sale(1, "2018-03-01", None), make_sale(1, "2020-03-01")]
    )
    actual = collect_rows(winback_campaign_lift(spark, source))
    assert actual == [("Unclassified", 0, None, None, 1, 1.0, 25.0, None, None, True)]


def test_sample_and_lift_are_empty_without_sales(spark, empty_tables, target):
    assert (
        collect_rows(winback_control_sample(spark, empty_tables, target=target)) == []
    )
    assert collect_rows(winback_campaign_lift(spark, empty_tables, lists=target)) == []
