"""Tests for the department cube's shuffles and its counts on skewed and edge-case data."""

import pytest

from tests.compare import assert_matches_sql, collect_rows
from tests.sessions import ExecutionMetrics, get_physical_plan
from tests.tables import BABY, KIDS, MENS, WEB, WOMENS, make_sale
from tillsight.merchandise import department_kpi_cube

pytestmark = pytest.mark.usefixtures("huge")

DAY = "2020-03-10"


def make_ticket(
    customer_id, transaction_id, products=(BABY, KIDS, WOMENS, MENS), **overrides
):
    return [
        make_sale(
            customer_id, DAY, transaction_id=transaction_id, product_id=p, **overrides
        )
        for p in products
    ]


def get_product_shuffle_row_counts(cube_df):
    """Return shuffle row counts between the product join and channel aggregation, last shuffle first."""
    metrics = ExecutionMetrics()
    metrics.add(cube_df)
    return [
        n
        for columns, n in metrics.shuffles
        if {"customer_id", "department_code"} <= set(columns)
    ]


def test_lines_are_shuffled_once_by_customer_and_sorted_twice(spark, tables):
    lines = [
        line
        for transaction_id in range(100)
        for line in make_ticket(1 + transaction_id % 50, transaction_id)
    ]
    cube_df = department_kpi_cube(spark, tables(fact_sales=lines))
    assert get_product_shuffle_row_counts(cube_df) == [200, 400]
    sorts = [
        node for node in get_physical_plan(cube_df).splitlines() if "Sort [" in node
    ]
    assert sum("transaction_id" in sort for sort in sorts) == 2


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_skewed_customer_is_spread_across_partitions_and_counted_once(
    spark, tables, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "tillsight.operators.joins.ALWAYS_BROADCAST_BYTES", broadcast_bytes
    )
    lines = [
        line for transaction_id in range(100) for line in make_ticket(1, transaction_id)
    ]
    source = tables(fact_sales=[*lines, *make_ticket(1, 100, store_id=WEB)])
    cube_df = department_kpi_cube(spark, source)
    last_shuffle_rows, _ = get_product_shuffle_row_counts(cube_df)
    assert last_shuffle_rows == 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_channel_df = cube_df.filter("by_channel AND NOT by_department AND NOT by_age")
    assert collect_rows(by_channel_df, "channel", "active", "tickets") == [
        ("Omni", 1, 101)
    ]
    assert_matches_sql(cube_df, department_kpi_cube, source)


def test_large_ticket_is_aggregated_before_shuffle(spark, tables):
    source = tables(fact_sales=make_ticket(1, 1) * 100)
    cube_df = department_kpi_cube(spark, source)
    assert max(get_product_shuffle_row_counts(cube_df)) < 40
    assert_matches_sql(cube_df, department_kpi_cube, source)


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_matches_sql_with_nulls_duplicates_and_shared_transaction_ids(
    spark, tables, copies
):
    lines = [
        *make_ticket(1, 1, (None, 8, 9, 999)),
        *make_ticket(2, 1, (KIDS, 8), amount=None),
        *make_ticket(3, None, (7, BABY), store_id=WEB),
        make_sale(1, "2020-11-15", "-30.00", WEB, transaction_id=1, product_id=8),
    ]
    source = tables(fact_sales=lines * copies)
    assert_matches_sql(department_kpi_cube(spark, source), department_kpi_cube, source)
