"""Tests comparing approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from tests.compare import collect_by_key, collect_rows, query_rows
from tillsight.dashboard import (
    approx_active_customers,
    approx_rolling_actives,
    approx_spend_percentiles,
)
from tillsight.dashboard.estimates import SPEND_PERCENTILES, compute_rolling_estimates
from tillsight.quality import heavy_customer_ids
from tillsight.sources.schemas import SOURCE_SCHEMAS
from tillsight.sources.stored import StoredTable
from tillsight.sources.warehouse import Warehouse


@pytest.fixture(params=["large_tables", "awkward_tables", "empty_tables"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_close(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)
    assert (estimate == 0) == (exact == 0)


def test_store_customer_counts_are_within_tolerance_and_revenue_is_exact(spark, source):
    exact_rows = query_rows(
        source,
        """
        SELECT
            store_id,
            year_code,
            period,
            count(DISTINCT customer_id) FILTER (sale_date >= start_date),
            count(DISTINCT customer_id),
            sum(if(sale_date >= start_date, amount, 0))
        FROM purchases JOIN periods ON sale_date BETWEEN known_start AND end_date
        GROUP BY ALL
        """,
    )
    for actual, expected in zip(
        collect_rows(approx_active_customers(spark, source)), exact_rows, strict=True
    ):
        assert (*actual[:3], actual[5]) == (*expected[:3], expected[5])
        assert_close(actual[3], expected[3])
        assert_close(actual[4], expected[4])


def test_rolling_counts_are_within_tolerance_and_computable_from_stored_sketches(
    spark, source, target
):
    exact_rows = query_rows(
        source,
        """
        WITH visits AS (
            SELECT store_region, date_trunc('month', sale_date)::DATE AS month, customer_id,
                count(*) AS lines
            FROM purchases GROUP BY ALL
        ),
        aged AS (
            SELECT shown.*, customer_id, lines, date_diff('month', visits.month, shown.month) AS age
            FROM (SELECT DISTINCT store_region, month FROM visits) shown
            JOIN visits ON visits.store_region IS NOT DISTINCT FROM shown.store_region
        )
        SELECT
            store_region,
            month,
            sum(if(age = 0, lines, 0))::BIGINT,
            count(DISTINCT customer_id) FILTER (age = 0),
            count(DISTINCT customer_id) FILTER (age < 12),
            count(DISTINCT customer_id)
        FROM aged WHERE age BETWEEN 0 AND 23 GROUP BY ALL
        """,
    )
    estimates = collect_rows(approx_rolling_actives(spark, source, target))
    recomputed_estimates = collect_rows(
        compute_rolling_estimates(StoredTable(spark, target).read())
    )
    for actual, expected in zip(
        estimates + recomputed_estimates, exact_rows * 2, strict=True
    ):
        assert actual[:3] == expected[:3]
        for estimate, count in zip(actual[3:], expected[3:]):
            assert_close(estimate, count)


def test_percentiles_are_observed_values_within_rank_tolerance(spark, source):
    spend_groups = query_rows(
        source,
        """
        SELECT period, coalesce(channel, 'Unclassified'), list(revenue ORDER BY revenue)
        FROM active_customers WHERE year_code = 'CY' GROUP BY ALL
        """,
    )
    actual = collect_by_key(
        approx_spend_percentiles(spark, source), "period", "channel", "percentile"
    )
    assert len(actual) == len(spend_groups) * len(SPEND_PERCENTILES)
    for period, channel, spends in spend_groups:
        for percentile in SPEND_PERCENTILES:
            row = actual[period, channel, percentile]
            assert row.customers == len(spends)
            assert row.spend in spends
            assert (
                bisect_right(spends, row.spend) >= len(spends) * (percentile - 1) / 100
            )
            assert (
                bisect_left(spends, row.spend) <= len(spends) * (percentile + 1) / 100
            )


def test_detects_heavy_hitters_with_counts_within_error_bound(spark, source):
    assert_heavy_hitters(spark, Warehouse(spark, source))


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, empty_tables
):
    # ID 0 accounts for exactly 1 in 500 rows and ID -1 for just under 1 in 1,000. Other IDs appear once.
    customer_id_expr = expr(
        "CASE WHEN id % 500 = 0 THEN 0 WHEN id % 1010 = 1 THEN -1 ELSE id END"
    )
    null_columns = dict.fromkeys(SOURCE_SCHEMAS["fact_sales"], lit(None))
    sales_df = spark.range(200_000, numPartitions=5).withColumns(
        {**null_columns, "customer_id": customer_id_expr}
    )
    assert_heavy_hitters(
        spark, Warehouse(spark, empty_tables).with_tables(fact_sales=sales_df)
    )


def assert_heavy_hitters(spark, warehouse):
    line_counts = Counter(
        customer_id for (customer_id,) in collect_rows(warehouse.sales, "customer_id")
    )
    error_bound = line_counts.total() / 1000
    actual = collect_by_key(heavy_customer_ids(spark, warehouse), "customer_id")
    assert {
        customer_id
        for customer_id in line_counts
        if line_counts[customer_id] >= 2 * error_bound
    } <= actual.keys()
    for customer_id, row in actual.items():
        assert (
            error_bound
            <= line_counts[customer_id]
            <= row.estimated_lines
            <= line_counts[customer_id] + error_bound
        )
        assert (row.total_lines, row.is_anonymous) == (
            line_counts.total(),
            customer_id <= 0,
        )
