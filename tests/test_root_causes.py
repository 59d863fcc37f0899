"""Tests for root cause analysis of KPI changes by segment."""

import random
from itertools import product

import pytest

from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tests.tables import (
    BABY,
    HOME,
    KIDS,
    MENS,
    OTHER_SHOP,
    OUTLET,
    SHOP,
    WEB,
    WOMENS,
    make_sale,
)
from tillsight.dashboard import kpi_change_root_causes, revenue_metrics

STORES = (WEB, "802", SHOP, OTHER_SHOP, OUTLET)
PRODUCTS = (BABY, KIDS, WOMENS, MENS, HOME)


def make_two_year_sales(get_current_amount):
    """Build two sales per store and product: 100 euros last year and a given amount this year."""
    sales = []
    for customer_id, (store_id, product_id) in enumerate(product(STORES, PRODUCTS), 1):
        sales.append(
            make_sale(
                customer_id, "2019-05-01", "100.00", store_id, product_id=product_id
            )
        )
        sales.append(
            make_sale(
                customer_id,
                "2020-05-01",
                get_current_amount(store_id, product_id),
                store_id,
                product_id=product_id,
            )
        )
    return sales


def test_injected_root_causes_are_ranked_by_strength(spark, tables):
    def get_current_amount(store_id, product_id):
        if store_id in (SHOP, OUTLET) and product_id in (BABY, KIDS):
            return "20.00"
        return "200.00" if (store_id, product_id) == (WEB, MENS) else "110.00"

    causes_df = kpi_change_root_causes(
        spark, tables(fact_sales=make_two_year_sales(get_current_amount))
    )
    assert_same_rows(
        collect_rows(causes_df, "cause_rank", "segment", "variance", "excess"),
        [
            (1, "store_region = 'North', department_code = 'K'", -320.0, -360.0),
            (2, "store_id = '801', department_code = 'M'", 100.0, 90.0),
            (3, "everything else", 200.0, 0.0),
        ],
    )


def test_uniform_growth_has_no_root_cause(spark, tables):
    causes_df = kpi_change_root_causes(
        spark, tables(fact_sales=make_two_year_sales(lambda *_: "130.00"))
    )
    assert_same_rows(
        collect_rows(causes_df, "segment", "variance_pct"), [("everything else", 30.0)]
    )


def test_random_noise_has_no_root_cause(spark, tables):
    rng = random.Random(1)
    sales = make_two_year_sales(lambda *_: f"{rng.randint(80, 140)}.00")
    causes_df = kpi_change_root_causes(spark, tables(fact_sales=sales))
    assert collect_rows(causes_df, "segment") == [("everything else",)]


@pytest.mark.parametrize("kpi", ["revenue", "items"])
def test_causes_and_remainder_sum_to_dashboard_totals(spark, awkward_tables, kpi):
    options = {"kpi": kpi, "period_name": "L12M", "segments": 2, "min_strength": 0}
    causes_df = kpi_change_root_causes(spark, awkward_tables, **options)
    rows = collect_rows(causes_df, "cy_value", "py_value", "share_of_change")
    totals = collect_by_key(
        revenue_metrics(spark, awkward_tables), "year_code", "period"
    )
    expected = [float(totals["CY", "L12M"][kpi]), float(totals["PY", "L12M"][kpi]), 1]
    assert len(rows) == 3
    assert [sum(column) for column in zip(*rows)] == pytest.approx(expected)


def test_empty_sales_return_no_rows(spark, empty_tables):
    assert collect_rows(kpi_change_root_causes(spark, empty_tables)) == []


def test_rejects_non_additive_kpi(spark, empty_tables):
    with pytest.raises(ValueError, match="revenue, items, lines"):
        kpi_change_root_causes(spark, empty_tables, kpi="active")
