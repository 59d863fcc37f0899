"""Tests for trading gaps: consecutive days on which a store reported no sales."""

from datetime import date

import pytest

from tests.compare import collect_rows
from tests.tables import DAYS, FRANCHISE, OTHER_SHOP, OUTLET, SHOP, WEB, make_sale
from tillsight.quality import store_trading_gaps

TRADING_GAPS = {
    WEB: ("2030-01-01", "2030-01-01"),
    SHOP: ("2019-11-10", "2020-01-31"),
    OTHER_SHOP: ("2019-10-01", "2021-12-31"),
    OUTLET: ("2015-01-01", "2020-05-31"),
    "802": ("2019-09-10", "2019-11-14"),
}


@pytest.fixture(scope="module")
def gaps(spark, tables):
    """Return gaps by store, given one sale per day outside each gap. Franchise sales are excluded."""
    days = [str(day) for day in DAYS if date(2019, 9, 1) <= day <= date(2020, 11, 30)]
    sales = [
        make_sale(0, day, store_id=FRANCHISE, data_source="EXCLUDE") for day in days
    ]
    for store, (gap_start, gap_end) in TRADING_GAPS.items():
        sales += [
            make_sale(1, day, store_id=store)
            for day in days
            if not gap_start <= day <= gap_end
        ]
    return {
        row[0]: row[1:]
        for row in collect_rows(store_trading_gaps(spark, tables(fact_sales=sales)))
    }


def test_gap_spanning_start_of_reporting_year_is_reported_in_full(gaps):
    # Before the gap, the store had 70 of the chain's 249 lines. During the gap, the chain had 244.
    expected_lines = pytest.approx(244 * 70 / 249)
    assert gaps[SHOP] == (
        date(2019, 11, 10),
        date(2020, 1, 31),
        83,
        expected_lines,
        False,
    )


def test_store_without_sales_all_year_has_ongoing_gap(gaps):
    start, end, _, _, is_ongoing = gaps[OTHER_SHOP]
    assert (start, end, is_ongoing) == (date(2019, 10, 1), date(2020, 11, 15), True)


def test_old_gaps_new_stores_and_excluded_lines_are_not_reported(gaps):
    assert set(gaps) == {SHOP, OTHER_SHOP}
