"""Tests for reports on twelve synthetic sales lines, with hand-calculated expected values.

In the last twelve months, Ann spent 150 across both channels, Cleo 20 at the outlet and Dev 15 in a
shop. In the prior twelve months, Ann spent 30 in a shop and Ben 40 online. Eve has no purchases.
Fay is missing from the customer dimension and last purchased in 2018.
"""

from datetime import UTC, date, datetime
from decimal import Decimal
from math import sqrt
from typing import NamedTuple

import pytest

from tests.compare import collect_rows
from tests.sessions import run_concurrently
from tests.tables import (
    BABY,
    HOME,
    KIDS,
    MENS,
    OUTLET,
    SHOP,
    WEB,
    WOMENS,
    make_card,
    make_customer,
    make_sale,
)
from tillsight.catalog import JOBS

NOBODY = 0
ANN = 2
BEN = 3
CLEO = 4
DEV = 5
EVE = 6
FAY = 7


def make_sales_line(
    transaction_id, customer_id, sale_date, store_id, product_id, amount, **overrides
):
    return make_sale(
        customer_id,
        sale_date,
        amount,
        store_id,
        transaction_id=transaction_id,
        product_id=product_id,
        **overrides,
    )


SALES = [
    make_sales_line(1, ANN, "2019-09-02", SHOP, BABY, "30"),
    make_sales_line(2, ANN, "2020-09-01", SHOP, KIDS, "40", quantity=2),
    make_sales_line(2, ANN, "2020-09-01", SHOP, WOMENS, "60"),
    make_sales_line(3, ANN, "2020-10-01", WEB, BABY, "50"),
    make_sales_line(4, ANN, "2020-10-05", SHOP, BABY, "-50", quantity=-1),
    make_sales_line(5, BEN, "2019-10-01", WEB, WOMENS, "40"),
    *[
        make_sales_line(
            6,
            CLEO,
            "2020-03-01",
            OUTLET,
            MENS,
            "10",
            loaded_at=datetime(2020, 3, 20, tzinfo=UTC),
        )
    ]
    * 2,
    make_sales_line(7, DEV, "2019-12-01", SHOP, HOME, "15"),
    make_sales_line(8, NOBODY, "2020-09-15", SHOP, HOME, "5"),
    make_sales_line(9, FAY, "2017-03-01", SHOP, HOME, "25"),
    make_sales_line(10, FAY, "2018-03-01", SHOP, HOME, "25"),
]
FIRST_PURCHASE_DATES = {
    ANN: "2019-09-02",
    BEN: "2019-10-01",
    CLEO: "2020-03-01",
    DEV: "2019-12-01",
    EVE: "2020-03-01",
}
CARDS = [
    make_card(10, ANN),
    make_card(10, DEV, "2020-01-01"),
    make_card(11, DEV),
    make_card(11, EVE),
    make_card(12, BEN),
]

L12M = "period = 'L12M'"


class Example(NamedTuple):
    """A report test case: selected columns, expected rows, a row filter and any additional sales."""

    columns: str
    expected: list[tuple]
    where: str = "true"
    more_sales: tuple = ()


EXAMPLES = {
    "acquisition_by_store": Example(
        "store_id recruits new_customers repeat_customers revenue",
        [(SHOP, 1, 0, 0, 15), (OUTLET, 1, 1, 1, 27)],
        more_sales=(make_sales_line(11, CLEO, "2020-09-01", WEB, HOME, "7"),),
    ),
    "baby_to_kids_progression": Example(
        "start_season customers progressed within_one_year median_days",
        [(201902, 1, 1, 1, 365)],
    ),
    "card_holder_timeline": Example(
        "card_number customer_id valid_to previous_customer_id",
        [
            (10, ANN, date(2019, 12, 31), None),
            (10, DEV, None, ANN),
            (11, EVE, None, None),
        ],
        "card_number < 12",
    ),
    "category_cross_sell": Example(
        "category_a category_b tickets_both lift", [("K/Socks", "W/Coats", 1, 4)]
    ),
    "channel_breakdown": Example(
        "channel active revenue online_revenue",
        [("All", 3, 185, 50), ("Offline", 2, 35, 0), ("Omni", 1, 150, 50)],
        f"{L12M} AND year_code = 'CY' AND active > 0",
    ),
    "channel_migration": Example(
        "py_channel cy_channel customers cy_revenue",
        [
            ("Inactive", "Offline", 2, 35),
            ("Offline", "Omni", 1, 150),
            ("Online", "Inactive", 1, 0),
        ],
        L12M,
    ),
    # Only Fay has observed transitions, so each year half of offline customers stay and half churn.
    "channel_mix_projection": Example(
        "channel expected_customers",
        [("Inactive", 2.5), ("Offline", 0.5), ("Omni", 0), ("Online", 1)],
        "step = 2",
    ),
    "channel_window_revenue": Example(
        "customer_id online_revenue offline_revenue channel",
        [(ANN, 0, 30, "Offline"), (BEN, 40, 0, "Online"), (DEV, 0, 15, "Offline")],
        "period = 'STD' AND year_code = 'CY' AND window_kind = 'regular'",
    ),
    "customer_base_bridge": Example(
        "movement customers revenue_change",
        [("dropped", 1, -40), ("gained_first_time", 2, 35), ("kept_up", 1, 120)],
        L12M,
    ),
    "expiring_customers": Example(
        "customer_id lost_on revenue", [(DEV, date(2020, 12, 2), 15)]
    ),
    "first_season_activity": Example(
        "customer_id first_purchase_season first_season_revenue revenue_online baby_revenue",
        [(ANN, 201902, 30, 0, 30), (BEN, 201902, 40, 40, 0), (CLEO, 202001, 20, 20, 0)],
    ),
    "first_season_segments": Example(
        "customer_id family_segment omni_segment",
        [(ANN, "K", "Offline"), (BEN, "W", "Online"), (CLEO, "M", "Online")],
    ),
    "identified_sales_share": Example(
        "tickets identified_tickets revenue identified_revenue top_customer_id",
        [(2, 1, 105, 100, ANN)],
        "month_start = '2020-09-01'",
    ),
    "known_channel_crosstab": Example(
        "known_channel channel customers revenue",
        [
            ("Offline", "Offline", 2, 35),
            ("Omni", "Omni", 1, 150),
            ("Online", "Lost", 1, 0),
        ],
        L12M,
    ),
    "kpi_change_significance": Example(
        "measure standard_error is_significant",
        [
            ("active", sqrt(3), False),
            ("revenue", sqrt(120**2 + 40**2 + 20**2 + 15**2), False),
        ],
        f"{L12M} AND measure IN ('active', 'revenue')",
    ),
    "late_sales_restatement": Example(
        "run_date reported_active final_active reported_revenue late_lines reclassified",
        [(date(2020, 3, 15), 0, 1, 0, 2, 1), (date(2020, 3, 22), 1, 1, 20, 0, 0)],
        "run_date IN ('2020-03-15', '2020-03-22')",
    ),
    "lost_customers": Example(
        "value_rank customer_id lookback_revenue lookback_tickets known_channel",
        [
            (1, BEN, 40, 1, "Online"),
            (2, CLEO, 20, 1, "Offline"),
            (3, DEV, 15, 1, "Offline"),
        ],
        "period = 'STD'",
    ),
    "merged_customer_loyalty": Example(
        "active known merged_active merged_known", [(3, 4, 2, 3)], L12M
    ),
    "new_customer_funnel": Example(
        "first_purchase_season outcome customers",
        [(201902, "below_threshold", 1), (201902, "valid", 2)]
        + [(202001, "no_sales", 1), (202001, "valid", 1)],
    ),
    "new_customers_by_period": Example(
        "year_code first_time_customers new_customers first_season_revenue",
        [("CY", 3, 1, 20), ("PY", 2, 2, 70)],
        L12M,
    ),
    "online_rule_conflicts": Example(
        "customer_id list_channel prefix_channel disputed_revenue",
        [(CLEO, "Offline", "Online", 20)],
    ),
    # Coat sales go from one unit for 40 to three for 90: volume effect +80, price effect -30.
    "price_mix_split": Example(
        "department_code revenue_change volume_effect price_effect mix_effect added_revenue",
        [("K", 60, 0, 20, 0, 40), ("M", 20, 0, 0, 0, 20), ("W", 50, 80, -30, 0, 0)],
        more_sales=(
            make_sales_line(11, BEN, "2020-05-01", WEB, WOMENS, "30", quantity=2),
        ),
    ),
    "qualifying_new_customers": Example(
        "customer_id qualifying_transactions", [(ANN, 1), (BEN, 1), (CLEO, 1)]
    ),
    "repeated_sales_lines": Example(
        "transaction_id copies excess_amount", [(6, 2, 10)]
    ),
    "return_matching": Example(
        "transaction_id return_side purchase_transaction_id purchase_side days_held",
        [(4, "Offline", 3, "Online", 4), (11, "Online", None, None, None)],
        more_sales=(
            make_sales_line(11, BEN, "2019-09-30", WEB, WOMENS, "-40", quantity=-1),
        ),
    ),
    "returns_by_channel": Example(
        "channel customers customers_with_returns revenue refunds reclassified",
        [("Offline", 2, 1, 35, 15, 1), ("Omni", 1, 1, 150, 50, 0)],
        L12M,
        (make_sales_line(11, DEV, "2019-12-02", SHOP, HOME, "-15", quantity=-1),),
    ),
    "revenue_deciles": Example(
        "channel decile revenue cumulative_share",
        [("Offline", 1, 20, 20 / 35), ("Offline", 6, 15, 1), ("Omni", 1, 150, 1)],
    ),
    "revenue_driver_split": Example(
        "active_effect frequency_effect basket_effect price_effect",
        [(35, 35, 105, -60)],
        L12M,
    ),
    "revenue_reconciliation": Example(
        "bucket lines amount",
        [("anonymous", 1, 5), ("counted", 3, 150), ("return", 1, -50)],
        "season_id = 202002",
    ),
    "rfm_scores": Example(
        "customer_id recency_days rfm_code",
        [(ANN, 45, "444"), (BEN, 411, "113"), (CLEO, 259, "312"), (DEV, 350, "211")],
    ),
    "season_cohort_retention": Example(
        "cohort_season seasons_since cohort_size active cumulative_revenue_per_member",
        [(201902, 0, 3, 3, 85 / 3), (201902, 2, 3, 1, 235 / 3), (202001, 0, 2, 1, 10)],
    ),
    # Dev's purchase falls after the season-to-date cutoff, so it is excluded.
    "season_over_season": Example(
        "season_id revenue vs_previous_pct vs_last_year_pct",
        [
            (201902, 70, None, None),
            (202001, 20, -500 / 7, None),
            (202002, 150, 650, 800 / 7),
        ],
        "season_id > 201900",
    ),
    "second_purchase_curve": Example(
        "first_side wait_days at_risk came_back still_waiting",
        [("Offline", 10, 4, 1, 0.75), ("Offline", 365, 2, 2, 0)],
        more_sales=(make_sales_line(11, DEV, "2019-12-11", WEB, HOME, "5"),),
    ),
    "shared_card_groups": Example(
        "customer_id group_id group_size group_cards",
        [(ANN, ANN, 3, 2), (BEN, BEN, 1, 1), (DEV, ANN, 3, 2), (EVE, ANN, 3, 2)],
    ),
    "store_kpi_rollup": Example(
        "level store_region active tickets revenue",
        [
            ("region", None, 1, 1, 50),
            ("region", "North", 3, 3, 135),
            ("total", None, 3, 4, 185),
        ],
        f"{L12M} AND level != 'store'",
    ),
    "ticket_value_distribution": Example(
        "tickets mean_value p50 p90 micro_share",
        [(2, 22.5, 15, 30, 0.5)],
        "season_id = 201902 AND side = 'Offline'",
    ),
    "top_products_by_channel": Example(
        "product_rank product_id revenue items",
        [(1, WOMENS, 60, 1), (2, BABY, 50, 1), (3, KIDS, 40, 2)],
        f"{L12M} AND channel = 'Omni'",
    ),
    "weekly_kpi_alerts": Example(
        "store_id week_end revenue baseline py_revenue",
        [(WEB, date(2020, 10, 11), 0, 50 / 8, 10)],
        "alert",
        (make_sales_line(11, BEN, "2019-10-08", WEB, HOME, "10"),),
    ),
    "yoy_variance_by_store": Example(
        "measure cy_value py_value variance_pct",
        [("active", 2, 1, 100), ("items", 4, 1, 300), ("revenue", 115, 30, 850 / 3)],
        f"{L12M} AND store_id = '{SHOP}' AND measure NOT LIKE '%ticket%'",
    ),
}


@pytest.fixture(scope="module")
def reports(spark, tables):
    def run_report(name):
        example = EXAMPLES[name]
        source = tables(
            fact_sales=[*SALES, *example.more_sales],
            dim_customer=[
                make_customer(*first_purchase)
                for first_purchase in FIRST_PURCHASE_DATES.items()
            ],
            customer_cards=CARDS,
        )
        return collect_rows(
            JOBS[name](spark, source).filter(example.where), *example.columns.split()
        )

    return run_concurrently(run_report, EXAMPLES)


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_hand_calculated_values(reports, name):
    actual = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in reports[name].result()
    ]
    assert actual == [pytest.approx(row) for row in EXAMPLES[name].expected]
