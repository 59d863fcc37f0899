"""Tests for the dashboard with non-default run dates and channel selections."""

from datetime import date, timedelta
from itertools import product

import pytest

from tests.by_hand import (
    get_buyers_in_range,
    classify_channel,
    purchases_by_customer,
    spend_of,
    get_window_bounds,
    subtract_one_year,
)
from tests.compare import assert_matches_sql, collect_by_key, collect_rows
from tests.tables import OTHER_SHOP, OUTLET, SHOP, WEB, make_customer, make_sale
from tillsight import DEFAULT_RUN_DATE
from tillsight.customers import (
    family_segment_value,
    monthly_lifecycle_counts,
    reactivated_customers,
)
from tillsight.dashboard import (
    channel_by_period,
    channel_matrix,
    channel_selection_view,
    cohort_drilldown,
    executive_summary,
    fytd_daily_pacing,
    like_for_like_growth,
    midweek_kpis,
    rolling_l12m_trend,
    season_over_season,
)
from tillsight.functions.channels import CHANNEL_CHOICES
from tillsight.functions.periods import PERIOD_NAMES, YEAR_CODES
from tillsight.plans import (
    activity_history_refresh,
    refresh_run_summary,
    weekly_kpi_refresh,
)
from tillsight.sources.stored import PartitionedTable
from tillsight.sources.warehouse import Warehouse

RUN_DATES = [date(2020, 2, 29), date(2021, 1, 31), date(2019, 8, 1)]


@pytest.fixture(scope="module")
def bought(awkward_rows):
    return purchases_by_customer(awkward_rows["fact_sales"])


@pytest.fixture(scope="module")
def kpi_table(spark, awkward_tables, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("kpis"))
    weekly_kpi_refresh(spark, awkward_tables, target=path)
    return path


@pytest.fixture(scope="module")
def history_table(spark, awkward_tables, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("history"))
    activity_history_refresh(spark, awkward_tables, path)
    return path


@pytest.fixture(scope="module")
def summary(spark, awkward_tables, kpi_table):
    result_df = executive_summary(spark, awkward_tables, kpi_table=kpi_table)
    return collect_by_key(result_df, "period", "channel", "measure")


@pytest.mark.parametrize("run_date", RUN_DATES, ids=str)
def test_channel_matrix_matches_reference(spark, awkward_tables, bought, run_date):
    buyers_by_window = [
        get_buyers_in_range(bought, *get_window_bounds(period, run_date, prior, known))
        for known, prior, period in product((False, True), (False, True), PERIOD_NAMES)
    ]
    assert collect_rows(channel_matrix(spark, awkward_tables, run_date)) == [
        (
            customer_id,
            *(
                classify_channel(buyers.get(customer_id, ()))
                for buyers in buyers_by_window
            ),
        )
        for customer_id in sorted(set().union(*buyers_by_window))
    ]


@pytest.mark.parametrize(
    ("year_code", "known"), list(product(YEAR_CODES, (False, True)))
)
def test_channel_by_period_matches_reference(
    spark, awkward_tables, bought, year_code, known
):
    buyers_by_window = [
        get_buyers_in_range(
            bought,
            *get_window_bounds(period, DEFAULT_RUN_DATE, year_code == "PY", known),
        )
        for period in PERIOD_NAMES
    ]
    assert collect_rows(
        channel_by_period(spark, awkward_tables, year_code=year_code, known=known)
    ) == [
        (
            customer_id,
            *(
                classify_channel(buyers.get(customer_id, ()))
                for buyers in buyers_by_window
            ),
        )
        for customer_id in sorted(buyers_by_window[0])
    ]


@pytest.mark.parametrize("run_date", RUN_DATES, ids=str)
def test_executive_summary_matches_reference(spark, awkward_tables, bought, run_date):
    result_df = executive_summary(spark, awkward_tables, run_date).filter(
        "channel = 'All'"
    )
    actual = collect_by_key(result_df, "period", "measure")
    for period, prior in product(PERIOD_NAMES, (False, True)):
        start, end = get_window_bounds(period, run_date, prior)
        active = get_buyers_in_range(bought, start, end)
        recent = get_buyers_in_range(
            bought, subtract_one_year(start), start - timedelta(1)
        ).keys()
        earlier = get_buyers_in_range(bought, date.min, start - timedelta(1)).keys()
        lines = [line for customer_lines in active.values() for line in customer_lines]
        ticket_count = len({(line.customer_id, line.transaction_id) for line in lines})
        expected = {
            "active": len(active),
            "known": len(active.keys() | recent),
            "lost": len(recent - active.keys()),
            "reactivated": len(active.keys() & (earlier - recent)),
            "revenue": float(spend_of(lines)),
            "tickets_per_active": ticket_count / len(active),
            "items_per_ticket": sum(line.quantity for line in lines) / ticket_count,
        }
        column = "py_value" if prior else "cy_value"
        assert {m: actual[period, m][column] for m in expected} == pytest.approx(
            expected
        )


@pytest.mark.parametrize("channel", CHANNEL_CHOICES)
def test_channel_selection_applies_to_all_four_filters(
    spark, awkward_tables, summary, channel
):
    rows = channel_selection_view(spark, awkward_tables, channel=channel).collect()
    assert len(rows) == 4
    for row, measure in product(rows, ("active", "known", "loyalty_rate", "revenue")):
        expected = summary[row.period, channel, measure]
        assert float(row[measure]) == pytest.approx(expected.cy_value)
        assert float(row[f"py_{measure}"]) == pytest.approx(expected.py_value)


def test_rejects_invalid_channel(spark, awkward_tables):
    with pytest.raises(ValueError, match="Online, Offline, Omni, All"):
        channel_selection_view(spark, awkward_tables, channel="online")


def test_single_channel_loyalty_rate_can_exceed_one(spark, tables):
    current_online_sales = [
        make_sale(customer_id, "2020-10-01", store_id=WEB) for customer_id in (1, 2)
    ]
    source = tables(
        fact_sales=[*current_online_sales, make_sale(2, "2019-10-01")],
        dim_customer=[make_customer(1), make_customer(2)],
    )
    assert (
        collect_by_key(channel_selection_view(spark, source), "period")[
            "L12M"
        ].loyalty_rate
        == 2
    )


@pytest.mark.parametrize("job", [midweek_kpis, cohort_drilldown, family_segment_value])
def test_reports_from_stored_kpi_table_match_sql(spark, awkward_tables, kpi_table, job):
    assert_matches_sql(
        job(spark, awkward_tables, kpi_table=kpi_table), job, awkward_tables
    )


def test_activity_history_substitutes_for_historical_sales(
    spark, awkward_tables, kpi_table, history_table
):
    warehouse = Warehouse(spark, awkward_tables)
    recent_warehouse = warehouse.with_tables(
        fact_sales=warehouse.sales.filter("transaction_date_key >= 20171101")
    )
    for job, table_kwargs in (
        (executive_summary, {"kpi_table": kpi_table}),
        (cohort_drilldown, {"kpi_table": kpi_table}),
        (reactivated_customers, {}),
        (monthly_lifecycle_counts, {}),
    ):
        result_df = job(
            spark, recent_warehouse, history_table=history_table, **table_kwargs
        )
        assert_matches_sql(result_df, job, awkward_tables)


def test_missing_kpi_table_raises(spark, awkward_tables, target):
    with pytest.raises(FileNotFoundError, match=target):
        executive_summary(spark, awkward_tables, kpi_table=target)


def test_cohort_drilldown_overwrites_all_partitions(
    spark, awkward_tables, tables, kpi_table, target
):
    cohort_drilldown(spark, awkward_tables, kpi_table=kpi_table, target=target)
    assert len(PartitionedTable(spark, target).parts()) == 16
    cohort_drilldown(spark, tables(), kpi_table=kpi_table, target=target)
    assert set(PartitionedTable(spark, target).parts()) == {
        f"{period}-New" for period in PERIOD_NAMES
    }


def test_rolling_trend_handles_leap_day(spark, awkward_tables, bought):
    trend = rolling_l12m_trend(
        spark, awkward_tables, date(2021, 3, 10), weeks=60
    ).collect()
    assert len(trend) == 60
    for row in trend:
        active = get_buyers_in_range(bought, *get_window_bounds("L12M", row.run_date))
        known = get_buyers_in_range(
            bought, *get_window_bounds("L12M", row.run_date, known=True)
        )
        assert (row.active, row.known) == (len(active), len(known))
        assert row.revenue == sum(map(spend_of, active.values()))


def test_pacing_handles_leap_day_in_prior_year(spark, awkward_tables, bought):
    pacing = fytd_daily_pacing(spark, awkward_tables, date(2021, 3, 10)).collect()
    assert len(pacing) == 38
    for row in pacing:
        prior_year_buyers = get_buyers_in_range(
            bought, *get_window_bounds("FYTD", row.report_date, prior=True)
        )
        assert row.py_active == len(prior_year_buyers)
        assert row.py_revenue == sum(map(spend_of, prior_year_buyers.values()))


def test_comparable_stores_require_sales_in_every_month(spark, tables):
    months = [
        f"{year}-{month:02}-05" for year in (2019, 2020) for month in (8, 9, 10, 11)
    ]
    sale_dates_by_store = {
        SHOP: months,
        OTHER_SHOP: months[1:],
        WEB: months[4:],
        OUTLET: months[:2],
    }
    sales = [
        make_sale(1, day, "10.00", store)
        for store, days in sale_dates_by_store.items()
        for day in days
    ]
    season_df = like_for_like_growth(spark, tables(fact_sales=sales)).filter(
        "period = 'STD'"
    )
    assert collect_rows(season_df, "store_status", "variance") == [
        ("closed", -20),
        ("comparable", 0),
        ("interrupted", 10),
        ("opened", 40),
    ]


@pytest.mark.parametrize(
    "run_date", [date(2020, 11, 1), date(2020, 8, 1), date(2021, 2, 28)]
)
def test_store_with_weekly_sales_is_comparable_on_any_run_date(spark, tables, run_date):
    sales = [
        make_sale(1, date(2018, 1, 3) + timedelta(weeks=week)) for week in range(170)
    ]
    growth_df = like_for_like_growth(spark, tables(fact_sales=sales), run_date)
    assert collect_rows(growth_df, "store_status", "stores") == [("comparable", 1)] * 4


def test_excludes_seasons_after_run_date(spark, tables):
    source = tables(
        fact_sales=[make_sale(1, f"{year}-09-01") for year in range(2017, 2021)]
    )
    seasons_df = season_over_season(spark, source, date(2018, 11, 15))
    assert collect_rows(seasons_df, "season_id", "vs_last_year_pct") == [
        (201702, None),
        (201802, 0),
    ]


def test_reports_use_stored_table_refresh_date(spark, tables, target, caplog):
    amounts = {"2020-11-08": "100.00", "2020-11-10": "40.00", "2020-11-17": "5.00"}
    sales = [make_sale(1, day, amount) for day, amount in amounts.items()]
    source = tables(fact_sales=sales, dim_customer=[make_customer(1)])
    weekly_kpi_refresh(spark, source, date(2020, 11, 8), target)
    assert (
        midweek_kpis(spark, source, kpi_table=target).first().revenue_since_refresh
        == 45
    )
    with pytest.raises(ValueError, match="refreshed on 2020-11-08"):
        midweek_kpis(spark, source, refresh_date=DEFAULT_RUN_DATE, kpi_table=target)
    with caplog.at_level("INFO", "tillsight"):
        caplog.clear()
        refresh_run_summary(spark, source, kpi_table=target)
    assert "CY L12M runs from 2019-11-08 through 2020-11-08" in caplog.text


def test_prior_year_cohorts_match_reference(
    spark, awkward_tables, awkward_rows, bought, kpi_table
):
    cohorts_df = cohort_drilldown(
        spark, awkward_tables, kpi_table=kpi_table, year_code="PY"
    )
    master_ids = {row["customer_id"] for row in awkward_rows["dim_customer"]}
    expected = []
    for period in PERIOD_NAMES:
        start, end = get_window_bounds(period, DEFAULT_RUN_DATE, prior=True)
        active = get_buyers_in_range(bought, start, end).keys()
        recent = get_buyers_in_range(
            bought, subtract_one_year(start), start - timedelta(1)
        ).keys()
        earlier = get_buyers_in_range(bought, date.min, start - timedelta(1)).keys()
        cohorts = {
            "Known": active | recent,
            "Lost": recent - active,
            "Reactivated": active & (earlier - recent),
        }
        expected += [
            (period, c, customer_id)
            for c, members in cohorts.items()
            for customer_id in members & master_ids
        ]
    actual = collect_rows(
        cohorts_df.filter("cohort != 'New'"), "period", "cohort", "customer_id"
    )
    assert actual == sorted(expected)


@pytest.mark.parametrize("job", [executive_summary, cohort_drilldown])
def test_view_keeps_previous_rows_until_write_succeeds(
    spark, awkward_tables, empty_tables, kpi_table, target, outage, job
):
    view = f"{job.__name__}_view"
    previous_rows = collect_rows(job(spark, empty_tables, target=target, view=view))
    with outage(target):
        job(spark, awkward_tables, kpi_table=kpi_table, target=target, view=view)
    assert collect_rows(spark.table(view)) == previous_rows
    job(spark, awkward_tables, kpi_table=kpi_table, target=target, view=view)
    assert_matches_sql(spark.table(view), job, awkward_tables)
