"""Tests for trading calendar periods and date helpers."""

from datetime import UTC, date, datetime, timedelta
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.by_hand import get_window_bounds
from tests.compare import collect_rows
from tests.sessions import configured
from tests.tables import DAYS, get_season_code
from tillsight import DEFAULT_RUN_DATE, Rules
from tillsight.dashboard import period_bounds
from tillsight.functions.periods import (
    DateRange,
    get_current_and_prior_periods,
    month_ends,
    period,
    get_prior_year_period,
    season_end,
    split_into_disjoint_ranges,
    utc_date,
    get_year_periods,
)
from tillsight.sources.warehouse import Warehouse

ALL_DATES = [date(2000, 1, 1) + timedelta(days) for days in range(10_227)]

date_strategy = st.dates(date(2019, 12, 1), date(2020, 3, 31))
date_range_strategy = st.builds(
    DateRange, st.none() | date_strategy, st.none() | date_strategy
)


def test_period_bounds_match_reference_for_every_run_date():
    for run_date in ALL_DATES:
        for actual in get_current_and_prior_periods(run_date, Rules()):
            is_prior_year = actual.year_code == "PY"
            assert (actual.start, actual.end) == get_window_bounds(
                actual.name, run_date, is_prior_year
            )
            assert actual.known == DateRange(
                *get_window_bounds(actual.name, run_date, is_prior_year, known=True)
            )


def test_current_and_prior_l12m_overlap_by_one_day():
    for run_date in ALL_DATES:
        current = period("L12M", run_date, Rules())
        assert get_prior_year_period(current, Rules()).end == current.start


@pytest.mark.parametrize(
    ("run_date", "starts"),
    [
        ("2024-02-29", ["2023-02-28", "2024-02-01", "2024-02-01", "2024-01-01"]),
        ("2025-02-28", ["2024-02-28", "2025-02-01", "2025-02-01", "2025-01-01"]),
        ("2025-01-31", ["2024-01-31", "2024-02-01", "2024-08-01", "2025-01-01"]),
        ("2025-02-01", ["2024-02-01", "2025-02-01", "2025-02-01", "2025-01-01"]),
        ("2025-07-31", ["2024-07-31", "2025-02-01", "2025-02-01", "2025-01-01"]),
        ("2025-08-01", ["2024-08-01", "2025-02-01", "2025-08-01", "2025-01-01"]),
    ],
)
def test_periods_roll_over_on_start_date(run_date, starts):
    assert [
        str(p.start) for p in get_year_periods(date.fromisoformat(run_date), Rules())
    ] == starts


def test_spark_period_bounds_match_python_for_custom_calendar(spark, empty_tables):
    rules = Rules(fiscal_start_month=10, season_start_months=(3, 6, 9, 12))
    bounds_df = period_bounds(spark, Warehouse(spark, empty_tables, rules)).drop("days")
    assert collect_rows(bounds_df) == sorted(
        (run_date, p.year_code, p.name, kind, date_range.start, date_range.end)
        for run_date in DAYS
        for p in get_current_and_prior_periods(run_date, rules)
        for kind, date_range in (("regular", p), ("known", p.known))
    )


def test_rejects_unknown_period_or_year_code():
    with pytest.raises(ValueError, match="MTD"):
        period("MTD", DEFAULT_RUN_DATE, Rules())
    with pytest.raises(ValueError, match="NY"):
        period("YTD", DEFAULT_RUN_DATE, Rules(), "NY")


@given(st.lists(date_range_strategy, min_size=1), date_strategy)
def test_disjoint_ranges_do_not_cross_input_boundaries(date_ranges, day):
    (containing_range,) = [
        subrange
        for subrange in split_into_disjoint_ranges(date_ranges)
        if day in subrange
    ]
    for date_range in date_ranges:
        assert (day in date_range) == (
            (containing_range.start or date.min) in date_range
        )


def test_month_ends_stop_at_last_complete_month():
    january = date(2020, 1, 31)
    february = date(2020, 2, 29)
    assert month_ends(january, date(2020, 3, 30)) == [january, february]
    assert month_ends(date(2020, 3, 1), date(2020, 3, 30)) == []


def test_season_ends_day_before_next_season_starts():
    for day, next_day in pairwise(DAYS):
        assert (season_end(day, Rules()) == day) == (
            get_season_code(day) != get_season_code(next_day)
        )


def test_utc_date_ignores_session_time_zone(spark):
    timestamp = lit(datetime(2020, 11, 16, 5, 59, 59, tzinfo=UTC))
    with configured(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        result_df = spark.range(1).select(
            utc_date(timestamp), utc_date(timestamp, timedelta(hours=6))
        )
        assert collect_rows(result_df) == [(date(2020, 11, 16), date(2020, 11, 15))]
