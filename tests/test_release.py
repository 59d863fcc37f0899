"""Tests for publishing the dashboard tables as a single release."""

from datetime import date

import pytest

from tests.compare import assert_matches_sql, collect_rows
from tests.sessions import get_physical_plan
from tillsight import DEFAULT_RUN_DATE
from tillsight.dashboard import (
    cohort_drilldown,
    dashboard_release,
    executive_summary,
    release,
)
from tillsight.plans import weekly_kpi_refresh
from tillsight.plans.run_log import ReconciliationError

RELEASE_DATASETS = ("kpis", "summary", "cohorts")
OTHER_SUNDAY = date(2020, 11, 8)


@pytest.fixture(scope="module")
def releases(spark, awkward_tables, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("releases"))
    dashboard_release(spark, awkward_tables, OTHER_SUNDAY, target)
    dashboard_release(spark, awkward_tables, DEFAULT_RUN_DATE, target)
    return target


def get_published_dates(spark):
    queries = (
        f"SELECT DISTINCT run_date FROM dashboard_{dataset}"
        for dataset in RELEASE_DATASETS
    )
    return collect_rows(spark.sql(" UNION ALL ".join(queries)))


def test_views_show_latest_release(spark, awkward_tables, releases):
    kpis_df, summary_df, cohorts_df = (
        spark.table(f"dashboard_{dataset}").drop("run_date")
        for dataset in RELEASE_DATASETS
    )
    assert get_published_dates(spark) == [(DEFAULT_RUN_DATE,)] * 3
    assert_matches_sql(kpis_df, weekly_kpi_refresh, awkward_tables)
    assert_matches_sql(summary_df, executive_summary, awkward_tables)
    current_year_df = cohorts_df.filter("year_code = 'CY'").drop("year_code")
    assert_matches_sql(current_year_df, cohort_drilldown, awkward_tables)
    assert get_physical_plan(summary_df).count("FileScan") == 1


def test_failed_reconciliation_preserves_previous_release(
    spark, awkward_tables, releases, monkeypatch
):
    original_cohort_members = release.cohort_members
    monkeypatch.setattr(
        release,
        "cohort_members",
        lambda c: original_cohort_members(c).filter("customer_id != 1"),
    )
    with pytest.raises(ReconciliationError, match="Known"):
        dashboard_release(spark, awkward_tables, OTHER_SUNDAY, releases)
    assert get_published_dates(spark) == [(DEFAULT_RUN_DATE,)] * 3
