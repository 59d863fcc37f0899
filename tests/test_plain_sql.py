"""Compare every job that has an exact result with its reference SQL query."""

import re
from contextlib import nullcontext

import pytest

from tests.compare import assert_matches_sql
from tests.sessions import (
    as_if_huge,
    inspecting_actions,
    get_physical_plan,
    run_concurrently,
)
from tests.tables import generate_random_tables
from tillsight.catalog import JOBS
from tillsight.plain_sql import get_job_sql

EXACT_JOBS = [name for name, job in JOBS.items() if get_job_sql(job)]


@pytest.fixture(scope="module")
def huge_tables(tables):
    return tables(**generate_random_tables(seed=2))


@pytest.fixture(scope="module", params=["medium", "awkward", "empty", "huge"])
def comparisons(spark, request):
    """Run the selected tests' SQL comparisons concurrently on one dataset."""
    source = request.getfixturevalue(f"{request.param}_tables")
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [test.callspec.params for test in selected_tests]
    job_names = [case["name"] for case in cases if case["comparisons"] == request.param]

    def check_job(name):
        result_df = JOBS[name](spark, source)
        assert_matches_sql(result_df, JOBS[name], source)
        check_plan(result_df)

    with as_if_huge(spark) if request.param == "huge" else nullcontext():
        with inspecting_actions(check_plan):
            return run_concurrently(check_job, job_names)


def check_plan(frame):
    """Assert the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", get_physical_plan(frame)
    )


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_and_passes_plan_checks(comparisons, name):
    comparisons[name].result()
