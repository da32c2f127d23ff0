"""Tests that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from talentlens.jobs import get_all_jobs, read_reference_sql
from tests.support import assert_same_rows, physical_plan, rows, run_reference_sql

SORTED_JOBS = {
    "best_paid_skills",
    "list_skills",
    "list_trainings",
    "location_density",
    "market_by_department",
    "market_top_skills",
    "most_demanded_skills",
    "skill_history",
    "skill_trend",
    "top_survey_skills",
    "trainings_for_skill",
}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def outcomes(spark, data_dir, request):
    """Yield a future per selected job. Jobs run concurrently as they mostly wait on tiny stages."""

    def run_job(name):
        result_df = get_all_jobs()[name](spark, data_dir)
        return result_df, rows(result_df)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in get_all_jobs() if read_reference_sql(name)]
)
def test_job_matches_reference_sql(outcomes, data_dir, name):
    columns, expected = run_reference_sql(name, data_dir)
    result_df, actual = outcomes[name].result()

    assert expected
    assert result_df.columns == columns
    assert_same_rows(actual, expected, ordered=name in SORTED_JOBS)
    plan = physical_plan(result_df)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
