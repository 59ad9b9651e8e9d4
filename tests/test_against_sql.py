"""Test every job that has an exact result against its independent reference SQL query."""

import re

import pytest

from pagetide import sql_checks
from pagetide.jobs import discover_jobs
from tests.support import assert_matches_sql, get_query_plan

JOBS = discover_jobs()


@pytest.mark.parametrize("job", sql_checks.list_checked_jobs())
def test_job_matches_sql_on_edge_cases_with_many_partitions(
    spark, awkward_dir, many_partitions, job
):
    result_df = JOBS[job](spark, awkward_dir)
    assert_matches_sql(result_df, job, awkward_dir)
    assert not result_df.isEmpty()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(result_df)
    )


@pytest.mark.parametrize("job", sql_checks.list_checked_jobs())
def test_job_matches_sql_on_sample_data(spark, sample_dir, job):
    assert_matches_sql(JOBS[job](spark, sample_dir), job, sample_dir)


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert JOBS[job](spark, empty_dir).collect() == []
