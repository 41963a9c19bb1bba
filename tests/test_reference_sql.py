"""Every job with reference SQL returns exactly what the SQL states, on clean and odd data."""

from __future__ import annotations

import pytest

from compared import assert_same_rows, data_dir, duck
from snaplake import jobs
from snaplake.plans import reference_sql

ORDERED = {
    "q1_performance_distribution",
    "q2_top_states",
    "q3_highest_readmission",
    "q4_satisfaction_by_rating",
    "q5_rating_trend",
    "q6_ownership_performance",
    "q7_emergency_services",
}
RUN_TIME = ("ingested_at", "created_at")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def con(scale):
    return duck(data_dir(scale))


@pytest.mark.parametrize("name", sorted(reference_sql.BY_JOB))
def test_job_matches_sql(spark, scale, con, name):
    df = getattr(jobs, name)(spark, data_dir(scale))
    assert_same_rows(df, con, reference_sql.BY_JOB[name], ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(reference_sql.BY_JOB_WITHOUT_RUN_TIME))
def test_job_matches_sql_apart_from_run_time(spark, scale, con, name):
    df = getattr(jobs, name)(spark, data_dir(scale))
    assert_same_rows(df, con, reference_sql.BY_JOB_WITHOUT_RUN_TIME[name], drop=RUN_TIME)
