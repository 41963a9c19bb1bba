"""Physical plans: native expressions only, pruned scans, dedup collapsed before the shuffle."""

from __future__ import annotations

import re

import pytest
from compared import data_dir

from snaplake import jobs
from snaplake.plans.lake import HospitalLake

READ_ONLY_JOBS = [
    "bronze_landing",
    "silver_roster_history",
    "silver_hcahps",
    "fact_quality_metrics",
    "fact_patient_satisfaction",
    "gold_hospital_scorecard",
    "q1_performance_distribution",
    "q5_rating_trend",
    "measure_percentile_rank",
    "national_benchmark_deviation",
    "roster_validity_intervals",
    "null_token_census",
    "footnote_code_counts",
    "readmission_quartiles_by_type",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scorecard_reads_only_newest_release_of_measure_feeds(spark):
    lake = HospitalLake.from_dir(spark, data_dir("sf0.01"))
    newest = lake.latest_release
    plan = lake.scorecard._jdf.queryExecution().optimizedPlan().toString()
    measure = [(f, p, d) for f, p, d in lake.landed_file_rows if f not in ("general_information", "timely_care")]
    assert all(p in plan for f, p, d in measure if d == newest)
    assert not any(p in plan for f, p, d in measure if d != newest)


def test_keep_first_collapses_before_shuffle(spark):
    df = HospitalLake.from_dir(spark, data_dir("sf0.001")).measure("hcahps_survey")
    plan = df._jdf.queryExecution().executedPlan().toString()
    partial = plan.find("WindowGroupLimit")
    assert "Partial" in plan and partial >= 0
    # The partial limit sits below (after, in the printed tree) the exchange it feeds.
    assert plan.rfind("WindowGroupLimit") > plan.find("Exchange hashpartitioning")


def test_id_spellings_read_only_line_key_and_id(spark):
    plan = plan_text(jobs.hospital_id_spellings(spark, data_dir("sf0.001")))
    read = set(re.findall(r"ReadSchema: struct<([^>]*)>", plan))
    feeds = {s for s in read if "line_no" in s}
    assert feeds == {"file_path:string,line_no:bigint,facility_id:string"}
