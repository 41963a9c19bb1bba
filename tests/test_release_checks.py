"""Corrections, distribution shifts, trends and table checks on invented rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snaplake.plans import analytics, integrity
from snaplake.plans.corrections import COLUMNS, correction_diff
from snaplake.plans.feeds import ROSTER, SPENDING
from snaplake.plans.lake import HospitalLake

VALUES = "feed string, hospital_id string, measure_id string, snapshot_date date, value double"
DAYS = [dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2025, 10, 1)]


class Delivered:
    """Files and lines given in the test."""

    def __init__(self, spark, files, lines):
        self.spark, self.files, self.given = spark, files, lines

    def listing(self):
        rows = [(path, size, dt.datetime(2025, 1, 1), None) for path, size in self.files]
        return self.spark.createDataFrame(rows, "file_path string, size_bytes bigint, modified_at timestamp, header_line string")

    def lines(self, feed):
        columns = "facility_id string, measure_id string, facility_name string, score string"
        return self.spark.createDataFrame(self.given.get(feed, []), f"file_path string, line_no bigint, {columns}")


def test_correction_is_compared_with_the_delivery_before(spark):
    first, second, third, other = ("/a/hospitals_01_2025/", "/b/hospitals_01_2025/", "/c/hospitals_01_2025/", "/a/hospitals_02_2025/")
    files = [(folder + spec.file_name, 9) for folder in (first, second, third) for spec in (ROSTER, SPENDING)]
    files += [("/d/hospitals_01_2025/" + ROSTER.file_name, 0), (other + ROSTER.file_name, 9)]
    old, new = second + SPENDING.file_name, third + SPENDING.file_name
    spending = [
        (first + SPENDING.file_name, 2, "1", "M", "never compared", "0"),
        *[(old, 2, "1", "M", "Hill", "1.0"), (old, 3, "2", "M", None, "N/A"), (old, 4, "3", "M", "Gone", "3"), (old, 5, "1", "m", "Hill", "7")],
        *[(new, 2, "000001", "M", "Hill ", "1.0"), (new, 3, " 2", "M", "", "5"), (new, 3, " 2", "M", "", "5"), (new, 9, "2", "M", "later line", "6")],
        *[(new, 5, "1", "m", "Hill", "7"), (new, 6, "4", "M", "New", None), (new, 7, None, "M", "no id", "1"), (new, 8, "5", "NA", "no measure", "1")],
    ]
    roster = [(second + ROSTER.file_name, 2, "1", None, "Hill", "x"), (third + ROSTER.file_name, 7, "1", None, "Mill", "x")]
    source = Delivered(spark, files, {SPENDING.name: spending, ROSTER.name: roster})
    diff = correction_diff(HospitalLake(source))
    assert tuple(diff.columns) == COLUMNS
    at = dt.date(2025, 1, 1)
    assert sorted(map(tuple, diff.collect()), key=str) == sorted(
        [
            (ROSTER.name, at, "000001", None, "facility_name", "changed", "Hill", "Mill"),
            (SPENDING.name, at, "000001", "M", "facility_name", "changed", "Hill", "Hill "),
            (SPENDING.name, at, "000002", "M", "score", "changed", None, "5"),
            (SPENDING.name, at, "000003", "M", None, "removed", None, None),
            (SPENDING.name, at, "000004", "M", None, "added", None, None),
        ],
        key=str,
    )
    assert correction_diff(HospitalLake(Delivered(spark, files[:2], {}))).count() == 0


def test_distribution_shift_equals_a_two_sample_count(spark):
    scores = {DAYS[0]: [1, 2, 2, 3, 9], DAYS[1]: [2, 2, 4], DAYS[2]: [2, 4, 2, None]}
    rows = [("f", str(i), "m", day, None if v is None else float(v)) for day, vs in scores.items() for i, v in enumerate(vs)]
    shift = {r.snapshot_date: r for r in analytics.distribution_shift(spark.createDataFrame(rows, VALUES)).collect()}

    def share(values, x):
        return sum(v <= x for v in values) / len(values)

    want = max(abs(share(scores[DAYS[0]], x) - share(scores[DAYS[1]], x)) for x in range(10))
    assert shift[DAYS[1]].ks_distance == pytest.approx(want) and (shift[DAYS[1]].n_scores, shift[DAYS[1]].n_previous) == (3, 5)
    assert shift[DAYS[2]].ks_distance == 0 and set(shift) == {DAYS[1], DAYS[2]}


def test_trends_of_constant_and_shifted_scores(spark):
    rows = [("f", h, "m", day, v) for h, vs in {"flat": (3.1, 3.1, 3.1), "up": (1.0, 2.0, 5.0), "high": (101.0, 102.0, 105.0)}.items() for day, v in zip(DAYS, vs)]
    got = {r.hospital_id: r for r in analytics.measure_trends(spark.createDataFrame([*rows, ("f", "once", "m", DAYS[0], 1.0)], VALUES)).collect()}
    assert set(got) == {"flat", "up", "high"} and got["flat"].slope_per_year == 0
    assert got["up"].slope_per_year == got["high"].slope_per_year > 0 and (got["up"].first_score, got["up"].last_score) == (1, 5)


def test_broken_rules_are_found(spark):
    rating = "hospital_id string, snapshot_date date, hospital_overall_rating double, mort_better_pct double, safety_better_pct double, readm_better_pct double"
    ratings = [("1", DAYS[0], 3.5, 0.5, None, 1.0), ("1", DAYS[0], None, None, None, 1.2), ("9", DAYS[1], 5.0, 0.0, -0.1, 1.3), ("1", DAYS[1], 1.0, 0.0, 0.0, 0.0)]
    tables = {
        "dim_hospital": spark.createDataFrame([("1",), ("2",), ("2",), ("2",)], "hospital_id string"),
        "fact_hospital_ratings": spark.createDataFrame(ratings, rating),
        "fact_quality_metrics": spark.createDataFrame([("2", DAYS[0])], "hospital_id string, snapshot_date date"),
        "fact_patient_satisfaction": spark.createDataFrame([], "hospital_id string, snapshot_date date"),
        "gold_hospital_scorecard": spark.createDataFrame([("1", 6.0)], "hospital_id string, hospital_overall_rating double"),
    }
    broken = integrity.violations(tables)
    summary = integrity.check_summary(tables, broken)
    found = {(r.table_name, r.check_name): (r.rows_checked, r.violations) for r in summary.collect()}
    assert set(found) == set(integrity.CHECKS) and found["fact_patient_satisfaction", "in_dimension"] == (0, 0)
    assert {k: n for k, (_, n) in found.items() if n} == {
        ("dim_hospital", "one_row_per_hospital"): 2,
        ("fact_hospital_ratings", "one_row_per_release"): 1,
        ("fact_hospital_ratings", "in_dimension"): 1,
        ("fact_hospital_ratings", "rating_in_scale"): 1,
        ("fact_hospital_ratings", "share_in_range"): 2,
        ("gold_hospital_scorecard", "rating_in_scale"): 1,
    }
    assert "dim_hospital: one_row_per_hospital" in integrity.failed_checks(summary)
    assert '"hospital_overall_rating":3.5' in broken.filter(F.col("check_name") == "rating_in_scale").filter("table_name like 'fact%'").first()["row"]
