"""Pivots and ranks of measure values, on made-up rows."""

from __future__ import annotations

import datetime as dt

from snaplake.plans.analytics import percentile_rank, pivot_names, wide_pivot
from snaplake.session import run_dir

DAY = dt.date(2024, 1, 1)
SCHEMA = "feed string, hospital_id string, measure_id string, snapshot_date date, value double"


def test_pivot_keeps_ids_that_differ_only_in_case(spark):
    rows = [("f", "1", "H_STAR", DAY, 1.0), ("f", "1", "h_star", DAY, 2.0), ("f", "2", "h_star", DAY, 3.0)]
    path = run_dir(spark, "pivot")
    wide = wide_pivot(spark.createDataFrame(rows, SCHEMA))
    assert wide.inputFiles(), "values are computed once, for names and cells"
    wide.write.parquet(path)
    back = spark.read.parquet(path)
    assert back.columns == ["hospital_id", "snapshot_date", "f:H_STAR", "f:h_star_2"]
    assert sorted(map(tuple, back.collect())) == [("1", DAY, 1.0, 2.0), ("2", DAY, None, 3.0)]


def test_pivot_names_never_clash():
    names = pivot_names(["a", "A", "a_2", "A_2"])
    assert len({n.lower() for n in names.values()}) == 4


def test_ranks_share_ties(spark):
    rows = [("f", str(i), "m", DAY, v) for i, v in enumerate([5.0, 1.0, 5.0, 9.0, None])] + [("f", "9", "alone", DAY, 2.0)]
    got = {(r.measure_id, r.hospital_id): (r["rank"], r.percent_rank) for r in percentile_rank(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {("m", "1"): (1, 0.0), ("m", "0"): (2, 1 / 3), ("m", "2"): (2, 1 / 3), ("m", "3"): (4, 1.0), ("alone", "9"): (1, 0.0)}
