"""Relations that must hold between the jobs' results, and the sketches' error bounds."""

from __future__ import annotations

import math

import pytest
from compared import data_dir
from pyspark.sql import functions as F

from snaplake import jobs

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_report_totals_agree(spark, scale):
    d = data_dir(scale)
    card = jobs.gold_hospital_scorecard(spark, d)
    rated = card.filter(F.col("hospital_overall_rating").isNotNull()).count()
    trend = jobs.q5_rating_trend(spark, d).collect()
    assert trend[-1].hospitals_rated == rated
    owners = jobs.q6_ownership_performance(spark, d).collect()
    assert sum(r.hospital_count for r in owners) == rated
    tiers = {r.performance_tier: r.hospital_count for r in jobs.q1_performance_distribution(spark, d).collect()}
    assert sum(r.high_performing for r in owners) == tiers.get("High Performing", 0)
    assert sum(r.below_average for r in owners) == tiers.get("Below Average", 0)
    assert sum(tiers.values()) == card.count()
    by_state = jobs.state_rating_trend(spark, d).groupBy("snapshot_date").agg(F.sum("hospitals_rated").alias("n"))
    assert dict(by_state.collect()) == {r.snapshot_date: r.hospitals_rated for r in trend}
    rollup = jobs.ownership_state_rollup(spark, d).groupBy("level").agg(F.sum("hospital_count").alias("n"))
    assert set(dict(rollup.collect()).values()) == {rated}


@pytest.mark.parametrize("scale", SCALES)
def test_rejects_account_for_every_dropped_line(spark, scale):
    d = data_dir(scale)
    report = {(r.feed, r.snapshot_date): r.lines for r in jobs.data_quality_report(spark, d).collect()}
    rejects = {(r.feed, r.snapshot_date): r["count"] for r in jobs.silver_rejects(spark, d).groupBy("feed", "snapshot_date").count().collect()}
    silver = {
        "general_information": jobs.silver_roster_history,
        "complications_deaths": jobs.silver_complications,
        "hcahps_survey": jobs.silver_hcahps,
        "infections_hai": jobs.silver_infections,
        "timely_care": jobs.silver_timely_care,
        "unplanned_visits": jobs.silver_unplanned_visits,
        "spending_mspb": jobs.silver_spending,
    }
    for feed, job in silver.items():
        rows = dict(job(spark, d).groupBy("snapshot_date").count().collect())
        for (f, date), lines in report.items():
            if f == feed:
                assert lines - rejects.get((f, date), 0) == rows.get(date, 0), (feed, date)


@pytest.mark.parametrize("scale", SCALES)
def test_transitions_cover_hospitals_in_both_releases(spark, scale):
    d = data_dir(scale)
    ratings = jobs.fact_hospital_ratings(spark, d)
    present = {(r.snapshot_date, r.hospital_id) for r in ratings.select("snapshot_date", "hospital_id").distinct().collect()}
    releases = sorted({d for d, _ in present})
    pairs = dict(jobs.rating_transition_matrix(spark, d).groupBy("from_date").agg(F.sum("n")).collect())
    for a, b in zip(releases, releases[1:]):
        both = {h for x, h in present if x == a} & {h for x, h in present if x == b}
        assert pairs.get(a, 0) == len(both)


def test_distinct_estimates_within_bounds(spark):
    d = data_dir("sf0.01")
    est = {(r.feed, r.snapshot_date): r.approx_hospitals for r in jobs.approx_distinct_hospitals(spark, d).collect()}
    exact = {}
    for feed, job in [("general_information", jobs.silver_roster_history), ("hcahps_survey", jobs.silver_hcahps), ("complications_deaths", jobs.silver_complications)]:
        for r in job(spark, d).groupBy("snapshot_date").agg(F.count_distinct("hospital_id").alias("n")).collect():
            exact[(feed, r.snapshot_date)] = r.n
    errors = [abs(est[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantile_estimates_within_rank_error(spark):
    d = data_dir("sf0.01")
    est = {(r.feed, r.measure_id, r.snapshot_date): r for r in jobs.approx_score_quantiles(spark, d).collect()}
    scores = jobs.silver_complications(spark, d).filter(F.col("score").isNotNull())
    groups = scores.groupBy("measure_id", "snapshot_date").agg(F.sort_array(F.collect_list("score")).alias("v")).collect()
    for g in groups:
        r = est[("complications_deaths", g.measure_id, g.snapshot_date)]
        n = len(g.v)
        assert r.n == n
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(g.v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
