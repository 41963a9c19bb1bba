"""Layered refresh: statuses, row counts, failure propagation, exports, catalog and reloads."""

from __future__ import annotations

import glob
import os

from compared import data_dir
from pyspark.sql import functions as F

from snaplake import jobs
from snaplake.plans import refresh
from snaplake.plans.lake import HospitalLake
from snaplake.session import run_dir
from snaplake.sources.feed_tables import ParquetFeedSource
from snaplake.sources.sinks import write_partitions, write_quoted_csv

SCALE = "sf0.001"


def test_silver_and_gold_refresh_counts(spark):
    d = data_dir(SCALE)
    silver = {r.table_name: r for r in jobs.silver_refresh(spark, d).collect()}
    assert set(silver) == set(refresh.SILVER_TABLES)
    assert all(r.status == "success" for r in silver.values())
    assert silver["silver_roster_history"].rows == jobs.silver_roster_history(spark, d).count()
    assert silver["silver_hcahps"].rows == jobs.silver_hcahps(spark, d).count()
    gold = {r.table_name: r for r in jobs.gold_refresh(spark, d).collect()}
    assert all(r.status == "success" for r in gold.values())
    assert gold["gold_hospital_scorecard"].rows == jobs.gold_hospital_scorecard(spark, d).count()
    assert gold["fact_quality_metrics"].rows == jobs.fact_quality_metrics(spark, d).count()


def test_end_to_end_reports_match(spark):
    d = data_dir(SCALE)
    steps = {(r.layer, r.name): r for r in jobs.end_to_end_refresh(spark, d).collect()}
    assert all(r.status == "success" for r in steps.values())
    assert steps[("report", "q1_performance_distribution")].rows == jobs.q1_performance_distribution(spark, d).count()
    per_feed = dict(jobs.bronze_landing(spark, d).groupBy("feed").count().collect())
    assert {n: r.rows for (layer, n), r in steps.items() if layer == "bronze" and r.rows} == per_feed


class WithoutSurvey(ParquetFeedSource):
    """Made up for the test: a landing where the patient-survey files never arrived."""

    def listing(self):
        return super().listing().filter(~F.col("file_path").endswith("HCAHPS-Hospital.csv"))


def test_failed_input_stops_only_dependants(spark):
    lake = HospitalLake(WithoutSurvey(spark, data_dir(SCALE)))
    run = refresh.LayeredRun(lake, run_dir(spark, "test-failure"))
    steps = {(s.layer, s.name): s for s in run.bronze() + run.silver() + run.gold() + run.reports()}
    assert steps[("silver", "silver_hcahps")].status == "failed"
    assert steps[("gold", "fact_patient_satisfaction")].status == "not_run"
    assert steps[("gold", "gold_hospital_scorecard")].status == "not_run"
    assert steps[("report", "q1_performance_distribution")].status == "not_run"
    assert steps[("report", "q5_rating_trend")].status == "success"
    assert steps[("gold", "fact_quality_metrics")].status == "success"
    try:
        refresh.raise_failures(list(steps.values()))
    except refresh.RefreshFailed as exc:
        assert "silver_hcahps" in str(exc)
    else:
        raise AssertionError("failure did not reach the caller")


def test_export_writes_quoted_csv(spark):
    lake = HospitalLake.from_dir(spark, data_dir(SCALE))
    frames = {n: b(lake.gold_tables()) for n, b in refresh.REPORTS.items()}
    dest = run_dir(spark, "test-export")
    out = {r.report: r.rows for r in refresh.export_reports(spark, frames, dest).collect()}
    assert out == {n: f.count() for n, f in frames.items()}
    [path] = glob.glob(os.path.join(dest, "q1_performance_distribution", "part-*.csv"))
    lines = open(path, encoding="utf-8").read().splitlines()
    assert lines[0] == '"performance_tier","hospital_count","percentage"'
    assert all(line.startswith('"') and line.endswith('"') for line in lines[1:])


def test_catalog_and_statistics(spark):
    d = data_dir(SCALE)
    listed = {r.table_name: r for r in jobs.gold_catalog(spark, d).collect()}
    assert listed["gold_hospital_scorecard"].n_columns == 30
    n = spark.sql("SELECT count(*) FROM gold_hospital_scorecard AS s WHERE s.performance_tier IS NOT NULL").first()[0]
    assert n == listed["gold_hospital_scorecard"].rows
    stats = {(r.table_name, r.metric): r.value for r in jobs.layer_statistics(spark, d).collect()}
    assert stats[("silver_roster_history", "rows")] == jobs.silver_roster_history(spark, d).count()
    tiers = sum(v for (t, m), v in stats.items() if t == "gold_hospital_scorecard" and m.startswith("tier:"))
    assert tiers == stats[("gold_hospital_scorecard", "rows")]


def test_reload_is_idempotent_and_isolated(spark):
    lake = HospitalLake.from_dir(spark, data_dir(SCALE))
    run = refresh.LayeredRun(lake, run_dir(spark, "test-reload"))
    run.bronze()
    before = run.read("bronze", "complications_deaths").groupBy("snapshot_date").count().collect()
    folder = refresh.corrected_release(lake)
    first = {r.feed: r.lines for r in refresh.reload_release(lake, f"{run.root}/bronze", folder).collect()}
    second = {r.feed: r.lines for r in refresh.reload_release(lake, f"{run.root}/bronze", folder).collect()}
    assert first == second
    after = run.read("bronze", "complications_deaths").groupBy("snapshot_date").count().collect()
    assert sorted(before) == sorted(after)
    audit = run.read("bronze", refresh.AUDIT)
    assert audit.select(*lake.ingest_audit.columns).exceptAll(lake.ingest_audit).count() == 0 and audit.count() == lake.ingest_audit.count()


def test_release_replaced_by_nothing_becomes_empty(spark):
    rows = [("2024-01-01", 1), ("2024-01-01", 2), ("2024-02-01", 3)]
    table = spark.createDataFrame(rows, "day string, n int").withColumn("day", F.to_date("day"))
    path = run_dir(spark, "test-partitions")
    write_partitions(table, path, "day")
    january = table.first().day
    write_partitions(table.limit(0), path, "day", [january])
    assert [(str(r.day), r.n) for r in spark.read.parquet(path).collect()] == [("2024-02-01", 3)]
    write_partitions(table.where("n = 2"), path, "day", [january])
    assert sorted((str(r.day), r.n) for r in spark.read.parquet(path).collect()) == [("2024-01-01", 2), ("2024-02-01", 3)]


class WithoutIds(ParquetFeedSource):
    """Made up for the test: infection lines without measure ids and a roster without facility ids."""

    def lines(self, feed):
        return super().lines(feed).drop(*{"infections_hai": ["measure_id"], "general_information": ["facility_id"]}.get(feed, []))


def test_missing_required_column_fails_its_table_only(spark):
    run = refresh.LayeredRun(HospitalLake(WithoutIds(spark, data_dir(SCALE))), run_dir(spark, "test-columns"))
    run.bronze()
    failed = {s.name for s in run.silver() if s.status == refresh.FAILED}
    assert failed == {"silver_infections", "silver_roster_history"}


def test_publish_survives_a_feed_that_never_arrived(spark):
    run = refresh.LayeredRun(HospitalLake(WithoutSurvey(spark, data_dir(SCALE))), run_dir(spark, "test-absent"))
    run.bronze()
    rows = refresh.publish(spark, {"bronze": run.tables("bronze")}, run_dir(spark, "test-published")).collect()
    assert len(rows) == 7 and {(r.table_name, r.rows) for r in rows if r.rows == 0} == {("hcahps_survey", 0)}
    assert {r.status for r in rows} == {"ok"}


def test_publish_reads_back_every_table(spark):
    lake = HospitalLake.from_dir(spark, data_dir(SCALE))
    tables = {"gold": {"dim_hospital": lake.dim_hospital, "gold_hospital_scorecard": lake.scorecard}, "silver": {}}
    rows = refresh.publish(spark, tables, run_dir(spark, "test-publish"), [("silver", "silver_hcahps")]).collect()
    want = {("gold", "dim_hospital", "ok"), ("gold", "gold_hospital_scorecard", "ok"), ("silver", "silver_hcahps", "failed")}
    assert {(r.layer, r.table_name, r.status) for r in rows} == want


def test_csv_fields_are_all_quoted(spark):
    rows = [("a \"b\"", None, 0.5, None), (None, "", 1e7, 3)]
    write_quoted_csv(spark.createDataFrame(rows, "s string, t string, x double, n int").coalesce(1), path := run_dir(spark, "test-quotes"))
    [file] = glob.glob(os.path.join(path, "part-*.csv"))
    assert open(file, encoding="utf-8").read().splitlines() == ['"s","t","x","n"', '"a ""b""","","0.5",""', '"","","10000000.0","3"']
