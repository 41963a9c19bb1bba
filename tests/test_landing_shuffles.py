"""Landed lines are dealt out once, in spans of neighbours, and checks shuffle only what they compare."""

from __future__ import annotations

import datetime as dt
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from snaplake.plans import landing, quality, silver
from snaplake.plans.feeds import COMPLICATIONS
from snaplake.plans.lake import HospitalLake
from snaplake.plans.line_lists import listed, with_mark
from snaplake.session import FREE_SHUFFLES_CONF, run_dir, together
from snaplake.sources.sinks import write_partitions, write_table
from snaplake.streaming import feed_stream

PATHS = {f"/raw/hospitals_0{m}_2024/Complications_and_Deaths-Hospital.csv": dt.date(2024, m, 1) for m in (1, 4)}


@pytest.fixture(scope="module")
def raw(spark):
    """Two made-up files of 600 lines, every tenth line twice; lines 6 and 7 repeat a key, with different scores."""
    number = F.when(F.col("line_no") == 7, 6).otherwise(F.col("line_no"))
    lines = spark.range(2, 602).select(F.explode(F.array(*map(F.lit, PATHS))).alias("file_path"), F.col("id").alias("line_no"))
    lines = lines.select(
        "*",
        F.format_string("%06d", number).alias("facility_id"),
        F.lit("MORT_30_AMI").alias("measure_id"),
        F.when(F.col("line_no") % 3 == 0, "N/A").when(F.col("line_no") % 3 == 1, F.col("line_no").cast("string")).alias("score"),
    )
    return lines.unionByName(lines.filter("line_no % 10 = 0")).repartition(7).cache()


def test_stored_lines_are_dealt_out_once_and_stay_in_order(spark, raw):
    landed = landing.land_lines(raw, COMPLICATIONS.name, PATHS, dt.datetime(2024, 5, 1))
    assert landed._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    path = run_dir(spark, "landed")
    write_partitions(landed, path, "snapshot_date", gather=False)
    stored = spark.read.parquet(path).select("snapshot_date", "line_no", F.input_file_name().alias("file")).collect()
    assert len(stored) == 1200 and len({r.file for r in stored}) == 2
    for release in PATHS.values():
        assert [r.line_no for r in stored if r.snapshot_date == release] == list(range(2, 602))


def whole_lines_shuffled(df) -> bool:
    """Whether a shuffle of the plan carries the score of every line, not only of lines with copies."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return any(step in plan for step in ("Window", "RebalancePartitions")) or plan.count("RepartitionByExpression") > plan.count("Union")


def test_only_lines_with_copies_are_shuffled_to_be_stored(spark, raw):
    at = dt.datetime(2024, 5, 1)
    landed = landing.land_lines(raw, COMPLICATIONS.name, PATHS, at, to_store=True)
    places = landed.select(F.spark_partition_id()).distinct().count()
    assert not whole_lines_shuffled(landed) and places > 7, "lines without copies stay in their seven partitions"
    path = run_dir(spark, "landed")
    write_partitions(landed, path, "snapshot_date", gather=False)
    stored = spark.read.parquet(path)
    plain = landing.land_lines(raw, COMPLICATIONS.name, PATHS, at)
    assert sorted(map(str, stored.select(*plain.columns).collect())) == sorted(map(str, plain.collect()))

    rows = silver.measures_to_store(stored, COMPLICATIONS, at)
    assert not whole_lines_shuffled(rows)
    expected = silver.measure_table(stored, COMPLICATIONS, at)
    assert whole_lines_shuffled(expected)
    assert sorted(map(str, rows.collect())) == sorted(map(str, expected.collect()))
    assert rows.count() == 1198 and not rows.filter("line_no = 7").count()


class OneFeed:
    """The two made-up files as a source of complications."""

    def __init__(self, spark, raw):
        self.spark, self.raw = spark, raw

    def listing(self):
        rows = [(path, 1, dt.datetime(2024, 5, 1), None) for path in PATHS]
        return self.spark.createDataFrame(rows, feed_stream.ARRIVAL_SCHEMA)

    def lines(self, feed: str):
        return self.raw


def test_measures_of_a_release_are_stored_without_shuffling_whole_lines(spark, raw):
    lake, release = HospitalLake(OneFeed(spark, raw), dt.datetime(2024, 5, 1)), {dt.date(2024, 4, 1)}
    rows = lake.measure_to_store(COMPLICATIONS, release)
    assert not whole_lines_shuffled(rows)
    assert sorted(map(str, rows.collect())) == sorted(map(str, lake.measure(COMPLICATIONS, release).collect()))


def test_streamed_files_land_without_shuffling_whole_lines(spark, raw, monkeypatch):
    written = []
    monkeypatch.setattr(feed_stream, "write_partitions", lambda df, *args, **how: (written.append(df), write_partitions(df, *args, **how)))
    source = OneFeed(spark, raw)
    stream = feed_stream.FeedStream(source, run_dir(spark, "stream"), feeds=[COMPLICATIONS])
    stream.process(source.listing(), 0)
    assert len(written) == 1 and not whole_lines_shuffled(written[0])
    assert stream.landed(COMPLICATIONS.name).count() == 1200


def test_lines_are_listed_by_number(spark):
    """Numbers at the edges of words and spans; all made up."""
    numbers = [0, 1, 63, 64, 1023, 1024, 2**33 + 5]
    lines = spark.createDataFrame([(f, n) for f in "ab" for n in [*numbers, 2, 62, 65, 1025, None]], "file_path string, line_no long")
    marked = with_mark(lines, listed(lines.filter(F.col("line_no").isin(numbers) & (F.col("file_path") == "a"))), "chosen")
    assert marked.count() == lines.count()
    assert sorted((r.file_path, r.line_no) for r in marked.filter("chosen").collect()) == [("a", n) for n in numbers]


def test_repeated_keys_are_found_without_shuffling_values(raw):
    lines = landing.land_lines(raw, COMPLICATIONS.name, PATHS, dt.datetime(2024, 5, 1), distinct=False)
    found = quality.duplicate_measure_keys(COMPLICATIONS, lines, ["facility_id", "measure_id", "score"])
    assert sorted((r.snapshot_date, r.hospital_id, r.n_lines, r.kept_line_no, r.identical) for r in found.collect()) == [
        (release, "000006", 2, 6, False) for release in PATHS.values()
    ]
    grouped = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line]
    assert grouped and not any("score" in line for line in grouped)


def test_rejected_lines_are_named_once_though_copied(raw):
    """The second file lacks the id of line 9 and the measure of line 8."""
    gone = F.col("file_path").contains("_04_")
    lines = raw.unionByName(raw).withColumns({
        "facility_id": F.when(~(gone & (F.col("line_no") == 9)), F.col("facility_id")),
        "measure_id": F.when(~(gone & (F.col("line_no") == 8)), F.col("measure_id")),
    })
    landed = landing.land_lines(lines, COMPLICATIONS.name, PATHS, dt.datetime(2024, 5, 1), distinct=False)
    rejects = quality.silver_rejects(COMPLICATIONS, landed)
    first, second = PATHS.values()
    assert sorted((r.snapshot_date, r.line_no, r.reason, r.kept_line_no) for r in rejects.collect()) == [
        (first, 7, "duplicate_key", 6),
        (second, 7, "duplicate_key", 6),
        (second, 8, "missing_measure_id", None),
        (second, 9, "missing_id", None),
    ]
    report = quality.data_quality_report(COMPLICATIONS, landed, landed, rejects, ["score"])
    assert sorted(tuple(r)[1:] for r in report.collect()) == [(first, 600, 720, 0, 0, 1, 0), (second, 600, 720, 1, 1, 1, 0)]


def test_census_counts_each_line_once_by_spelling(raw):
    dated = landing.with_lineage(raw, COMPLICATIONS.name, dt.datetime(2024, 5, 1), PATHS).select("snapshot_date", *raw.columns)
    found = quality.null_token_census(COMPLICATIONS.name, dated)
    assert {(r.column_name, r.token, r.n) for r in found.collect()} == {("score", "N/A", 400), ("score", None, 400)}


def test_writes_leave_no_shuffle_files_and_the_setting_as_it_was(spark):
    def shuffled() -> set[Path]:
        return {p for folder in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString() for p in Path(folder).rglob("shuffle_*.data")}

    before, setting = shuffled(), spark.conf.get(FREE_SHUFFLES_CONF)
    together([lambda i=i: write_table(spark.range(9_000 + i).repartition(3, "id"), run_dir(spark, "freed")) for i in range(3)])
    until = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not shuffled() - before
    assert spark.conf.get(FREE_SHUFFLES_CONF) == setting
