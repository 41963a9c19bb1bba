"""Layer refreshes that write tables: bronze, silver, gold, reports, publishing and export.

Each layer reads what the layer before it wrote in the same run folder, so a
table is never built from an earlier run's output.  Every table is built
independently: a failure marks that table ``failed`` and every table that
reads it ``not_run``, while the rest still build.  The returned step list is
the caller's record of what happened; :func:`raise_failures` turns it into an
exception when a caller wants one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.operators.relational import union_all
from snaplake.plans import gold, landing, reports, silver
from snaplake.plans.feeds import (
    COMPLICATIONS,
    FEEDS,
    HCAHPS,
    INFECTIONS,
    MEASURE_FEEDS,
    ROSTER,
    SPENDING,
    UNPLANNED_VISITS,
)
from snaplake.plans.lake import HospitalLake
from snaplake.session import together
from snaplake.sources.feed_tables import KnownFiles
from snaplake.sources.sinks import has_table, read_table, write_partitions, write_quoted_csv, write_table

STEP_SCHEMA = "layer string, name string, status string, rows bigint"
AUDIT = "_ingest_audit"
SUCCESS, FAILED, NOT_RUN = "success", "failed", "not_run"

SILVER_TABLES = (
    "silver_roster_history",
    "silver_roster_latest",
    *[f.silver_name for f in MEASURE_FEEDS],
)
GOLD_TABLES = ("dim_hospital", "fact_hospital_ratings", "fact_quality_metrics", "fact_patient_satisfaction", "gold_hospital_scorecard")
REPORTS: dict[str, Callable[[Mapping[str, DataFrame]], DataFrame]] = {
    "q1_performance_distribution": lambda g: reports.performance_distribution(g["gold_hospital_scorecard"]),
    "q2_top_states": lambda g: reports.top_states(g["gold_hospital_scorecard"]),
    "q3_highest_readmission": lambda g: reports.highest_readmission(g["gold_hospital_scorecard"]),
    "q4_satisfaction_by_rating": lambda g: reports.satisfaction_by_rating(g["gold_hospital_scorecard"]),
    "q5_rating_trend": lambda g: reports.rating_trend(g["fact_hospital_ratings"]),
    "q6_ownership_performance": lambda g: reports.ownership_performance(g["gold_hospital_scorecard"]),
    "q7_emergency_services": lambda g: reports.emergency_services(g["gold_hospital_scorecard"]),
}
REPORT_INPUTS = {name: ("fact_hospital_ratings",) if name == "q5_rating_trend" else ("gold_hospital_scorecard",) for name in REPORTS}


@dataclass
class Step:
    layer: str
    name: str
    status: str
    rows: int | None = None
    error: str | None = None


class RefreshFailed(RuntimeError):
    """Raised by :func:`raise_failures` when some table failed."""


def raise_failures(steps: list[Step]) -> None:
    bad = [s for s in steps if s.status != SUCCESS]
    if bad:
        raise RefreshFailed("; ".join(f"{s.layer}/{s.name}: {s.status} {s.error or ''}".strip() for s in bad))


def steps_frame(spark: SparkSession, steps: list[Step]) -> DataFrame:
    return spark.createDataFrame([(s.layer, s.name, s.status, s.rows) for s in steps], STEP_SCHEMA)


class LayeredRun:
    """One refresh of every layer into ``root`` (``<root>/<layer>/<table>``)."""

    def __init__(self, lake: HospitalLake, root: str):
        self.lake = lake
        self.spark = lake.spark
        self.root = root.rstrip("/")
        self.status: dict[tuple[str, str], Step] = {}

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def read(self, layer: str, name: str) -> DataFrame:
        return read_table(self.spark, self.path(layer, name))

    def _ok(self, layer: str, name: str) -> bool:
        s = self.status.get((layer, name))
        return s is not None and s.status == SUCCESS

    def _build(self, layer: str, name: str, needs: list[tuple[str, str]], build: Callable[[], None]) -> Step:
        if not all(self._ok(*n) for n in needs):
            step = Step(layer, name, NOT_RUN)
        else:
            try:
                build()
                step = Step(layer, name, SUCCESS, self.read(layer, name).count())
            except Exception as exc:  # one table's failure must not stop the others
                step = Step(layer, name, FAILED, error=f"{type(exc).__name__}: {str(exc).splitlines()[0][:300]}")
        self.status[(layer, name)] = step
        return step

    # ------------------------------------------------------------- layers
    def bronze(self) -> list[Step]:
        """Land every feed, one table per feed partitioned by release.

        Only the releases landed in this run are replaced, so rerunning into
        an existing bronze folder leaves other releases as they were.
        """

        def land(feed: str) -> None:
            releases = set(self.lake.landed_paths(feed).values())
            if releases:
                write_partitions(self.lake.landed(feed, to_store=True), self.path("bronze", feed), "snapshot_date", releases, gather=False)
            else:
                # A feed of which nothing arrived lands as an empty table; its silver table fails.
                write_table(self.lake.landed(feed), self.path("bronze", feed))

        steps = together([lambda f=f: self._build("bronze", f.name, [], lambda: land(f.name)) for f in FEEDS])
        write_table(self._audit(), self.path("bronze", AUDIT), ["snapshot_folder"])
        return steps

    def _audit(self) -> DataFrame:
        """The ingestion audit, counting landed files' lines from the bronze tables just written.

        Only listed feed files that did not land (a superseded folder's copy)
        are counted from the raw lines, so the audit adds no second pass over
        everything that landed.
        """
        landed = {p for f, p, _ in self.lake.landed_file_rows}
        counts = []
        for f in FEEDS:
            if self._ok("bronze", f.name) and self.lake.landed_paths(f.name):
                counts.append(self.read("bronze", f.name).groupBy("file_path").agg(F.count("*").alias("lines")))
        listed = [r.file_path for r in self.lake.listing.select("file_path").collect()]
        for f in FEEDS:
            others = [p for p in listed if p.rsplit("/", 1)[-1] == f.file_name and p not in landed]
            if others:
                counts.append(landing.count_lines(self.lake.source.lines(f.name), others))
        if not counts:
            return landing.ingest_audit(self.lake.snapshots, self.lake.listing, self.lake.line_counts)
        return landing.ingest_audit(self.lake.snapshots, self.lake.listing, union_all(counts))

    def lineage(self) -> DataFrame:
        """Lineage of every line in the bronze tables just written."""
        return union_all([table.select(*landing.LINEAGE) for table in self.tables("bronze").values()])

    def _landed(self, feed: str) -> DataFrame:
        """Landed lines of one feed, restricted to the files that currently win their release."""
        paths = self.lake.landed_paths(feed)
        if not paths:
            raise ValueError(f"feed {feed} has no landed file")
        return self.read("bronze", feed).filter(F.col("file_path").isin(sorted(paths)))

    def silver(self) -> list[Step]:
        ts = self.lake.run_ts
        steps = [
            self._build(
                "silver",
                "silver_roster_history",
                [("bronze", ROSTER.name)],
                lambda: write_table(silver.roster_history(self._landed(ROSTER.name), ts), self.path("silver", "silver_roster_history")),
            ),
        ]
        steps.append(
            self._build(
                "silver",
                "silver_roster_latest",
                [("silver", "silver_roster_history")],
                lambda: write_table(silver.roster_latest(self.read("silver", "silver_roster_history")), self.path("silver", "silver_roster_latest")),
            )
        )
        for f in MEASURE_FEEDS:
            steps.append(
                self._build(
                    "silver",
                    f.silver_name,
                    [("bronze", f.name)],
                    lambda f=f: write_table(silver.measures_to_store(self._landed(f.name), f, ts), self.path("silver", f.silver_name)),
                )
            )
        return steps

    def gold(self) -> list[Step]:
        ts = self.lake.run_ts

        def s(name: str) -> DataFrame:
            return self.read("silver", name)

        steps = [
            self._build(
                "gold",
                "dim_hospital",
                [("silver", "silver_roster_latest")],
                lambda: write_table(gold.dim_hospital(s("silver_roster_latest"), ts), self.path("gold", "dim_hospital")),
            ),
            self._build(
                "gold",
                "fact_hospital_ratings",
                [("silver", "silver_roster_history")],
                lambda: write_table(
                    gold.fact_hospital_ratings(s("silver_roster_history"), ts), self.path("gold", "fact_hospital_ratings"), ["snapshot_date"], ["hospital_id"]
                ),
            ),
            self._build(
                "gold",
                "fact_quality_metrics",
                [("silver", f.silver_name) for f in (COMPLICATIONS, INFECTIONS, UNPLANNED_VISITS, SPENDING)],
                lambda: write_table(
                    gold.fact_quality_metrics(
                        s(COMPLICATIONS.silver_name), s(INFECTIONS.silver_name), s(UNPLANNED_VISITS.silver_name), s(SPENDING.silver_name), ts
                    ),
                    self.path("gold", "fact_quality_metrics"),
                    ["snapshot_date"],
                    ["hospital_id"],
                ),
            ),
            self._build(
                "gold",
                "fact_patient_satisfaction",
                [("silver", HCAHPS.silver_name)],
                lambda: write_table(
                    gold.fact_patient_satisfaction(s(HCAHPS.silver_name), ts), self.path("gold", "fact_patient_satisfaction"), ["snapshot_date"], ["hospital_id"]
                ),
            ),
        ]
        steps.append(
            self._build(
                "gold",
                "gold_hospital_scorecard",
                [("gold", n) for n in GOLD_TABLES[:4]],
                lambda: write_table(self._scorecard(ts), self.path("gold", "gold_hospital_scorecard")),
            )
        )
        return steps

    def _scorecard(self, ts: dt.datetime) -> DataFrame:
        ratings = self.read("gold", "fact_hospital_ratings")
        as_of = ratings.agg(F.max("snapshot_date")).first()[0]
        at = F.col("snapshot_date") == F.lit(as_of).cast("date")
        return gold.scorecard(
            self.read("gold", "dim_hospital"),
            ratings.filter(at),
            self.read("gold", "fact_quality_metrics").filter(at),
            self.read("gold", "fact_patient_satisfaction").filter(at),
            as_of,
            ts,
        )

    def reports(self) -> list[Step]:
        steps = []
        for name, build in REPORTS.items():
            needs = [("gold", n) for n in REPORT_INPUTS[name]]
            steps.append(
                self._build(
                    "report",
                    name,
                    needs,
                    lambda build=build: write_table(build({n: self.read("gold", n) for n in GOLD_TABLES if self._ok("gold", n)}), self.path("report", name)),
                )
            )
        return steps

    def tables(self, layer: str) -> dict[str, DataFrame]:
        """The tables of a layer written successfully in this run."""
        return {name: self.read(layer, name) for (lay, name), st in self.status.items() if lay == layer and st.status == SUCCESS}


# ------------------------------------------------------------------ summaries
def layer_statistics(silver_tables: Mapping[str, DataFrame], gold_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summary figures of the silver and gold layers as (table_name, metric, value) rows."""

    def metrics(name: str, df: DataFrame, extra: dict[str, F.Column]) -> DataFrame:
        cells = [F.struct(F.lit("rows").alias("metric"), F.count("*").cast("double").alias("value"))]
        cells += [F.struct(F.lit(k).alias("metric"), v.cast("double").alias("value")) for k, v in extra.items()]
        return df.agg(F.array(*cells).alias("m")).select(F.lit(name).alias("table_name"), F.explode("m").alias("c")).select(
            "table_name", "c.metric", "c.value"
        )

    extras: dict[str, dict[str, F.Column]] = {
        "silver_roster_latest": {
            "rating_eligible": F.count_if("rating_eligible"),
            "has_overall_rating": F.count_if("has_overall_rating"),
        },
        "dim_hospital": {
            "distinct_states": F.count_distinct("state"),
            "distinct_hospital_types": F.count_distinct("hospital_type"),
        },
        "fact_hospital_ratings": {
            "distinct_snapshots": F.count_distinct("snapshot_date"),
            "mean_rating": F.avg("hospital_overall_rating"),
        },
        "fact_quality_metrics": {"distinct_hospitals": F.count_distinct("hospital_id")},
        "fact_patient_satisfaction": {"distinct_hospitals": F.count_distinct("hospital_id")},
    }
    parts = [metrics(n, df, extras.get(n, {})) for n, df in {**silver_tables, **gold_tables}.items()]
    if "gold_hospital_scorecard" in gold_tables:
        tiers = gold_tables["gold_hospital_scorecard"].groupBy("performance_tier").agg(F.count("*").cast("double").alias("value"))
        parts.append(
            tiers.select(
                F.lit("gold_hospital_scorecard").alias("table_name"),
                F.concat(F.lit("tier:"), F.col("performance_tier")).alias("metric"),
                "value",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_gold(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Register each gold table as a view under its name (replacing earlier ones) and list them."""
    rows = []
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        n = spark.sql(f"SELECT count(*) AS n FROM {name} AS t").first()[0]
        rows.append((name, len(spark.table(name).columns), n))
    return spark.createDataFrame(rows, "table_name string, n_columns int, rows bigint")


def publish(
    spark: SparkSession, layers: Mapping[str, Mapping[str, DataFrame]], destination: str, unbuilt: Sequence[tuple[str, str]] = ()
) -> DataFrame:
    """Copy every table to ``<destination>/<layer>/<table>`` and check the rows read back.

    ``unbuilt`` names (layer, table) pairs that could not be built; they are listed as failed.
    """
    out: list[tuple] = [(layer, name, None, "failed") for layer, name in unbuilt]
    dest = destination.rstrip("/")
    for layer, tables in layers.items():
        for name, df in tables.items():
            target = f"{dest}/{layer}/{name}"
            try:
                expected = df.count()
                write_table(df, target)
                got = read_table(spark, target).count()
                out.append((layer, name, got, "ok" if got == expected else "failed"))
            except Exception:  # one table's failure must not stop the others
                out.append((layer, name, None, "failed"))
    return spark.createDataFrame(out, "layer string, table_name string, rows bigint, status string")


def export_reports(spark: SparkSession, report_frames: Mapping[str, DataFrame], destination: str) -> DataFrame:
    """Write each report as one quoted CSV file with a header; count the data lines written."""
    rows = []
    dest = destination.rstrip("/")
    for name, df in report_frames.items():
        target = f"{dest}/{name}"
        write_quoted_csv(df, target)
        written = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(target).count()
        rows.append((name, written))
    return spark.createDataFrame(rows, "report string, rows bigint")


def reload_release(lake: HospitalLake, bronze_root: str, folder_name: str) -> DataFrame:
    """Re-land one release into an existing bronze folder, replacing only that release's partitions.

    Feeds absent from the release (or whose file failed) land 0 lines.  The
    release's rows of the ingestion audit are replaced as well.  Running it twice
    leaves the same data as running it once.
    """
    spark = lake.spark
    files = lake.landing_files.filter(F.col("snapshot_folder") == folder_name)
    releases = {r[0] for r in files.select("snapshot_date").distinct().collect()}
    rows = []
    date = next(iter(releases), None) if len(releases) == 1 else None
    for f in FEEDS:
        table = f"{bronze_root.rstrip('/')}/{f.name}"
        if releases:
            write_partitions(lake.landed(f.name, releases=releases, to_store=True), table, "snapshot_date", releases, gather=False)
        n = read_table(spark, table).filter(F.col("snapshot_date").isin(sorted(releases))).count() if releases else 0
        rows.append((f.name, date, n))
    release = HospitalLake(KnownFiles(lake.source, F.contains("file_path", F.lit(f"/{folder_name}/"))), lake.run_ts)
    audit = release.ingest_audit.filter(F.col("snapshot_folder") == folder_name)
    write_partitions(audit, f"{bronze_root.rstrip('/')}/{AUDIT}", "snapshot_folder")
    return spark.createDataFrame(rows, "feed string, snapshot_date date, lines bigint")


def corrected_release(lake: HospitalLake) -> str | None:
    """The release re-sent most recently under another path (the one a reload is for), else the newest."""
    snaps = lake.snapshots
    resent = snaps.filter("superseded").orderBy(F.desc("snapshot_date"), "snapshot_folder").select("snapshot_folder").first()
    if resent:
        return resent[0]
    newest = snaps.filter("valid").orderBy(F.desc("snapshot_date")).select("snapshot_folder").first()
    return newest[0] if newest else None



MANIFEST = "_landed_files"


def landed_manifest(spark: SparkSession, bronze_root: str) -> set[tuple[str, str]]:
    """(feed, file_path) of the files a landing run recorded as complete."""
    path = f"{bronze_root.rstrip('/')}/{MANIFEST}"
    if not has_table(spark, path):
        return set()
    rows = read_table(spark, path).select("feed", "file_path").collect()
    return {(r.feed, r.file_path) for r in rows}


def land_resumable(lake: HospitalLake, bronze_root: str) -> int:
    """Land the winning files not yet recorded as complete; returns how many files it landed.

    Each feed's pending releases are written in one job that replaces their
    partitions whole (a file written partly before a stop is rewritten, never
    doubled), and only then recorded in the manifest, so files completed
    before a stop are left alone.
    """
    spark = lake.spark
    root = bronze_root.rstrip("/")
    done = landed_manifest(spark, root)
    landed = 0
    for f in FEEDS:
        pending = {p: d for p, d in sorted(lake.landed_paths(f.name).items()) if (f.name, p) not in done}
        if not pending:
            continue
        releases = set(pending.values())
        write_partitions(lake.landed(f.name, releases=releases, to_store=True), f"{root}/{f.name}", "snapshot_date", releases, gather=False)
        record = spark.createDataFrame(
            [(f.name, p, d) for p, d in pending.items()], "feed string, file_path string, snapshot_date date"
        )
        record.write.mode("append").parquet(f"{root}/{MANIFEST}")
        landed += len(pending)
    return landed


def landing_summary(lake: HospitalLake, bronze_root: str) -> DataFrame:
    """Per feed: distinct landed files and distinct landed lines of the winning files."""
    spark = lake.spark
    rows = []
    for f in FEEDS:
        paths = sorted(lake.landed_paths(f.name))
        table = f"{bronze_root.rstrip('/')}/{f.name}"
        if has_table(spark, table):
            lines = read_table(spark, table).filter(F.col("file_path").isin(paths))
            files = lines.groupBy("file_path").agg(F.count_distinct("line_no").alias("lines"))
            rows.append((f.name, *files.agg(F.count("*"), F.coalesce(F.sum("lines"), F.lit(0))).first()))
        else:
            rows.append((f.name, 0, 0))
    return spark.createDataFrame(rows, "feed string, files_landed bigint, lines bigint")
