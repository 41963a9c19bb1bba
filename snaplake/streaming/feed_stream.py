"""Land feed files as they arrive and keep derived tables current, with Structured Streaming.

The stream's input is a folder of *arrival records*: listing rows
(``file_path``, ``size_bytes``, ``modified_at``, ``header_line``) written as
files arrive in the landing folders.  Each micro-batch

1. appends its arrivals to a durable arrivals table (read back deduplicated
   by path, so a replayed batch adds nothing);
2. re-decides, from every arrival so far, which file of each release and feed
   wins (a re-sent folder with a greater path replaces an earlier one; one
   with a smaller path never lands);
3. re-lands the (feed, release) partitions whose winning file differs from
   the landed-files manifest, replacing those partitions whole;
4. refreshes the release partitions of the maintained tables (quality fact,
   rating trend) that read a re-landed partition; and
5. rewrites the manifest last.

Progress lives in the streaming checkpoint, the arrivals table and the
manifest.  A batch that stops half way is replayed against the old manifest,
and every write replaces partitions rather than appending, so a restart
neither loses nor doubles lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.plans import gold, landing, reports, silver
from snaplake.plans.feeds import COMPLICATIONS, FEEDS, INFECTIONS, ROSTER, SPENDING, UNPLANNED_VISITS, FeedSpec
from snaplake.session import together
from snaplake.sources.feed_tables import FeedSource
from snaplake.sources.sinks import append_table, has_table, read_table, write_partitions

ARRIVAL_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp, header_line string"
QUALITY_FEEDS = (COMPLICATIONS, INFECTIONS, UNPLANNED_VISITS, SPENDING)

# A maintained table: which feeds it reads, and how to rebuild its rows for some releases.
Maintainer = Callable[["FeedStream", set[dt.date]], DataFrame]


@dataclass
class FeedStream:
    """Streamed landing of one feed source into ``root``.

    ``root`` holds ``arrivals`` (every arrival record seen), ``bronze/<feed>``
    (landed lines, partitioned by release), ``audit`` (one row per consumed
    arrival) and one folder per maintained table.
    """

    source: FeedSource
    root: str
    feeds: Sequence[FeedSpec] = FEEDS
    run_ts: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc).replace(microsecond=0))
    maintained: dict[str, tuple[tuple[str, ...], Maintainer]] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def maintain(self, name: str, feeds: Sequence[str], build: Maintainer) -> FeedStream:
        """Keep table ``name`` current: rebuilt per release whenever one of ``feeds`` re-lands it."""
        self.maintained[name] = (tuple(feeds), build)
        return self

    # ------------------------------------------------------------ state
    def arrivals(self) -> DataFrame | None:
        path = self.path("arrivals")
        return read_table(self.spark, path).dropDuplicates(["file_path"]) if has_table(self.spark, path) else None

    def manifest(self) -> set[tuple[str, str, dt.date]]:
        """(feed, file_path, release) of the files whose lines are landed now."""
        path = self.path("landed_files")
        rows = read_table(self.spark, path).collect() if has_table(self.spark, path) else []
        return {(r.feed, r.file_path, r.snapshot_date) for r in rows}

    def winners(self) -> list[tuple[str, str, dt.date]]:
        """(feed, file_path, release) of every file that lands, given the arrivals so far."""
        seen = self.arrivals()
        if seen is None:
            return []
        rows = landing.landing_files(seen, self.feeds).select("feed", "file_path", "snapshot_date").collect()
        return sorted((r.feed, r.file_path, r.snapshot_date) for r in rows)

    def landed(self, feed: str, releases: set[dt.date] | None = None) -> DataFrame:
        """Landed lines of one feed: only lines of the currently winning files."""
        paths = [p for f, p, d in self.winners() if f == feed and (releases is None or d in releases)]
        path = self.path(f"bronze/{feed}")
        if not has_table(self.spark, path):
            return landing.land_lines(self.source.lines(feed), feed, {}, self.run_ts)
        df = read_table(self.spark, path).filter(F.col("file_path").isin(paths))
        return df if releases is None else df.filter(F.col("snapshot_date").isin(sorted(releases)))

    # ------------------------------------------------------------ batches
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of arrival records."""
        before = self.manifest()
        batch = batch.select("file_path", "size_bytes", "modified_at", "header_line").cache()
        append_table(batch, self.path("arrivals"))
        after = set(self.winners())
        changed = sorted({(f, d) for f, _, d in after ^ before})

        def land(feed: str) -> None:
            releases = {d for f, d in changed if f == feed}
            paths = {p: d for f, p, d in after if f == feed and d in releases}
            lines = landing.land_lines(self.source.lines(feed), feed, paths, self.run_ts, to_store=True)
            write_partitions(lines, self.path(f"bronze/{feed}"), "snapshot_date", releases, gather=False)

        together([lambda f=f: land(f) for f in sorted({f for f, _ in changed})])
        for name, (feeds, build) in self.maintained.items():
            releases = {d for f, d in changed if f in feeds}
            if releases:
                write_partitions(build(self, releases), self.path(name), "snapshot_date", releases)
        audit = batch.select(
            "file_path", "modified_at", F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(self.run_ts).cast("timestamp").alias("consumed_at")
        )
        append_table(audit, self.path("audit"))
        manifest = self.spark.createDataFrame(sorted(after), "feed string, file_path string, snapshot_date date")
        manifest.write.mode("overwrite").parquet(self.path("landed_files"))
        batch.unpersist()

    def start(self, arrivals_dir: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int = 1):
        """Start the streaming query over ``arrivals_dir``; returns the StreamingQuery."""
        stream = (
            self.spark.readStream.schema(ARRIVAL_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(arrivals_dir)
        )
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name))


# ---------------------------------------------------------------- maintainers
def quality_fact_rows(stream: FeedStream, releases: set[dt.date]) -> DataFrame:
    """Quality fact rows of some releases, rebuilt from their landed measure lines."""
    parts = [silver.measure_table(stream.landed(f.name, releases), f, stream.run_ts) for f in QUALITY_FEEDS]
    return gold.fact_quality_metrics(*parts, created_at=None)


def rating_trend_rows(stream: FeedStream, releases: set[dt.date]) -> DataFrame:
    """Rating-trend rows of some releases, rebuilt from their landed roster lines."""
    history = silver.roster_history(stream.landed(ROSTER.name, releases), stream.run_ts)
    return reports.rating_trend(gold.fact_hospital_ratings(history, stream.run_ts))


def quality_stream(source: FeedSource, root: str) -> FeedStream:
    """Stream the four quality feeds and keep the quality fact current."""
    return FeedStream(source, root, feeds=QUALITY_FEEDS).maintain("fact_quality_metrics", [f.name for f in QUALITY_FEEDS], quality_fact_rows)


def rating_stream(source: FeedSource, root: str) -> FeedStream:
    """Stream roster files and keep the per-release rating trend current."""
    return FeedStream(source, root, feeds=(ROSTER,)).maintain("rating_trend", [ROSTER.name], rating_trend_rows)
