"""One run over a feed source: every layer as a lazily built, memoised DataFrame.

``HospitalLake`` wires landing, silver, gold and reports together.  Each
property builds its plan once; reusing the same DataFrame object lets Spark
reuse exchanges shared by several outputs.  Nothing is collected except file
metadata (the landed file list) and the newest release date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.operators.relational import union_all
from snaplake.plans import gold, landing, silver
from snaplake.plans.feeds import (
    COMPLICATIONS,
    FEED_BY_NAME,
    FEEDS,
    HCAHPS,
    INFECTIONS,
    MEASURE_FEEDS,
    ROSTER,
    SPENDING,
    UNPLANNED_VISITS,
    FeedSpec,
)
from snaplake.sources.feed_tables import FeedSource, ParquetFeedSource


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


class HospitalLake:
    """Landing, silver and gold plans over one feed source and one run time."""

    def __init__(self, source: FeedSource, run_ts: dt.datetime | None = None):
        self.source = source
        self.spark: SparkSession = source.spark
        self.run_ts = run_ts or utc_now()

    @classmethod
    def from_dir(cls, spark: SparkSession, root: str, run_ts: dt.datetime | None = None) -> HospitalLake:
        return cls(ParquetFeedSource(spark, root), run_ts)

    # ----------------------------------------------------------------- bronze
    @cached_property
    def listing(self) -> DataFrame:
        return self.source.listing()

    @cached_property
    def snapshots(self) -> DataFrame:
        return landing.discover_snapshots(self.listing)

    @cached_property
    def landing_files(self) -> DataFrame:
        return landing.landing_files(self.listing)

    @cached_property
    def landed_file_rows(self) -> list[tuple[str, str, dt.date]]:
        """(feed, file_path, snapshot_date) of every landed file: file metadata only."""
        rows = self.landing_files.select("feed", "file_path", "snapshot_date").collect()
        return sorted((r.feed, r.file_path, r.snapshot_date) for r in rows)

    def landed_paths(self, feed: str, releases: set[dt.date] | None = None) -> dict[str, dt.date]:
        """Landed files of one feed (optionally some releases only) with their release dates."""
        return {p: d for f, p, d in self.landed_file_rows if f == feed and (releases is None or d in releases)}

    def landed(
        self,
        feed: str,
        distinct: bool = True,
        releases: set[dt.date] | None = None,
        columns: Sequence[str] | None = None,
        to_store: bool = False,
    ) -> DataFrame:
        """Landed lines of one feed, optionally only some releases (pruned at the scan) or columns."""
        paths = self.landed_paths(feed, releases)
        return landing.land_lines(self.source.lines(feed), feed, paths, self.run_ts, distinct=distinct, columns=columns, to_store=to_store)

    def raw_lines(self, feed: str) -> DataFrame:
        """Feed-table rows of the landed files as given: repeats kept, tokens not yet NULL."""
        return landing.with_lineage(self.source.lines(feed), feed, self.run_ts, self.landed_paths(feed))

    @cached_property
    def line_counts(self) -> DataFrame:
        """(file_path, lines): distinct line numbers of every listed feed file."""
        listed = [r.file_path for r in self.listing.select("file_path").collect()]
        return union_all([landing.count_lines(self.source.lines(f.name), _named(listed, f)) for f in FEEDS])

    @cached_property
    def bronze(self) -> DataFrame:
        """Lineage of every landed line of every feed."""
        return union_all([self.landed(f.name).select(*landing.LINEAGE) for f in FEEDS])

    @cached_property
    def ingest_audit(self) -> DataFrame:
        return landing.ingest_audit(self.snapshots, self.listing, self.line_counts)

    # ----------------------------------------------------------------- silver
    @cached_property
    def roster_history(self) -> DataFrame:
        return silver.roster_history(self.landed(ROSTER.name), self.run_ts)

    @cached_property
    def roster_latest(self) -> DataFrame:
        return silver.roster_latest(self.roster_history)

    def measure(self, spec: FeedSpec | str, releases: set[dt.date] | None = None) -> DataFrame:
        """A silver measure table.  Exact repeats need no separate pass: keep-first collapses them."""
        spec = FEED_BY_NAME[spec] if isinstance(spec, str) else spec
        if releases is None:
            return self._measures[spec.name]
        return silver.measure_table(self.landed(spec.name, distinct=False, releases=releases), spec, self.run_ts)

    def measure_to_store(self, spec: FeedSpec, releases: set[dt.date]) -> DataFrame:
        """The rows of :meth:`measure` for some releases, chosen by keys alone, at once: for a caller that stores them."""
        return silver.measures_to_store(self.landed(spec.name, releases=releases, to_store=True), spec, self.run_ts)

    @cached_property
    def _measures(self) -> dict[str, DataFrame]:
        return {
            f.name: silver.measure_table(self.landed(f.name, distinct=False), f, self.run_ts) for f in MEASURE_FEEDS
        }

    def silver_tables(self) -> dict[str, DataFrame]:
        """The eight silver tables by name."""
        out = {"silver_roster_history": self.roster_history, "silver_roster_latest": self.roster_latest}
        out.update({f.silver_name: self.measure(f) for f in MEASURE_FEEDS})
        return out

    # ------------------------------------------------------------------- gold
    @cached_property
    def dim_hospital(self) -> DataFrame:
        return gold.dim_hospital(self.roster_latest, self.run_ts)

    @cached_property
    def fact_ratings(self) -> DataFrame:
        return gold.fact_hospital_ratings(self.roster_history, self.run_ts)

    def fact_quality(self, releases: set[dt.date] | None = None) -> DataFrame:
        return gold.fact_quality_metrics(
            self.measure(COMPLICATIONS, releases),
            self.measure(INFECTIONS, releases),
            self.measure(UNPLANNED_VISITS, releases),
            self.measure(SPENDING, releases),
            self.run_ts,
        )

    def fact_satisfaction(self, releases: set[dt.date] | None = None) -> DataFrame:
        return gold.fact_patient_satisfaction(self.measure(HCAHPS, releases), self.run_ts)

    def history_at(self, releases: set[dt.date]) -> DataFrame:
        """Roster history of some releases only, read from those releases' files."""
        return silver.roster_history(self.landed(ROSTER.name, releases=releases), self.run_ts)

    @cached_property
    def latest_release(self) -> dt.date | None:
        """The newest release with at least one usable roster row.

        Candidates come from the landed-file list, newest first; each is
        checked by reading one row of that release's roster file, so the
        answer never needs a pass over every release.
        """
        candidates = sorted({d for f, _, d in self.landed_file_rows if f == ROSTER.name}, reverse=True)
        for release in candidates:
            lines = self.landed(ROSTER.name, distinct=False, releases={release})
            if silver.usable_roster_lines(lines).select("line_no").limit(1).collect():
                return release
        return None

    @cached_property
    def scorecard(self) -> DataFrame:
        """Scorecard at the newest release; measure feeds are read for that release only."""
        as_of = self.latest_release
        at = {as_of} if as_of is not None else set()
        ratings_at = gold.fact_hospital_ratings(self.history_at(at), self.run_ts)
        return gold.scorecard(
            self.dim_hospital, ratings_at, self.fact_quality(at), self.fact_satisfaction(at), as_of, self.run_ts
        )

    def gold_tables(self) -> dict[str, DataFrame]:
        return {
            "dim_hospital": self.dim_hospital,
            "fact_hospital_ratings": self.fact_ratings,
            "fact_quality_metrics": self.fact_quality(),
            "fact_patient_satisfaction": self.fact_satisfaction(),
            "gold_hospital_scorecard": self.scorecard,
        }


def _named(paths: list[str], spec: FeedSpec) -> list[str]:
    return [p for p in paths if p.rsplit("/", 1)[-1] == spec.file_name]

