"""Sources of feed lines: a file listing plus one table of raw lines per feed.

A *feed table* holds every line of every CSV file of one feed: ``file_path``,
``line_no`` (the header is line 1) and one string column per normalised header
field.  A *listing* describes the files: ``file_path``, ``size_bytes``,
``modified_at`` and ``header_line``.  The landing jobs read nothing else, so the
same code lands lines that another system already split into tables
(:class:`ParquetFeedSource`) or that Spark reads from the CSV files themselves
(:class:`snaplake.sources.csv_folder.CsvFolderSource`).
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession


class FeedSource(Protocol):
    spark: SparkSession

    def listing(self) -> DataFrame:  # pragma: no cover - protocol
        ...

    def lines(self, feed: str) -> DataFrame:  # pragma: no cover - protocol
        ...


class ParquetFeedSource:
    """Listing and feed tables stored as Parquet under one folder.

    ``<root>/feed_files.parquet`` is the listing and ``<root>/<feed>.parquet``
    each feed's lines.
    """

    def __init__(self, spark: SparkSession, root: str, listing_table: str = "feed_files"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.listing_table = listing_table
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """One DataFrame per table and source, so its footer is read once per run."""
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        return self._tables[name]

    def listing(self) -> DataFrame:
        return self.table(self.listing_table)

    def lines(self, feed: str) -> DataFrame:
        return self.table(feed)


class KnownFiles:
    """A feed source in which only some of the listed files exist."""

    def __init__(self, source: FeedSource, known: Column):
        self.spark = source.spark
        self.known = known
        self.source = source

    def listing(self) -> DataFrame:
        return self.source.listing().filter(self.known)

    def lines(self, feed: str) -> DataFrame:
        return self.source.lines(feed)
