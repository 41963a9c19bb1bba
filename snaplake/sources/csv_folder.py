"""Read a landing folder tree of raw CSV files into a listing and per-feed line tables.

The files are read whole by Spark, one row each, and parsed as in
:mod:`snaplake.sources.csv_records`; a single file can have up to 2 GB.  Their paths,
sizes and arrival times come from the file system's own listing, because Spark's
readers skip empty files.  A damaged file is listed with size 0, as one of which
nothing arrived, so that landing reports it as failed and an earlier delivery does not
quietly take its place.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.sources.csv_records import FAILED, CsvRecords

FILES_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp"


class CsvFolderSource:
    """Listing and feed lines of the CSV files below ``root`` (any depth).

    ``feed_files`` maps each feed to the file name its lines come from.
    """

    def __init__(self, spark: SparkSession, root: str, feed_files: dict[str, str], encoding: str = "ISO-8859-1"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.feed_files = feed_files
        self.encoding = encoding

    @cached_property
    def _files(self) -> list[tuple[str, int, dt.datetime]]:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        found = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
        out = []
        while found.hasNext():
            entry = found.next()
            when = dt.datetime.fromtimestamp(entry.getModificationTime() / 1000, dt.timezone.utc)
            out.append((self._named(entry.getPath().toString()), int(entry.getLen()), when))
        return sorted(out)

    @property
    def _prefix(self) -> str:
        """What local paths begin with: the root decides whether with a scheme."""
        return "/" if self.root.startswith("/") else "file:///"

    def _named(self, uri: str) -> str:
        return re.sub("^file:/+", self._prefix, uri)

    @cached_property
    def _records(self) -> CsvRecords:
        files = self.spark.createDataFrame(self._files, FILES_SCHEMA).select("file_path")
        read = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(self.root)
        contents = read.select(F.regexp_replace("path", "^file:/+", self._prefix).alias("file_path"), "content")
        return CsvRecords(files.join(contents, "file_path", "left"), self.feed_files, self.encoding)

    def listing(self) -> DataFrame:
        """Every file with its size, arrival time and, for feed files, its header."""
        files = self.spark.createDataFrame(self._files, FILES_SCHEMA)
        parsed = self._records.outcomes.select("file_path", "header_line", (F.col("status") == FAILED).alias("damaged"))
        size = F.when(F.col("damaged"), F.lit(0).cast("bigint")).otherwise(F.col("size_bytes"))
        return files.join(parsed, "file_path", "left").select("file_path", size.alias("size_bytes"), "modified_at", "header_line")

    def lines(self, feed: str) -> DataFrame:
        """One feed's lines: ``file_path``, ``line_no`` and a text column per header name."""
        return self._records.lines(feed)
