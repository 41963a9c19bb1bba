"""Bronze: find the release folders, decide which files land, land their lines.

Everything about files is metadata computed from the listing (a few rows per
file); only the landed lines themselves are big, and they are read with a
literal ``file_path IN (...)`` filter that Spark pushes into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions import file_name, is_release_folder, parent_path, release_date
from snaplake.operators.clean import null_tokens
from snaplake.plans.feeds import FEEDS, FeedSpec
from snaplake.plans.line_lists import listed, with_mark

RELEASE_PREFIX = "hospitals"
LINE_KEY = ("file_path", "line_no")
#: Neighbouring lines of a file that stay together when lines are dealt out.
LINES_A_SPAN = 100_000
LINEAGE = ("feed", "file_path", "line_no", "snapshot_folder", "snapshot_date", "source_file", "ingested_at")


def with_folders(listing: DataFrame, prefix: str = RELEASE_PREFIX) -> DataFrame:
    """Add folder_path, snapshot_folder, source_file, snapshot_date and valid to a listing."""
    df = listing.withColumns({"folder_path": parent_path("file_path"), "source_file": file_name("file_path")})
    df = df.withColumn("snapshot_folder", file_name("folder_path"))
    df = df.withColumn("is_release", is_release_folder("snapshot_folder", prefix))
    return df.withColumn("snapshot_date", F.when(F.col("is_release"), release_date("snapshot_folder", prefix))).withColumn(
        "valid", F.col("snapshot_date").isNotNull()
    )


def discover_snapshots(listing: DataFrame, prefix: str = RELEASE_PREFIX) -> DataFrame:
    """One row per release folder with its date, validity, supersession and file count.

    A folder is superseded when another valid folder of the same name has a
    greater full path (a re-sent release).
    """
    files = with_folders(listing, prefix)
    folders = (
        files.filter("is_release")
        .groupBy("folder_path", "snapshot_folder", "snapshot_date", "valid")
        .agg(F.count("*").alias("n_files"))
    )
    best_valid = F.max(F.when(F.col("valid"), F.col("folder_path"))).over(Window.partitionBy("snapshot_folder"))
    return folders.select(
        "folder_path",
        "snapshot_folder",
        "snapshot_date",
        "valid",
        F.coalesce(best_valid > F.col("folder_path"), F.lit(False)).alias("superseded"),
        "n_files",
    )


def feed_name_of(source_file, feeds: Sequence[FeedSpec] = FEEDS):
    """Column mapping an expected file name to its feed name (NULL otherwise)."""
    mapping = F.create_map(*[x for f in feeds for x in (F.lit(f.file_name), F.lit(f.name))])
    return mapping[source_file]


def landing_files(listing: DataFrame, feeds: Sequence[FeedSpec] = FEEDS, prefix: str = RELEASE_PREFIX) -> DataFrame:
    """The files whose lines land: expected feed files of valid release folders,
    not empty, and not replaced by a re-sent folder of the same name with a
    greater path holding a file of the same name.
    """
    names = [f.file_name for f in feeds]
    files = with_folders(listing, prefix).filter(F.col("valid") & F.col("source_file").isin(names))
    winner = F.max("folder_path").over(Window.partitionBy("snapshot_folder", "source_file"))
    landed = files.withColumn("winner", winner).filter((F.col("folder_path") == F.col("winner")) & (F.col("size_bytes") > 0))
    return landed.select(
        feed_name_of(F.col("source_file"), feeds).alias("feed"),
        "file_path",
        "folder_path",
        "snapshot_folder",
        "snapshot_date",
        "source_file",
        "size_bytes",
        "modified_at",
    )


def _dated(lines: DataFrame, releases: Mapping[str, dt.date]) -> DataFrame:
    """``lines`` of the landed files in ``releases`` (path to release date), with that date.

    The paths are pushed into the scan; the dates come from a join with the
    small table of files.
    """
    schema = pa.schema([("file_path", pa.string()), ("snapshot_date", pa.date32())])
    files = lines.sparkSession.createDataFrame(pa.table([list(releases), list(releases.values())], schema=schema))
    return lines.filter(F.col("file_path").isin(sorted(releases))).join(files, "file_path")


def _described(dated: DataFrame, feed: str, ingested_at: dt.datetime) -> DataFrame:
    return dated.withColumns(
        {
            "feed": F.lit(feed),
            "snapshot_folder": file_name(parent_path("file_path")),
            "source_file": file_name("file_path"),
            "ingested_at": F.lit(ingested_at).cast("timestamp"),
        }
    )


def with_lineage(lines: DataFrame, feed: str, ingested_at: dt.datetime, releases: Mapping[str, dt.date]) -> DataFrame:
    """``lines`` of the landed files in ``releases`` (path to release date), each with its lineage."""
    return _described(_dated(lines, releases), feed, ingested_at)


def one_of_each_line(dated: DataFrame) -> DataFrame:
    """Dated lines without copies (rows of equal file path and line number), gathered by release and file.

    Lines travel in spans of neighbours, which resemble each other and so compress
    well, both on the way and in the files written from them.  The result is sorted
    by release within its partitions, so it can be stored by release as it is.
    """
    spans = dated.withColumn("_span", F.expr(f"line_no div {LINES_A_SPAN}")).repartition("file_path", "_span")
    key = ["snapshot_date", "file_path", "_span", "line_no"]
    values = [F.first(c).alias(c) for c in dated.columns if c not in key]
    return spans.groupBy(*key).agg(F.count("*").alias("_copies"), *values).select(*dated.columns)


def without_copies(dated: DataFrame) -> DataFrame:
    """Dated lines without copies, for storing: only lines that have copies are shuffled, the others stay where they are."""
    copied = dated.groupBy(*LINE_KEY).agg(F.count("*").alias("copies")).filter("copies > 1")
    marked = with_mark(dated, listed(copied), "_copied").withColumn("_copied", F.col("_copied") | F.col("line_no").isNull())
    single, several = (marked.filter(c).drop("_copied") for c in (~F.col("_copied"), F.col("_copied")))
    return single.unionByName(one_of_each_line(several))


def land_lines(
    raw: DataFrame,
    feed: str,
    paths: Mapping[str, dt.date],
    ingested_at: dt.datetime,
    distinct: bool = True,
    columns: Sequence[str] | None = None,
    to_store: bool = False,
) -> DataFrame:
    """Landed lines of one feed: the listed files' lines, missing tokens as NULL,
    lineage added.  ``paths`` maps each landed file to its release date.

    Rows with equal file path and line number are copies of one line and
    collapse.  Callers that deduplicate on a coarser key anyway pass
    ``distinct=False`` and save the shuffle.  A caller that needs few columns
    names them in ``columns``, so that only these are read and shuffled.  A caller
    that stores all lines says ``to_store``: copies are then looked up at once, and
    lines without any are not shuffled.
    """
    values = [c for c in raw.columns if c not in LINE_KEY and (columns is None or c in columns)]
    df = _dated(raw.select(*LINE_KEY, *values), paths)
    if to_store and paths:
        df = null_tokens(without_copies(df), values)
    else:
        df = null_tokens(df, values)
        df = one_of_each_line(df) if distinct else df
    return _described(df, feed, ingested_at).select(*LINEAGE, *values)


def ingest_audit(
    snapshots: DataFrame,
    listing: DataFrame,
    line_counts: DataFrame,
    feeds: Sequence[FeedSpec] = FEEDS,
    prefix: str = RELEASE_PREFIX,
) -> DataFrame:
    """Class every release folder and expected feed file as success, skipped or failed.

    ``line_counts`` holds (file_path, lines) for the listed feed files.
    """
    expected = F.explode(F.array(*[F.lit(f.file_name) for f in feeds]))
    grid = snapshots.select("folder_path", "snapshot_folder", "valid", expected.alias("feed_file"))
    files = with_folders(listing, prefix).select(
        "folder_path", F.col("source_file").alias("feed_file"), "file_path", "size_bytes"
    )
    df = grid.join(files, ["folder_path", "feed_file"], "left").join(line_counts, "file_path", "left")
    status = (
        F.when(F.col("file_path").isNull(), "skipped")
        .when((F.col("size_bytes") == 0) | ~F.col("valid"), "failed")
        .otherwise("success")
    )
    return df.select(
        "folder_path",
        "snapshot_folder",
        "feed_file",
        status.alias("status"),
        F.when(status == "success", F.coalesce(F.col("lines"), F.lit(0).cast("bigint"))).alias("lines"),
    )


def audit_totals(audit: DataFrame) -> DataFrame:
    """Run totals: files per status."""
    return audit.groupBy("status").agg(F.count("*").alias("files"))


def count_lines(raw: DataFrame, paths: Iterable[str]) -> DataFrame:
    """Distinct line numbers per listed file (exact repeats count once)."""
    return (
        raw.filter(F.col("file_path").isin(list(paths)))
        .select(*LINE_KEY)
        .distinct()
        .groupBy("file_path")
        .agg(F.count("*").alias("lines"))
    )
