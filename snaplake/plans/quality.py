"""Data-quality views of the landed feeds: files, headers, tokens, ids, repeats and periods.

File- and header-level checks run on the listing (metadata).  Line-level
checks aggregate each feed in one pass: counts of many conditions are computed
side by side in a single aggregate, so a check costs one scan and a map-side
reduced shuffle, never an explode of every field.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions import canonical_id, is_number, normalize_name, parse_mdy, split_header, strip_whitespace
from snaplake.operators.clean import MISSING_TOKENS, col_or_null, sql_string
from snaplake.operators.relational import union_all
from snaplake.plans.feeds import FEEDS, MEASURE_FEEDS, ROSTER, FeedSpec
from snaplake.plans.landing import LINE_KEY, one_of_each_line, with_folders
from snaplake.session import run_dir
from snaplake.sources.sinks import written

# Columns the silver step makes numeric, per feed.
NUMERIC_COLUMNS: dict[str, tuple[str, ...]] = {
    ROSTER.name: (
        "hospital_overall_rating",
        *(
            c
            for g in ("mort", "safety", "readm")
            for c in (f"count_of_facility_{g}_measures", f"count_of_{g}_measures_better", f"count_of_{g}_measures_worse")
        ),
    ),
    **{f.name: f.numeric for f in MEASURE_FEEDS},
}


# --------------------------------------------------------------------- files
def profile_feeds(snapshots: DataFrame, listing: DataFrame, line_counts: DataFrame, feeds: Sequence[FeedSpec] = FEEDS) -> DataFrame:
    """Each release folder and expected feed file: found, lines, and the header's columns."""
    expected = F.explode(F.array(*[F.lit(f.file_name) for f in feeds]))
    grid = snapshots.select("folder_path", expected.alias("feed_file"))
    files = with_folders(listing).select("folder_path", F.col("source_file").alias("feed_file"), "file_path", "header_line")
    df = grid.join(files, ["folder_path", "feed_file"], "left").join(line_counts, "file_path", "left")
    found = F.col("file_path").isNotNull()
    header = F.when(found, split_header("header_line"))
    return df.select(
        "folder_path",
        "feed_file",
        found.alias("found"),
        F.when(found, F.coalesce("lines", F.lit(0).cast("bigint"))).alias("n_lines"),
        F.when(header.isNotNull(), F.size(header)).cast("int").alias("n_columns"),
        header.alias("header_columns"),
    )


def normalize_feed_headers(listing: DataFrame) -> DataFrame:
    """Every header field of every listed file with its normalised name and a collision flag."""
    fields = listing.filter(F.col("header_line").isNotNull()).select(
        "file_path", F.posexplode(split_header("header_line")).alias("pos", "raw_name")
    )
    fields = fields.withColumn("normalized_name", normalize_name("raw_name"))
    same = F.count("*").over(Window.partitionBy("file_path", "normalized_name"))
    return fields.select(
        "file_path",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        "normalized_name",
        (same > 1).alias("collides"),
    )


def header_drift(landing_files: DataFrame, listing: DataFrame) -> DataFrame:
    """Per feed, the normalised columns added and removed from one landed file's header to the next."""
    headers = listing.select("file_path", "header_line")
    df = landing_files.select("feed", "file_path", "snapshot_date").join(headers, "file_path").filter(F.col("header_line").isNotNull())
    cols = F.array_distinct(F.transform(split_header("header_line"), normalize_name))
    df = df.withColumn("_cols", cols)
    w = Window.partitionBy("feed").orderBy("snapshot_date", "file_path")
    df = df.withColumn("_prev", F.lag("_cols").over(w)).withColumn("previous_date", F.lag("snapshot_date").over(w))
    return df.filter(F.col("previous_date").isNotNull()).select(
        "feed",
        "snapshot_date",
        "previous_date",
        F.array_sort(F.array_except("_cols", "_prev")).alias("added"),
        F.array_sort(F.array_except("_prev", "_cols")).alias("removed"),
    )


def late_file_arrivals(landing_files: DataFrame) -> DataFrame:
    """Landed files that arrived after some file of a newer release had already arrived.

    Each file is compared with whole releases, not with every other file: a
    release has one row with the arrival times of its few feed files.
    """
    files = landing_files.select("file_path", "snapshot_date", "modified_at")
    releases = landing_files.groupBy(F.col("snapshot_date").alias("_release")).agg(
        F.min("modified_at").alias("_first"), F.collect_list("modified_at").alias("_arrivals")
    )
    overtaking = (F.col("_release") > F.col("snapshot_date")) & (F.col("_first") < F.col("modified_at"))
    earlier = F.size(F.filter("_arrivals", lambda arrived: arrived < F.col("modified_at")))
    return files.join(releases, overtaking).groupBy("file_path", "snapshot_date", "modified_at").agg(
        F.max("_release").alias("overtaken_by"), F.sum(earlier).alias("n_newer_files")
    )


def arrival_latency(landing_files: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Days from each landed file's release date to its arrival, with its landed line count."""
    df = landing_files.join(line_counts, "file_path", "left")
    return df.select(
        "feed",
        "snapshot_date",
        "file_path",
        "modified_at",
        F.datediff(F.to_date("modified_at"), F.col("snapshot_date")).alias("days_after_release"),
        F.coalesce("lines", F.lit(0).cast("bigint")).alias("lines"),
    )


# --------------------------------------------------------------------- lines
def null_token_census(feed: str, raw_lines: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Fields spelled by each missing-value token (or NULL in the table), per column.

    ``raw_lines`` are a feed's dated lines before tokens become NULL, copies included.
    A line travels as one number for each of its missing cells, which tells the
    column and the spelling.
    """
    columns = [c for c in raw_lines.columns if c not in (*LINE_KEY, "snapshot_date")]
    listed = f"array({', '.join(sql_string(t) for t in tokens)})"
    step = len(tokens) + 1
    cells = ", ".join(f"CASE WHEN `{c}` IS NULL THEN {i * step} ELSE {i * step} + nullif(array_position({listed}, `{c}`), 0) END" for i, c in enumerate(columns))
    lines = one_of_each_line(raw_lines.select("snapshot_date", *LINE_KEY, F.expr(f"array_compact(array({cells}))").alias("missing")))
    counts = lines.select(F.explode("missing").alias("cell")).groupBy("cell").agg(F.count("*").alias("n"))
    names = F.array(*[F.lit(c) for c in columns])
    return counts.select(
        F.lit(feed).alias("feed"),
        F.get(names, (F.col("cell") / step).cast("int")).alias("column_name"),
        F.get(F.expr(listed), (F.col("cell") % step - 1).cast("int")).alias("token"),
        "n",
    )


def numeric_parse_failures(feed: str, lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct present values of numeric columns that are not numbers, with line counts."""
    present = [c for c in columns if c in lines.columns]
    if not present:
        return lines.sparkSession.createDataFrame([], "feed string, column_name string, raw_value string, n bigint")
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in present]))
    df = lines.select(cells.alias("c")).select("c.column_name", "c.raw_value")
    bad = df.filter(F.col("raw_value").isNotNull() & ~is_number(F.col("raw_value")))
    return bad.groupBy("column_name", "raw_value").agg(F.count("*").alias("n")).select(F.lit(feed).alias("feed"), "column_name", "raw_value", "n")


def hospital_id_spellings(lines_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Every raw facility id spelling with its canonical id, line count and feed count."""
    parts = [df.select(F.lit(feed).alias("feed"), F.col("facility_id").alias("raw_id")) for feed, df in lines_by_feed.items()]
    ids = union_all(parts).filter(F.col("raw_id").isNotNull())
    per_feed = ids.groupBy("raw_id", "feed").agg(F.count("*").alias("n"))
    agg = per_feed.groupBy("raw_id").agg(F.sum("n").alias("n_lines"), F.count("*").cast("int").alias("n_feeds"))
    hid = canonical_id("raw_id")
    return agg.select("raw_id", hid.alias("hospital_id"), (~F.col("raw_id").eqNullSafe(hid)).alias("changed"), "n_lines", "n_feeds")


def _measure_key(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    return lines.withColumns(
        {"hospital_id": canonical_id(col_or_null(lines, "facility_id")), "measure_id": col_or_null(lines, spec.measure_id)}
    )


def duplicate_measure_keys(spec: FeedSpec, lines: DataFrame, raw_columns: Sequence[str]) -> DataFrame:
    """Measure keys listed on two or more lines of a release, the kept line and whether the lines agree.

    ``lines`` may hold copies of a line.  Agreement compares 128 bits of hashes of all
    raw values and of which are missing, so that a line travels as its key and two numbers.
    """
    values = [F.col(c) for c in raw_columns] + [F.col(c).isNull() for c in raw_columns]
    df = _measure_key(lines, spec).filter(F.col("hospital_id").isNotNull() & F.col("measure_id").isNotNull())
    key = ["hospital_id", "measure_id", "snapshot_date"]
    hashes = {"_a": F.xxhash64(*values), "_b": F.xxhash64(F.lit(1), *values)}
    df = one_of_each_line(df.select(*LINE_KEY, *key, *[h.alias(name) for name, h in hashes.items()]))
    agree = [F.min(h) == F.max(h) for h in hashes]
    agg = df.groupBy(*key).agg(F.count("*").alias("n_lines"), F.min("line_no").alias("kept_line_no"), (agree[0] & agree[1]).alias("identical"))
    return agg.filter(F.col("n_lines") >= 2).select(F.lit(spec.name).alias("feed"), *key, "n_lines", "kept_line_no", "identical")


def silver_rejects(spec: FeedSpec, lines: DataFrame) -> DataFrame:
    """Landed lines the silver step drops, with the first reason that applies.

    ``lines`` may hold copies of a line.  Keys on several lines are listed first, with
    their smallest line number; this list is short, so lines seldom have to be
    shuffled to meet it.  Copies are collapsed among the dropped lines alone.
    """
    df = _measure_key(lines, spec) if spec.is_measure else lines.withColumn("hospital_id", canonical_id(col_or_null(lines, "facility_id")))
    missing_id = F.col("hospital_id").isNull()
    place, none = ["snapshot_date", *LINE_KEY], F.lit(None).cast("bigint").alias("kept_line_no")
    if spec.is_measure:
        key = ["hospital_id", "measure_id", "snapshot_date"]
        missing = missing_id | F.col("measure_id").isNull()
        numbers = df.filter(~missing).groupBy(*key).agg(F.min("line_no").alias("kept_line_no"), F.max("line_no").alias("_last"))
        repeated = written(numbers.filter("_last > kept_line_no").drop("_last"), run_dir(lines.sparkSession, "repeated-keys"))
        dropped = df.filter(missing).select(*place, F.when(missing_id, "missing_id").otherwise("missing_measure_id").alias("reason"), none)
        later = df.filter(~missing).join(repeated, key).filter("line_no > kept_line_no")
        dropped = dropped.unionByName(later.select(*place, F.lit("duplicate_key").alias("reason"), "kept_line_no"))
    else:
        reason = F.when(missing_id, "missing_id").when(col_or_null(df, "hospital_type").eqNullSafe(F.lit("Not Available")), "type_not_available")
        dropped = df.select(*place, reason.alias("reason"), none).filter(F.col("reason").isNotNull())
    return one_of_each_line(dropped).select(F.lit(spec.name).alias("feed"), "snapshot_date", "line_no", "reason", "kept_line_no")


def data_quality_report(
    spec: FeedSpec, raw_lines: DataFrame, lines: DataFrame, rejects: DataFrame, numeric: Sequence[str]
) -> DataFrame:
    """Lines, exact repeats, missing ids, duplicate keys and unparseable values per release of one feed.

    ``raw_lines`` are the feed-table rows of landed files as given; ``lines`` the landed
    lines, which may hold copies.  A line travels as what is counted of it, not as its values.
    """
    raw = raw_lines.groupBy("snapshot_date").agg(F.count("*").alias("_raw"))
    present = [c for c in numeric if c in lines.columns]
    counted = {
        "missing_id": canonical_id(col_or_null(lines, "facility_id")).isNull(),
        "missing_measure_id": col_or_null(lines, spec.measure_id).isNull() if spec.is_measure else F.lit(None).cast("boolean"),
        "unparsed_values": sum(((F.col(c).isNotNull() & ~is_number(F.col(c))).cast("int") for c in present), F.lit(0)),
    }
    per = one_of_each_line(lines.select("snapshot_date", *LINE_KEY, *[c.alias(name) for name, c in counted.items()])).groupBy("snapshot_date").agg(
        F.count("*").alias("lines"),
        F.count_if("missing_id").alias("missing_id"),
        (F.count_if("missing_measure_id") if spec.is_measure else F.lit(None).cast("bigint")).alias("missing_measure_id"),
        F.sum("unparsed_values").alias("unparsed_values"),
    )
    dups = rejects.filter(F.col("reason") == "duplicate_key").groupBy("snapshot_date").agg(F.count("*").alias("_dups"))
    out = per.join(raw, "snapshot_date", "left").join(dups, "snapshot_date", "left")
    return out.select(
        F.lit(spec.name).alias("feed"),
        "snapshot_date",
        "lines",
        (F.col("_raw") - F.col("lines")).alias("exact_repeats"),
        "missing_id",
        "missing_measure_id",
        F.coalesce("_dups", F.lit(0)).cast("bigint").alias("duplicate_lines"),
        "unparsed_values",
    )


def feed_completeness(roster_history: DataFrame, silver: Mapping[str, DataFrame], labels: Mapping[str, str]) -> DataFrame:
    """For each roster hospital and release, which measure feeds carry rows for it."""
    keys = ["hospital_id", "snapshot_date"]
    parts = [t.select(*keys, F.lit(feed).alias("feed")) for feed, t in silver.items()]
    flags = union_all(parts).groupBy(*keys).agg(
        *[F.max(F.col("feed") == F.lit(feed)).alias(f"has_{labels[feed]}") for feed in silver]
    )
    roster = roster_history.select(*keys).distinct()
    df = roster.join(flags, keys, "left")
    names = [f"has_{labels[feed]}" for feed in silver]
    df = df.select(*keys, *[F.coalesce(F.col(n), F.lit(False)).alias(n) for n in names])
    n = sum((F.col(c).cast("int") for c in names), F.lit(0))
    return df.withColumn("n_feeds", n.cast("int"))


def stale_measure_periods(feed: str, lines: DataFrame) -> DataFrame:
    """Per release: lines, the usual period end (most frequent, later on ties), stale lines and the oldest end."""
    ends = lines.select("snapshot_date", parse_mdy(col_or_null(lines, "end_date")).alias("end"))
    counts = ends.groupBy("snapshot_date", "end").agg(F.count("*").alias("n"))
    w = Window.partitionBy("snapshot_date").orderBy(F.desc("n"), F.desc("end"))
    normal = counts.filter(F.col("end").isNotNull()).withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(
        "snapshot_date", F.col("end").alias("normal_end_date")
    )
    df = counts.join(normal, "snapshot_date", "left")
    return df.groupBy("snapshot_date").agg(
        F.sum("n").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("end") < F.col("normal_end_date"), F.col("n"))), F.lit(0)).cast("bigint").alias("stale_lines"),
        F.first("normal_end_date", ignorenulls=True).alias("normal_end_date"),
        F.min("end").alias("oldest_end_date"),
    ).select(F.lit(feed).alias("feed"), "snapshot_date", "lines", "stale_lines", "normal_end_date", "oldest_end_date")


def _codes(c: Column) -> Column:
    pieces = F.transform(F.split(c, ","), strip_whitespace)
    return F.array_distinct(F.filter(pieces, lambda p: p != ""))


def footnote_code_counts(feed: str, lines: DataFrame) -> DataFrame:
    """Footnote codes per release: fields carrying each code and lines carrying it anywhere."""
    cols = [c for c in lines.columns if c.endswith("footnote")]
    if not cols:
        return lines.sparkSession.createDataFrame([], "feed string, snapshot_date date, code string, n_fields bigint, n_lines bigint")
    fields = F.array(*[F.coalesce(_codes(F.col(c)), F.array().cast("array<string>")) for c in cols])
    df = lines.select("snapshot_date", fields.alias("_f"))
    df = df.select("snapshot_date", "_f", F.explode(F.array_distinct(F.flatten("_f"))).alias("code"))
    per_line = F.size(F.filter("_f", lambda f: F.array_contains(f, F.col("code"))))
    return (
        df.groupBy("snapshot_date", "code")
        .agg(F.sum(per_line).alias("n_fields"), F.count("*").alias("n_lines"))
        .select(F.lit(feed).alias("feed"), "snapshot_date", "code", "n_fields", "n_lines")
    )

