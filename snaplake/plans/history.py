"""Release-over-release history of hospitals: ratings, attributes and presence.

Every window here is partitioned by hospital, so a partition holds one
hospital's releases (a few dozen rows at most).  The ordered list of releases
is metadata (one date per release) collected once and used as literals, so
"the previous release" never needs a global window or a self-join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.operators.dedup import keep_first

H, D = "hospital_id", "snapshot_date"
RATING = "hospital_overall_rating"
ATTRIBUTES = ("hospital_name", "address", "city", "state", "hospital_type", "hospital_ownership", "emergency_services")
TRACKED = ("hospital_name", "state", "hospital_type", "hospital_ownership", "emergency_services")


def releases_of(df: DataFrame) -> list[dt.date]:
    """The distinct release dates of a table, oldest first (one value per release)."""
    return sorted(r[0] for r in df.select(D).distinct().collect() if r[0] is not None)


def _lookup(mapping: dict, key: Column) -> Column:
    if not mapping:
        return F.lit(None)
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])[key]


def previous_release(releases: Sequence[dt.date], date: Column) -> Column:
    """The release just before ``date`` (NULL for the first)."""
    return _lookup(dict(zip(releases[1:], releases[:-1])), date)


def release_index(releases: Sequence[dt.date], date: Column) -> Column:
    """Position of ``date`` among the releases, 0 for the oldest."""
    return _lookup({d: i for i, d in enumerate(releases)}, date)


def first_row_per_release(df: DataFrame, rated_only: bool = False) -> DataFrame:
    """Each hospital's row with the smallest line number in each release (optionally among rated rows)."""
    if rated_only:
        df = df.filter(F.col(RATING).isNotNull())
    return keep_first(df, [H, D], ["line_no"])


def rating_change(ratings: DataFrame) -> DataFrame:
    """Newest rated release against the previous rated release, per hospital rated at least twice."""
    rated = first_row_per_release(ratings, rated_only=True).select(H, D, RATING)
    w = Window.partitionBy(H).orderBy(D)
    df = rated.select(
        H,
        F.col(D).alias("latest_date"),
        F.col(RATING).alias("latest_rating"),
        F.lag(D).over(w).alias("previous_date"),
        F.lag(RATING).over(w).alias("previous_rating"),
        F.row_number().over(w.orderBy(F.desc(D))).alias("_newest"),
    )
    df = df.filter((F.col("_newest") == 1) & F.col("previous_date").isNotNull())
    return df.select(
        H, "latest_date", "latest_rating", "previous_date", "previous_rating",
        (F.col("latest_rating") - F.col("previous_rating")).alias("change"),
    )


def rating_transitions(ratings: DataFrame, releases: Sequence[dt.date]) -> DataFrame:
    """Hospitals per (from release, from rating, to rating) over consecutive releases; NULL is a rating."""
    first = first_row_per_release(ratings).select(H, D, RATING)
    w = Window.partitionBy(H).orderBy(D)
    df = first.select(
        F.col(D).alias("to_date"),
        F.col(RATING).alias("to_rating"),
        F.lag(D).over(w).alias("from_date"),
        F.lag(RATING).over(w).alias("from_rating"),
    )
    consecutive = F.col("from_date") == previous_release(releases, F.col("to_date"))
    return (
        df.filter(consecutive)
        .groupBy("from_date", "to_date", "from_rating", "to_rating")
        .agg(F.count("*").alias("n"))
        .select("from_date", "to_date", "from_rating", "to_rating", "n")
    )


def high_rating_streaks(ratings: DataFrame, releases: Sequence[dt.date], threshold: float = 4.0) -> DataFrame:
    """Each hospital's longest run of consecutive releases rated at least ``threshold`` (earliest on ties)."""
    first = first_row_per_release(ratings).select(H, D, RATING)
    high = first.filter(F.col(RATING) >= threshold).withColumn("_idx", release_index(releases, F.col(D)))
    island = F.col("_idx") - F.row_number().over(Window.partitionBy(H).orderBy("_idx"))
    runs = high.withColumn("_island", island).groupBy(H, "_island").agg(
        F.count("*").cast("int").alias("longest_streak"), F.min(D).alias("streak_start"), F.max(D).alias("streak_end")
    )
    best = keep_first(runs, [H], [F.desc("longest_streak"), F.asc("streak_start")])
    return best.select(H, "longest_streak", "streak_start", "streak_end")


def attribute_changes(history: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """One row per hospital, release and attribute whose value differs from the previous present release."""
    first = first_row_per_release(history).select(H, D, *attributes)
    w = Window.partitionBy(H).orderBy(D)
    df = first.select(H, D, F.lag(D).over(w).alias("previous_date"), *attributes, *[F.lag(a).over(w).alias(f"_prev_{a}") for a in attributes])
    changes = F.array(
        *[
            F.struct(F.lit(a).alias("attribute"), F.col(f"_prev_{a}").alias("old_value"), F.col(a).alias("new_value"))
            for a in attributes
        ]
    )
    df = df.filter(F.col("previous_date").isNotNull()).select(H, D, "previous_date", F.explode(changes).alias("c"))
    df = df.filter(~F.col("c.old_value").eqNullSafe(F.col("c.new_value")))
    return df.select(H, D, "c.attribute", "previous_date", "c.old_value", "c.new_value")


def validity_intervals(history: DataFrame, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Runs of present releases with unchanged tracked attributes, as validity intervals."""
    first = first_row_per_release(history).select(H, D, *tracked)
    w = Window.partitionBy(H).orderBy(D)
    same = F.lit(True)
    for a in tracked:
        same = same & F.col(a).eqNullSafe(F.lag(a).over(w))
    starts = first.withColumn("_start", F.when(F.lag(D).over(w).isNull() | ~same, 1).otherwise(0))
    runs = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    agg = runs.groupBy(H, "_run").agg(
        F.min(D).alias("valid_from"),
        F.count("*").cast("int").alias("n_releases"),
        *[F.first(a, ignorenulls=False).alias(a) for a in tracked],
    )
    wr = Window.partitionBy(H).orderBy("valid_from")
    out = agg.withColumn("valid_to", F.lead("valid_from").over(wr))
    return out.select(H, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *tracked, "n_releases")


def hospital_churn(history: DataFrame, releases: Sequence[dt.date]) -> DataFrame:
    """Hospitals present, new, returning and dropped per release, against the release before."""
    spark = history.sparkSession
    present = history.select(H, D).distinct()
    w = Window.partitionBy(H).orderBy(D)
    prev_rel = previous_release(releases, F.col(D))
    next_rel = _lookup(dict(zip(releases[:-1], releases[1:])), F.col(D))
    df = present.select(D, F.lag(D).over(w).alias("_prev"), F.lead(D).over(w).alias("_next"), next_rel.alias("_next_rel"), prev_rel.alias("_prev_rel"))
    is_new = F.col("_prev").isNull() | F.col("_prev_rel").isNull() | (F.col("_prev") != F.col("_prev_rel"))
    now = df.groupBy(D).agg(
        F.count("*").alias("hospitals"),
        F.count_if(is_new).alias("new"),
        F.count_if(is_new & F.col("_prev").isNotNull()).alias("returning"),
    )
    gone = (
        df.filter(F.col("_next_rel").isNotNull() & (F.col("_next").isNull() | (F.col("_next") != F.col("_next_rel"))))
        .groupBy(F.col("_next_rel").alias(D))
        .agg(F.count("*").alias("dropped"))
    )
    calendar = spark.createDataFrame([(d,) for d in releases], f"{D} date")
    out = calendar.join(now, D, "left").join(gone, D, "left")
    return out.select(
        D,
        F.coalesce("hospitals", F.lit(0)).cast("bigint").alias("hospitals"),
        F.coalesce("new", F.lit(0)).cast("bigint").alias("new"),
        F.coalesce("returning", F.lit(0)).cast("bigint").alias("returning"),
        F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"),
    )


def absent_from_latest(latest: DataFrame, releases: Sequence[dt.date]) -> DataFrame:
    """Hospitals whose current row is older than the newest release, with the releases since missed."""
    if not releases:
        return latest.limit(0).select(H, F.col(D).alias("last_seen"), F.lit(0).alias("releases_missing"), "has_overall_rating")
    newest = releases[-1]
    later = F.array(*[F.lit(d) for d in releases])
    missing = F.size(F.filter(later, lambda d: d > F.col(D)))
    return latest.filter(F.col(D) < F.lit(newest)).select(
        H, F.col(D).alias("last_seen"), missing.cast("int").alias("releases_missing"), "has_overall_rating"
    )


def rating_volatility(ratings: DataFrame) -> DataFrame:
    """How much each rated hospital's overall rating moves across its rated releases."""
    rated = first_row_per_release(ratings, rated_only=True).select(H, D, RATING)
    w = Window.partitionBy(H).orderBy(D)
    prev = F.lag(RATING).over(w)
    flagged = rated.withColumn("_changed", F.when(prev.isNotNull() & (prev != F.col(RATING)), 1).otherwise(0))
    return flagged.groupBy(H).agg(
        F.count("*").cast("int").alias("n_rated"),
        F.min(RATING).alias("min_rating"),
        F.max(RATING).alias("max_rating"),
        F.avg(RATING).alias("mean_rating"),
        F.sum("_changed").cast("int").alias("n_changes"),
    )


DELTA_FIGURES = (
    "hospital_overall_rating",
    "readmission_avg_score",
    "infections_avg_score",
    "complications_avg_score",
    "medicare_spending_score",
    "overall_hcahps_star_rating",
)


def release_deltas(scorecards: DataFrame, figures: Sequence[str] = DELTA_FIGURES) -> DataFrame:
    """Per hospital and release, each figure's change since the hospital's previous present release.

    ``scorecards`` has one row per roster line and release; the first line of
    each release represents the hospital.  A change is NULL when either value is.
    """
    first = first_row_per_release(scorecards).select(H, D, *figures)
    w = Window.partitionBy(H).orderBy(D)
    changes = [(F.col(f) - F.lag(f).over(w)).alias(f"{f}_change") for f in figures]
    df = first.select(H, D, F.lag(D).over(w).alias("previous_date"), *changes)
    return df.filter(F.col("previous_date").isNotNull())
