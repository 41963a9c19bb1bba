"""Gold: the hospital dimension, three facts and the per-hospital scorecard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions import coerce_numeric, mean_half_even, ratio_half_even
from snaplake.operators.relational import tagged_union
from snaplake.plans.feeds import BETTER_LABEL, COUNT_GROUPS, OVERALL_STAR_ID, WORSE_LABEL

DIM_COLUMNS = (
    "hospital_id",
    "hospital_name",
    "address",
    "city",
    "state",
    "zip",
    "county",
    "phone",
    "hospital_type",
    "hospital_ownership",
    "emergency_services",
    "rating_eligible",
    "has_overall_rating",
)

COUNT_COLUMNS = tuple(
    name
    for g in COUNT_GROUPS
    for name in (f"count_of_facility_{g}_measures", f"count_of_{g}_measures_better", f"count_of_{g}_measures_worse")
)
BETTER_PCT_COLUMNS = tuple(f"{g}_better_pct" for g in COUNT_GROUPS)

RATINGS_COLUMNS = (
    "hospital_id",
    "snapshot_date",
    "line_no",
    "hospital_name",
    "state",
    "hospital_type",
    "hospital_overall_rating",
    "rating_eligible",
    "has_overall_rating",
    *COUNT_COLUMNS,
    *BETTER_PCT_COLUMNS,
)

QUALITY_COLUMNS = (
    "hospital_id",
    "snapshot_date",
    "complications_avg_score",
    "complications_measures_count",
    "complications_worse_count",
    "complications_better_count",
    "infections_avg_score",
    "infections_measure_count",
    "readmission_avg_score",
    "readmission_worse_count",
    "readmission_better_count",
    "medicare_spending_score",
)

SATISFACTION_COLUMNS = (
    "hospital_id",
    "snapshot_date",
    "avg_star_rating",
    "total_surveys_completed",
    "measures_with_rating",
    "overall_hcahps_star_rating",
)

SCORECARD_QUALITY = (
    "complications_avg_score",
    "infections_avg_score",
    "readmission_avg_score",
    "medicare_spending_score",
    "complications_worse_count",
    "readmission_worse_count",
)
SCORECARD_SATISFACTION = ("overall_hcahps_star_rating", "avg_star_rating", "total_surveys_completed")

SCORECARD_COLUMNS = (
    "hospital_id",
    "rating_line_no",
    *DIM_COLUMNS[1:],
    "hospital_overall_rating",
    *BETTER_PCT_COLUMNS,
    *SCORECARD_QUALITY,
    *SCORECARD_SATISFACTION,
    "performance_tier",
    "scorecard_date",
)


def _stamp(ts: dt.datetime) -> Column:
    return F.lit(ts).cast("timestamp")


def performance_tier(rating: Column) -> Column:
    """NULL is 'Unrated'; 4 or more 'High Performing'; exactly 3 'Average'; anything else
    (3.5 included) 'Below Average'."""
    return (
        F.when(rating.isNull(), "Unrated")
        .when(rating >= 4, "High Performing")
        .when(rating == 3, "Average")
        .otherwise("Below Average")
    )


def dim_hospital(latest: DataFrame, created_at: dt.datetime) -> DataFrame:
    """One descriptive row per hospital from its current roster row."""
    return latest.select(*DIM_COLUMNS, _stamp(created_at).alias("created_at"))


def fact_hospital_ratings(history: DataFrame, created_at: dt.datetime) -> DataFrame:
    """Every roster history row with its counts numeric and each group's better-than-national share.

    The share is a fraction rounded to 3 places, ties to even; NULL when a
    count is missing or the group has no measures.
    """
    df = history.select(*RATINGS_COLUMNS[:9], *[coerce_numeric(c).alias(c) for c in COUNT_COLUMNS])
    pcts = {
        f"{g}_better_pct": ratio_half_even(F.col(f"count_of_{g}_measures_better"), F.col(f"count_of_facility_{g}_measures"), 3)
        for g in COUNT_GROUPS
    }
    return df.withColumns(pcts).withColumn("created_at", _stamp(created_at))


def fact_quality_metrics(
    complications: DataFrame,
    infections: DataFrame,
    unplanned: DataFrame,
    spending: DataFrame,
    created_at: dt.datetime | None,
) -> DataFrame:
    """Complications, infections, readmissions and spending summarised per hospital and release.

    The four inputs are tagged and unioned, then aggregated once (one shuffle
    rather than a chain of full outer joins).  A feed without rows for a key
    leaves all its columns NULL, counts included; a feed with rows but no
    matching comparison label counts 0.
    """
    keys = ["hospital_id", "snapshot_date"]
    cmp = "compared_to_national"
    parts = {
        "c": complications.select(*keys, "score", cmp),
        "i": infections.select(*keys, "score"),
        "r": unplanned.select(*keys, "score", cmp),
        "s": spending.select(*keys, "score"),
    }
    u = tagged_union(parts, tag="src")

    def of(tag: str, value: Column) -> Column:
        return F.when(F.col("src") == tag, value)

    def matches(label: str) -> Column:
        return F.when(F.col(cmp) == label, 1).otherwise(0)

    def mean(tag: str) -> Column:
        return mean_half_even(of(tag, F.col("score")), 3)

    df = u.groupBy(*keys).agg(
        mean("c").alias("complications_avg_score"),
        F.sum(of("c", F.lit(1))).alias("complications_measures_count"),
        F.sum(of("c", matches(WORSE_LABEL))).alias("complications_worse_count"),
        F.sum(of("c", matches(BETTER_LABEL))).alias("complications_better_count"),
        mean("i").alias("infections_avg_score"),
        F.sum(of("i", F.lit(1))).alias("infections_measure_count"),
        mean("r").alias("readmission_avg_score"),
        F.sum(of("r", matches(WORSE_LABEL))).alias("readmission_worse_count"),
        F.sum(of("r", matches(BETTER_LABEL))).alias("readmission_better_count"),
        mean("s").alias("medicare_spending_score"),
    )
    if created_at is not None:
        df = df.withColumn("created_at", _stamp(created_at))
    return df


def is_star_measure(measure_id: Column) -> Column:
    """Patient-survey star measures: ids containing 'star' in any letter case."""
    return F.lower(measure_id).contains("star")


def fact_patient_satisfaction(hcahps: DataFrame, created_at: dt.datetime) -> DataFrame:
    """Star measures summarised per hospital and release, with the overall star rating.

    The overall measure's id is unique per hospital and release in silver, so
    it is picked inside the same aggregate instead of by a second join.
    """
    stars = F.col("patient_survey_star_rating")
    df = hcahps.filter(is_star_measure(F.col("hcahps_measure_id")))
    return df.groupBy("hospital_id", "snapshot_date").agg(
        mean_half_even(stars, 3).alias("avg_star_rating"),
        F.max("number_of_completed_surveys").alias("total_surveys_completed"),
        F.count(stars).alias("measures_with_rating"),
        F.max(F.when(F.col("hcahps_measure_id") == OVERALL_STAR_ID, stars)).alias("overall_hcahps_star_rating"),
    ).withColumn("created_at", _stamp(created_at))


def scorecard(
    dim: DataFrame,
    ratings_at: DataFrame,
    quality_at: DataFrame,
    satisfaction_at: DataFrame,
    as_of: dt.date,
    created_at: dt.datetime,
) -> DataFrame:
    """The dimension with rating, quality and satisfaction figures of release ``as_of``.

    The ``*_at`` inputs must already be restricted to that release (a
    partition filter on stored facts).  A hospital listed twice in the release
    appears twice; one absent from it appears once with NULLs, as 'Unrated'.
    """
    r = ratings_at.select(
        "hospital_id", F.col("line_no").alias("rating_line_no"), "hospital_overall_rating", *BETTER_PCT_COLUMNS
    )
    q = quality_at.select("hospital_id", *SCORECARD_QUALITY)
    s = satisfaction_at.select("hospital_id", *SCORECARD_SATISFACTION)
    df = dim.drop("created_at").join(r, "hospital_id", "left").join(q, "hospital_id", "left").join(s, "hospital_id", "left")
    df = df.withColumns(
        {
            "performance_tier": performance_tier(F.col("hospital_overall_rating")),
            "scorecard_date": F.lit(as_of).cast("date"),
        }
    )
    return df.select(*SCORECARD_COLUMNS, _stamp(created_at).alias("created_at"))
