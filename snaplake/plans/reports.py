"""The seven scorecard reports.

Each takes the scorecard (or the ratings fact) and returns a small, ordered
result.  Report values are rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions import round_half_up
from snaplake.operators.relational import percent_of_total, top_k, top_k_per_group, union_all
from snaplake.plans.gold import performance_tier

RATING = "hospital_overall_rating"


def _rated(scorecard: DataFrame) -> DataFrame:
    return scorecard.filter(F.col(RATING).isNotNull())


def _count_tier(tier: str) -> F.Column:
    return F.count_if(F.col("performance_tier") == tier)


def performance_distribution(scorecard: DataFrame) -> DataFrame:
    """Scorecard rows per tier and each tier's share of all rows, largest first."""
    counts = scorecard.groupBy("performance_tier").agg(F.count("*").alias("hospital_count"))
    return counts.select(
        "performance_tier",
        "hospital_count",
        round_half_up(percent_of_total("hospital_count"), 1).alias("percentage"),
    ).orderBy(F.desc("hospital_count"), F.asc("performance_tier"))


def top_states(scorecard: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` states with the highest rounded mean rating over rated rows."""
    agg = _rated(scorecard).groupBy("state").agg(
        F.count("*").alias("total_hospitals"),
        round_half_up(F.avg(RATING), 2).alias("avg_rating"),
        _count_tier("High Performing").alias("high_performing_count"),
    )
    return top_k(agg, k, [F.desc("avg_rating"), F.asc_nulls_last("state")])


def highest_readmission(scorecard: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rated rows with the highest readmission score among those with an infection score."""
    df = scorecard.filter(
        F.col("readmission_avg_score").isNotNull() & F.col("infections_avg_score").isNotNull() & F.col(RATING).isNotNull()
    )
    best = top_k(df, k, [F.desc("readmission_avg_score"), F.asc("hospital_id"), F.asc("rating_line_no")])
    return best.select(
        "hospital_name",
        "state",
        "hospital_type",
        "hospital_overall_rating",
        "readmission_avg_score",
        "infections_avg_score",
        "performance_tier",
    )


def satisfaction_by_rating(scorecard: DataFrame) -> DataFrame:
    """Mean overall survey stars and survey volume per overall rating value."""
    df = _rated(scorecard).filter(F.col("overall_hcahps_star_rating").isNotNull())
    return (
        df.groupBy("hospital_overall_rating")
        .agg(
            round_half_up(F.avg("overall_hcahps_star_rating"), 2).alias("avg_satisfaction_stars"),
            round_half_up(F.avg("total_surveys_completed"), 0).alias("avg_surveys"),
            F.count("*").alias("hospital_count"),
        )
        .orderBy("hospital_overall_rating")
    )


def rating_trend(ratings: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Mean rating, rated rows and rows rated 4 or more per release (and ``by`` columns)."""
    df = ratings.filter(F.col(RATING).isNotNull())
    return (
        df.groupBy("snapshot_date", *by)
        .agg(
            round_half_up(F.avg(RATING), 3).alias("avg_rating"),
            F.count("*").alias("hospitals_rated"),
            F.count_if(F.col(RATING) >= 4).alias("high_performers"),
        )
        .orderBy("snapshot_date", *by)
    )


def ownership_performance(scorecard: DataFrame) -> DataFrame:
    """Mean rating and top and bottom tier counts per ownership type, best first."""
    return (
        _rated(scorecard)
        .groupBy("hospital_ownership")
        .agg(
            F.count("*").alias("hospital_count"),
            round_half_up(F.avg(RATING), 2).alias("avg_rating"),
            _count_tier("High Performing").alias("high_performing"),
            _count_tier("Below Average").alias("below_average"),
        )
        .orderBy(F.desc("avg_rating"), F.asc("hospital_ownership"))
    )


def emergency_services(scorecard: DataFrame) -> DataFrame:
    """Mean rating and survey stars with and without emergency services, best first."""
    return (
        _rated(scorecard)
        .groupBy("emergency_services")
        .agg(
            F.count("*").alias("hospital_count"),
            round_half_up(F.avg(RATING), 2).alias("avg_rating"),
            round_half_up(F.avg("overall_hcahps_star_rating"), 2).alias("avg_satisfaction"),
        )
        .orderBy(F.desc("avg_rating"), F.asc("emergency_services"))
    )


# ------------------------------------------------------------------ more views
def _with_state(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Place each fact row in its hospital's dimension state (NULL when absent from the dimension)."""
    return fact.join(dim.select("hospital_id", "state"), "hospital_id", "left")


def state_quality_summary(scorecard: DataFrame) -> DataFrame:
    """Hospitals, rated hospitals and mean quality scores per state."""
    return scorecard.groupBy("state").agg(
        F.count("*").alias("hospitals"),
        F.count(RATING).alias("rated"),
        F.avg("readmission_avg_score").alias("mean_readmission"),
        F.avg("infections_avg_score").alias("mean_infections"),
        F.avg("complications_avg_score").alias("mean_complications"),
        F.avg("medicare_spending_score").alias("mean_spending"),
    )


def spending_by_tier(scorecard: DataFrame) -> DataFrame:
    """Spending-per-patient scores per performance tier."""
    s = F.col("medicare_spending_score")
    return scorecard.groupBy("performance_tier").agg(
        F.count("*").alias("hospitals"),
        F.count(s).alias("with_spending"),
        F.avg(s).alias("mean_spending"),
        F.min(s).alias("min_spending"),
        F.max(s).alias("max_spending"),
    )


def nearest_rank_quartiles(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact quartiles per group: the smallest value with at least p of the group at or below it.

    ``percentile_disc`` keeps a map of value counts per group and merges them
    across partitions, so a large group is never sorted in one task.
    """
    v = F.col(value)

    def disc(p: float) -> F.Column:
        return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{value}`)")

    return df.filter(v.isNotNull()).groupBy(group).agg(
        F.count("*").alias("n"), disc(0.25).alias("q1"), disc(0.5).alias("median"), disc(0.75).alias("q3")
    )


def readmission_quartiles_by_type(scorecard: DataFrame) -> DataFrame:
    """Exact quartiles of readmission scores per hospital type."""
    return nearest_rank_quartiles(scorecard, "hospital_type", "readmission_avg_score")


def top_hospitals_per_state(scorecard: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-rated rows per state, ties broken by survey stars, id and line."""
    order = [
        F.desc(RATING),
        F.desc_nulls_last("overall_hcahps_star_rating"),
        F.asc("hospital_id"),
        F.asc("rating_line_no"),
    ]
    top = top_k_per_group(_rated(scorecard), ["state"], order, k)
    return top.select(
        "state", F.col("rank").cast("int"), "hospital_id", "hospital_name", RATING, "overall_hcahps_star_rating"
    )


def ownership_state_rollup(scorecard: DataFrame) -> DataFrame:
    """Rated rows and mean rating per ownership and state, with ownership subtotals and a grand total."""
    agg = _rated(scorecard).rollup("hospital_ownership", "state").agg(
        F.count("*").alias("hospital_count"), F.avg(RATING).alias("avg_rating"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "ownership_state").when(F.col("_g") == 1, "ownership").otherwise("all")
    return agg.select(level.alias("level"), "hospital_ownership", "state", "hospital_count", "avg_rating")


def column_value_frequencies(dim: DataFrame, columns: tuple[str, ...] = ("state", "hospital_type", "hospital_ownership", "emergency_services")) -> DataFrame:
    """Frequency table of each categorical column, largest first, ranked 1, 2, 3, ..."""
    parts = [dim.select(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]
    counts = union_all(parts).filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def worse_than_national_by_state(quality: DataFrame, dim: DataFrame) -> DataFrame:
    """Worse- and better-than-national measure counts per state and release."""

    def total(c: str) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return _with_state(quality, dim).groupBy("state", "snapshot_date").agg(
        F.count("*").alias("hospitals"),
        total("complications_measures_count").alias("complications_measures"),
        total("complications_worse_count").alias("complications_worse"),
        total("complications_better_count").alias("complications_better"),
        total("readmission_worse_count").alias("readmission_worse"),
        total("readmission_better_count").alias("readmission_better"),
    )


def survey_volume_by_state(satisfaction: DataFrame, dim: DataFrame) -> DataFrame:
    """Completed surveys and surveyed hospitals per state and release."""
    return _with_state(satisfaction, dim).groupBy("state", "snapshot_date").agg(
        F.count("*").alias("hospitals"),
        F.sum("total_surveys_completed").alias("surveys"),
        F.avg("avg_star_rating").alias("mean_avg_star"),
    )


def rating_satisfaction_correlation(ratings: DataFrame, satisfaction: DataFrame) -> DataFrame:
    """Per release, the sample Pearson correlation of overall rating and overall survey stars."""
    r = ratings.filter(F.col(RATING).isNotNull()).select("hospital_id", "snapshot_date", RATING)
    s = satisfaction.filter(F.col("overall_hcahps_star_rating").isNotNull()).select(
        "hospital_id", "snapshot_date", "overall_hcahps_star_rating"
    )
    pairs = r.join(s, ["hospital_id", "snapshot_date"])
    x, y = F.col(RATING), F.col("overall_hcahps_star_rating")
    agg = pairs.groupBy("snapshot_date").agg(
        F.count("*").alias("n_pairs"), F.corr(x, y).alias("_r"), F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy")
    )
    ok = (F.col("n_pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select("snapshot_date", "n_pairs", F.when(ok, F.col("_r")).alias("pearson_r"))


def scorecard_by_snapshot(history: DataFrame, quality: DataFrame, satisfaction: DataFrame) -> DataFrame:
    """Every roster history row with the same release's quality, satisfaction and tier."""
    keys = ["hospital_id", "snapshot_date"]
    q = quality.select(*keys, "readmission_avg_score", "infections_avg_score", "complications_avg_score", "medicare_spending_score")
    s = satisfaction.select(*keys, "overall_hcahps_star_rating")
    df = history.select(
        *keys, "line_no", "state", "hospital_type", "hospital_ownership", "emergency_services", RATING
    ).join(q, keys, "left").join(s, keys, "left")
    return df.withColumn("performance_tier", performance_tier(F.col(RATING)))
