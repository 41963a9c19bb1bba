"""Measure-level analytics over the silver measure tables.

Per-group statistics are aggregated first (partial aggregation before the
shuffle) and joined back to rows only where a row-level answer is needed; the
joined side has one row per (feed, measure, release), and Spark picks the join
by its size in bytes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplake.operators.relational import union_all
from snaplake.plans.feeds import HCAHPS, SCORED_FEEDS, FeedSpec
from snaplake.plans.gold import is_star_measure
from snaplake.session import run_dir
from snaplake.sources.sinks import written

GROUP = ["feed", "measure_id", "snapshot_date"]


def measure_values(silver: Mapping[str, DataFrame], feeds: tuple[FeedSpec, ...] = SCORED_FEEDS, star: bool = False) -> DataFrame:
    """(feed, hospital_id, measure_id, snapshot_date, value) over several silver measure tables.

    Scored feeds contribute ``score``; with ``star`` the patient survey adds
    its star rating under its own measure id.
    """
    parts = [
        silver[f.name].select(F.lit(f.name).alias("feed"), "hospital_id", "measure_id", "snapshot_date", F.col("score").alias("value"))
        for f in feeds
    ]
    if star:
        parts.append(
            silver[HCAHPS.name].select(
                F.lit(HCAHPS.name).alias("feed"),
                "hospital_id",
                F.col("hcahps_measure_id").alias("measure_id"),
                "snapshot_date",
                F.col("patient_survey_star_rating").alias("value"),
            )
        )
    return union_all(parts)


def measure_summary(values: DataFrame) -> DataFrame:
    """Rows, scored rows, mean, minimum and maximum value per measure and release."""
    v = F.col("value")
    return values.groupBy(*GROUP).agg(
        F.count("*").alias("rows"),
        F.count(v).alias("scored"),
        F.avg(v).alias("mean_score"),
        F.min(v).alias("min_score"),
        F.max(v).alias("max_score"),
    )


def star_distribution(hcahps: DataFrame) -> DataFrame:
    """Hospitals at each star value of every star measure and release, with the share of the measure."""
    stars = hcahps.filter(is_star_measure(F.col("hcahps_measure_id")) & F.col("patient_survey_star_rating").isNotNull())
    counts = stars.groupBy("hcahps_measure_id", "snapshot_date", F.col("patient_survey_star_rating").alias("star")).agg(
        F.count("*").alias("n")
    )
    total = F.sum("n").over(Window.partitionBy("hcahps_measure_id", "snapshot_date"))
    return counts.withColumn("share", F.col("n") / total)


def answer_percent_by_question(hcahps: DataFrame) -> DataFrame:
    """Answer percentages per survey measure and release, plain and weighted by completed surveys."""
    pct, n = F.col("hcahps_answer_percent"), F.col("number_of_completed_surveys")
    both = pct.isNotNull() & n.isNotNull()
    df = hcahps.filter(pct.isNotNull())
    agg = df.groupBy("hcahps_measure_id", "snapshot_date").agg(
        F.count("*").alias("hospitals"),
        F.avg(pct).alias("mean_percent"),
        F.min(pct).alias("min_percent"),
        F.max(pct).alias("max_percent"),
        F.sum(F.when(both, pct * n)).alias("_num"),
        F.sum(F.when(both, n)).alias("_den"),
    )
    weighted = F.when(F.col("_den") != 0, F.col("_num") / F.col("_den"))
    return agg.withColumn("weighted_percent", weighted).drop("_num", "_den")


def timely_care_by_condition(timely: DataFrame) -> DataFrame:
    """Measures, rows, scored rows, mean score and total sample per condition and release."""
    return timely.groupBy("condition", "snapshot_date").agg(
        F.count_distinct("measure_id").alias("measures"),
        F.count("*").alias("rows"),
        F.count("score").alias("scored"),
        F.avg("score").alias("mean_score"),
        F.sum("sample").alias("total_sample"),
    )


def percentile_rank(values: DataFrame) -> DataFrame:
    """Each scored row's rank and percent rank within its measure and release (ties share a rank).

    Hospitals are counted per distinct score first.  Ranks accumulate over those
    counts and are joined back, so no task sorts all hospitals of a measure.
    """
    scored = values.filter(F.col("value").isNotNull())
    counts = scored.groupBy(*GROUP, "value").agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*GROUP)
    lower = F.coalesce(F.sum("_n").over(group.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = counts.select(*GROUP, "value", lower.alias("_lower"), F.sum("_n").over(group).alias("_all"))
    return scored.join(ranks, [*GROUP, "value"]).select(
        "feed",
        "hospital_id",
        "measure_id",
        "snapshot_date",
        F.col("value").alias("score"),
        (F.col("_lower") + 1).alias("rank"),
        F.when(F.col("_all") > 1, F.col("_lower") / (F.col("_all") - 1)).otherwise(0.0).alias("percent_rank"),
    )


def benchmark_deviation(values: DataFrame) -> DataFrame:
    """Each scored row against its measure's national mean and population spread in that release."""
    scored = values.filter(F.col("value").isNotNull())
    stats = scored.groupBy(*GROUP).agg(F.avg("value").alias("national_mean"), F.stddev_pop("value").alias("_spread"))
    df = scored.join(stats, GROUP)
    deviation = F.col("value") - F.col("national_mean")
    return df.select(
        "feed",
        "hospital_id",
        "measure_id",
        "snapshot_date",
        F.col("value").alias("score"),
        "national_mean",
        deviation.alias("deviation"),
        F.when(F.col("_spread") != 0, deviation / F.col("_spread")).alias("z_score"),
    )


def approx_quantiles(values: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile per measure and release from a mergeable quantile sketch.

    Rank error is at most 1/accuracy of the group size; values come from the group.
    """
    scored = values.filter(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    agg = scored.groupBy(*GROUP).agg(F.count("*").alias("n"), q.alias("_q"))
    return agg.select(*GROUP, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct(tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct hospitals per feed and release (HyperLogLog++, ``rsd`` relative error)."""
    parts = [t.select(F.lit(name).alias("feed"), "hospital_id", "snapshot_date") for name, t in tables.items()]
    return (
        union_all(parts)
        .groupBy("feed", "snapshot_date")
        .agg(F.approx_count_distinct("hospital_id", rsd).alias("approx_hospitals"))
    )


def pivot_names(columns: Sequence[str]) -> dict[str, str]:
    """A column name for each ``<feed>:<measure id>``, unique when letter case is ignored.

    Spark and most readers of its tables ignore case in names.  Of ids that
    differ only in case, the first in text order keeps its name and the others
    get ``_2``, ``_3`` and so on.
    """
    names: dict[str, str] = {}
    taken: set[str] = set()
    for column in sorted(columns):
        name, n = column, 1
        while name.lower() in taken:
            n += 1
            name = f"{column}_{n}"
        taken.add(name.lower())
        names[column] = name
    return names


def wide_pivot(values: DataFrame) -> DataFrame:
    """One row per hospital and release, one column per feed and measure id holding its value.

    Columns are named ``<feed>:<measure id>`` (see :func:`pivot_names`).  The values are
    read for the names and again for the cells, so they are stored first.
    """
    named = values.select("hospital_id", "snapshot_date", F.concat_ws(":", "feed", "measure_id").alias("column"), "value")
    df = written(named, run_dir(values.sparkSession, "measure-values"))
    names = pivot_names([r[0] for r in df.select("column").distinct().collect()])
    keys = ["hospital_id", "snapshot_date"]
    wide = df.groupBy(*keys).pivot("column", list(names)).agg(F.first("value", ignorenulls=True))
    return wide.toDF(*keys, *names.values())


def distribution_shift(values: DataFrame) -> DataFrame:
    """How far each measure's scores lie from those of its previous release: the Kolmogorov-Smirnov distance.

    Scores are counted by value first.  Every release then meets the one before it as
    two running shares over the same values, so a score list is never held whole.
    """
    measure = ["feed", "measure_id"]
    counts = values.filter(F.col("value").isNotNull()).groupBy(*GROUP, "value").agg(F.count("*").alias("n"))
    totals = counts.groupBy(*GROUP).agg(F.sum("n").alias("n_scores"))
    order = Window.partitionBy(*measure).orderBy("snapshot_date")
    pairs = totals.withColumns(
        {"previous_date": F.lag("snapshot_date").over(order), "n_previous": F.lag("n_scores").over(order)}
    ).filter(F.col("previous_date").isNotNull())
    none = F.lit(0).cast("bigint")
    new = counts.select(*GROUP, "value", F.col("n").alias("new"), none.alias("old"))
    old = counts.withColumnRenamed("snapshot_date", "previous_date").join(pairs.select(*GROUP, "previous_date"), [*measure, "previous_date"])
    both = new.unionByName(old.select(*GROUP, "value", none.alias("new"), F.col("n").alias("old")))
    both = both.groupBy(*GROUP, "value").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    upto = Window.partitionBy(*GROUP).orderBy("value")
    gaps = both.select(*GROUP, F.sum("new").over(upto).alias("new"), F.sum("old").over(upto).alias("old")).join(pairs, GROUP)
    gap = F.abs(F.col("new") / F.col("n_scores") - F.col("old") / F.col("n_previous"))
    return gaps.groupBy(*GROUP, "previous_date", "n_scores", "n_previous").agg(F.max(gap).alias("ks_distance"))


def measure_trends(values: DataFrame) -> DataFrame:
    """Least-squares slope, in points a year, of each hospital's scores on each measure over its releases."""
    scored = values.filter(F.col("value").isNotNull())
    years = F.datediff("snapshot_date", F.lit("2000-01-01").cast("date")) / 365.25
    lines = scored.groupBy("feed", "hospital_id", "measure_id").agg(
        F.count("*").alias("n_releases"),
        F.min_by("value", "snapshot_date").alias("first_score"),
        F.max_by("value", "snapshot_date").alias("last_score"),
        F.regr_slope("value", years).alias("slope"),
    )
    # Adding zero turns a slope of minus zero into zero.
    return lines.filter("n_releases > 1").withColumn("slope_per_year", F.round("slope", 4) + 0.0).drop("slope")


def measure_correlations(values: DataFrame) -> DataFrame:
    """Pearson correlation of every two measures over the hospitals that have both, per release.

    A hospital's scores of one release meet in one row of at most as many entries as
    there are measures; their pairs are summed up before anything is shuffled.
    """
    entry = F.struct("feed", "measure_id", "value")
    scores = values.filter(F.col("value").isNotNull()).groupBy("snapshot_date", "hospital_id").agg(F.array_sort(F.collect_list(entry)).alias("scores"))
    first = scores.select("snapshot_date", "scores", F.posexplode("scores").alias("place", "a"))
    pairs = first.select("snapshot_date", "a", F.explode(F.expr("slice(scores, place + 2, size(scores))")).alias("b"))
    found = pairs.groupBy(
        "snapshot_date",
        F.col("a.feed").alias("first_feed"),
        F.col("a.measure_id").alias("first_measure_id"),
        F.col("b.feed").alias("second_feed"),
        F.col("b.measure_id").alias("second_measure_id"),
    ).agg(
        F.count("*").alias("n_hospitals"),
        F.corr("a.value", "b.value").alias("r"),
        (F.min("a.value") == F.max("a.value")).alias("flat_a"),
        (F.min("b.value") == F.max("b.value")).alias("flat_b"),
    )
    known = F.when(~F.col("flat_a") & ~F.col("flat_b"), F.round("r", 6) + 0.0)
    return found.filter("n_hospitals > 1").withColumn("correlation", known).drop("r", "flat_a", "flat_b")
