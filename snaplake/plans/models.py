"""Learned views of the scorecard: hospital peer clusters and a performance-tier classifier.

Both run as Spark ML pipelines (imputation, scaling, k-means or a random
forest), so training is distributed like every other job.  Training reads its rows
many times, so they are stored first.  Missing measure figures are imputed with the
column median.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.session import run_dir
from snaplake.sources.sinks import written

PROFILE = (
    "hospital_overall_rating",
    "overall_hcahps_star_rating",
    "readmission_avg_score",
    "infections_avg_score",
    "complications_avg_score",
    "medicare_spending_score",
)
MEASURES = PROFILE[1:]
# k-means ends by itself; this is the largest number of rounds that Spark lets one ask for.
UNTIL_STABLE = 2**31 - 1
# Tiers a rated hospital can have, in label order.
RATED_TIERS = ("High Performing", "Average", "Below Average")


def _prepared(columns: tuple[str, ...]) -> list:
    filled = [f"_f_{c}" for c in columns]
    return [
        Imputer(inputCols=list(columns), outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
    ]


def peer_clusters(scorecard: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Assign each scorecard row to one of ``k`` peer groups of similar quality, survey and rating profile.

    k-means refines the groups until the centres stop moving.
    Rows lacking every figure still get a group from the imputed medians.
    """
    rows = scorecard.select("hospital_id", "rating_line_no", *[F.col(c).cast("double") for c in PROFILE])
    rows = written(rows, run_dir(scorecard.sparkSession, "hospital-profiles"))
    model = Pipeline(stages=[*_prepared(PROFILE), KMeans(k=k, seed=seed, maxIter=UNTIL_STABLE, featuresCol="features", predictionCol="peer_cluster")]).fit(rows)
    out = model.transform(rows).select("hospital_id", "rating_line_no", F.col("peer_cluster").cast("int"), *PROFILE)
    sizes = out.groupBy("peer_cluster").agg(F.count("*").alias("cluster_size"))
    return out.join(F.broadcast(sizes), "peer_cluster").select("hospital_id", "rating_line_no", "peer_cluster", "cluster_size", *PROFILE)


def tier_model(history_scorecard: DataFrame, holdout: dt.date, seed: int = 11) -> DataFrame:
    """Train a tier classifier on rated rows of releases before ``holdout`` and predict the holdout release.

    Features are the measure summaries only (not the rating the tier is
    derived from).  Returns one row per rated holdout row with the actual and
    predicted tier.
    """
    label = F.array_position(F.array(*[F.lit(t) for t in RATED_TIERS]), F.col("performance_tier")) - 1
    rated = history_scorecard.filter(F.col("hospital_overall_rating").isNotNull()).select(
        "hospital_id", "snapshot_date", "line_no", "performance_tier", label.cast("double").alias("label"),
        *[F.col(c).cast("double") for c in MEASURES],
    )
    rated = written(rated, run_dir(history_scorecard.sparkSession, "rated-hospitals"))
    train = rated.filter(F.col("snapshot_date") < F.lit(holdout))
    test = rated.filter(F.col("snapshot_date") == F.lit(holdout))
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=40, maxDepth=6, seed=seed)
    model = Pipeline(stages=[*_prepared(MEASURES), forest]).fit(train)
    tiers = F.array(*[F.lit(t) for t in RATED_TIERS])
    scored = model.transform(test).withColumn("predicted_tier", F.element_at(tiers, F.col("prediction").cast("int") + 1))
    return scored.select(
        "hospital_id",
        "snapshot_date",
        "line_no",
        "performance_tier",
        "predicted_tier",
        (F.col("performance_tier") == F.col("predicted_tier")).alias("correct"),
    )
