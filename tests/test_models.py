"""Peer clusters cover every scorecard row; the tier model beats guessing on a held-out release."""

from __future__ import annotations

import datetime as dt

from compared import data_dir
from pyspark.sql import functions as F

from snaplake import jobs
from snaplake.plans import models


def test_peer_clusters_cover_scorecard(spark):
    clusters = jobs.hospital_peer_clusters(spark, data_dir("sf0.01"))
    card = jobs.gold_hospital_scorecard(spark, data_dir("sf0.01"))
    assert clusters.count() == card.count()
    sizes = {r.peer_cluster: r.n for r in clusters.groupBy("peer_cluster").agg(F.count("*").alias("n")).collect()}
    assert set(sizes) <= set(range(5))
    assert all(r.cluster_size == sizes[r.peer_cluster] for r in clusters.select("peer_cluster", "cluster_size").distinct().collect())


def test_tier_model_held_out_accuracy(spark):
    preds = jobs.rating_tier_model(spark, data_dir("sf0.01"))
    card = jobs.gold_hospital_scorecard(spark, data_dir("sf0.01"))
    assert preds.count() == card.filter(F.col("hospital_overall_rating").isNotNull()).count()
    accuracy = preds.agg(F.avg(F.col("correct").cast("double"))).first()[0]
    assert accuracy > 1 / 3


def test_training_reads_stored_rows(spark):
    """Made-up hospitals; rows that were not stored would be computed anew for every pass of the training."""
    releases = [dt.date(2024, 1, 1), dt.date(2024, 4, 1)]
    rows = [(f"{i:06d}", release, i, models.RATED_TIERS[i % 3], 4.0 - i % 3, *[float(i % 3 + k) for k in range(5)]) for release in releases for i in range(30)]
    names = ["hospital_id", "snapshot_date", "line_no", "performance_tier", "hospital_overall_rating", *models.MEASURES]
    history = spark.createDataFrame(rows, names)
    assert not history.inputFiles()
    predicted = models.tier_model(history, releases[1])
    assert predicted.inputFiles() and predicted.filter("correct").count() == 30
    clusters = models.peer_clusters(history.filter(F.col("snapshot_date") == releases[1]).withColumnRenamed("line_no", "rating_line_no"), k=3)
    assert clusters.inputFiles() and clusters.count() == 30
