"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every end of a link.

    ``links`` has the columns ``a`` and ``b``.  In each round a node takes the
    smallest label among its neighbours, then that label's own label, so long
    chains shorten fast.  Neighbours meet in an aggregate, so a node may have
    any number of them.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component")).withColumnRenamed("a", "node"), "labels")
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy("a")
            .agg(F.min("component").alias("least"))
            .join(labels.withColumnRenamed("node", "a"), "a")
            .select(F.col("a").alias("node"), F.least("least", "component").alias("least"), "component")
        )
        jump = labels.select(F.col("node").alias("least"), F.col("component").alias("further"))
        new = stored(
            near.join(jump, "least", "left").select("node", F.least("least", "further").alias("component"), (F.least("least", "further") < F.col("component")).alias("moved")),
            "labels",
        )
        labels = new.select("node", "component")
        if new.where("moved").isEmpty():
            return labels
