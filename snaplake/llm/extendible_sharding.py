"""Shards of bounded size by extendible hashing.

A row's place is a string of bits: a hash of its key, then a hash of its own
row number.  The directory starts as one bucket holding everything.  Only a
bucket above the byte limit splits on its next bit, until each one fits.  The
row number's bits come into play when a single key outgrows a shard, so one
key may hold any share of the rows.

Null keys hash like any other value.  A null text counts no bytes.  Repeated
rows are kept and may part.  A single row above the limit gets a shard of its
own.  An empty table yields an empty one.  Extra columns pass through; if one
is named like the added column, the added one takes trailing underscores.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.tables import free_name, stored, table
from snaplake.session import run_dir

SHARD_BYTES = 64 * 2**20
KEY_BITS, ROW_BITS, BITS_A_SWEEP = 32, 64, 8


def _bits(*of: Column) -> Column:
    return F.lpad(F.bin(F.xxhash64(*of)), 64, "0")


def directory(cells: DataFrame, limit: int) -> DataFrame:
    """``bucket`` (its bit prefix) and ``shard_bytes`` of every bucket.

    ``cells`` holds ``place`` and ``size`` per row.  One sweep sums the sizes
    eight bits below each bucket that is still too large, and finds for every
    such cell the shortest prefix that fits.
    """
    done, open_cells = [], None
    for depth in range(0, KEY_BITS + ROW_BITS, BITS_A_SWEEP):
        rows = cells if open_cells is None else cells.join(open_cells, F.substring("place", 1, depth) == F.col("cell"), "left_semi")
        sums = rows.groupBy(F.substring("place", 1, depth + BITS_A_SWEEP).alias("cell")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        buckets = (
            sums.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(depth + BITS_A_SWEEP))))
            .withColumn("bucket", F.expr("substring(cell, 1, depth)"))
        )
        totals = buckets.groupBy("bucket").agg(F.sum("size").alias("shard_bytes"), F.sum("n").alias("n"))
        fits = totals.where((F.col("shard_bytes") <= limit) | (F.col("n") == 1))
        sweep = stored(
            buckets.join(fits, "bucket", "left")
            .groupBy("cell")
            .agg(F.min(F.when(F.col("shard_bytes").isNotNull(), F.struct("depth", "bucket", "shard_bytes"))).alias("found")),
            "shard-sweep",
        )
        done.append(sweep.where("found is not null").select("found.bucket", "found.shard_bytes").distinct())
        open_cells = sweep.where("found is null").select("cell")
        if open_cells.isEmpty():
            break
    return reduce(DataFrame.unionByName, done)


def write_shards(rows: DataFrame, key: Column, size: Column, path: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Write ``rows`` to ``path``, one folder per shard of at most ``limit`` bytes, and read them back.

    The result has the columns of ``rows`` and ``shard``, the shard's bit
    prefix after a leading "s".
    """
    place, weight, shard = (free_name(rows, n) for n in ("place", "size", "shard"))
    tagged = stored(
        rows.withColumns({
            place: F.concat(F.substring(_bits(key), 1, KEY_BITS), _bits(F.monotonically_increasing_id())),
            weight: F.coalesce(size, F.lit(0)).cast("long"),
        }),
        "shard-rows",
    )
    buckets = stored(directory(tagged.select(F.col(place).alias("place"), F.col(weight).alias("size")), limit), "shard-directory")
    depths = [r[0] for r in buckets.select(F.length("bucket")).distinct().collect()]
    probe, bucket = free_name(tagged, "probe"), free_name(tagged, "bucket")
    prefixes = F.array(*[F.substring(place, 1, d) for d in depths]) if depths else F.array(F.lit(""))
    placed = (
        tagged.withColumn(probe, F.explode(prefixes))
        .join(buckets.select(F.col("bucket").alias(bucket)), F.col(probe) == F.col(bucket))
        .select(*[tagged[c] for c in rows.columns], F.concat(F.lit("s"), F.col(bucket)).alias(shard))
    )
    placed.repartition(F.col(shard)).write.partitionBy(shard).option("compression", "zstd").parquet(path)
    schema = placed.schema
    return rows.sparkSession.read.schema(schema).parquet(path)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the documents to shards of at most 64 MiB of text; per document its shard and bytes."""
    docs = table(spark, source_dir, "documents")
    shards = write_shards(docs, docs["doc_id"], F.octet_length(docs["text"]), run_dir(spark, "shards"))
    return shards.select("doc_id", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
