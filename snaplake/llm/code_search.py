"""Nearest vectors by multi-index hashing.

Vectors become binary codes: the signs of their coordinates after rotations
that are learned, on a bounded sample, to put coordinates far from zero.  A code
is split into substrings and each substring is indexed.  Two codes within a
Hamming radius r agree in some one of m substrings up to r // m bits, so probing
those buckets retrieves every code within r.  The cosine of the original vectors,
in double precision, ranks what is found.

The search widens.  Near copies are settled within a small radius; other queries
go on to a larger one, and only those with too few results look at all codes.

Queries and vectors are packed into blocks, and each block of queries meets each
block of vectors once.  A block hands on no more than the best few per query.

Vectors that are null, zero, or hold null or non-finite numbers take no part,
nor do those whose length is not the most common one.  Rows that repeat a query's
id are one query, with the first such vector by value.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.llm.tables import stored, table

NEAREST = 5
#: Vectors the rotations are learned from, the ones with the smallest hashes.  Every vector is indexed.
SAMPLE = 10_000
ROTATIONS = 2
SUBSTRING_BITS = 8
#: Radius as a share of the code's bits, and the cosine of the last result from which it suffices.
RADII = ((0.12, 0.98), (0.47, -1.0), (1.0, -1.0))
VECTORS_A_BLOCK = 8192
_ONES = np.array([bin(i).count("1") for i in range(256)], dtype=np.uint8)


def learn_rotations(sample: np.ndarray, seed: int = 7, steps: int = 30) -> np.ndarray:
    """Rotations side by side, each fitted by turns to the signs it yields."""
    draw = np.random.default_rng(seed)
    found = []
    for _ in range(ROTATIONS):
        turn = np.linalg.qr(draw.normal(size=(sample.shape[1],) * 2))[0]
        for _ in range(steps if len(sample) else 0):
            u, _, v = np.linalg.svd(sample.T @ np.sign(sample @ turn))
            turn = u @ v
        found.append(turn)
    return np.hstack(found)


def codes_of(unit: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """The code of each vector, one byte per substring."""
    return np.packbits(unit @ rotations > 0, axis=1)


class SubstringIndex:
    """Buckets of codes by the value of each substring."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.first = np.stack([np.searchsorted(codes[self.order[:, j], j], np.arange(257)) for j in range(codes.shape[1])])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all codes at most ``radius`` bits from ``code``."""
        flips = np.flatnonzero(_ONES <= radius // len(code))
        found = np.zeros(len(self.codes), dtype=bool)
        for j, value in enumerate(code):
            first, last = self.first[j][flips ^ value], self.first[j][(flips ^ value) + 1]
            size = last - first
            found[self.order[np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum()), j]] = True
        near = np.flatnonzero(found)
        return near[_ONES[self.codes[near] ^ code].sum(axis=1, dtype=np.int64) <= radius]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can take part."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where("vec_id is not null and vector is not null")
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(~odd & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length["n"] if length else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _in_blocks(rows: DataFrame, prefix: str) -> DataFrame:
    """Rows packed into blocks: ids and vectors as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, VECTORS_A_BLOCK):
                part = batch.slice(at, VECTORS_A_BLOCK)
                ids, vectors = part.column("vec_id").to_numpy(), _matrix(part.column("vector"))
                yield pa.record_batch({f"{prefix}_ids": [ids.tobytes()], f"{prefix}_vectors": [vectors.tobytes()]})

    return rows.select("vec_id", "vector").mapInArrow(pack, f"{prefix}_ids binary, {prefix}_vectors binary")


def search(queries: DataFrame, blocks: DataFrame, rotations: np.ndarray, share: float, nearest: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the best codes within a radius."""
    radius = int(share * rotations.shape[1])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, asked = (np.frombuffer(row[c], dtype=np.int64) for c in ("v_ids", "q_ids"))
                units, wanted = (_unit(np.frombuffer(row[c]).reshape(len(n), -1)) for c, n in (("v_vectors", ids), ("q_vectors", asked)))
                index = SubstringIndex(codes_of(units, rotations))
                found = []
                for query, unit, code in zip(asked.tolist(), wanted, codes_of(wanted, rotations)):
                    near = index.within(code, radius)
                    near = near[ids[near] != query]
                    score = (units[near] * unit).sum(axis=1)
                    best = np.lexsort((ids[near], -score))[:nearest]
                    found.append((np.full(len(best), query), ids[near][best], score[best]))
                columns = [np.concatenate(c) for c in zip(*found)]
                yield pa.record_batch(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

    # Both sides are blocks of thousands of vectors: the pairs are as few as blocks of queries times blocks of vectors.
    pairs = blocks.crossJoin(_in_blocks(queries, "q"))
    found = pairs.mapInArrow(meet, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(vectors: DataFrame, is_query, nearest: int = NEAREST) -> DataFrame:
    """The ``nearest`` vectors of each row that ``is_query`` selects, by cosine; ties go to the smaller id."""
    rows = stored(usable(vectors), "usable-vectors")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()["vector"].combine_chunks()
    if not len(sample):
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rotations = learn_rotations(_unit(_matrix(sample)))
    blocks = stored(_in_blocks(rows, "v"), "vector-blocks")
    left = stored(rows.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    settled = []
    for share, enough in RADII:
        found = stored(search(left, blocks, rotations, share, nearest), "nearest")
        done = found.where((F.col("rank") == nearest) & (F.col("score") >= enough)).select(F.col("query_id").alias("vec_id"))
        if share < 1:
            settled.append(found.join(done.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi"))
            left = stored(left.join(done, "vec_id", "left_anti"), "queries")
        else:
            settled.append(found)
        if left.isEmpty():
            break
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_vectors(table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)
