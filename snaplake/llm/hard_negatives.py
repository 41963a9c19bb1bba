"""Hard negatives for contrastive training: near rows that carry another label.

An anchor's positives are its best-scoring rows of the same label.  A negative of
a positive is a row of another label that scores close below it: near enough to
teach something, and not so near that its label may simply be wrong.

Scores are inner products of vectors whose components are rounded down to whole
steps of ``1 / STEPS``, so they are exact integers and ties are true ties.

Blocks of anchors meet blocks of rows.  A block hands on the few best positives of
each anchor and, once those are known, the few best negatives of each window, so
what is shuffled does not grow with a label or a vector that very many rows share.
These scores are dealt by anchor and sorted by (anchor, descending score, id).  One
pass down that order opens a window at each positive and gives it its negatives as
they come by; no anchor is ever held in memory.

Rows with a null id, label or vector, or with null or non-finite components, take
no part.  Of rows that share an id, the first by label and vector counts.  A vector
shorter than another counts as filled up with zeros.  Ties go to the smaller id.  An
anchor without positives, and a positive without negatives, give no rows; an empty
table gives none at all.  Extra columns are ignored.  Scores must fit in 63 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.rdd import portable_hash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.llm.tables import stored

POSITIVES = 5
NEGATIVES = 3
#: A negative scores between these percentages of its positive's score.
WINDOW = (50, 95)
STEPS = 256
ROWS_A_BLOCK = 8192
ANCHORS_A_BLOCK = 4096
#: Anchors scored at a time, so that a task holds about 16 MB of scores.
ANCHORS_AT_ONCE = 256
NONE = np.iinfo(np.int64).min
FOUND = "anchor_id long, vec_id long, score long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` of the rows that take part, each id once."""
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where("vec_id is not null and label is not null and vector is not null").where(~odd)
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def _matrix(column: pa.Array) -> np.ndarray:
    """One row of whole steps per vector, filled up with zeros to the longest."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(sizes, default=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(column.flatten().to_numpy(zero_copy_only=False) * STEPS)
    return out


def _in_blocks(rows: DataFrame, prefix: str, size: int) -> DataFrame:
    """Rows packed into blocks: ids, labels, vectors and whatever ``goals`` they have, as bytes."""
    names = [f"{prefix}_{c}" for c in ("ids", "labels", "vectors", "goals")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                ids, labels, vectors, goals = (batch.slice(at, size).column(i) for i in range(4))
                parts = ids.to_numpy(), labels.to_numpy(), _matrix(vectors), goals.flatten().to_numpy(zero_copy_only=False)
                yield pa.record_batch({name: [part.tobytes()] for name, part in zip(names, parts)})

    return rows.mapInArrow(pack, ", ".join(f"{name} binary" for name in names))


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers held as doubles."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * width < 2**53:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of each row's ``k`` largest scores, ties to the smaller id; ``NONE`` is no score."""
    last = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), NONE)
    row, column = np.nonzero((scores >= last[:, None]) & (scores != NONE))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _meet(blocks: DataFrame, anchors: DataFrame, choose) -> DataFrame:
    """What ``choose`` picks where a block of rows meets a block of anchors."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, labels, asked, wanted = (np.frombuffer(pair[c], dtype=np.int64) for c in ("v_ids", "v_labels", "a_ids", "a_labels"))
                rows, heads = (np.frombuffer(pair[c]).reshape(len(n), -1) for c, n in (("v_vectors", ids), ("a_vectors", asked)))
                goals = np.frombuffer(pair["a_goals"], dtype=np.int64).reshape(len(asked), -1)
                for at in range(0, len(asked), ANCHORS_AT_ONCE):
                    part = slice(at, at + ANCHORS_AT_ONCE)
                    scores = _products(heads[part], rows)
                    anchor, row = choose(scores, labels == wanted[part, None], ids, asked[part], goals[part])
                    yield pa.record_batch({"anchor_id": asked[part][anchor], "vec_id": ids[row], "score": scores[anchor, row]})

    # Both sides are blocks of thousands of vectors: the pairs are as few as blocks of anchors times blocks of rows.
    return blocks.crossJoin(anchors).mapInArrow(score, FOUND)


def best_positives(blocks: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each anchor's own label."""

    def choose(scores, same, ids, asked, goals):
        return _best(np.where(same & (ids != asked[:, None]), scores, NONE), ids, k)

    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    return _meet(blocks, anchors, choose).withColumn("place", place).where(F.col("place") <= k).drop("place")


def window_negatives(blocks: DataFrame, anchors: DataFrame, k: int, window: tuple[int, int]) -> DataFrame:
    """From each block, the ``k`` best rows of another label in the window of each positive score in ``goals``."""
    low, high = window

    def choose(scores, same, ids, asked, goals):
        chosen = np.zeros(scores.shape, dtype=bool)
        for goal in goals.T[:, :, None]:
            inside = ~same & (low * goal <= 100 * scores) & (100 * scores <= high * goal)
            chosen[_best(np.where(inside, scores, NONE), ids, k)] = True
        return np.nonzero(chosen)

    return _meet(blocks, anchors, choose)


def _sorted_scores(positives: DataFrame, negatives: DataFrame) -> RDD:
    """(anchor, descending score, negative?, id) keys, each anchor in one partition and in that order."""
    tagged = positives.withColumn("negative", F.lit(0)).unionByName(negatives.withColumn("negative", F.lit(1)))
    keys = tagged.select("anchor_id", -F.col("score"), "negative", "vec_id").rdd.map(lambda r: (tuple(r), None))
    parts = int(positives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keys.repartitionAndSortWithinPartitions(parts, lambda key: portable_hash(key[0])).keys()


def _windows(keys: Iterator[tuple], k: int, window: tuple[int, int]) -> Iterator[tuple]:
    """Walk down each anchor's scores: positives open windows, negatives fall into those that fit."""
    low, high = window
    for anchor, scores in groupby(keys, key=lambda key: key[0]):
        opened = []
        for _, down, negative, vec_id in scores:
            if not negative:
                opened.append([vec_id, -down, 0])
                continue
            for place in opened:
                positive, best, taken = place
                if taken < k and low * best <= -100 * down <= high * best:
                    place[2] += 1
                    yield anchor, positive, taken + 1, vec_id, best, -down


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW
) -> DataFrame:
    """The ``negatives`` best hard negatives of each of the ``positives`` best positives of each anchor.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  ``rank`` counts the
    negatives returned for one positive, best first.
    """
    rows = stored(usable(vectors).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector"), "usable-vectors")
    no_goals = F.array().cast("array<long>").alias("goals")
    anchors = rows.where(is_anchor)
    blocks = stored(_in_blocks(rows.select("*", no_goals), "v", ROWS_A_BLOCK).drop("v_goals"), "vector-blocks")
    best = stored(best_positives(blocks, _in_blocks(anchors.select("*", no_goals), "a", ANCHORS_A_BLOCK), positives), "positives")

    # Every anchor gets the same number of goals; a goal of -1 has an empty window.
    scores = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("scores"))
    filled = F.slice(F.concat("scores", F.array_repeat(F.lit(-1).cast("long"), positives)), 1, positives)
    with_goals = anchors.join(scores, "vec_id").select("vec_id", "label", "vector", filled.alias("goals"))
    near = stored(window_negatives(blocks, _in_blocks(with_goals, "a", ANCHORS_A_BLOCK), negatives, window), "negatives")

    mined = _sorted_scores(best, near).mapPartitions(lambda keys: _windows(keys, negatives, window))
    return rows.sparkSession.createDataFrame(mined, MINED)
