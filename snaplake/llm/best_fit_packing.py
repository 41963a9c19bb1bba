"""Packing of tokenized documents into sequences of bounded length, best fit first.

Documents become pieces of at most one sequence's length; only longer ones are
cut.  Packing goes by sweeps over sizes that are sorted once.  A sweep takes
all pieces of one length, the longest first, and matches them with the
smallest gaps that hold them.  Where more pieces than gaps compete, a piece's
rank within its length decides, and the rest go to the next larger gap or to
new sequences.  The gaps shrink, and the next sweep begins.

Pieces of one length are interchangeable until they get their place, so a
sweep needs only counts: one number per length, at most as many as a sequence
has tokens, however many documents there are.  Ranks are counted in parallel
and every piece finds its place by its rank.

A null text is an empty one; each document has at least its end id.  Repeated
rows are all packed.  An empty table yields an empty one.  Extra columns are
ignored.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.llm.tables import stored, table
from snaplake.llm.token_ids import encoded, tokenizer_file, wordwise_tokenizer

CAPACITY = 4096
END_OF_DOCUMENT = 1
#: Parts in which pieces of one length are ranked, as most pieces may share a length.
RANK_PARTS = 64


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END_OF_DOCUMENT, keep_ids: bool = False) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if wanted, ``ids`` of each piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = wordwise_tokenizer(tokenizer)
        for block, found in encoded(batches, encode, end):
            size = np.diff(found.first)
            n = -(-size // capacity)
            doc = np.repeat(np.arange(len(size)), n)
            piece = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            begin = found.first[doc] + piece * capacity
            stop = np.minimum(begin + capacity, found.first[doc + 1])
            data = memoryview(found.values.astype("<u4")).cast("B")
            out = {
                "doc_id": block.column("doc_id").take(pa.array(doc)),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(piece * capacity, pa.int64()),
                "length": pa.array(stop - begin, pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begin.tolist(), stop.tolist())], pa.int64()),
            }
            if keep_ids:
                out["ids"] = pa.ListArray.from_arrays(pa.array(np.append(begin, found.first[-1]), pa.int32()), pa.array(found.values.astype(np.int32)))
            yield pa.record_batch(out)
        if keep_ids:
            # The worker lives on while the ids are shuffled, which takes much memory.
            encode.forget()

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def sweep(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where runs of equally long pieces go, as rows of five numbers.

    Pieces are ranked from the longest to the shortest.  A row has the first
    rank of a run, the length, the first sequence, how many pieces each
    sequence takes and where in it they begin.
    """
    gaps: list[int] = []
    holders: dict[int, list[tuple[int, int]]] = {}
    moves, rank, opened = [], 0, 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in holders:
                bisect.insort(gaps, gap)
                holders[gap] = []
            holders[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, n = holders[gap].pop()
                if not holders[gap]:
                    del holders[gap], gaps[at]
            else:
                gap, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = gap // length
            full = min(n, left // each)
            some = min(left - full * each, each) if full < n else 0
            moves.append((rank, length, first, each, capacity - gap))
            leave(gap - each * length, first, full)
            if some:
                leave(gap - some * length, first + full, 1)
            leave(gap, first + full + bool(some), n - full - bool(some))
            rank += full * each + some
            left -= full * each + some
    return np.array(moves, dtype=np.int64).reshape(-1, 5)


def packed(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``cut`` with ``sequence_id`` and ``offset``, the place of each piece; ``cut`` must not change between reads."""
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    moves = sweep(counts, capacity)
    longer = np.zeros(capacity + 2, dtype=np.int64)
    for length, n in counts.items():
        longer[length] = n
    longer = np.cumsum(longer[::-1])[::-1]

    # Only lengths and ranks go to Python; ids stay where they are.
    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        overall = longer[length.to_numpy() + 1] + rank.to_numpy()
        first, size, sequence, each, offset = moves[np.searchsorted(moves[:, 0], overall, side="right") - 1].T
        turn = overall - first
        return pa.StructArray.from_arrays([pa.array(sequence + turn // each), pa.array(offset + turn % each * size)], ["sequence_id", "offset"])

    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS))
    parts = cut.groupBy("length", part.alias("part")).count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranked = (
        cut.withColumn("part", part)
        .withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1)
        .join(parts.select("length", "part", F.coalesce(before, F.lit(0)).alias("before")), ["length", "part"])
        .select(*cut.columns, place(F.col("length"), F.col("rank") + F.col("before")).alias("place"))
    )
    return ranked.select(*cut.columns, "place.sequence_id", "place.offset")


def document_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    docs = table(spark, source_dir, "documents")
    return packed(stored(pieces(docs, tokenizer_file("word_bpe_49k.json")), "pieces"))
