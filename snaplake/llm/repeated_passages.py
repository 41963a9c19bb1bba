"""Removal of long passages that an earlier document already holds.

A window is a fixed number of consecutive words.  A word goes if it lies in a
window that also starts in a document with a smaller id.

The method follows a compacted De Bruijn graph.  Runs of half a window are the
graph's edges.  Each window hangs on one edge, the one with the smallest hash
among those inside it, so equal windows hang on equal edges.  Neighbouring
windows on one edge form a path without a branch and are compared as a whole,
by one hash.  Only where copies part within a path are its windows looked at
one by one.  The smallest document id of each path or window is its source.

Null and empty texts stay as they are.  Rows without an id neither lose words
nor serve as a source.  Rows that repeat an id are judged by their own text and
do not count as each other's source.  An empty table stays empty.  Extra columns
pass through, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.tables import free_name, stored, table, words_of
from snaplake.llm.word_hashes import Words, blocks, hash_words, run_hashes

WINDOW = 50
_PLACE_BITS = np.uint64(30)


def _smallest_edge(edges: np.ndarray, reach: int) -> np.ndarray:
    """Place of the smallest of each ``reach`` consecutive edges; of equals, the first."""
    low = (edges >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(edges), dtype=np.uint64)
    span = 1
    while span * 2 <= reach:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = reach - span
    low = np.minimum(low[: len(low) - rest], low[rest:]) if rest else low
    return (low & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)


def _paths(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows, edge and hash of each path."""
    n, half = len(words.hashes), window // 2
    if n < window:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    edges = run_hashes(words.hashes, np.arange(n - half + 1), half)
    at = _smallest_edge(edges, window - half + 1)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    inside = np.flatnonzero(text[: len(at)] == text[window - 1 :])
    if not len(inside):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    starts = np.flatnonzero(np.r_[True, np.diff(at[inside]) != 0])
    begin, count = inside[starts], np.diff(np.r_[starts, len(inside)])
    path = run_hashes(words.hashes, begin, count + window - 1)
    return text[begin], begin - words.first[text[begin]], count, edges[at[begin]], path


def paths(docs: DataFrame, window: int) -> DataFrame:
    """One row per path of each text of at least one window."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                text, begin, count, edge, path = _paths(hash_words(block.column("text")), window)
                yield pa.record_batch({
                    "doc_id": block.column("doc_id").take(pa.array(text)),
                    "text_key": block.column("text_key").take(pa.array(text)),
                    "begin": pa.array(begin, pa.int32()),
                    "n_windows": pa.array(count, pa.int32()),
                    "edge": pa.array(edge.view(np.int64)),
                    "path": pa.array(path.view(np.int64)),
                })

    schema = "doc_id long, text_key long, begin int, n_windows int, edge long, path long"
    return docs.select("doc_id", "text_key", "text").mapInArrow(find, schema)


def windows(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``begin`` and ``hash`` of each window on the paths listed in ``open``."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                words = hash_words(block.column("text"))
                lists = block.column("open")
                size = lists.value_lengths().to_numpy(zero_copy_only=False)
                flat = lists.flatten()
                begin, count = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
                text = np.repeat(np.repeat(np.arange(len(size)), size), count)
                within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                at = np.repeat(begin, count) + within
                yield pa.record_batch({
                    "doc_id": block.column("doc_id").take(pa.array(text)),
                    "text_key": block.column("text_key").take(pa.array(text)),
                    "begin": pa.array(at, pa.int32()),
                    "hash": pa.array(run_hashes(words.hashes, words.first[text] + at, window).view(np.int64)),
                })

    return docs.select("doc_id", "text_key", "text", "open").mapInArrow(expand, "doc_id long, text_key long, begin int, hash long")


def _in_several(rows: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that occur in more than one document."""
    return rows.groupBy(key).agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi").select(key)


def _later(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``later``: whether a document with a smaller id has the same ``key``."""
    return rows.join(rows.groupBy(key).agg(F.min("doc_id").alias("source")), key).withColumn("later", F.col("source") < F.col("doc_id")).drop("source")


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``text_key`` and ``spans``, the runs of windows (``begin``, ``n_windows``) that occur earlier."""
    keyed = docs.where("doc_id is not null").select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    every = stored(paths(keyed, window), "passage-paths")
    known = stored(_later(every.join(_in_several(every, "edge"), "edge"), "path"), "passage-repeats")
    parting = known.where("not later")
    parting = (
        parting.join(_in_several(parting, "edge"), "edge", "left_semi")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("begin", "n_windows")).alias("open"))
    )
    single = stored(windows(keyed.join(parting, ["doc_id", "text_key"]), window), "passage-windows")
    single = _later(single.join(_in_several(single, "hash"), "hash"), "hash")
    spans = known.where("later").select("doc_id", "text_key", "begin", "n_windows").unionByName(
        single.where("later").select("doc_id", "text_key", "begin", F.lit(1).alias("n_windows"))
    )
    return stored(spans.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("begin", "n_windows")).alias("spans")), "passage-spans")


def _cut(texts: pa.Array, spans: pa.Array, window: int) -> pa.Array:
    """Text without the words that its spans cover, and how many those are; null where there are no spans."""
    out = []
    words = hash_words(texts)
    edge = words.first.tolist()
    for i, listed in enumerate(spans):
        if not listed.is_valid:
            out.append(None)
            continue
        n = edge[i + 1] - edge[i]
        change = np.zeros(n + 1, dtype=np.int64)
        begin, count = (listed.values.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
        np.add.at(change, begin, 1)
        np.add.at(change, begin + count + window - 1, -1)
        gone = np.r_[False, np.cumsum(change[:n]) > 0, False]
        turn = np.diff(gone.astype(np.int8))
        first, after = np.flatnonzero(turn == 1), np.flatnonzero(turn == -1)
        text = texts[i].as_buffer().to_pybytes()
        offset = int(words.offsets[i])
        at = [0]
        for a, b in zip(first.tolist(), after.tolist()):
            at += [int(words.begin[edge[i] + a]) - offset, int(words.begin[edge[i] + b]) - offset if b < n else len(text)]
        at.append(len(text))
        out.append({"text": b"".join(text[a:b] for a, b in zip(at[::2], at[1::2])).decode(), "n_removed": int(gone.sum())})
    return pa.array(out, pa.struct([("text", pa.string()), ("n_removed", pa.int64())]))


def without_repeats(docs: DataFrame, window: int = WINDOW, removed: str = "n_removed") -> DataFrame:
    """``docs`` with repeated words cut out of ``text``, and the number of words cut.

    White space before a cut stays.  If ``docs`` has a column named like
    ``removed``, the added one takes trailing underscores.
    """
    removed = free_name(docs, removed)
    own, key, runs, cut_text = (free_name(docs, name) for name in ("span_id", "span_key", "spans", "cut"))
    spans = repeated_spans(docs, window).select(F.col("doc_id").alias(own), F.col("text_key").alias(key), F.col("spans").alias(runs))

    @F.arrow_udf("struct<text: string, n_removed: long>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _cut(texts, spans, window)

    joined = docs.join(spans, (docs["doc_id"] == spans[own]) & (F.xxhash64(docs["text"]) == spans[key]), "left")
    new = cut(F.when(F.col(runs).isNotNull(), docs["text"]), F.col(runs))
    return joined.withColumn(cut_text, new).select(
        *[F.coalesce(F.col(cut_text)["text"], docs["text"]).alias(c) if c == "text" else docs[c] for c in docs.columns],
        F.coalesce(F.col(cut_text)["n_removed"], F.lit(0)).alias(removed),
    )


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words in and cut from each document, and a digest of what is left."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    cut = without_repeats(docs)
    kept = words_of(F.col("text"))
    return cut.select(
        "doc_id",
        (F.size(kept) + F.col("n_removed")).cast("long").alias("n_words"),
        "n_removed",
        F.sha2(F.array_join(kept, " "), 256).alias("kept_sha256"),
    )
