"""Language identification with a string kernel.

Two texts are as alike as the character n-grams that both contain: the kernel
counts shared n-grams of one to four characters, each once however often it
occurs, over the geometric mean of how many each text has.  N-grams are hashed to
``BUCKETS``.

A bounded sample of labelled texts teaches the classifier.  Some of it, the
landmarks, spans the space in which ridge regression separates each language from
the rest (the Nystroem approximation).  Landmarks times coefficients is one matrix of
n-grams by languages, so a batch of texts is scored by a single product with it,
whatever the number of landmarks.

A text is read whole and in pieces, so its length bounds no memory.  Null texts and
those without a letter are ``und`` with score 0, as are all texts when no labelled
one was there to learn from.  Repeated rows are predicted alike; languages with
equal scores go to the first in code point order.  Extra columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.llm.tables import free_name, stored, table

LONGEST_GRAM = 4
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
#: Texts learned from in all, dealt evenly over the languages.
SAMPLE = 4000
LANDMARKS = 256
#: Languages learned at most, the ones with the most labelled texts first.
LANGUAGES = 200
RIDGE = 0.01
UNKNOWN = "und"
CHARACTERS_AT_ONCE = 1 << 20
TEXTS_AT_ONCE = 64


def buckets_of(text: str, seen: np.ndarray) -> np.ndarray:
    """Buckets of the n-grams in ``text``, each once.  ``seen`` is a workspace of BUCKETS false flags."""
    text = text.lower()
    for at in range(0, len(text), CHARACTERS_AT_ONCE):
        piece = text[at : at + CHARACTERS_AT_ONCE + LONGEST_GRAM - 1]
        letters = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        value = np.zeros(len(letters) + 1, dtype=np.uint32)
        for n in range(min(LONGEST_GRAM, len(letters))):
            value = value[:-1] * np.uint32(0x01000193) + letters[n:] + np.uint32(1)
            seen[(value * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)] = True
    found = np.flatnonzero(seen)
    seen[found] = False
    return found


def _sampled(labelled: DataFrame) -> DataFrame:
    """``lang`` and packed n-gram flags of the texts to learn from: per language, those with the smallest hashes."""
    rows = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
    rows = rows.select("lang", "text", F.xxhash64("text").alias("draw"))
    counts = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).select("lang").collect()
    langs = [r.lang for r in counts]
    share = SAMPLE // max(len(langs), 1)
    # Only hashes are ranked; the few texts that have them are fetched afterwards.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    drawn = rows.where(F.col("lang").isin(langs)).select("lang", "draw").distinct().withColumn("place", place)
    drawn = drawn.where(F.col("place") <= share)

    def flags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, dtype=bool)
        for batch in batches:
            packed = []
            for text in batch.column("text"):
                row = np.zeros(BUCKETS, dtype=bool)
                row[buckets_of(text.as_py(), seen)] = True
                packed.append(np.packbits(row).tobytes())
            yield pa.record_batch({"lang": batch.column("lang"), "draw": batch.column("draw"), "flags": pa.array(packed, pa.binary())})

    texts = rows.join(drawn.select("lang", "draw"), ["lang", "draw"], "left_semi").mapInArrow(flags, "lang string, draw long, flags binary")
    return texts.dropDuplicates(["lang", "draw"])


def _unit_rows(flags: np.ndarray) -> np.ndarray:
    rows = np.unpackbits(flags, axis=1).astype(np.float32)
    return rows / np.sqrt(rows.sum(axis=1, keepdims=True))


def learn(langs: np.ndarray, flags: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, weights of n-grams by languages, and offsets, from labelled n-gram flags."""
    names, codes = np.unique(langs, return_inverse=True)
    turn = np.argsort(np.arange(len(codes)) - np.searchsorted(np.sort(codes), np.sort(codes)), kind="stable")
    marks = _unit_rows(flags[np.argsort(codes, kind="stable")[turn][:LANDMARKS]])
    kernel = np.vstack([_unit_rows(flags[at : at + 256]) @ marks.T for at in range(0, len(flags), 256)]).astype(np.float64)
    sizes, axes = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = sizes > 1e-6 * sizes.max()
    whiten = axes[:, kept] / np.sqrt(sizes[kept])
    points = kernel @ whiten
    goals = np.eye(len(names))[codes]
    middle, offset = points.mean(axis=0), goals.mean(axis=0)
    points = points - middle
    solved = np.linalg.solve(points.T @ points + RIDGE * len(points) / len(names) * np.eye(points.shape[1]), points.T @ (goals - offset))
    return names.tolist(), (marks.T @ (whiten @ solved)).astype(np.float32), offset - middle @ solved


def predict(docs: DataFrame, langs: list[str], weights: np.ndarray, offsets: np.ndarray) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, in place of columns of these names."""
    model = docs.sparkSession.sparkContext.broadcast((langs, weights, offsets))

    @F.arrow_udf("lang_pred string, score double")
    def guess(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, by_gram, base = model.value
        names = np.array([*names, UNKNOWN], dtype=object)
        seen = np.zeros(BUCKETS, dtype=bool)
        for batch in texts:
            best, value = np.full(len(batch), len(names) - 1), np.zeros(len(batch))
            for at in range(0, len(batch) if len(names) > 1 else 0, TEXTS_AT_ONCE):
                found = [buckets_of(t, seen) if t else np.zeros(0, dtype=np.int64) for t in batch.slice(at, TEXTS_AT_ONCE).to_pylist()]
                size = np.array([len(f) for f in found])
                read = np.flatnonzero(size)
                if len(read):
                    size = size[read]
                    sums = np.add.reduceat(by_gram[np.concatenate(found)], np.cumsum(size) - size, axis=0)
                    scores = sums / np.sqrt(size)[:, None] + base
                    best[at + read], value[at + read] = scores.argmax(axis=1), scores.max(axis=1).clip(0, 1)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(value)], ["lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    found = free_name(docs, "found")
    readable = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return docs.withColumn(found, guess(readable)).select(*docs.columns, f"{found}.lang_pred", f"{found}.score")


def identify_languages(docs: DataFrame, labelled: Column) -> DataFrame:
    """``docs`` with the predicted language of each ``text``, learned from ``lang`` where ``labelled`` is true."""
    sample = stored(_sampled(docs.where(labelled).select("text", "lang")), "language-sample").orderBy("lang", "draw").toArrow()
    if not sample.num_rows:
        return predict(docs, [], np.zeros((BUCKETS, 0), dtype=np.float32), np.zeros(0))
    flags = np.frombuffer(b"".join(sample["flags"].to_pylist()), dtype=np.uint8).reshape(sample.num_rows, -1)
    return predict(docs, *learn(np.array(sample["lang"].to_pylist(), dtype=object).astype(str), flags))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, ~held_out)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
