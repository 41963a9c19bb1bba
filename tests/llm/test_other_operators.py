"""Shards, web archives, vector search and the pipeline, on made-up rows."""

from __future__ import annotations

import base64
import hashlib

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

from snaplake.llm.code_search import SubstringIndex, nearest_vectors
from snaplake.llm.extendible_sharding import write_shards
from snaplake.llm.warc_archives import read_archives, resolve_revisits, write_archives
from snaplake.session import run_dir


@pytest.mark.parametrize("key", ["doc_id", "source"])
def test_shards_fit_and_keep_all_rows(spark, key):
    rows = [(i if i % 50 else None, "hot" if i % 3 else f"s{i}", "t" * (i % 90), "own") for i in range(3000)] + [(1, "hot", None, "own"), (2, "hot", "t" * 5000, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, shard string").repartition(4)
    shards = write_shards(docs, F.col(key), F.octet_length("text"), run_dir(spark, "shards"), limit=2000)
    assert sorted(map(str, shards.drop("shard_").collect())) == sorted(map(str, docs.collect()))
    sizes = shards.groupBy("shard_").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("size")).collect()
    assert all((r["size"] or 0) <= 2000 or r.n == 1 for r in sizes)
    assert write_shards(docs.limit(0), F.col(key), F.octet_length("text"), run_dir(spark, "shards")).count() == 0


def test_archives(spark):
    html = ["<p>one</p>", "<p>two</p>\r\n\r\nWARC/1.1\r\n", "", None, "<p>é</p>" * 20_000]
    rows = [(i, f"http://site/{i}\n", html[i % 5], i) for i in range(40)] + [(None, None, html[0], 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest long").repartition(3)
    path = run_dir(spark, "warc")
    write_archives(resolve_revisits(pages, least_bytes=1), path)
    got = {r.page_id: tuple(r)[1:] for r in read_archives(spark, path).collect()}

    def want(i, text):
        data = (text or "").encode()
        first = i if not data or i == i % 5 else i % 5
        return len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if first == i else "revisit", None if first == i else first

    assert {i: got[i] for i in range(40)} == {i: want(i, html[i % 5]) for i in range(40)}
    assert got[None][2:] == ("revisit", 0) and len(got) == 41
    write_archives(resolve_revisits(pages.limit(0)), empty := run_dir(spark, "warc"))
    assert read_archives(spark, empty).count() == 0


def test_probing_finds_every_code_within_the_radius():
    codes = np.random.default_rng(2).integers(0, 256, (3000, 4), dtype=np.uint8)
    index = SubstringIndex(codes)
    distance = np.unpackbits(codes ^ codes[5], axis=1).sum(axis=1)
    for radius in (0, 3, 9, 14, 32):
        assert index.within(codes[5], radius).tolist() == np.flatnonzero(distance <= radius).tolist()


def test_nearest_vectors(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(1500, 16))
    vectors[200:900] = vectors[7]
    vectors[::40] = vectors[1::40] + 0.01
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int").repartition(4)
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        cosine = (unit * unit[query]).sum(axis=1)
        cosine[query] = -2
        best = np.lexsort((np.arange(1500), -cosine))[:5]
        hits += len({v for v, _ in found[query].values()} & set(best.tolist()))
        assert all(abs(score - cosine[v]) < 1e-12 for v, score in found[query].values())
    assert set(found) == set(range(0, 1500, 50)) and hits >= 0.9 * 5 * 30
    few = nearest_vectors(table.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert nearest_vectors(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_pipeline_keeps_clean_documents(spark):
    draw = np.random.default_rng(6)

    def prose(n):
        return " ".join("the" if draw.random() < 0.3 else "".join(draw.choice(list("abcdefgh"), 6)) for _ in range(n))

    clean = [prose(120) for _ in range(6)]
    passage = prose(70)
    texts = [*clean, clean[0] + " end", f"{prose(60)} {passage}", f"{prose(60)} {passage}", "# $ % " * 60, None, ""]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        path = run_dir(spark, name)
        stage(spark, docs, "").write.parquet(path)
        docs = spark.read.parquet(path)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
            before = {r.doc_id: r for r in docs.collect()}
    assert set(before) == {*range(6), 7, 8}
    assert all(before[i].text == clean[i] for i in range(6)) and passage in before[7].text and passage not in before[8].text
    assert before[8].n_chars == len(before[8].text)
    assert {r.doc_id for r in docs.collect()} == set(before)
