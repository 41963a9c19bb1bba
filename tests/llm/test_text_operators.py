"""Operators on texts against plain versions of what they compute.

All texts are made up for these tests, odd ones included: null, empty, white
space only, very long, repeated rows and rows without an id.
"""

from __future__ import annotations

import collections
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from snaplake.llm.near_duplicates import keep_one, near_duplicates
from snaplake.llm.quality_rules import judge, keep_good
from snaplake.llm.repeated_passages import without_repeats

SCHEMA = "doc_id long, text string, n_removed string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(["the", "of", *["".join(draw.choices("abcdefghij", k=5))] * 6]) for _ in range(n))


def changed(text: str, every: int) -> str:
    return " ".join(f"new{i}" if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


@pytest.fixture(scope="module")
def rows():
    base, passage = prose(1, 300), prose(2, 80)
    texts = [base, changed(base, 60), changed(base, 7), base, base.upper(), None, "", " \n\t ", "one", "One", "two words"]
    texts += [f"{prose(10 + i, 60)}\n{passage}\n{prose(50 + i, 40)}" for i in range(4)]
    texts += [changed(base, 90 + i) for i in range(40)]
    texts += [prose(3, 30_000), "x" * 50_000, "é# $ü " * 80, "same line here\n" * 70, prose(4, 49)]
    return [(i, t, "kept") for i, t in enumerate(texts)] + [(0, base, "kept"), (None, base, "kept")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def repeated_words(words):
    runs = list(zip(words, words[1:], words[2:]))
    count = collections.Counter(runs)
    return len({p for i, r in enumerate(runs) if count[r] > 1 for p in (i, i + 1, i + 2)})


def test_quality_counts(docs, rows):
    got = collections.Counter(tuple(r)[:6] for r in docs.select("doc_id", judge(F.col("text")).alias("q")).select("doc_id", "q.*").collect())
    want = collections.Counter()
    for i, text, _ in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        symbols = sum(map((text or "").count, "#*$%&|<>"))
        want[i, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated_words(words)] += 1
    assert got == want
    kept = {r.doc_id for r in keep_good(docs).collect()}
    assert {0, 1, 2, 50, 55, None} <= kept and not kept & {5, 6, 7, 8, 56, 57, 58, 59}
    assert keep_good(docs).columns == docs.columns


def shingles(text, width):
    words = [w.lower() for w in WORD.findall(text or "")]
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates(docs, rows, width):
    sets = [(i, shingles(t, width)) for i, t, _ in rows if i is not None]
    root = {i: i for i, _ in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, a in sets:
        for j, b in sets:
            if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    found = near_duplicates(docs, width).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), find(i), find(i) == i) for i, s in sets}
    left = keep_one(docs, width).where("doc_id is not null")
    assert sorted(r.doc_id for r in left.collect()) == sorted({i for i in root if find(i) == i})


def test_texts_that_share_an_id(spark):
    """Made-up rows: id 5 has a text of its own, a copy of id 3's and an empty one; id 3 has one text twice."""
    a, b, c = prose(21, 90), prose(22, 90), prose(23, 90)
    rows = [(5, a), (5, b), (5, ""), (3, a + " end"), (3, a + " end"), (8, c), (None, a), (9, b)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, number string").repartition(3)
    found = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert found == [(0, None, True), (3, 3, True), (3, 3, True), (5, 3, False), (5, 3, False), (5, 3, False), (8, 8, True), (9, 3, False)]
    left = keep_one(docs)
    assert left.columns == docs.columns
    assert collections.Counter((r.doc_id, r.text) for r in left.collect()) == collections.Counter([(3, a + " end"), (5, b), (5, ""), (8, c), (None, a)])


def test_links_between_members_of_a_large_group(spark):
    """Filled-in forms: 90 common word pairs and 8 fields, similar from 3 equal fields on, and often only by way of other forms."""
    draw = random.Random(5)
    gaps = [" ".join(f"form{k}x{i}" for i in range(11)) for k in range(9)]
    fields = np.array([[draw.randrange(30) for _ in range(8)] for _ in range(1000)])
    texts = [" ".join(w for k in range(8) for w in (gaps[k], f"field{k}is{row[k]}")) + f" {gaps[8]}" for row in fields.tolist()]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, row in enumerate(fields):
        for j in np.flatnonzero((fields[:i] == row).sum(1) >= 3).tolist():
            low, high = sorted((find(i), find(j)))
            root[high] = low
    sets = [shingles(t, 2) for t in texts[:200]]
    for i, a in enumerate(sets):
        assert all((100 * len(a & b) >= 80 * len(a | b)) == ((fields[i] == fields[j]).sum() >= 3) for j, b in enumerate(sets))
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: find(i) for i in range(len(texts))}


def test_repeated_passages(docs, rows):
    window, first = 50, {}
    for i, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = (text or "").split()
        for p in range(len(words) - window + 1):
            first.setdefault(tuple(words[p : p + window]), i)
    cut = without_repeats(docs)
    assert cut.columns == [*docs.columns, "n_removed_"]
    got = collections.Counter((r.doc_id, tuple((r.text or "").split()), r.n_removed_) for r in cut.collect())
    want = collections.Counter()
    for i, text, _ in rows:
        words = (text or "").split()
        gone = {p + k for p in range(len(words) - window + 1) if i is not None and first[tuple(words[p : p + window])] < i for k in range(window)}
        want[i, tuple(w for p, w in enumerate(words) if p not in gone), len(gone)] += 1
    assert got == want


def test_passages_with_any_column_names(spark):
    passage = prose(31, 70)
    names = ["_id", "_key", "_spans", "_cut", "span_id", "Spans", "cut", "text_key", "begin"]
    rows = [(i, f"{prose(40 + i, 30)} {passage}", *names) for i in range(2)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    got = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert [got[i].n_removed for i in range(2)] == [0, 70] and tuple(got[1])[2:-1] == tuple(names)


def plain_tree_scores(texts, held):
    """Natural logarithms of all texts' probabilities by a suffix tree held in dictionaries."""
    learned = [t for t, out in zip(texts, held) if not out]
    single = collections.Counter(w for t in learned for w in t)
    weight = sum(single.values()) + 0.5 * (len(single) + 1)
    kept = {}

    def chance(text, at):
        p = (single[text[at]] + 0.5) / weight
        for length in range(1, at + 1):
            after = kept.get(tuple(text[at - length : at]))
            if after is None:
                break
            p = (after[text[at]] + len(after) * p) / (sum(after.values()) + len(after))
        return p

    length = 1
    while True:
        follow, shorter = collections.defaultdict(collections.Counter), {}
        for text in learned:
            for at in range(length, len(text)):
                context = tuple(text[at - length : at])
                if length == 1 or context[1:] in kept:
                    follow[context][text[at]] += 1
                    shorter[context, text[at]] = chance(text, at)
        grown = {}
        for context, after in follow.items():
            total, gain = sum(after.values()), 0.0
            for word, n in after.items() if total > 1 else ():
                others = len(after) - (n == 1)
                gain += n * math.log((n - 1 + others * shorter[context, word]) / (total - 1 + others) / shorter[context, word])
            if gain >= 2:
                grown[context] = after
        if not grown:
            return [sum(math.log(chance(t, at)) for at in range(len(t))) for t in texts], [sum(math.log((single[w] + 0.5) / weight) for w in t) for t in texts]
        kept |= grown
        length += 1
