"""Source divergence, hard negatives and language identification against plain calculations on made-up rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from snaplake.llm.hard_negatives import hard_negatives
from snaplake.llm.language_id import identify_languages
from snaplake.llm.source_divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def plain_divergence(docs, least, top):
    found, spread, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        words = [w.translate(LOWER) for w in TERM.findall(text or "")]
        groups.add((lang, source))
        found[lang, source].update(words)
        spread[lang].update(set(words))
    out = {}
    for lang in {g[0] for g in groups}:
        kept = sorted(t for t, n in spread[lang].items() if n >= least)
        sources = sorted(s for g, s in groups if g == lang)

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        usual = shares(sum((found[lang, s] for s in sources), Counter()))
        by_source = {s: shares(found[lang, s]) for s in sources}
        for s in sources:
            pairs = [(sum(abs(by_source[s][t] - by_source[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(by_source[s][t] - usual[t], t) for t in kept if found[lang, s][t] and by_source[s][t] > usual[t]]
            for part, rows in (("pair", pairs), ("term", terms)):
                rows.sort(key=lambda r: (-r[0], r[1].encode()))
                for rank, (value, item) in enumerate(rows[: top if part == "term" else None], 1):
                    out[lang, s, part, rank] = item, value
    return out


@pytest.mark.parametrize("slice_size", [1000, 20])
def test_divergence_equals_a_plain_count(spark, slice_size):
    draw = np.random.default_rng(3)
    words = [f"{a}{b}" for a in ("The", "été", "ÉTÉ", "x") for b in "abcdefghij"]
    docs = []
    for _ in range(400):
        source = "hot" if draw.random() < 0.4 else f"s{draw.integers(6)}"
        chosen = words[:25] if source == "hot" else words
        docs.append((" ".join(draw.choice(chosen, draw.integers(0, 30))) + "-9_the", ["en", "fr\t", None][draw.integers(3)], source))
    docs += [(None, "en", None), ("", "xx", "hot"), ("rare words", "xx", "other"), ("the " * 5000, "en", "s1")]
    table = spark.createDataFrame([(*d, 0, 0) for d in docs], "text string, lang string, source string, term int, n int").repartition(5)
    got = {tuple(r)[:3] + (r["rank"],): (r["item"], r["value"]) for r in source_divergence(table, 8, 12, slice_size).collect()}
    assert got == plain_divergence(docs, 8, 12)
    assert source_divergence(table.limit(0)).count() == 0


def plain_negatives(rows, is_anchor):
    out = {}
    for a, label, v in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-int((v * w).sum()), i, other) for i, other, w in rows if i != a)
        for down, p, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(i, -s) for s, i, other in scored if other != label and 50 * -down <= 100 * -s <= 95 * -down]
            for rank, (n, score) in enumerate(fit[:3], 1):
                out[a, p, rank] = n, -down, score
    return out


def test_hard_negatives_equal_a_plain_search(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(4, 12))
    vectors = np.array([centres[i % 4] + draw.normal(size=12) * 0.7 for i in range(900)])
    vectors[100:400] = vectors[3]
    labels = [int(draw.integers(4)) for _ in vectors]
    odd = [(5000, None, 1), (5010, [float("nan")] * 12, 1), (5020, [None] * 12, 1), (5030, [1.0] * 12, None), (None, [1.0] * 12, 1), (5040, [0.0] * 12, 2), (5050, [], 2)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    table = spark.createDataFrame([(*r, 7) for r in rows + odd + rows[:30]], "vec_id long, embedding array<double>, label int, score int").repartition(6)
    got = {(r.anchor_id, r.positive_id, r["rank"]): tuple(r)[3:] for r in hard_negatives(table, F.col("vec_id") % 10 == 0).collect()}
    whole = [(i, label, np.floor(256 * v)) for (i, _, label), v in zip(rows, vectors)]
    whole += [(5040, 2, np.zeros(12)), (5050, 2, np.zeros(12))]
    want = plain_negatives(whole, lambda i: i % 10 == 0)
    assert {k: (v[0], v[1], v[2]) for k, v in got.items()} == want and len(want) > 300
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_hard_negatives_do_not_depend_on_blocks(spark, monkeypatch):
    draw = np.random.default_rng(8)
    rows = [(i, draw.normal(size=8).tolist(), i % 3) for i in range(300)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    whole = sorted(hard_negatives(table, F.col("vec_id") % 7 == 0).collect())
    for name, size in (("ROWS_A_BLOCK", 11), ("ANCHORS_A_BLOCK", 5), ("ANCHORS_AT_ONCE", 2)):
        monkeypatch.setattr(f"snaplake.llm.hard_negatives.{name}", size)
    assert sorted(hard_negatives(table.repartition(3), F.col("vec_id") % 7 == 0).collect()) == whole


def test_languages_of_held_out_texts(spark):
    draw = np.random.default_rng(9)
    # Made-up languages: words from the same letters, put together from different syllables.
    syllables = {lang: ["".join(draw.choice(list("aeioustrnl"), 2)) for _ in range(12)] for lang in ("aa", "bb", "cc")}

    def text(lang, n):
        return " ".join("".join(draw.choice(syllables[lang], 3)) for _ in range(n))

    rows = [(i, text(lang, int(draw.integers(5, 60))), lang, "x") for i, lang in enumerate(draw.choice(list(syllables), 600).tolist())]
    odd = [(1001, None, "aa", "x"), (1002, "", None, "x"), (1003, "12 + 3", "bb", "x"), (1004, text("cc", 200_000), None, "x"), (1005, "é", None, None), (1006, "\n\0a", "aa", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, found string").repartition(4)
    got = {r.doc_id: r for r in identify_languages(docs, F.col("doc_id") % 4 != 2).collect()}
    held_out = [r for r in rows if r[0] % 4 == 2]
    assert np.mean([got[i].lang_pred == lang for i, _, lang, _ in held_out]) > 0.98
    assert [got[i].lang_pred for i in (1001, 1002, 1003, 1004)] == ["und", "und", "und", "cc"] and got[1001].score == 0
    assert len(got) == 606 and all(0 <= r.score <= 1 for r in got.values()) and got[5].found == "x"
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}
    assert identify_languages(docs.limit(0), F.lit(True)).count() == 0
