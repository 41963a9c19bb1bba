"""Tokenization, files of ids and packing against the tokenizer libraries, on made-up texts."""

from __future__ import annotations

import base64
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from snaplake.llm import token_ids
from snaplake.llm.addressable_ids import AddressableIds, pack, read_ids, write_ids
from snaplake.llm.best_fit_packing import packed, pieces, sweep
from snaplake.llm.byte_bpe import PATTERN, byte_pairs, decode, encode
from snaplake.llm.tables import stored
from snaplake.llm.token_ids import TokenizerEncoder, tokenizer_file, wordwise_tokenizer
from snaplake.session import run_dir

ODD = ["", None, " ", "  ", "a  b", "a   b", "  a", "a  ", "a\n b", "a\n\n  b", "don't 'll", "日本語 テスト　 x", "<|endoftext|> hi",
       "é́ x", "a\x1c b", "x\x85 y", "İstanbul ΑΣ σς", "\x00 a\x00 b", "word., next", "a" * 3000, "ab" * 400]


def texts():
    draw = random.Random(5)
    return ODD + ["".join(draw.choice("abé \n\t.1',") for _ in range(draw.randint(1, 50))) for _ in range(1500)]


def library(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    long = " ".join(f"w{i}" for i in range(6000))
    rows = [(i, t, "x") for i, t in enumerate([*ODD, long])] + [(3, "again", "y"), (None, "no id", "z")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_wordwise_ids_equal_whole_text_ids(name):
    given, whole = texts(), library(name)
    found = wordwise_tokenizer(tokenizer_file(name))(pa.array(given))
    assert [found.values[a:b].tolist() for a, b in zip(found.first, found.first[1:])] == [whole(t) for t in given]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_are_encoded_as_one_text(name, monkeypatch):
    encoder, given = TokenizerEncoder(tokenizer_file(name)), []
    ids = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: given.extend(texts) or ids(texts))
    text = " ".join(f"word{i}, next{i}\nline{i}" for i in range(900))
    for memory in (token_ids.REMEMBERED_BYTES, 0):
        monkeypatch.setattr(token_ids, "REMEMBERED_BYTES", memory)
        assert encoder(pa.array([text, text])).values.tolist() == 2 * library(name)(text)
    assert len(given) <= 6


def test_sql_merges_equal_library():
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    given = texts()
    found = byte_pairs(path)[1](pa.array(given))
    assert [found.values[a:b].tolist() for a, b in zip(found.first, found.first[1:])] == [own.encode_ordinary(t or "") for t in given]


def test_decoding_returns_the_text(docs):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    got = sorted((r.doc_id or -1, bytes(r.bytes).decode()) for r in decode(encode(docs, path), path).collect())
    assert got == sorted((r.doc_id or -1, r.text or "") for r in docs.collect())


def test_any_token_is_addressable():
    ids = np.random.default_rng(1).integers(0, 2**20, 5000)
    ids[::3] %= 250
    file = AddressableIds(pack(np.array([7]), np.array([5000]), ids))
    assert (file.all() == ids).all() and [file[i] for i in range(5000)] == ids.tolist()


def test_files_of_ids(spark, docs):
    path, whole = run_dir(spark, "ids"), library("byte_bpe_50k.json")
    write_ids(docs, path, tokenizer_file("byte_bpe_50k.json"), end=2)
    got = sorted(read_ids(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i))
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got]])[:-1].tolist()
    want = sorted(zlib.crc32(np.array([*whole(r.text), 2], "<u4").tobytes()) for r in docs.collect())
    assert sorted(r.ids_crc32 for r in got) == want
    write_ids(docs.limit(0), empty := run_dir(spark, "ids"), tokenizer_file("byte_bpe_50k.json"))
    assert read_ids(spark, empty).count() == 0


def test_packing(spark, docs):
    whole, capacity = library("word_bpe_49k.json"), 100
    placed = packed(stored(pieces(docs, tokenizer_file("word_bpe_49k.json"), capacity, end=1, keep_ids=True), "pieces"), capacity).collect()
    texts_of = {}
    for r in sorted(placed, key=lambda r: r.piece):
        assert len(r.ids) == r.length <= capacity and r.start == r.piece * capacity
        texts_of.setdefault(r.doc_id, []).extend(r.ids)
    assert texts_of[21] == [*whole(" ".join(f"w{i}" for i in range(6000))), 1]
    ends = {}
    for r in sorted(placed, key=lambda r: r.offset):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= capacity and len(ends) <= sum(r.length for r in placed) / capacity + 2
    none = stored(pieces(docs.limit(0), tokenizer_file("word_bpe_49k.json")), "pieces")
    assert packed(none).count() == 0


def test_sweep_is_best_fit_decreasing():
    draw = random.Random(3)
    sizes = sorted((draw.randint(1, 50) for _ in range(500)), reverse=True)
    gaps = []
    for size in sizes:
        fitting = [g for g in gaps if g >= size]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else 50) - size)
    moves = sweep({s: sizes.count(s) for s in set(sizes)}, 50)
    runs = np.diff([*moves[:, 0], len(sizes)])
    assert max(first + (n - 1) // each for (_, _, first, each, _), n in zip(moves, runs)) + 1 == len(gaps)
