"""Byte-level byte-pair encoding and decoding by SQL inside each partition.

A text is split by a pattern, and every distinct word is encoded once per
batch.  Its bytes become rows of a table in an embedded DuckDB.  A recursive
query joins neighbouring rows with the merge table and contracts, in each word,
the leftmost pair of the smallest rank, until no pair of any word can merge.
Decoding joins ids with the vocabulary and strings their bytes together in order.

The recursion keeps one state per step, so its size grows with the square of a
word's length.  Words above LONG_WORD bytes are merged from a heap instead,
by the same rule.

Null and empty texts have no ids.  Repeated rows are encoded alike.  Extra
columns are ignored.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from snaplake.llm.tables import table
from snaplake.llm.token_ids import WordwiseEncoder, encoded, tokenizer_file
from snaplake.llm.word_hashes import blocks

#: How texts are split before merging; ranks are learned for this pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_WORD = 200
WORDS_A_QUERY = 10_000
IDS_A_QUERY = 200_000

#: ``tokens`` has a row per byte: its word, its place, its id and the place of the next byte of the word or -1.
CONTRACT = """
WITH RECURSIVE state(step, word, place, id, next) AS (
    SELECT 0, word, place, id, next FROM tokens
    UNION ALL
    (
        WITH pairs AS (
            SELECT l.word, (m.merged::BIGINT << 32) + l.place AS rank, r.place AS gone, r.next AS after
            FROM state l JOIN state r ON r.place = l.next JOIN merges m ON m.l = l.id AND m.r = r.id
        ), best AS (
            SELECT word, min(rank) AS rank, arg_min(gone, rank) AS gone, arg_min(after, rank) AS after
            FROM pairs GROUP BY word
        )
        SELECT step + 1, s.word, s.place,
               CASE WHEN s.place = (rank & 4294967295) THEN (rank >> 32)::INTEGER ELSE s.id END,
               CASE WHEN s.place = (rank & 4294967295) THEN after ELSE s.next END
        FROM state s JOIN best USING (word)
        WHERE s.place <> gone
    )
)
SELECT word, id FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
ORDER BY place
"""

DECODE = """
SELECT text, unhex(string_agg(hex, '' ORDER BY place)) AS bytes
FROM ids JOIN vocabulary USING (id) GROUP BY text ORDER BY text
"""


class BytePairs:
    """A rank file loaded into an embedded database."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self.split = regex.compile(PATTERN).findall
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        merges = [
            (self.ranks[word[:i]], self.ranks[word[i:]], rank)
            for word, rank in self.ranks.items()
            for i in range(1, len(word))
            if word[:i] in self.ranks and word[i:] in self.ranks
        ]
        self.db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        columns = dict(zip(("l", "r", "merged"), np.array(merges, dtype=np.int32).T))
        self._table("merges", columns)
        self._table("vocabulary", {"id": np.array([*self.ranks.values()], dtype=np.int32), "hex": [w.hex() for w in self.ranks]})

    def _table(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _query(self, name: str, columns: dict, sql: str) -> pa.Table:
        self.db.register(name, pa.table(columns))
        try:
            return self.db.sql(sql).to_arrow_table()
        finally:
            self.db.unregister(name)

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word."""
        size = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        word = np.repeat(np.arange(len(words), dtype=np.int32), size)
        after = np.arange(1, len(word) + 1, dtype=np.int32)
        after[np.cumsum(size) - 1] = -1
        ids = self.bytes[np.frombuffer(b"".join(words), dtype=np.uint8)]
        rows = {"word": word, "place": np.arange(len(word), dtype=np.int32), "id": ids, "next": after}
        found = self._query("tokens", rows, CONTRACT)
        count = np.bincount(found["word"].to_numpy(), minlength=len(words))
        return np.split(found["id"].to_numpy().astype(np.uint32), np.cumsum(count)[:-1])

    def merge_long(self, word: bytes) -> np.ndarray:
        """The ids of one long word; the heap holds pairs by rank, then place."""
        part = {i: word[i : i + 1] for i in range(len(word))}
        before, after = {i: i - 1 for i in part}, {i: i + 1 for i in part}
        heap: list[tuple[int, int, bytes]] = []

        def offer(i: int) -> None:
            if i in part and after[i] in part and (pair := part[i] + part[after[i]]) in self.ranks:
                heapq.heappush(heap, (self.ranks[pair], i, pair))

        for i in range(len(word)):
            offer(i)
        while heap:
            _, i, pair = heapq.heappop(heap)
            if i in part and after[i] in part and part[i] + part[after[i]] == pair:
                gone = after[i]
                part[i], after[i] = pair, after[gone]
                before[after[gone]] = i
                del part[gone]
                offer(i)
                offer(before[i])
        return np.array([self.ranks[part[i]] for i in sorted(part)], dtype=np.uint32)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit numbers, every match of the pattern merged separately."""
        split = [self.split(t) for t in texts]
        known: dict[str, bytes] = {w: b"" for words in split for w in words}
        raw = {w: w.encode() for w in known}
        short = [w for w in known if len(raw[w]) <= LONG_WORD]
        for i in range(0, len(short), WORDS_A_QUERY):
            some = short[i : i + WORDS_A_QUERY]
            known.update(zip(some, (ids.tobytes() for ids in self.merge([raw[w] for w in some]))))
        known.update((w, self.merge_long(b).tobytes()) for w, b in raw.items() if len(b) > LONG_WORD)
        return [b"".join([known[w] for w in words]) for words in split]

    def decode(self, ids: np.ndarray, size: np.ndarray) -> list[bytes]:
        """The bytes of consecutive texts that have ``size`` ids each."""
        rows = {"text": np.repeat(np.arange(len(size), dtype=np.int32), size), "place": np.arange(len(ids)), "id": ids.astype(np.int32)}
        found = self._query("ids", rows, DECODE)
        out = [b""] * len(size)
        for i, text in zip(found["text"].to_pylist(), found["bytes"].to_pylist()):
            out[i] = text
        return out


_loaded: dict[str, tuple[BytePairs, WordwiseEncoder]] = {}


def byte_pairs(path: str) -> tuple[BytePairs, WordwiseEncoder]:
    """The rank file at ``path`` and an encoder for it, kept for the life of the worker."""
    if path not in _loaded:
        pairs = BytePairs(path)
        _loaded[path] = pairs, WordwiseEncoder(pairs.encode)
    return _loaded[path]


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids``, the text's ids as little-endian 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found in encoded(batches, byte_pairs(ranks)[1]):
            data = pa.py_buffer(found.values.astype("<u4"))
            offsets = pa.py_buffer((found.first * 4).astype(np.int32))
            yield pa.record_batch({"doc_id": block.column("doc_id"), "ids": pa.Array.from_buffers(pa.binary(), block.num_rows, [None, offsets, data])})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode(coded: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``bytes``, the decoded text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "ids", 4 * IDS_A_QUERY):
                ids = [np.frombuffer(x.as_buffer(), dtype="<u4") for x in block.column("ids")]
                texts = byte_pairs(ranks)[0].decode(np.concatenate(ids), np.array([len(x) for x in ids]))
                yield pa.record_batch({"doc_id": block.column("doc_id"), "ids": block.column("ids"), "bytes": pa.array(texts, pa.binary())})

    return coded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, bytes binary")


def document_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document and digests of its ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = decode(encode(table(spark, source_dir, "documents"), ranks), ranks)
    return coded.selectExpr(
        "doc_id", "CAST(octet_length(ids) / 4 AS LONG) AS n_tokens", "sha2(ids, 256) AS ids_sha256", "sha2(bytes, 256) AS decoded_sha256"
    )
