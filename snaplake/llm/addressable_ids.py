"""Token ids in files that give any token without decoding its neighbours.

The ids of consecutive documents are stored as directly addressable codes.
An id is cut into bytes, lowest first.  Level 0 has the first byte of every id,
level 1 the second byte of those that need one, and so on.  A bitmap per level
says which ids go on, and a directory of running counts turns a place on one
level into the place on the next.

A file holds documents in ascending order of id and ends with a line feed.
All numbers are little-endian:

    magic "DAC1", levels (u32), documents (u64), tokens (u64)
    document ids (i64 each), end of each document in tokens (u64 each)
    per level: codes (u64), bytes, bitmap (8 codes a byte, lowest bit first),
               set bits before each 512 codes (u64 each)

Null texts are empty ones; every document has at least its end id.  Documents
without an id come first and get the smallest number an i64 holds in the file,
which reads back as null.  Rows that repeat an id are all stored.  An empty
table makes no file rows.  Extra columns are ignored.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.llm.tables import table
from snaplake.llm.token_ids import encoded, tokenizer_file, wordwise_tokenizer
from snaplake.session import run_dir

MAGIC = b"DAC1"
BITS_A_COUNT = 512
NO_ID = -(2**63)
FILE_TEXT_BYTES = 8 * 2**20
END_OF_DOCUMENT = 2


def pack(doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> bytes:
    """One file's content, without the line feed."""
    levels = []
    rest = ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        steps = np.add.reduceat(more, np.arange(0, len(more), BITS_A_COUNT), dtype=np.uint64) if len(more) else np.zeros(0, np.uint64)
        counts = np.concatenate([np.zeros(1, np.uint64), np.cumsum(steps, dtype=np.uint64)])[:-1] if len(steps) else steps
        levels.append(struct.pack("<Q", len(rest)) + (rest & 255).astype(np.uint8).tobytes() + bitmap.tobytes() + counts.tobytes())
        rest = rest[more] >> np.uint32(8)
    head = MAGIC + struct.pack("<IQQ", len(levels), len(doc_ids), len(ids))
    return b"".join([head, doc_ids.astype("<i8").tobytes(), ends.astype("<u8").tobytes(), *levels])


class AddressableIds:
    """The ids and documents of one file."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a file of addressable ids")
        levels, documents, self.n_tokens = struct.unpack_from("<IQQ", data, 4)
        at = 24
        self.doc_ids = np.frombuffer(data, "<i8", documents, at)
        self.ends = np.frombuffer(data, "<u8", documents, at + 8 * documents).astype(np.int64)
        at += 16 * documents
        self.levels = []
        for _ in range(levels):
            (n,) = struct.unpack_from("<Q", data, at)
            codes = np.frombuffer(data, np.uint8, n, at + 8)
            bitmap = np.frombuffer(data, np.uint8, -(-n // 8), at + 8 + n)
            at += 8 + n + len(bitmap)
            counts = np.frombuffer(data, "<u8", -(-n // BITS_A_COUNT), at)
            at += 8 * len(counts)
            self.levels.append((codes, bitmap, counts))

    def __getitem__(self, i: int) -> int:
        """Token ``i`` of the file, from one byte per level."""
        value = 0
        for level, (codes, bitmap, counts) in enumerate(self.levels):
            value |= int(codes[i]) << 8 * level
            if not bitmap[i // 8] >> i % 8 & 1:
                break
            block = i // BITS_A_COUNT
            before = np.unpackbits(bitmap[block * BITS_A_COUNT // 8 : i // 8 + 1], bitorder="little")[: i - block * BITS_A_COUNT]
            i = int(counts[block]) + int(before.sum())
        return value

    def all(self) -> np.ndarray:
        """Every id of the file."""
        values = None
        for codes, bitmap, _ in reversed(self.levels):
            own = codes.astype(np.uint32)
            if values is not None:
                own[np.unpackbits(bitmap, count=len(codes), bitorder="little").astype(bool)] |= values << np.uint32(8)
            values = own
        return values


def write_ids(docs: DataFrame, path: str, tokenizer: str, end: int = END_OF_DOCUMENT) -> None:
    """Encode ``text`` and write files in ascending order of ``doc_id``."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(1, -(-total // FILE_TEXT_BYTES))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, names = [], [], []
        for block, found in encoded(batches, wordwise_tokenizer(tokenizer), end):
            ids.append(found.values.astype(np.uint32))
            sizes.append(np.diff(found.first))
            names.append(block.column("doc_id").fill_null(NO_ID).to_numpy())
        if names:
            data = pack(np.concatenate(names), np.cumsum(np.concatenate(sizes)), np.concatenate(ids))
            yield pa.record_batch({"file": pa.array([data], pa.binary())})

    ordered = docs.select("doc_id", "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    # A binary value cast to string keeps its bytes, and the text writer adds only the line feed.
    ordered.mapInArrow(file, "file binary").select(F.col("file").cast("string").alias("value")).write.text(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids_crc32`` per document."""
    schema = "file string, doc_id long, before long, n_tokens long, ids_crc32 long"

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                file = AddressableIds(content.as_buffer().to_pybytes())
                data = memoryview(file.all().astype("<u4")).cast("B")
                begin = np.concatenate([[0], file.ends[:-1]])
                crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begin.tolist(), file.ends.tolist())]
                n = len(crc)
                yield pa.record_batch({
                    "file": pa.array([name.as_py()] * n),
                    "doc_id": pa.array(file.doc_ids, mask=file.doc_ids == NO_ID),
                    "before": pa.array(begin, pa.int64()),
                    "n_tokens": pa.array(file.ends - begin, pa.int64()),
                    "ids_crc32": pa.array(crc, pa.int64()),
                })

    rows = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0").select("path", "content").mapInArrow(documents, schema)
    sizes = headers(spark, path)
    earlier = Window.orderBy("head", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", F.coalesce(F.sum("in_file").over(earlier), F.lit(0)).alias("base"))
    return rows.join(starts, "file").select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def headers(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``head`` (its first document) and ``in_file`` (its tokens) of each file below ``path``."""

    def head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = [c.as_buffer()[:32].to_pybytes() for c in batch.column("content")]
            yield pa.record_batch({
                "file": batch.column("path"),
                "head": pa.array([struct.unpack_from("<q", f, 24)[0] for f in first], pa.int64()),
                "in_file": pa.array([struct.unpack_from("<Q", f, 16)[0] for f in first], pa.int64()),
            })

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0")
    return files.select("path", "content").mapInArrow(head, "file string, head long, in_file long")


def document_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ids of every document and list the documents as read back from the files."""
    path = run_dir(spark, "token-ids")
    write_ids(table(spark, source_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_ids(spark, path)
