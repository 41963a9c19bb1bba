"""Web archives without repeated payloads.

Pages become WARC 1.1 records in gzip-compressed text files that any file
system of the cluster can hold.  Short headers are grouped by payload digest;
the page with the smallest id keeps the payload as a ``response`` record, the
others become ``revisit`` records that refer to it.

A null payload is an empty one.  Rows that repeat a page id with one payload
are all written as responses if that id is the smallest.  A page without an id
is a response only if no page with an id has its payload.  Line breaks in a
URL are dropped.  Extra columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.tables import bind, table
from snaplake.session import run_dir

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_END = "\r\n\r\n"
RECORDS_PER_FILE = 10_000
RECORD_COLUMNS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def sha1_base32(value: Column) -> Column:
    """SHA-1 of a string as 32 base32 letters: five hex digits make four letters."""

    def letters(digits: Column) -> Column:
        return bind(
            F.conv(digits, 16, 10).cast("int"),
            lambda n: F.concat(*[F.substring(F.lit(BASE32), F.shiftright(n, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)]),
        )

    return bind(F.sha1(F.encode(value, "UTF-8")), lambda h: F.concat(*[letters(F.substring(h, i, 5)) for i in range(1, 41, 5)]))


def resolve_revisits(pages: DataFrame, page_id: str = "page_id", payload: str = "html", url: str = "url", least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``digest``, ``original``: the page whose record holds the payload, or null."""
    read = pages.select(
        pages[page_id].alias("page_id"),
        F.regexp_replace(F.coalesce(pages[url], F.lit("")), "[\r\n]", "").alias("url"),
        F.coalesce(pages[payload], F.lit("")).alias("payload"),
    ).withColumn("digest", sha1_base32(F.col("payload")))
    originals = (
        read.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    return read.join(originals, "digest", "left").withColumn("original", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")))


def _record() -> Column:
    """One WARC record, without the blank lines that end it."""
    id_of = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("original").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit("\r\n\r\n"),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    lines = [
        F.lit("WARC/1.1"),
        F.when(revisit, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        F.concat(F.lit("WARC-Record-ID: "), id_of(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), id_of(F.col("original")))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block)


def write_archives(resolved: DataFrame, path: str) -> None:
    """Write records as ``*.txt.gz`` files, each a complete WARC file."""
    (
        resolved.select(_record().alias("value"))
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def _page_number(header: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", header or "")
    return int(found[1]) if found else None


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The rows of RECORD_COLUMNS in one uncompressed archive; digests of stored payloads are computed anew."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        head = dict(line.split(": ", 1) for line in data[at:body - 4].decode().split("\r\n")[1:])
        end = body + int(head["Content-Length"])
        payload = data.index(b"\r\n\r\n", body, end) + 4
        size, digest = end - payload, head["WARC-Payload-Digest"].removeprefix("sha1:")
        if head["WARC-Type"] == "revisit":
            size = int(re.search(rb"\r\nContent-Length: (\d+)", data[body:payload])[1])
        elif (found := base64.b32encode(hashlib.sha1(memoryview(data)[payload:end]).digest()).decode()) != digest:
            raise ValueError(f"payload of {head['WARC-Record-ID']} has digest {found}, its header says {digest}")
        yield _page_number(head["WARC-Record-ID"]), size, digest, head["WARC-Type"], _page_number(head.get("WARC-Refers-To"))
        at = end + len(RECORD_END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``."""
    names = [part.split()[0] for part in RECORD_COLUMNS.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = pd.DataFrame(parse_archive(zlib.decompress(content, 31)), columns=names)
                yield rows.astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInPandas(parse, RECORD_COLUMNS)


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page and list the records read back from the archives."""
    path = run_dir(spark, "warc")
    write_archives(resolve_revisits(table(spark, source_dir, "pages")), path)
    return read_archives(spark, path)
