"""Records of whole CSV files, with the line each starts on.

A record may go on over several lines, so a file's lines are numbered first and the
count of double quotes before each line tells whether it starts a record or lies
within a quoted field.  Spark's CSV reader then splits every record into its fields.

Lines end in LF or CRLF; blank lines are no records; line ends within quotes stay as
they are.  The first line holds the header, whose names are normalised like all
column names.  Empty fields, quoted or not, and fields that a short record lacks are
null.  A file is damaged as a whole if it is empty, ends within quotes, or has a
record with more fields than its header.  Damaged files have no records and do not
affect others.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.functions import file_name, normalize_name
from snaplake.operators.clean import sql_string
from snaplake.session import run_dir
from snaplake.sources.sinks import write_table, written

EMPTY, UNCLOSED, SURPLUS = "empty file", "ends within quotes", "record longer than the header"
LANDED, FAILED = "landed", "failed"


def _quotes(text: str) -> Column:
    return F.length(text) - F.length(F.replace(F.col(text), F.lit('"'), F.lit("")))


def split_records(files: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """``file_path``, ``line_no``, ``record`` and ``n_fields`` of every record, headers included.

    ``files`` has ``file_path`` and ``content``, the whole file as bytes.  ``unclosed``
    marks all records of a file that ends within quotes.
    """
    lines = files.select("file_path", F.posexplode(F.split(F.decode("content", encoding), "\n")).alias("place", "line"))
    down = Window.partitionBy("file_path").orderBy("place")
    lines = lines.withColumn("quotes", _quotes("line")).withColumn("passed", F.sum("quotes").over(down))
    starts = (F.col("passed") - F.col("quotes")) % 2 == 0
    lines = lines.withColumns(
        {"start": F.max(F.when(starts, F.col("place"))).over(down), "unclosed": F.sum("quotes").over(Window.partitionBy("file_path")) % 2 == 1}
    )
    parts = F.array_sort(F.collect_list(F.struct("place", "line")))
    records = lines.groupBy("file_path", "start", "unclosed").agg(F.array_join(F.transform(parts, lambda p: p.line), "\n").alias("record"))
    records = records.withColumn("record", F.regexp_replace("record", r"\r\z", "")).where("start = 0 or record <> ''")
    bare = F.regexp_replace("record", '"[^"]*"', "")
    n_fields = F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1
    return records.select("file_path", (F.col("start") + 1).cast("long").alias("line_no"), "record", n_fields.alias("n_fields"), "unclosed")


def _fields(record: Column, width: int) -> Column:
    """The first ``width`` fields of a record as an array of texts, null where empty."""
    schema = ", ".join(f"f{i} string" for i in range(width))
    options = {"escape": '"', "multiLine": "true", "lineSep": "\n", "maxColumns": str(max(width, 1) + 20480)}
    row = F.from_csv(record, schema, options)
    return F.transform(F.array(*[row[f"f{i}"] for i in range(width)]), lambda f: F.nullif(f, F.lit("")))


class CsvRecords:
    """The parsed records of a table of CSV files: written once, then read by feed.

    ``feed_files`` maps each feed to the file name its lines come from.  Files with
    other names are ignored.
    """

    def __init__(self, files: DataFrame, feed_files: dict[str, str], encoding: str = "ISO-8859-1"):
        self.spark = files.sparkSession
        self.feed_files = feed_files
        self.encoding = encoding
        pairs = ", ".join(f"{sql_string(name)}, {sql_string(feed)}" for feed, name in feed_files.items())
        self.files = files.withColumn("feed", F.try_element_at(F.expr(f"map({pairs})"), file_name("file_path"))).where("feed is not null")

    @cached_property
    def _split(self) -> DataFrame:
        return written(split_records(self.files.where(F.length("content") > 0), self.encoding), run_dir(self.spark, "csv-split"))

    @cached_property
    def outcomes(self) -> DataFrame:
        """Per file: feed, status, the problem of a failed one, number of records, and the header, normalised and as given."""
        first = F.max(F.when(F.col("line_no") == 1, F.struct("record", "n_fields")))
        found = self._split.groupBy("file_path").agg(
            first.alias("first"), F.max("n_fields").alias("widest"), F.bool_or("unclosed").alias("unclosed"), F.count("*").alias("records")
        )
        width = found.agg(F.max("first.n_fields")).first()[0] or 1
        names = F.transform(F.slice(_fields(F.col("first.record"), width), F.lit(1), F.col("first.n_fields")), lambda f: F.coalesce(normalize_name(f), F.lit("")))
        files = self.files.select("feed", "file_path").join(found, "file_path", "left")
        problem = F.when(F.col("first").isNull(), EMPTY).when(F.col("unclosed"), UNCLOSED).when(F.col("widest") > F.col("first.n_fields"), SURPLUS)
        files = files.withColumns({"problem": problem, "header": names})
        status = F.when(F.col("problem").isNull(), LANDED).otherwise(FAILED)
        kept = F.when(F.col("problem").isNull(), F.col("records") - 1).otherwise(0)
        table = files.select("feed", "file_path", status.alias("status"), "problem", kept.alias("records"), "header", F.col("first.record").alias("header_line"))
        return written(table, run_dir(self.spark, "csv-outcomes"))

    @cached_property
    def records(self) -> DataFrame:
        """``feed``, ``file_path``, ``line_no``, ``header`` and ``fields`` of every record that lands."""
        good = self.outcomes.where(F.col("status") == LANDED).select("feed", "file_path", "header")
        width = good.agg(F.max(F.size("header"))).first()[0] or 1
        rows = self._split.where("line_no > 1").join(good, "file_path")
        fields = F.slice(_fields(F.col("record"), width), F.lit(1), F.size("header"))
        return written(rows.select("feed", "file_path", "line_no", "header", fields.alias("fields")), run_dir(self.spark, "csv-records"), ["feed"])

    def lines(self, feed: str) -> DataFrame:
        """One feed's records with a column per header name; a column that a file lacks is null for its lines.

        Of header fields with one name, the first counts; fields without a name are left out.
        """
        names = self.outcomes.where((F.col("feed") == feed) & (F.col("status") == LANDED)).select(F.explode("header").alias("name"))
        columns = sorted(r[0] for r in names.distinct().collect() if r[0])
        cell = {name: F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1) for name in columns}
        rows = self.records.where(F.col("feed") == feed)
        return rows.select("file_path", "line_no", *[F.when(F.array_contains("header", n), c).alias(n) for n, c in cell.items()])


def land_csv_files(files: DataFrame, feed_files: dict[str, str], root: str) -> DataFrame:
    """Write one table of lines per feed and a report on every file below ``root``.

    Returns all landed records with their header and fields.
    """
    parsed = CsvRecords(files, feed_files)
    written(parsed.outcomes, f"{root}/csv_files")
    for feed in feed_files:
        write_table(parsed.lines(feed), f"{root}/{feed}")
    return parsed.records
