"""Writing tables: whole-table overwrite, per-release partition overwrite, quoted CSV."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaplake.session import shuffles_freed


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> None:
    """Replace the whole table at ``path`` (optionally partitioned).

    ``sort_by`` orders rows within each task's files (no shuffle), which
    tightens Parquet min/max statistics for lookups on those columns.
    """
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    with shuffles_freed(df.sparkSession):
        w.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: str, replaced: Iterable[object] = (), gather: bool = True) -> None:
    """Replace the partitions present in ``df`` and those named in ``replaced``; every other one stays as it was.

    A partition named in ``replaced`` of which ``df`` has no row becomes empty.
    Rows are gathered by partition first, so that each gets few files.  Without ``gather``
    they are written where they are, which saves a shuffle if they were just dealt out by
    another key.  The write itself reports which partitions it had rows for.
    """
    seen = Observation()
    dealt = (df.hint("rebalance", F.col(partition_by)) if gather else df).observe(seen, F.collect_set(partition_by).alias("values"))
    with shuffles_freed(df.sparkSession):
        dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path)
    for value in sorted(set(replaced) - set(seen.get["values"])):
        df.drop(partition_by).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_by}={value}")


def append_table(df: DataFrame, path: str) -> None:
    """Add rows to the table at ``path``."""
    df.write.mode("append").parquet(path)


def _place(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether anything was written to ``path`` yet; a storage fault raises."""
    files, place = _place(spark, path)
    return files.exists(place)


def finished_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables directly below ``folder`` whose write was completed, in order."""
    files, place = _place(spark, folder)
    if not files.exists(place):
        return []
    names = [entry.getPath().getName() for entry in files.listStatus(place)]
    return sorted(n for n in names if has_table(spark, f"{folder}/{n}/_SUCCESS"))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by this module."""
    return spark.read.parquet(path)


def written(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the table at ``path`` and return the table."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _plain_number(c: F.Column) -> F.Column:
    """A double as plain decimal text (no exponent), at least one decimal place."""
    text = F.regexp_replace(c.cast("decimal(38,12)").cast("string"), r"(\.[0-9]*?)0+$", "$1")
    return F.when(text.endswith("."), F.concat(text, F.lit("0"))).otherwise(text)


def as_csv_text(df: DataFrame) -> DataFrame:
    """Every column as text, doubles in plain decimal form, dates as ISO text, nulls empty."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = _plain_number(c)
        elif isinstance(f.dataType, T.ArrayType):
            c = F.to_json(c)
        else:
            c = c.cast("string")
        cols.append(F.coalesce(c, F.lit("")).alias(f.name))
    return df.select(*cols)


def write_quoted_csv(df: DataFrame, path: str) -> None:
    """One CSV file with a header, every field in double quotes (inner quotes doubled), in row order.

    Meant for reports: results already aggregated to a handful of rows, so one
    writer task keeps the file whole and in order.
    """
    (
        as_csv_text(df)
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("emptyValue", '""')
        .csv(path)
    )
