"""Reading the corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.session import run_dir

WORD_GAP = "[\\x20\\x09-\\x0D]+"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of the corpus folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    This cuts the lineage with files that every executor can reach, so a lost
    executor costs a task, not the steps before it.
    """
    spark = df.sparkSession
    path = run_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The runs of characters between ASCII white space; none for a null text."""
    parts = F.split(F.coalesce(text, F.lit("")), WORD_GAP)
    return F.array_remove(parts, "")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
