"""Joins, unions, shares and top-k on whole DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tagged_union(frames: Mapping[str, DataFrame], tag: str = "source") -> DataFrame:
    """Union by column name with a tag naming each input; absent columns become NULL."""
    out = None
    for name, df in frames.items():
        df = df.withColumn(tag, F.lit(name))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if out is None:
        raise ValueError("tagged_union needs at least one input")
    return out


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by column name; columns absent from an input become NULL."""
    if not frames:
        raise ValueError("union_all needs at least one input")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def percent_of_total(count_col: str = "n") -> Column:
    """Each row's share of the column total, in percent.

    An unpartitioned window: use it only after aggregation to a few rows.
    """
    return F.col(count_col).cast("double") * F.lit(100.0) / F.sum(count_col).over(Window.partitionBy())


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
