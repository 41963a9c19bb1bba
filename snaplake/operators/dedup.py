"""Keep-one-row-per-key operators.

Both use ``row_number() == 1`` over a window.  Spark rewrites that filter into
a partial ``WindowGroupLimit`` that runs before the shuffle, so each map task
already keeps a single row per key: a key repeated millions of times (one hot
source holding a third of the rows) is collapsed map-side and never lands in
one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One whole row per key: the first by ``order`` (ascending unless a Column says otherwise)."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def latest_per_key(df: DataFrame, key: Sequence[str], date_col: str, tie_break: Sequence[str]) -> DataFrame:
    """Each key's newest whole row; ties on the date go to the smallest ``tie_break``.

    Gaps are not filled from older rows: a NULL in the chosen row stays NULL.
    """
    return keep_first(df, key, [F.col(date_col).desc(), *_cols(tie_break)])
