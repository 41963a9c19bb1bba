"""Column-level cleaning operators on whole DataFrames (projections and filters)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.text import normalize_name_py

# Field values read as missing, matched exactly (case-sensitive, untrimmed):
# the empty string and the default missing-value markers of common CSV readers.
# 'Not Available' and 'Not Applicable' are text, not missing.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def col_or_null(df: DataFrame, name: str, dtype: str = "string") -> Column:
    """The named column, or a typed NULL when the DataFrame lacks it."""
    if name in df.columns:
        return F.col(name)
    return F.lit(None).cast(dtype)


def sql_string(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_tokens(df: DataFrame, columns: Iterable[str], tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Turn fields exactly equal to a missing-value token into NULL.

    Written as one SQL expression per column: building the same expression
    from Column objects costs one round trip to the JVM per token and column.
    """
    listed = ", ".join(sql_string(t) for t in tokens)
    return df.withColumns({c: F.expr(f"CASE WHEN `{c}` IN ({listed}) THEN NULL ELSE `{c}` END") for c in columns})


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalise column names (strip, lower case, space and '/' to '_').

    Two spellings that normalise alike are coalesced into one column, first
    spelling first, instead of producing duplicate names.
    """
    groups: dict[str, list[str]] = {}
    for name in df.columns:
        groups.setdefault(normalize_name_py(name), []).append(name)
    exprs = []
    for target, sources in groups.items():
        cols = [F.col(f"`{s}`") for s in sources]
        exprs.append((cols[0] if len(cols) == 1 else F.coalesce(*cols)).alias(target))
    return df.select(*exprs)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by map, ignoring names the DataFrame does not have."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns if present."""
    return df.drop(*[n for n in names if n in df.columns])


def exclude_value(c: Column, value: str) -> Column:
    """Predicate keeping rows not equal to ``value``; NULL rows are kept."""
    return ~c.eqNullSafe(F.lit(value))


def membership_flag(c: Column, values: Iterable[str]) -> Column:
    """True when the value is in ``values``; a NULL gives false, never NULL."""
    return F.coalesce(c.isin(list(values)), F.lit(False))


def apply_to_present(df: DataFrame, names: Iterable[str], fn) -> DataFrame:
    """Apply a column function to the listed columns that exist."""
    present = [n for n in names if n in df.columns]
    return df.withColumns({n: fn(F.col(n)) for n in present}) if present else df
