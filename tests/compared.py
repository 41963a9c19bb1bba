"""Rows of jobs and of SQL over the same test tables, compared."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "feed_files",
    "general_information",
    "complications_deaths",
    "hcahps_survey",
    "infections_hai",
    "timely_care",
    "unplanned_visits",
    "spending_mspb",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(directory: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(directory, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return cols, [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]


def sql_rows(con, sql, drop=()):
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    keep = [i for i, c in enumerate(cols) if c not in drop]
    return [cols[i] for i in keep], [tuple(_norm(r[i]) for i in keep) for r in rel.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(df, con, sql, ordered=False, drop=()):
    cols, got = rows_of(df, drop)
    scols, want = sql_rows(con, sql, drop)
    assert cols == scols, f"columns differ: {cols} vs {scols}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"row {i} differs:\n spark  {a}\n duckdb {b}"
