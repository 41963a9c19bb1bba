"""Silver: cleaned, typed hospital tables built from landed lines.

Roster history keeps every landed roster line (no deduplication); the latest
table keeps each hospital's newest row.  Each measure feed becomes one row per
(hospital, measure, release): the line that comes first in its file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.functions import canonical_id, coerce_numeric, strip_title, strip_whitespace
from snaplake.operators.clean import col_or_null, drop_columns, exclude_value, membership_flag, rename_columns
from snaplake.operators.dedup import keep_first, latest_per_key
from snaplake.plans.feeds import RATED_TYPES, ROSTER, ROSTER_RENAMES, ROSTER_TITLE_CASED, FeedSpec
from snaplake.plans.landing import LINE_KEY, LINEAGE
from snaplake.plans.line_lists import listed, with_mark

ROSTER_COLUMNS = (
    "hospital_id",
    "snapshot_date",
    "line_no",
    "hospital_name",
    "address",
    "city",
    "state",
    "zip",
    "county",
    "phone",
    "hospital_type",
    "hospital_ownership",
    "emergency_services",
    "hospital_overall_rating",
    "rating_eligible",
    "has_overall_rating",
)
# Columns of the roster the silver step drops (besides the raw id it replaces).
ROSTER_DROPPED = ("facility_id", "meets_criteria_for_promoting_interoperability_of_ehrs")
NOT_AVAILABLE = "Not Available"


def _stamp(ts: dt.datetime) -> F.Column:
    return F.lit(ts).cast("timestamp")


def with_hospital_id(df: DataFrame) -> DataFrame:
    """Canonical hospital id from the raw facility id."""
    return df.withColumn("hospital_id", canonical_id(col_or_null(df, "facility_id")))


def _require(landed: DataFrame, feed: str, columns: set[str]) -> None:
    """Raise if the feed's lines lack a column; a feed of which no file arrived has no columns and passes."""
    missing = columns - set(landed.columns)
    if missing and set(landed.columns) - set(LINEAGE):
        raise ValueError(f"feed {feed} lacks the required columns {sorted(missing)}")


def usable_roster_lines(landed: DataFrame) -> DataFrame:
    """Roster lines the history keeps: a usable id and a type other than exactly 'Not Available'."""
    _require(landed, ROSTER.name, {"facility_id"})
    df = with_hospital_id(landed)
    return df.filter(F.col("hospital_id").isNotNull() & exclude_value(col_or_null(df, "hospital_type"), NOT_AVAILABLE))


def roster_history(landed: DataFrame, transformed_at: dt.datetime) -> DataFrame:
    """Every landed roster line with a usable id and a known type, cleaned and typed.

    Lines without an id, and lines whose type is exactly 'Not Available', are
    dropped; a NULL type stays.  Names and places are stripped and title-cased;
    the rating becomes a number; the count columns and other raw fields pass
    through unchanged.
    """
    df = drop_columns(rename_columns(usable_roster_lines(landed), ROSTER_RENAMES), ROSTER_DROPPED)
    needed = [c for c in ROSTER_COLUMNS if c not in ("rating_eligible", "has_overall_rating")]
    df = df.withColumns({c: col_or_null(df, c) for c in needed if c not in df.columns})
    df = df.withColumns({c: strip_title(c) for c in ROSTER_TITLE_CASED})
    df = df.withColumn("hospital_overall_rating", coerce_numeric("hospital_overall_rating"))
    df = df.withColumns(
        {
            "rating_eligible": membership_flag(F.col("hospital_type"), RATED_TYPES),
            "has_overall_rating": F.col("hospital_overall_rating").isNotNull(),
            "transformed_at": _stamp(transformed_at),
        }
    )
    return df.select(*ROSTER_COLUMNS, *[c for c in df.columns if c not in ROSTER_COLUMNS])


def roster_latest(history: DataFrame) -> DataFrame:
    """Each hospital's newest history row; ties on the release go to the first line."""
    return latest_per_key(history, ["hospital_id"], "snapshot_date", ["line_no"])


def measure_columns(spec: FeedSpec) -> tuple[str, ...]:
    """Column order of a silver measure table."""
    return ("hospital_id", spec.measure_id, "snapshot_date", "line_no", *spec.columns)


def measure_lines(landed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Landed measure lines that pass the id and measure-id checks, typed, before deduplication."""
    _require(landed, spec.name, {"facility_id", spec.measure_id})
    df = with_hospital_id(landed)
    df = df.withColumns({c: col_or_null(df, c) for c in (spec.measure_id, *spec.columns) if c not in df.columns})
    df = df.filter(F.col("hospital_id").isNotNull() & F.col(spec.measure_id).isNotNull())
    df = rename_columns(df, {"facility_name": "hospital_name", "city_town": "city"}).drop("facility_id")
    df = df.withColumns({c: col_or_null(df, c) for c in spec.columns if c not in df.columns})
    df = df.withColumns({c: coerce_numeric(c) for c in spec.numeric})
    return df.withColumns({c: strip_whitespace(c) for c in spec.stripped})


def measure_table(landed: DataFrame, spec: FeedSpec, transformed_at: dt.datetime) -> DataFrame:
    """One row per (hospital, measure, release): the remaining line with the smallest line number."""
    return _measures(keep_first(measure_lines(landed, spec), _measure_key(spec), ["line_no"]), spec, transformed_at)


def measures_to_store(stored: DataFrame, spec: FeedSpec, transformed_at: dt.datetime) -> DataFrame:
    """:func:`measure_table` of stored lines without copies: only keys and line numbers are shuffled, at once."""
    lines = measure_lines(stored, spec)
    if not set(LINE_KEY) <= set(stored.columns):
        return measure_table(stored, spec, transformed_at)
    first = lines.groupBy(*_measure_key(spec)).agg(F.min(F.struct("line_no", "file_path")).alias("first")).select("first.*")
    return _measures(with_mark(lines, listed(first), "_first").filter("_first").drop("_first"), spec, transformed_at)


def _measure_key(spec: FeedSpec) -> list[str]:
    return ["hospital_id", spec.measure_id, "snapshot_date"]


def _measures(df: DataFrame, spec: FeedSpec, transformed_at: dt.datetime) -> DataFrame:
    df = df.withColumn("transformed_at", _stamp(transformed_at))
    front = measure_columns(spec)
    return df.select(*front, *[c for c in df.columns if c not in front])
