"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snaplake.functions import (
    WHITESPACE,
    canonical_id,
    coerce_numeric,
    normalize_name,
    mean_half_even,
    ratio_half_even,
    round_half_up,
    strip_whitespace,
    table_name_from_file,
    title_case,
)
from snaplake.operators.clean import apply_to_present, normalize_columns

TEXT = st.text(alphabet=st.sampled_from(list("aBcDeZ'-. ,/0129éÑøÀ\t\xa0")), max_size=14)


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@settings(max_examples=15, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_title_case_matches_letter_runs(spark, values):
    def expected(s):
        return "".join(p[:1].upper() + p[1:].lower() if p[:1].isalpha() else p for p in re.findall(r"[^\W\d_]+|(?:[\W\d_])+", s))

    assert _apply(spark, values, title_case) == [expected(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_strip_and_id(spark, values):
    stripped = [v.strip(WHITESPACE) for v in values]
    assert _apply(spark, values, strip_whitespace) == stripped
    ids = [None if s == "" else (s if len(s) >= 6 else s.rjust(6, "0")) for s in stripped]
    assert _apply(spark, values, canonical_id) == ids


def test_examples(spark):
    assert _apply(spark, ["ST. MARY'S-EAST", "NJ", " yes", None], lambda c: title_case(strip_whitespace(c))) == [
        "St. Mary'S-East",
        "Nj",
        "Yes",
        None,
    ]
    assert _apply(spark, ["1234567", "\xa07", "  ", "3003F"], canonical_id) == ["1234567", "000007", None, "03003F"]
    assert _apply(spark, [" City/Town ", "County Name", "Meets-Criteria"], normalize_name) == ["city_town", "county_name", "meets-criteria"]


NUMBERS = ["3", " 5 ", "3.5", "-2", "+.5", "5.", "1e3", "2E-2", "NaN", "inf", "Infinity", "0x1p3", "10F", "1d", "1,234", "12%", "Not Available", "", " ", "--1", "1e", None]


def test_number_rule(spark):
    pattern = re.compile(r"^[ \t\n\x0b\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0b\f\r]*$")
    want = [float(v) if v is not None and pattern.match(v) else None for v in NUMBERS]
    assert _apply(spark, NUMBERS, coerce_numeric) == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.integers(-99999, 99999), min_size=1, max_size=9), min_size=1, max_size=20))
def test_exact_mean_rounds_ties_to_even(spark, groups):
    rows = [(i, v / 1000) for i, g in enumerate(groups) for v in g]
    df = spark.createDataFrame(rows, "g int, v double").repartition(7)
    got = dict(df.groupBy("g").agg(mean_half_even("v", 3).alias("m")).collect())
    for i, g in enumerate(groups):
        exact = Decimal(sum(g)) / Decimal(1000) / Decimal(len(g))
        assert got[i] == float(exact.quantize(Decimal("0.001"), rounding=ROUND_HALF_EVEN)), (g, got[i])


def test_mean_of_values_beyond_decimals(spark):
    df = spark.createDataFrame([("big", 1e20), ("big", 3e20), ("fine", 1e-12), ("fine", None), ("none", None)], "g string, v double")
    assert dict(df.groupBy("g").agg(mean_half_even("v", 3).alias("m")).collect()) == {"big": 2e20, "fine": 0.0, "none": None}


def test_ratio_and_half_up(spark):
    df = spark.createDataFrame([(1.0, 16.0), (1.0, 0.0), (None, 3.0), (2.0, 3.0)], "a double, b double")
    assert [r[0] for r in df.select(ratio_half_even("a", "b", 3)).collect()] == [0.062, None, None, 0.667]
    vals = [0.05, 0.15, 2.675, -0.25, 16.65]
    got = _apply_double(spark, vals, lambda c: round_half_up(c, 1))
    assert got == [float(Decimal(repr(v * 10)).quantize(Decimal("1"), rounding=ROUND_HALF_UP)) / 10 for v in vals]


def _apply_double(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_table_names_from_files(spark):
    assert _apply(spark, ["HCAHPS-Hospital.csv", "A b.csv.csv", None], table_name_from_file) == ["hcahps_hospital", "a_b.csv", None]


def test_spellings_of_a_column_are_joined(spark):
    df = normalize_columns(spark.createDataFrame([(None, "b", "x"), ("a", "c", "y")], "`City/Town` string, ` city/town` string, `Zip Code` string"))
    assert df.columns == ["city_town", "zip_code"] and [r.city_town for r in df.collect()] == ["b", "a"]


def test_functions_apply_to_present_columns_only(spark):
    df = apply_to_present(spark.createDataFrame([(" a ", " b ")], "x string, y string"), ["x", "absent"], strip_whitespace)
    assert df.first().asDict() == {"x": "a", "y": " b "}
