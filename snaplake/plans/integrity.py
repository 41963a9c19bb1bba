"""Rules that the gold tables must keep before reports read them."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplake.operators.relational import union_all
from snaplake.plans.gold import BETTER_PCT_COLUMNS

FACTS = ("fact_hospital_ratings", "fact_quality_metrics", "fact_patient_satisfaction")
Tables = Mapping[str, DataFrame]
Rule = Callable[[DataFrame, Tables], DataFrame]


def _beyond_first(*keys: str) -> Rule:
    """Rows after the first of their key."""

    def broken(table: DataFrame, tables: Tables) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
        return table.withColumn("_place", place).filter("_place > 1").drop("_place")

    return broken


def _not_in_dimension(table: DataFrame, tables: Tables) -> DataFrame:
    return table.join(tables["dim_hospital"].select("hospital_id"), "hospital_id", "left_anti")


def _rating_off_scale(table: DataFrame, tables: Tables) -> DataFrame:
    return table.filter(~F.col("hospital_overall_rating").isin(1, 2, 3, 4, 5))


def _share_out_of_range(table: DataFrame, tables: Tables) -> DataFrame:
    outside = [F.coalesce((F.col(c) < 0) | (F.col(c) > 1), F.lit(False)) for c in BETTER_PCT_COLUMNS]
    return table.filter(outside[0] | outside[1] | outside[2])


#: What each check calls a violation, by table and name.
CHECKS: dict[tuple[str, str], Rule] = {
    ("dim_hospital", "one_row_per_hospital"): _beyond_first("hospital_id"),
    ("gold_hospital_scorecard", "one_row_per_hospital"): _beyond_first("hospital_id"),
    **{(fact, "one_row_per_release"): _beyond_first("hospital_id", "snapshot_date") for fact in FACTS},
    **{(fact, "in_dimension"): _not_in_dimension for fact in FACTS},
    ("fact_hospital_ratings", "rating_in_scale"): _rating_off_scale,
    ("gold_hospital_scorecard", "rating_in_scale"): _rating_off_scale,
    ("fact_hospital_ratings", "share_in_range"): _share_out_of_range,
}


def violations(tables: Tables) -> DataFrame:
    """Every row that breaks a rule, as JSON, with its table and the rule's name."""
    parts = []
    for (table, check), broken in CHECKS.items():
        rows = broken(tables[table], tables)
        parts.append(rows.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "hospital_id", F.to_json(F.struct("*")).alias("row")))
    return union_all(parts)


def check_summary(tables: Tables, broken: DataFrame) -> DataFrame:
    """One row per table and check: rows checked and how many of them are in ``broken``."""
    names = broken.sparkSession.createDataFrame(list(CHECKS), "table_name string, check_name string")
    sizes = union_all([tables[t].agg(F.count("*").alias("rows_checked")).withColumn("table_name", F.lit(t)) for t in sorted({t for t, _ in CHECKS})])
    found = broken.groupBy("table_name", "check_name").agg(F.count("*").alias("violations"))
    summary = names.join(sizes, "table_name").join(found, ["table_name", "check_name"], "left").na.fill(0, ["violations"])
    return summary.select("table_name", "check_name", "rows_checked", "violations")


def failed_checks(summary: DataFrame) -> list[str]:
    """The checks with violations, as ``table: check``; a caller can stop a release on them."""
    return sorted(f"{r.table_name}: {r.check_name}" for r in summary.filter("violations > 0").collect())
