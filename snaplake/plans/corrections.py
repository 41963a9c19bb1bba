"""What a re-sent release changes against the delivery it replaces, field by field."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaplake.operators.dedup import keep_first
from snaplake.operators.relational import union_all
from snaplake.plans.feeds import FEEDS, FeedSpec
from snaplake.plans.lake import HospitalLake
from snaplake.plans.landing import LINEAGE, feed_name_of, land_lines, with_folders
from snaplake.plans.silver import with_hospital_id

COLUMNS = ("feed", "snapshot_date", "hospital_id", "measure_id", "column_name", "change", "old_value", "new_value")


def resent_files(listing: DataFrame, feeds: Sequence[FeedSpec] = FEEDS) -> DataFrame:
    """The two latest deliveries of every feed file sent more than once: ``delivery`` 1 counts, 2 is what it replaced."""
    files = with_folders(listing).filter(F.col("valid") & (F.col("size_bytes") > 0) & F.col("source_file").isin([f.file_name for f in feeds]))
    same = Window.partitionBy("snapshot_folder", "source_file")
    files = files.withColumns({"delivery": F.row_number().over(same.orderBy(F.desc("folder_path"))), "deliveries": F.count("*").over(same)})
    files = files.filter("deliveries > 1 and delivery <= 2")
    return files.select(feed_name_of(F.col("source_file"), feeds).alias("feed"), "file_path", "snapshot_date", "delivery")


def changed_cells(new: DataFrame, old: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per differing column of a key in both tables, and one per key in only one of them.

    Texts compare exactly and null equals null.  Neither table may repeat a key.
    """
    n, o = new.select(F.struct(*keys, *columns).alias("n")), old.select(F.struct(*keys, *columns).alias("o"))
    both = n.join(o, [F.col(f"n.{k}") == F.col(f"o.{k}") for k in keys], "full")
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.lit("changed").alias("change"), F.col(f"o.{c}").alias("old_value"), F.col(f"n.{c}").alias("new_value"))
        for c in columns
    ]
    nothing = F.lit(None).cast("string")
    whole = F.struct(
        nothing.alias("column_name"), F.when(F.col("o").isNull(), "added").otherwise("removed").alias("change"), nothing.alias("old_value"), nothing.alias("new_value")
    )
    differing = F.filter(F.array(*cells), lambda c: ~c.old_value.eqNullSafe(c.new_value))
    found = F.when(F.col("n").isNull() | F.col("o").isNull(), F.array(whole)).otherwise(differing)
    return both.select(*[F.coalesce(f"n.{k}", f"o.{k}").alias(k) for k in keys], F.explode(found).alias("cell")).select(*keys, "cell.*")


def _delivered(lake: HospitalLake, spec: FeedSpec, files: dict[str, dt.date]) -> DataFrame:
    """The first line of each hospital (and measure) in each of the files."""
    lines = with_hospital_id(land_lines(lake.source.lines(spec.name), spec.name, files, lake.run_ts, distinct=False))
    keys = ["snapshot_date", "hospital_id", *([spec.measure_id] if spec.is_measure else [])]
    return keep_first(lines.dropna(subset=keys), keys, ["line_no"])


def correction_diff(lake: HospitalLake) -> DataFrame:
    """Changes of every feed and release that was delivered again, compared with the delivery before."""
    files = resent_files(lake.listing).collect()
    parts = [lake.spark.createDataFrame([], ", ".join(f"{c} {'date' if c == 'snapshot_date' else 'string'}" for c in COLUMNS))]
    for spec in FEEDS:
        new, old = ({f.file_path: f.snapshot_date for f in files if f.feed == spec.name and f.delivery == d} for d in (1, 2))
        if not new:
            continue
        new, old = _delivered(lake, spec, new), _delivered(lake, spec, old)
        keys = ["snapshot_date", "hospital_id", *([spec.measure_id] if spec.is_measure else [])]
        columns = [c for c in new.columns if c not in (*LINEAGE, *keys, "facility_id")]
        measure = F.col(spec.measure_id) if spec.is_measure else F.lit(None).cast("string")
        cells = changed_cells(new, old, keys, columns).withColumns({"feed": F.lit(spec.name), "measure_id": measure})
        parts.append(cells.select(*COLUMNS))
    return union_all(parts)
