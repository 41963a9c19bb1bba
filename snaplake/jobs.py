"""Named jobs and reports, each a function of (spark, source folder).

The source folder holds the file listing (``feed_files.parquet``) and one
Parquet table of raw lines per feed.  Every function builds its result from
those tables with Spark and returns a DataFrame; jobs that write tables write
below the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.operators.dedup import keep_first
from snaplake.operators.relational import union_all
from snaplake.plans import analytics, corrections, history, integrity, landing, models, quality, refresh, reports, stored_lake
from snaplake.plans.feeds import (
    COMPLICATIONS,
    FEEDS,
    HCAHPS,
    INFECTIONS,
    MEASURE_FEEDS,
    ROSTER,
    SPENDING,
    TIMELY_CARE,
    UNPLANNED_VISITS,
)
from snaplake.plans.gold import QUALITY_COLUMNS, SATISFACTION_COLUMNS, SCORECARD_COLUMNS
from snaplake.plans.lake import HospitalLake
from snaplake.plans.landing import LINE_KEY
from snaplake.plans.silver import ROSTER_COLUMNS, measure_columns
from snaplake.session import run_dir, together
from snaplake.sources.csv_records import land_csv_files
from snaplake.sources.feed_tables import ParquetFeedSource
from snaplake.sources.sinks import write_table, written
from snaplake.streaming import incremental


def _lake(spark: SparkSession, source_dir: str) -> HospitalLake:
    return HospitalLake.from_dir(spark, source_dir)


def _table(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """The table ``name``, written to a folder of this run."""
    return written(df, run_dir(df.sparkSession, name), partition_by)


# --------------------------------------------------------------------- bronze
def discover_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Release folders among the listed files, with date, validity and supersession."""
    return _lake(spark, source_dir).snapshots


def bronze_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every feed as a table of its raw fields, by release, with the ingestion audit; returns the lineage of all lines."""
    run = _run(spark, source_dir, "bronze-landing")
    refresh.raise_failures(run.bronze())
    return run.lineage()


def csv_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of raw CSV files (``csv_files.parquet``: path and bytes of each) with header and fields; one table per feed beside it."""
    files = spark.read.parquet(f"{source_dir}/csv_files.parquet")
    return land_csv_files(files, {f.name: f.file_name for f in FEEDS}, run_dir(spark, "csv-landing"))


def ingest_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status and landed line count of every release folder and expected feed file; totals by status beside it."""
    audit = _table(_lake(spark, source_dir).ingest_audit, "ingest_audit")
    _table(landing.audit_totals(audit), "ingest_audit_totals")
    return audit


# --------------------------------------------------------------------- silver
def silver_roster_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable roster line, cleaned and typed, without deduplication."""
    return _table(_lake(spark, source_dir).roster_history.select(*ROSTER_COLUMNS), "silver_roster_history")


def silver_roster_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each hospital's newest cleaned roster row."""
    return _table(_lake(spark, source_dir).roster_latest.select(*ROSTER_COLUMNS), "silver_roster_latest")


def _silver(spark, source_dir, spec) -> DataFrame:
    return _table(_lake(spark, source_dir).measure(spec).select(*measure_columns(spec)), spec.silver_name)


def silver_complications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complications and deaths: one typed row per hospital, measure and release."""
    return _silver(spark, source_dir, COMPLICATIONS)


def silver_hcahps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient survey: one typed row per hospital, survey measure and release."""
    return _silver(spark, source_dir, HCAHPS)


def silver_infections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Healthcare-associated infections: one typed row per hospital, measure and release."""
    return _silver(spark, source_dir, INFECTIONS)


def silver_timely_care(spark: SparkSession, source_dir: str) -> DataFrame:
    """Timely and effective care: one typed row per hospital, measure and release."""
    return _silver(spark, source_dir, TIMELY_CARE)


def silver_unplanned_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unplanned hospital visits: one typed row per hospital, measure and release."""
    return _silver(spark, source_dir, UNPLANNED_VISITS)


def silver_spending(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spending per patient: one typed row per hospital, measure and release."""
    return _silver(spark, source_dir, SPENDING)


# ----------------------------------------------------------------------- gold
def dim_hospital(spark: SparkSession, source_dir: str) -> DataFrame:
    """One descriptive row per hospital."""
    return _table(_lake(spark, source_dir).dim_hospital, "dim_hospital")


def fact_hospital_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every roster row with numeric counts and better-than-national shares."""
    return _table(_lake(spark, source_dir).fact_ratings, "fact_hospital_ratings", "snapshot_date")


def fact_quality_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality summary per hospital and release."""
    return _table(_lake(spark, source_dir).fact_quality().select(*QUALITY_COLUMNS, "created_at"), "fact_quality_metrics", "snapshot_date")


def fact_patient_satisfaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survey star summary per hospital and release."""
    stars = _lake(spark, source_dir).fact_satisfaction().select(*SATISFACTION_COLUMNS, "created_at")
    return _table(stars, "fact_patient_satisfaction", "snapshot_date")


def gold_hospital_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-hospital scorecard at the newest release."""
    return _table(_lake(spark, source_dir).scorecard.select(*SCORECARD_COLUMNS, "created_at"), "gold_hospital_scorecard")


# -------------------------------------------------------------------- reports
def q1_performance_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scorecard rows and share per performance tier."""
    return reports.performance_distribution(_lake(spark, source_dir).scorecard)


def q2_top_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten states with the best mean rating."""
    return reports.top_states(_lake(spark, source_dir).scorecard)


def q3_highest_readmission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten rated hospitals with the highest readmission score."""
    return reports.highest_readmission(_lake(spark, source_dir).scorecard)


def q4_satisfaction_by_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survey stars and volume per overall rating."""
    return reports.satisfaction_by_rating(_lake(spark, source_dir).scorecard)


def q5_rating_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating, rated count and high performers per release."""
    return reports.rating_trend(_lake(spark, source_dir).fact_ratings)


def q6_ownership_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating and tier counts per ownership type."""
    return reports.ownership_performance(_lake(spark, source_dir).scorecard)


def q7_emergency_services(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating and survey stars with and without emergency services."""
    return reports.emergency_services(_lake(spark, source_dir).scorecard)


# ------------------------------------------------------------ more scorecard
def state_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hospitals, rated hospitals and mean quality scores per state on the scorecard."""
    return reports.state_quality_summary(_lake(spark, source_dir).scorecard)


def spending_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spending-per-patient scores per performance tier."""
    return reports.spending_by_tier(_lake(spark, source_dir).scorecard)


def readmission_quartiles_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact quartiles of readmission scores per hospital type."""
    return reports.readmission_quartiles_by_type(_lake(spark, source_dir).scorecard)


def top_hospitals_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three best-rated hospitals per state."""
    return reports.top_hospitals_per_state(_lake(spark, source_dir).scorecard)


def ownership_state_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rated hospitals and mean rating by ownership and state with subtotals."""
    return reports.ownership_state_rollup(_lake(spark, source_dir).scorecard)


def state_rating_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating, rated count and high performers per release and state."""
    return reports.rating_trend(_lake(spark, source_dir).fact_ratings, by=("state",))


def column_value_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency tables of the dimension's categorical columns."""
    return reports.column_value_frequencies(_lake(spark, source_dir).dim_hospital)


def worse_than_national_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Worse- and better-than-national counts per state and release."""
    lake = _lake(spark, source_dir)
    return reports.worse_than_national_by_state(lake.fact_quality(), lake.dim_hospital)


def survey_volume_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed surveys and surveyed hospitals per state and release."""
    lake = _lake(spark, source_dir)
    return reports.survey_volume_by_state(lake.fact_satisfaction(), lake.dim_hospital)


def rating_satisfaction_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of overall rating and survey stars per release."""
    lake = _lake(spark, source_dir)
    return reports.rating_satisfaction_correlation(lake.fact_ratings, lake.fact_satisfaction())


def scorecard_by_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scorecard for every release, one row per roster history row."""
    lake = _lake(spark, source_dir)
    return reports.scorecard_by_snapshot(lake.roster_history, lake.fact_quality(), lake.fact_satisfaction())


# ------------------------------------------------------------------ measures
def _silver_by_feed(lake: HospitalLake) -> dict[str, DataFrame]:
    return {f.name: lake.measure(f) for f in MEASURE_FEEDS}


def measure_summary_by_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, scored rows, mean, minimum and maximum per measure and release."""
    return analytics.measure_summary(analytics.measure_values(_silver_by_feed(_lake(spark, source_dir)), star=True))


def hcahps_star_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hospitals per star value of each survey star measure and release."""
    return analytics.star_distribution(_lake(spark, source_dir).measure(HCAHPS))


def hcahps_answer_percent_by_question(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer percentages per survey measure and release, plain and survey-weighted."""
    return analytics.answer_percent_by_question(_lake(spark, source_dir).measure(HCAHPS))


def timely_care_by_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Timely and effective care per condition and release."""
    return analytics.timely_care_by_condition(_lake(spark, source_dir).measure(TIMELY_CARE))


def measure_percentile_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each hospital's score as a percentile within its measure and release."""
    return analytics.percentile_rank(analytics.measure_values(_silver_by_feed(_lake(spark, source_dir))))


def national_benchmark_deviation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each score against its measure's national mean and spread."""
    return analytics.benchmark_deviation(analytics.measure_values(_silver_by_feed(_lake(spark, source_dir))))


def approx_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based median and 90th percentile per measure and release."""
    return analytics.approx_quantiles(analytics.measure_values(_silver_by_feed(_lake(spark, source_dir))))


def approx_distinct_hospitals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based distinct hospitals per feed and release."""
    lake = _lake(spark, source_dir)
    tables = {ROSTER.name: lake.roster_history, **_silver_by_feed(lake)}
    return analytics.approx_distinct(tables)


def measure_wide_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per hospital and release with a column per measure."""
    return analytics.wide_pivot(analytics.measure_values(_silver_by_feed(_lake(spark, source_dir)), star=True))


def measure_distribution_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance between each measure's scores in consecutive releases, to find changed definitions and faulty deliveries."""
    shift = analytics.distribution_shift(analytics.measure_values(_silver_by_feed(_lake(spark, source_dir))))
    return shift.select("feed", "measure_id", "snapshot_date", "previous_date", "n_scores", "n_previous", "ks_distance")


def hospital_measure_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly trend of each hospital's score on each measure."""
    trends = analytics.measure_trends(analytics.measure_values(_silver_by_feed(_lake(spark, source_dir))))
    return trends.select("feed", "hospital_id", "measure_id", "n_releases", "first_score", "last_score", "slope_per_year")


def measure_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of all measures and the overall rating with each other across hospitals, per release."""
    lake = _lake(spark, source_dir)
    rated = lake.roster_history.filter("hospital_overall_rating is not null")
    ratings = keep_first(rated, ["hospital_id", "snapshot_date"], ["line_no"]).select(
        F.lit(ROSTER.name).alias("feed"),
        "hospital_id",
        F.lit("hospital_overall_rating").alias("measure_id"),
        "snapshot_date",
        F.col("hospital_overall_rating").alias("value"),
    )
    return analytics.measure_correlations(union_all([analytics.measure_values(_silver_by_feed(lake)), ratings])).select(
        "snapshot_date", "first_feed", "first_measure_id", "second_feed", "second_measure_id", "n_hospitals", "correlation"
    )


# ------------------------------------------------------------------- history
def rating_change_latest_vs_previous(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest against previous rated release per hospital."""
    return history.rating_change(_lake(spark, source_dir).fact_ratings)


def rating_transition_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating moves between consecutive releases."""
    ratings = _lake(spark, source_dir).fact_ratings
    return history.rating_transitions(ratings, history.releases_of(ratings))


def high_rating_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest run of consecutive releases rated 4 or more per hospital."""
    ratings = _lake(spark, source_dir).fact_ratings
    return history.high_rating_streaks(ratings, history.releases_of(ratings))


def roster_attribute_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes of descriptive attributes between a hospital's consecutive releases."""
    return history.attribute_changes(_lake(spark, source_dir).roster_history)


def roster_validity_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity intervals of each hospital's tracked attributes."""
    return history.validity_intervals(_lake(spark, source_dir).roster_history)


def snapshot_hospital_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hospitals present, new, returning and dropped per release."""
    h = _lake(spark, source_dir).roster_history
    return history.hospital_churn(h, history.releases_of(h))


def hospitals_absent_from_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension hospitals missing from the newest roster release."""
    lake = _lake(spark, source_dir)
    return history.absent_from_latest(lake.roster_latest, history.releases_of(lake.roster_history))


def scorecard_release_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per hospital, the change of rating, quality and survey figures between consecutive releases."""
    lake = _lake(spark, source_dir)
    rows = reports.scorecard_by_snapshot(lake.roster_history, lake.fact_quality(), lake.fact_satisfaction())
    return history.release_deltas(rows)


def rating_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spread and changes of each hospital's rating across releases."""
    return history.rating_volatility(_lake(spark, source_dir).fact_ratings)


# -------------------------------------------------------------- data quality
COMPLETENESS_LABELS = {
    COMPLICATIONS.name: "complications",
    HCAHPS.name: "hcahps",
    INFECTIONS.name: "infections",
    TIMELY_CARE.name: "timely_care",
    UNPLANNED_VISITS.name: "unplanned_visits",
    SPENDING.name: "spending",
}


def profile_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Found, line count and header columns of each expected file of each release folder."""
    lake = _lake(spark, source_dir)
    return quality.profile_feeds(lake.snapshots, lake.listing, lake.line_counts)


def normalize_feed_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised column name of every header field of every listed file."""
    return quality.normalize_feed_headers(_lake(spark, source_dir).listing)


def header_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns added and removed between consecutive landed files of each feed."""
    lake = _lake(spark, source_dir)
    return quality.header_drift(lake.landing_files, lake.listing)


def late_file_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed files that arrived after a file of a newer release."""
    return quality.late_file_arrivals(_lake(spark, source_dir).landing_files)


def null_token_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing fields per feed and column, by the token that spelled them."""
    lake = _lake(spark, source_dir)
    parts = []
    for f in FEEDS:
        columns = lake.source.lines(f.name).columns
        parts.append(quality.null_token_census(f.name, lake.raw_lines(f.name).select("snapshot_date", *columns)))
    return union_all(parts)


def numeric_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Present values of numeric columns that are not numbers."""
    lake = _lake(spark, source_dir)
    return union_all([_unparsed(lake, f) for f in FEEDS])


def _unparsed(lake: HospitalLake, spec) -> DataFrame:
    columns = quality.NUMERIC_COLUMNS[spec.name]
    return quality.numeric_parse_failures(spec.name, lake.landed(spec.name, columns=columns), columns)


def hospital_id_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw facility id spellings and their canonical ids."""
    lake = _lake(spark, source_dir)
    return quality.hospital_id_spellings({f.name: lake.landed(f.name, columns=["facility_id"]) for f in FEEDS})


def duplicate_measure_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure keys listed more than once in a release."""
    lake = _lake(spark, source_dir)
    parts = []
    for f in MEASURE_FEEDS:
        raw_cols = [c for c in lake.source.lines(f.name).columns if c not in LINE_KEY]
        parts.append(quality.duplicate_measure_keys(f, lake.landed(f.name, distinct=False), raw_cols))
    return union_all(parts)


def _rejects(lake: HospitalLake, spec) -> DataFrame:
    return quality.silver_rejects(spec, lake.landed(spec.name, distinct=False, columns=["facility_id", "hospital_type", spec.measure_id]))


def release_correction_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each re-sent release changes against the delivery it replaces, for review before publishing."""
    return corrections.correction_diff(_lake(spark, source_dir))


def gold_integrity_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the gold tables, keep the rows that break a rule, and count them per table and check."""
    lake = stored_lake.StoredLake(spark, run_dir(spark, "checked"))
    lake.catch_up(ParquetFeedSource(spark, source_dir))
    tables = {name: lake.read(name) for name in refresh.GOLD_TABLES}
    broken = _table(integrity.violations(tables), "gold-violations", "table_name", "check_name")
    return integrity.check_summary(tables, broken)


def feed_arrival_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed file: days between its release date and its arrival, and the lines it landed."""
    lake = _lake(spark, source_dir)
    return quality.arrival_latency(lake.landing_files, lake.line_counts)


def ingest_audit_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run totals of the ingestion audit: files per status."""
    return landing.audit_totals(_lake(spark, source_dir).ingest_audit)


def silver_rejects_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined lines per feed, release and reason, to track cleaning losses across releases."""
    rejects = silver_rejects(spark, source_dir)
    return rejects.groupBy("feed", "snapshot_date", "reason").count().withColumnRenamed("count", "lines")


def silver_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed lines the silver step drops, with the reason: the quarantine table."""
    lake = _lake(spark, source_dir)
    return _table(union_all([_rejects(lake, f) for f in FEEDS]), "silver_rejects")


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeats, missing ids, duplicate keys and unparseable values per feed and release."""
    lake = _lake(spark, source_dir)
    parts = [
        quality.data_quality_report(
            f,
            lake.raw_lines(f.name),
            lake.landed(f.name, distinct=False, columns=["facility_id", f.measure_id, *quality.NUMERIC_COLUMNS[f.name]]),
            _rejects(lake, f),
            quality.NUMERIC_COLUMNS[f.name],
        )
        for f in FEEDS
    ]
    return union_all(parts)


def feed_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which measure feeds carry rows for each roster hospital and release."""
    lake = _lake(spark, source_dir)
    return quality.feed_completeness(lake.roster_history, _silver_by_feed(lake), COMPLETENESS_LABELS)


def stale_measure_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines whose measurement period ends before the release's usual end."""
    lake = _lake(spark, source_dir)
    return union_all([quality.stale_measure_periods(f.name, lake.landed(f.name, columns=["end_date"])) for f in MEASURE_FEEDS])


def footnote_code_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Footnote codes per measure feed and release."""
    lake = _lake(spark, source_dir)
    parts = []
    for f in MEASURE_FEEDS:
        notes = [c for c in lake.source.lines(f.name).columns if c.endswith("footnote")]
        parts.append(quality.footnote_code_counts(f.name, lake.landed(f.name, columns=notes)))
    return union_all(parts)


# ---------------------------------------------------------- writing refreshes
def _run(spark: SparkSession, source_dir: str, label: str) -> refresh.LayeredRun:
    return refresh.LayeredRun(_lake(spark, source_dir), run_dir(spark, label))


def _table_steps(spark: SparkSession, steps: list[refresh.Step]) -> DataFrame:
    return spark.createDataFrame([(s.name, s.status, s.rows) for s in steps], "table_name string, status string, rows bigint")


def silver_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the feeds, then write all eight silver tables, each independently; status per table."""
    run = _run(spark, source_dir, "silver-refresh")
    run.bronze()
    # The latest roster reads the roster history alone; without that, it has failed too.
    steps = [refresh.Step(s.layer, s.name, refresh.FAILED) if s.status == refresh.NOT_RUN else s for s in run.silver()]
    return _table_steps(spark, steps)


def gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land, clean and write the five gold tables; a failed input stops only its dependants."""
    run = _run(spark, source_dir, "gold-refresh")
    run.bronze()
    run.silver()
    return _table_steps(spark, run.gold())


def end_to_end_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing, silver, gold and the seven reports in one run; status and rows per output."""
    run = _run(spark, source_dir, "end-to-end")
    steps = run.bronze() + run.silver() + run.gold() + run.reports()
    return refresh.steps_frame(spark, steps)


def layer_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary figures of the silver and gold tables as one long table of metrics."""
    lake = _lake(spark, source_dir)
    return refresh.layer_statistics(lake.silver_tables(), lake.gold_tables())


def gold_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the five gold tables as SQL views by name and list them with their sizes."""
    return refresh.register_gold(spark, _lake(spark, source_dir).gold_tables())


def publish_layers(spark: SparkSession, source_dir: str, destination: str | None = None) -> DataFrame:
    """Write every bronze, silver and gold table to ``destination`` (default: a folder of this run) and check the rows read back."""
    run = _run(spark, source_dir, "layers")
    steps = run.bronze() + run.silver() + run.gold()
    layers = {layer: run.tables(layer) for layer in ("bronze", "silver", "gold")}
    unbuilt = [(s.layer, s.name) for s in steps if s.status != refresh.SUCCESS]
    return refresh.publish(spark, layers, destination or run_dir(spark, "published"), unbuilt)


def export_reports_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the seven reports as quoted CSV files with headers."""
    lake = _lake(spark, source_dir)
    gold_tables = lake.gold_tables()
    frames = {name: build(gold_tables) for name, build in refresh.REPORTS.items()}
    return refresh.export_reports(spark, frames, run_dir(spark, "reports-csv"))


def snapshot_reload(spark: SparkSession, source_dir: str, release_folder: str | None = None) -> DataFrame:
    """Land everything, then re-land one release (default: the last corrected one), replacing only its partitions."""
    run = _run(spark, source_dir, "reload")
    run.bronze()
    folder = release_folder or refresh.corrected_release(run.lake)
    return refresh.reload_release(run.lake, f"{run.root}/bronze", folder)


# ---------------------------------------------------------------- incremental
def roster_latest_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge each roster release, in arrival order, into the stored current-hospital table."""
    lake = _lake(spark, source_dir)
    current = incremental.CurrentRoster(spark, run_dir(spark, "current-roster"))
    history = lake.roster_history
    for release in incremental.arrival_order(lake, ROSTER.name):
        current.apply(history.filter(history.snapshot_date == release), release)
    final = current.read()
    if final is None:
        return history.select(*incremental.CURRENT_COLUMNS).limit(0)
    return final.select(*incremental.CURRENT_COLUMNS)


def silver_incremental_append(spark: SparkSession, source_dir: str, release: dt.date | None = None) -> DataFrame:
    """Build silver without one release (default: the newest), then add that release twice."""
    lake = _lake(spark, source_dir)
    root = run_dir(spark, "silver-append")
    releases = sorted({d for _, _, d in lake.landed_file_rows})
    if not releases:
        return spark.createDataFrame([], "feed string, snapshot_date date, rows bigint")
    added = release or releases[-1]
    others = set(releases) - {added}
    together([lambda f=f: write_table(lake.measure_to_store(f, others), f"{root}/{f.silver_name}", ["snapshot_date"]) for f in MEASURE_FEEDS])
    incremental.append_release(lake, root, added)
    return incremental.append_release(lake, root, added)


def scheduled_catch_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the stored lake once per month of arrivals, each time in a new session; what its facts held after each run."""
    return stored_lake.monthly_catch_up(ParquetFeedSource(spark, source_dir), run_dir(spark, "scheduled"))


def release_withdrawal(spark: SparkSession, source_dir: str, release_folder: str | None = None) -> DataFrame:
    """The scorecard after one release (default: the newest) was withdrawn from every stored table."""
    card = stored_lake.without_release(ParquetFeedSource(spark, source_dir), run_dir(spark, "withdrawal"), release_folder)
    return card.select(
        "hospital_id",
        "rating_line_no",
        "roster_date",
        "hospital_name",
        "hospital_ownership",
        "hospital_overall_rating",
        "complications_avg_score",
        "infections_avg_score",
        "readmission_avg_score",
        "medicare_spending_score",
        "overall_hcahps_star_rating",
        "performance_tier",
        "scorecard_date",
    )


# --------------------------------------------------------------------- models
def hospital_peer_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peer groups of hospitals with similar quality, survey and rating profiles (k-means)."""
    return models.peer_clusters(_lake(spark, source_dir).scorecard)


def rating_tier_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tier predicted from measure summaries, trained on older releases, for the newest release."""
    lake = _lake(spark, source_dir)
    rows = reports.scorecard_by_snapshot(lake.roster_history, lake.fact_quality(), lake.fact_satisfaction())
    return models.tier_model(rows, lake.latest_release)
