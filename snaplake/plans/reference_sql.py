"""Reference SQL (DuckDB dialect) stating what the hospital jobs return.

Each constant computes one job's result straight from the raw tables (the file
listing ``feed_files`` and the seven feed tables, registered as views under
those names), written independently of the Spark code: it uses correlated
subqueries and chained outer joins where the Spark plans use windows and a
single tagged aggregate.  The tests run both and compare.  Run timestamps
(``ingested_at``, ``created_at``) are left out.
"""

from __future__ import annotations

# Whitespace stripped from both ends of values (Latin-1 whitespace set).
_WS = "||".join(f"chr({c})" for c in (9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160))
# Missing-value tokens of the landing step.
_TOKENS = ", ".join(
    "'" + t + "'"
    for t in (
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
)
_NUMBER = r"^[ \t\n\x0b\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0b\f\r]*$"


def _nt(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def _title(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({_strip(x)}, '\\p{{L}}+|\\P{{L}}+'), "
        f"lambda p: upper(p[1]) || lower(p[2:])), '')"
    )


def _num(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '{_NUMBER}') THEN TRY_CAST({_strip(x)} AS DOUBLE) END"


def _cid(x: str) -> str:
    s = _strip(x)
    return f"CASE WHEN {s} IS NULL OR {s} = '' THEN NULL WHEN length({s}) >= 6 THEN {s} ELSE lpad({s}, 6, '0') END"


def _rounded_quotient3(n: str, d: str) -> str:
    """round(n / d, 3), exact ties to even, for HUGEINT n and d (d not 0)."""
    a, b = f"abs({n}) * 1000", f"abs({d})"
    q = f"({a} // {b})"
    r = f"({a} - {q} * {b})"
    adj = f"CASE WHEN 2 * {r} > {b} THEN 1 WHEN 2 * {r} = {b} THEN {q} % 2 ELSE 0 END"
    return f"(sign({n}) * sign({d}) * ({q} + {adj}) / 1000.0)"


def _units(x: str) -> str:
    return f"CAST(CAST({x} AS DECIMAL(28,9)) * 1000000000 AS HUGEINT)"


def _mean3(x: str) -> str:
    """Mean of non-NULL x rounded to 3 places, exact ties to even."""
    total = f"CAST(sum(CAST({x} AS DECIMAL(28,9))) * 1000000000 AS HUGEINT)"
    return f"CASE WHEN count({x}) > 0 THEN {_rounded_quotient3(total, f'(count({x}) * 1000000000)')} END"


def _ratio3(a: str, b: str) -> str:
    """a / b rounded to 3 places, exact ties to even; NULL when b is NULL or 0."""
    return f"CASE WHEN {b} <> 0 THEN {_rounded_quotient3(_units(a), _units(b))} END"


def _up(x: str, n: int) -> str:
    return f"round(({x}) * {10**n}, 0) / {10**n}"


_FEED_FILES = {
    "general_information": "Hospital_General_Information.csv",
    "complications_deaths": "Complications_and_Deaths-Hospital.csv",
    "hcahps_survey": "HCAHPS-Hospital.csv",
    "infections_hai": "Healthcare_Associated_Infections-Hospital.csv",
    "timely_care": "Timely_and_Effective_Care-Hospital.csv",
    "unplanned_visits": "Unplanned_Hospital_Visits-Hospital.csv",
    "spending_mspb": "Medicare_Hospital_Spending_Per_Patient-Hospital.csv",
}
_FEED_CASE = "CASE source_file " + " ".join(f"WHEN '{v}' THEN '{k}'" for k, v in _FEED_FILES.items()) + " END"
_FILE_LIST = ", ".join(f"'{v}'" for v in _FEED_FILES.values())

_FILES = rf"""
files0 AS (
  SELECT file_path, size_bytes, modified_at, header_line,
         regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder_path,
         regexp_extract(file_path, '[^/]*$', 0) AS source_file
  FROM feed_files),
files1 AS (SELECT *, regexp_extract(folder_path, '[^/]*$', 0) AS snapshot_folder FROM files0),
files AS (
  SELECT *,
    starts_with(snapshot_folder, 'hospitals_') AND len(string_split(snapshot_folder, '_')) = 3 AS is_release,
    CASE WHEN regexp_matches(snapshot_folder, '^hospitals_(0[1-9]|1[0-2])_([0-9]{{4}})$')
         THEN make_date(CAST(split_part(snapshot_folder, '_', 3) AS BIGINT),
                        CAST(split_part(snapshot_folder, '_', 2) AS BIGINT), 1) END AS snapshot_date
  FROM files1),
landed_files AS (
  SELECT {_FEED_CASE} AS feed, f.* FROM files f
  WHERE snapshot_date IS NOT NULL AND source_file IN ({_FILE_LIST}) AND size_bytes > 0
    AND folder_path = (SELECT max(g.folder_path) FROM files g
                       WHERE g.snapshot_date IS NOT NULL AND g.snapshot_folder = f.snapshot_folder
                         AND g.source_file = f.source_file))"""


def _landed(feed: str, cols: tuple[str, ...]) -> str:
    sel = ", ".join(_nt(c) for c in cols)
    return f"""
land_{feed} AS (
  SELECT DISTINCT t.file_path, t.line_no, {sel}, lf.snapshot_folder, lf.snapshot_date, lf.source_file
  FROM {feed} t JOIN landed_files lf ON t.file_path = lf.file_path)"""


_ROSTER_RAW = (
    "facility_id",
    "facility_name",
    "address",
    "city_town",
    "state",
    "zip_code",
    "county_parish",
    "telephone_number",
    "hospital_type",
    "hospital_ownership",
    "emergency_services",
    "hospital_overall_rating",
) + tuple(
    c
    for g in ("mort", "safety", "readm")
    for c in (f"count_of_facility_{g}_measures", f"count_of_{g}_measures_better", f"count_of_{g}_measures_worse")
)
_COUNTS = _ROSTER_RAW[12:]

_ROSTER = f"""
roster_history AS (
  SELECT {_cid('facility_id')} AS hospital_id, snapshot_date, line_no,
    {_title('facility_name')} AS hospital_name, {_title('address')} AS address, {_title('city_town')} AS city,
    {_title('state')} AS state, zip_code AS zip, {_title('county_parish')} AS county, telephone_number AS phone,
    hospital_type, hospital_ownership, {_title('emergency_services')} AS emergency_services,
    {_num('hospital_overall_rating')} AS hospital_overall_rating,
    coalesce(hospital_type IN ('Acute Care Hospitals', 'Acute Care - Veterans Administration',
                               'Acute Care - Department of Defense', 'Childrens'), false) AS rating_eligible,
    {_num('hospital_overall_rating')} IS NOT NULL AS has_overall_rating,
    {', '.join(f'{_num(c)} AS {c}' for c in _COUNTS)}
  FROM land_general_information
  WHERE {_cid('facility_id')} IS NOT NULL AND hospital_type IS DISTINCT FROM 'Not Available'),
roster_latest AS (
  SELECT * FROM roster_history h
  WHERE NOT EXISTS (SELECT 1 FROM roster_history o WHERE o.hospital_id = h.hospital_id
                    AND (o.snapshot_date > h.snapshot_date
                         OR (o.snapshot_date = h.snapshot_date AND o.line_no < h.line_no))))"""

_MEASURES = {
    # feed: (silver name, measure id, raw columns, select list)
    "complications_deaths": (
        "silver_complications",
        "measure_id",
        ("facility_id", "measure_id", "score", "lower_estimate", "higher_estimate", "denominator", "compared_to_national"),
        f"{_num('score')} AS score, {_num('lower_estimate')} AS lower_estimate, {_num('higher_estimate')} AS higher_estimate, "
        f"denominator, {_strip('compared_to_national')} AS compared_to_national",
    ),
    "hcahps_survey": (
        "silver_hcahps",
        "hcahps_measure_id",
        ("facility_id", "hcahps_measure_id", "hcahps_answer_percent", "patient_survey_star_rating", "number_of_completed_surveys"),
        f"{_num('hcahps_answer_percent')} AS hcahps_answer_percent, "
        f"{_num('patient_survey_star_rating')} AS patient_survey_star_rating, "
        f"{_num('number_of_completed_surveys')} AS number_of_completed_surveys",
    ),
    "infections_hai": (
        "silver_infections",
        "measure_id",
        ("facility_id", "measure_id", "score", "compared_to_national"),
        f"{_num('score')} AS score, compared_to_national",
    ),
    "timely_care": (
        "silver_timely_care",
        "measure_id",
        ("facility_id", "measure_id", "condition", "score", "sample"),
        f"condition, {_num('score')} AS score, {_num('sample')} AS sample",
    ),
    "unplanned_visits": (
        "silver_unplanned_visits",
        "measure_id",
        ("facility_id", "measure_id", "score", "denominator", "compared_to_national"),
        f"{_num('score')} AS score, {_num('denominator')} AS denominator, compared_to_national",
    ),
    "spending_mspb": ("silver_spending", "measure_id", ("facility_id", "measure_id", "score"), f"{_num('score')} AS score"),
}


def _silver_measure(feed: str) -> str:
    name, mid, _, select = _MEASURES[feed]
    return f"""
{name}_all AS (
  SELECT {_cid('facility_id')} AS hospital_id, {mid}, snapshot_date, line_no, {select}
  FROM land_{feed} WHERE {_cid('facility_id')} IS NOT NULL AND {mid} IS NOT NULL),
{name} AS (
  SELECT * FROM {name}_all a
  WHERE a.line_no = (SELECT min(b.line_no) FROM {name}_all b WHERE b.hospital_id = a.hospital_id
                     AND b.{mid} = a.{mid} AND b.snapshot_date = a.snapshot_date))"""


_CTES = ",".join(
    [_FILES, _landed("general_information", _ROSTER_RAW), _ROSTER]
    + [_landed(f, spec[2]) + "," + _silver_measure(f) for f, spec in _MEASURES.items()]
)

_GOLD = f"""
dim_hospital AS (
  SELECT hospital_id, hospital_name, address, city, state, zip, county, phone, hospital_type,
         hospital_ownership, emergency_services, rating_eligible, has_overall_rating FROM roster_latest),
fact_hospital_ratings AS (
  SELECT hospital_id, snapshot_date, line_no, hospital_name, state, hospital_type, hospital_overall_rating,
         rating_eligible, has_overall_rating, {', '.join(_COUNTS)},
         {_ratio3("count_of_mort_measures_better", "count_of_facility_mort_measures")} AS mort_better_pct,
         {_ratio3("count_of_safety_measures_better", "count_of_facility_safety_measures")} AS safety_better_pct,
         {_ratio3("count_of_readm_measures_better", "count_of_facility_readm_measures")} AS readm_better_pct
  FROM roster_history),
qc AS (
  SELECT hospital_id, snapshot_date, {_mean3('score')} AS complications_avg_score,
         count(*) AS complications_measures_count,
         count(*) FILTER (WHERE compared_to_national = 'Worse than the national rate') AS complications_worse_count,
         count(*) FILTER (WHERE compared_to_national = 'Better than the national rate') AS complications_better_count
  FROM silver_complications GROUP BY ALL),
qi AS (
  SELECT hospital_id, snapshot_date, {_mean3('score')} AS infections_avg_score, count(*) AS infections_measure_count
  FROM silver_infections GROUP BY ALL),
qr AS (
  SELECT hospital_id, snapshot_date, {_mean3('score')} AS readmission_avg_score,
         count(*) FILTER (WHERE compared_to_national = 'Worse than the national rate') AS readmission_worse_count,
         count(*) FILTER (WHERE compared_to_national = 'Better than the national rate') AS readmission_better_count
  FROM silver_unplanned_visits GROUP BY ALL),
qs AS (
  SELECT hospital_id, snapshot_date, {_mean3('score')} AS medicare_spending_score FROM silver_spending GROUP BY ALL),
fact_quality_metrics AS (
  SELECT hospital_id, snapshot_date, complications_avg_score, complications_measures_count, complications_worse_count,
         complications_better_count, infections_avg_score, infections_measure_count, readmission_avg_score,
         readmission_worse_count, readmission_better_count, medicare_spending_score
  FROM qc FULL OUTER JOIN qi USING (hospital_id, snapshot_date)
          FULL OUTER JOIN qr USING (hospital_id, snapshot_date)
          FULL OUTER JOIN qs USING (hospital_id, snapshot_date)),
stars AS (SELECT * FROM silver_hcahps WHERE contains(lower(hcahps_measure_id), 'star')),
overall AS (
  SELECT hospital_id, snapshot_date, patient_survey_star_rating AS overall_hcahps_star_rating
  FROM stars WHERE hcahps_measure_id = 'H_STAR_RATING'),
fact_patient_satisfaction AS (
  SELECT s.hospital_id, s.snapshot_date, s.avg_star_rating, s.total_surveys_completed, s.measures_with_rating,
         o.overall_hcahps_star_rating
  FROM (SELECT hospital_id, snapshot_date, {_mean3('patient_survey_star_rating')} AS avg_star_rating,
               max(number_of_completed_surveys) AS total_surveys_completed,
               count(patient_survey_star_rating) AS measures_with_rating
        FROM stars GROUP BY ALL) s
  LEFT JOIN overall o USING (hospital_id, snapshot_date)),
newest AS (SELECT max(snapshot_date) AS d FROM fact_hospital_ratings),
gold_hospital_scorecard AS (
  SELECT d.hospital_id, r.line_no AS rating_line_no, d.hospital_name, d.address, d.city, d.state, d.zip, d.county,
         d.phone, d.hospital_type, d.hospital_ownership, d.emergency_services, d.rating_eligible, d.has_overall_rating,
         r.hospital_overall_rating, r.mort_better_pct, r.safety_better_pct, r.readm_better_pct,
         q.complications_avg_score, q.infections_avg_score, q.readmission_avg_score, q.medicare_spending_score,
         q.complications_worse_count, q.readmission_worse_count,
         s.overall_hcahps_star_rating, s.avg_star_rating, s.total_surveys_completed,
         CASE WHEN r.hospital_overall_rating IS NULL THEN 'Unrated'
              WHEN r.hospital_overall_rating >= 4 THEN 'High Performing'
              WHEN r.hospital_overall_rating = 3 THEN 'Average'
              ELSE 'Below Average' END AS performance_tier,
         (SELECT d FROM newest) AS scorecard_date
  FROM dim_hospital d
  LEFT JOIN (SELECT * FROM fact_hospital_ratings WHERE snapshot_date = (SELECT d FROM newest)) r USING (hospital_id)
  LEFT JOIN (SELECT * FROM fact_quality_metrics WHERE snapshot_date = (SELECT d FROM newest)) q USING (hospital_id)
  LEFT JOIN (SELECT * FROM fact_patient_satisfaction WHERE snapshot_date = (SELECT d FROM newest)) s USING (hospital_id))"""


def _with(body: str) -> str:
    return f"WITH {_CTES},{_GOLD}\n{body}"


DISCOVER_SNAPSHOTS = f"""WITH {_FILES}
SELECT folder_path, snapshot_folder, snapshot_date, snapshot_date IS NOT NULL AS valid,
       coalesce((SELECT max(g.folder_path) FROM files g WHERE g.is_release AND g.snapshot_date IS NOT NULL
                 AND g.snapshot_folder = f.snapshot_folder) > folder_path, false) AS superseded,
       count(*) AS n_files
FROM files f WHERE is_release GROUP BY folder_path, snapshot_folder, snapshot_date"""

BRONZE_LANDING_LINES = _with(
    "\n".join(
        f"{'UNION ALL ' if i else ''}SELECT '{f}' AS feed, file_path, line_no, snapshot_folder, snapshot_date, source_file FROM land_{f}"
        for i, f in enumerate(["general_information", *_MEASURES])
    )
)

INGEST_AUDIT = f"""WITH {_FILES},
folders AS (SELECT DISTINCT folder_path, snapshot_folder, snapshot_date IS NOT NULL AS valid FROM files WHERE is_release),
expected AS (SELECT unnest([{_FILE_LIST}]) AS feed_file),
all_lines AS ({' UNION ALL '.join(f'SELECT DISTINCT file_path, line_no FROM {f}' for f in _FEED_FILES)}),
counts AS (SELECT file_path, count(*) AS lines FROM all_lines GROUP BY file_path)
SELECT g.folder_path, g.snapshot_folder, e.feed_file,
       CASE WHEN f.file_path IS NULL THEN 'skipped' WHEN f.size_bytes = 0 OR NOT g.valid THEN 'failed' ELSE 'success' END AS status,
       CASE WHEN f.file_path IS NOT NULL AND f.size_bytes > 0 AND g.valid THEN coalesce(c.lines, 0) END AS lines
FROM folders g CROSS JOIN expected e
LEFT JOIN files f ON f.folder_path = g.folder_path AND f.source_file = e.feed_file
LEFT JOIN counts c ON c.file_path = f.file_path"""

SILVER_ROSTER_HISTORY = _with(
    "SELECT hospital_id, snapshot_date, line_no, hospital_name, address, city, state, zip, county, phone, hospital_type, "
    "hospital_ownership, emergency_services, hospital_overall_rating, rating_eligible, has_overall_rating FROM roster_history"
)
SILVER_ROSTER_LATEST = _with(
    "SELECT hospital_id, snapshot_date, line_no, hospital_name, address, city, state, zip, county, phone, hospital_type, "
    "hospital_ownership, emergency_services, hospital_overall_rating, rating_eligible, has_overall_rating FROM roster_latest"
)
SILVER_COMPLICATIONS = _with("SELECT * FROM silver_complications")
SILVER_HCAHPS = _with("SELECT * FROM silver_hcahps")
SILVER_INFECTIONS = _with("SELECT * FROM silver_infections")
SILVER_TIMELY_CARE = _with("SELECT * FROM silver_timely_care")
SILVER_UNPLANNED_VISITS = _with("SELECT * FROM silver_unplanned_visits")
SILVER_SPENDING = _with("SELECT * FROM silver_spending")
DIM_HOSPITAL = _with("SELECT * FROM dim_hospital")
FACT_HOSPITAL_RATINGS = _with("SELECT * FROM fact_hospital_ratings")
FACT_QUALITY_METRICS = _with("SELECT * FROM fact_quality_metrics")
FACT_PATIENT_SATISFACTION = _with("SELECT * FROM fact_patient_satisfaction")
GOLD_HOSPITAL_SCORECARD = _with("SELECT * FROM gold_hospital_scorecard")

PERFORMANCE_DISTRIBUTION = _with(
    f"""SELECT performance_tier, count(*) AS hospital_count,
       {_up('count(*) * 100.0 / (SELECT count(*) FROM gold_hospital_scorecard)', 1)} AS percentage
FROM gold_hospital_scorecard GROUP BY performance_tier ORDER BY hospital_count DESC, performance_tier"""
)
TOP_STATES = _with(
    f"""SELECT state, count(*) AS total_hospitals, {_up('avg(hospital_overall_rating)', 2)} AS avg_rating,
       count(*) FILTER (WHERE performance_tier = 'High Performing') AS high_performing_count
FROM gold_hospital_scorecard WHERE hospital_overall_rating IS NOT NULL
GROUP BY state ORDER BY avg_rating DESC, state ASC NULLS LAST LIMIT 10"""
)
HIGHEST_READMISSION = _with(
    """SELECT hospital_name, state, hospital_type, hospital_overall_rating, readmission_avg_score,
       infections_avg_score, performance_tier
FROM gold_hospital_scorecard
WHERE readmission_avg_score IS NOT NULL AND infections_avg_score IS NOT NULL AND hospital_overall_rating IS NOT NULL
ORDER BY readmission_avg_score DESC, hospital_id, rating_line_no LIMIT 10"""
)
SATISFACTION_BY_RATING = _with(
    f"""SELECT hospital_overall_rating, {_up('avg(overall_hcahps_star_rating)', 2)} AS avg_satisfaction_stars,
       {_up('avg(total_surveys_completed)', 0)} AS avg_surveys, count(*) AS hospital_count
FROM gold_hospital_scorecard
WHERE hospital_overall_rating IS NOT NULL AND overall_hcahps_star_rating IS NOT NULL
GROUP BY hospital_overall_rating ORDER BY hospital_overall_rating"""
)
RATING_TREND = _with(
    f"""SELECT snapshot_date, {_up('avg(hospital_overall_rating)', 3)} AS avg_rating, count(*) AS hospitals_rated,
       count(*) FILTER (WHERE hospital_overall_rating >= 4) AS high_performers
FROM fact_hospital_ratings WHERE hospital_overall_rating IS NOT NULL GROUP BY snapshot_date ORDER BY snapshot_date"""
)
OWNERSHIP_PERFORMANCE = _with(
    f"""SELECT hospital_ownership, count(*) AS hospital_count, {_up('avg(hospital_overall_rating)', 2)} AS avg_rating,
       count(*) FILTER (WHERE performance_tier = 'High Performing') AS high_performing,
       count(*) FILTER (WHERE performance_tier = 'Below Average') AS below_average
FROM gold_hospital_scorecard WHERE hospital_overall_rating IS NOT NULL
GROUP BY hospital_ownership ORDER BY avg_rating DESC, hospital_ownership"""
)
EMERGENCY_SERVICES = _with(
    f"""SELECT emergency_services, count(*) AS hospital_count, {_up('avg(hospital_overall_rating)', 2)} AS avg_rating,
       {_up('avg(overall_hcahps_star_rating)', 2)} AS avg_satisfaction
FROM gold_hospital_scorecard WHERE hospital_overall_rating IS NOT NULL
GROUP BY emergency_services ORDER BY avg_rating DESC, emergency_services"""
)

# Job name -> SQL, for jobs whose whole result the SQL states (no run timestamps).
BY_JOB = {
    "discover_snapshots": DISCOVER_SNAPSHOTS,
    "ingest_audit": INGEST_AUDIT,
    "silver_roster_history": SILVER_ROSTER_HISTORY,
    "silver_roster_latest": SILVER_ROSTER_LATEST,
    "silver_complications": SILVER_COMPLICATIONS,
    "silver_hcahps": SILVER_HCAHPS,
    "silver_infections": SILVER_INFECTIONS,
    "silver_timely_care": SILVER_TIMELY_CARE,
    "silver_unplanned_visits": SILVER_UNPLANNED_VISITS,
    "silver_spending": SILVER_SPENDING,
    "q1_performance_distribution": PERFORMANCE_DISTRIBUTION,
    "q2_top_states": TOP_STATES,
    "q3_highest_readmission": HIGHEST_READMISSION,
    "q4_satisfaction_by_rating": SATISFACTION_BY_RATING,
    "q5_rating_trend": RATING_TREND,
    "q6_ownership_performance": OWNERSHIP_PERFORMANCE,
    "q7_emergency_services": EMERGENCY_SERVICES,
}
# Jobs whose result also carries a run timestamp: the SQL states every other column.
BY_JOB_WITHOUT_RUN_TIME = {
    "bronze_landing": BRONZE_LANDING_LINES,
    "dim_hospital": DIM_HOSPITAL,
    "fact_hospital_ratings": FACT_HOSPITAL_RATINGS,
    "fact_quality_metrics": FACT_QUALITY_METRICS,
    "fact_patient_satisfaction": FACT_PATIENT_SATISFACTION,
    "gold_hospital_scorecard": GOLD_HOSPITAL_SCORECARD,
}

# ------------------------------------------------------------ scorecard views
STATE_QUALITY_SUMMARY = _with(
    """SELECT state, count(*) AS hospitals, count(hospital_overall_rating) AS rated,
       avg(readmission_avg_score) AS mean_readmission, avg(infections_avg_score) AS mean_infections,
       avg(complications_avg_score) AS mean_complications, avg(medicare_spending_score) AS mean_spending
FROM gold_hospital_scorecard GROUP BY state"""
)
SPENDING_BY_TIER = _with(
    """SELECT performance_tier, count(*) AS hospitals, count(medicare_spending_score) AS with_spending,
       avg(medicare_spending_score) AS mean_spending, min(medicare_spending_score) AS min_spending,
       max(medicare_spending_score) AS max_spending
FROM gold_hospital_scorecard GROUP BY performance_tier"""
)
READMISSION_QUARTILES_BY_TYPE = _with(
    """, ranked AS (
  SELECT hospital_type, readmission_avg_score AS v,
         row_number() OVER (PARTITION BY hospital_type ORDER BY readmission_avg_score) AS rn,
         count(*) OVER (PARTITION BY hospital_type) AS n
  FROM gold_hospital_scorecard WHERE readmission_avg_score IS NOT NULL)
SELECT hospital_type, any_value(n) AS n,
       min(v) FILTER (WHERE rn >= ceil(0.25 * n)) AS q1,
       min(v) FILTER (WHERE rn >= ceil(0.5 * n)) AS median,
       min(v) FILTER (WHERE rn >= ceil(0.75 * n)) AS q3
FROM ranked GROUP BY hospital_type"""
)
TOP_HOSPITALS_PER_STATE = _with(
    """SELECT state, CAST(rank AS INTEGER) AS rank, hospital_id, hospital_name, hospital_overall_rating, overall_hcahps_star_rating
FROM (SELECT *, row_number() OVER (PARTITION BY state ORDER BY hospital_overall_rating DESC,
                 overall_hcahps_star_rating DESC NULLS LAST, hospital_id, rating_line_no) AS rank
      FROM gold_hospital_scorecard WHERE hospital_overall_rating IS NOT NULL) t
WHERE rank <= 3"""
)
OWNERSHIP_STATE_ROLLUP = _with(
    """SELECT CASE GROUPING(hospital_ownership, state) WHEN 0 THEN 'ownership_state' WHEN 1 THEN 'ownership' ELSE 'all' END AS level,
       hospital_ownership, state, count(*) AS hospital_count, avg(hospital_overall_rating) AS avg_rating
FROM gold_hospital_scorecard WHERE hospital_overall_rating IS NOT NULL
GROUP BY ROLLUP (hospital_ownership, state)"""
)
STATE_RATING_TREND = _with(
    f"""SELECT snapshot_date, state, {_up('avg(hospital_overall_rating)', 3)} AS avg_rating, count(*) AS hospitals_rated,
       count(*) FILTER (WHERE hospital_overall_rating >= 4) AS high_performers
FROM fact_hospital_ratings WHERE hospital_overall_rating IS NOT NULL GROUP BY snapshot_date, state"""
)
COLUMN_VALUE_FREQUENCIES = _with(
    """SELECT column_name, value, n, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER) AS rank
FROM (SELECT column_name, value, count(*) AS n FROM (
        SELECT 'state' AS column_name, state AS value FROM dim_hospital
        UNION ALL SELECT 'hospital_type', hospital_type FROM dim_hospital
        UNION ALL SELECT 'hospital_ownership', hospital_ownership FROM dim_hospital
        UNION ALL SELECT 'emergency_services', emergency_services FROM dim_hospital) u
      WHERE value IS NOT NULL GROUP BY column_name, value) c"""
)
WORSE_THAN_NATIONAL_BY_STATE = _with(
    """SELECT d.state, q.snapshot_date, count(*) AS hospitals,
       CAST(coalesce(sum(q.complications_measures_count), 0) AS BIGINT) AS complications_measures,
       CAST(coalesce(sum(q.complications_worse_count), 0) AS BIGINT) AS complications_worse,
       CAST(coalesce(sum(q.complications_better_count), 0) AS BIGINT) AS complications_better,
       CAST(coalesce(sum(q.readmission_worse_count), 0) AS BIGINT) AS readmission_worse,
       CAST(coalesce(sum(q.readmission_better_count), 0) AS BIGINT) AS readmission_better
FROM fact_quality_metrics q LEFT JOIN dim_hospital d USING (hospital_id) GROUP BY d.state, q.snapshot_date"""
)
SURVEY_VOLUME_BY_STATE = _with(
    """SELECT d.state, s.snapshot_date, count(*) AS hospitals, sum(s.total_surveys_completed) AS surveys,
       avg(s.avg_star_rating) AS mean_avg_star
FROM fact_patient_satisfaction s LEFT JOIN dim_hospital d USING (hospital_id) GROUP BY d.state, s.snapshot_date"""
)
RATING_SATISFACTION_CORRELATION = _with(
    """SELECT snapshot_date, count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(r.hospital_overall_rating) > 0 AND var_pop(s.overall_hcahps_star_rating) > 0
            THEN corr(r.hospital_overall_rating, s.overall_hcahps_star_rating) END AS pearson_r
FROM fact_hospital_ratings r JOIN fact_patient_satisfaction s USING (hospital_id, snapshot_date)
WHERE r.hospital_overall_rating IS NOT NULL AND s.overall_hcahps_star_rating IS NOT NULL
GROUP BY snapshot_date"""
)
SCORECARD_BY_SNAPSHOT = _with(
    """SELECT h.hospital_id, h.snapshot_date, h.line_no, h.state, h.hospital_type, h.hospital_ownership, h.emergency_services,
       h.hospital_overall_rating, q.readmission_avg_score, q.infections_avg_score, q.complications_avg_score,
       q.medicare_spending_score, s.overall_hcahps_star_rating,
       CASE WHEN h.hospital_overall_rating IS NULL THEN 'Unrated' WHEN h.hospital_overall_rating >= 4 THEN 'High Performing'
            WHEN h.hospital_overall_rating = 3 THEN 'Average' ELSE 'Below Average' END AS performance_tier
FROM roster_history h
LEFT JOIN fact_quality_metrics q USING (hospital_id, snapshot_date)
LEFT JOIN fact_patient_satisfaction s USING (hospital_id, snapshot_date)"""
)

# ------------------------------------------------------------ measure analytics
_SCORED = """
SELECT 'complications_deaths' AS feed, hospital_id, measure_id, snapshot_date, score AS value FROM silver_complications
UNION ALL SELECT 'infections_hai', hospital_id, measure_id, snapshot_date, score FROM silver_infections
UNION ALL SELECT 'timely_care', hospital_id, measure_id, snapshot_date, score FROM silver_timely_care
UNION ALL SELECT 'unplanned_visits', hospital_id, measure_id, snapshot_date, score FROM silver_unplanned_visits
UNION ALL SELECT 'spending_mspb', hospital_id, measure_id, snapshot_date, score FROM silver_spending"""
_WITH_STARS = _SCORED + """
UNION ALL SELECT 'hcahps_survey', hospital_id, hcahps_measure_id, snapshot_date, patient_survey_star_rating FROM silver_hcahps"""

MEASURE_SUMMARY_BY_SNAPSHOT = _with(
    f"""SELECT feed, measure_id, snapshot_date, count(*) AS rows, count(value) AS scored, avg(value) AS mean_score,
       min(value) AS min_score, max(value) AS max_score
FROM ({_WITH_STARS}) v GROUP BY feed, measure_id, snapshot_date"""
)
HCAHPS_STAR_DISTRIBUTION = _with(
    """SELECT hcahps_measure_id, snapshot_date, star, n, n / sum(n) OVER (PARTITION BY hcahps_measure_id, snapshot_date) AS share
FROM (SELECT hcahps_measure_id, snapshot_date, patient_survey_star_rating AS star, count(*) AS n
      FROM silver_hcahps WHERE contains(lower(hcahps_measure_id), 'star') AND patient_survey_star_rating IS NOT NULL
      GROUP BY ALL) c"""
)
HCAHPS_ANSWER_PERCENT_BY_QUESTION = _with(
    """SELECT hcahps_measure_id, snapshot_date, count(*) AS hospitals, avg(hcahps_answer_percent) AS mean_percent,
       min(hcahps_answer_percent) AS min_percent, max(hcahps_answer_percent) AS max_percent,
       CASE WHEN sum(number_of_completed_surveys) <> 0
            THEN sum(hcahps_answer_percent * number_of_completed_surveys) / sum(number_of_completed_surveys) END AS weighted_percent
FROM silver_hcahps WHERE hcahps_answer_percent IS NOT NULL GROUP BY hcahps_measure_id, snapshot_date"""
)
TIMELY_CARE_BY_CONDITION = _with(
    """SELECT condition, snapshot_date, count(DISTINCT measure_id) AS measures, count(*) AS rows, count(score) AS scored,
       avg(score) AS mean_score, sum(sample) AS total_sample
FROM silver_timely_care GROUP BY condition, snapshot_date"""
)
MEASURE_PERCENTILE_RANK = _with(
    f"""SELECT feed, hospital_id, measure_id, snapshot_date, value AS score,
       CAST(rank() OVER w AS BIGINT) AS rank, percent_rank() OVER w AS percent_rank
FROM ({_SCORED}) v WHERE value IS NOT NULL
WINDOW w AS (PARTITION BY feed, measure_id, snapshot_date ORDER BY value)"""
)
NATIONAL_BENCHMARK_DEVIATION = _with(
    f"""SELECT feed, hospital_id, measure_id, snapshot_date, value AS score, avg(value) OVER w AS national_mean,
       value - avg(value) OVER w AS deviation,
       CASE WHEN stddev_pop(value) OVER w <> 0 THEN (value - avg(value) OVER w) / stddev_pop(value) OVER w END AS z_score
FROM ({_SCORED}) v WHERE value IS NOT NULL
WINDOW w AS (PARTITION BY feed, measure_id, snapshot_date)"""
)

# --------------------------------------------------------------------- history
_FIRST_ROW = """(SELECT * FROM {t} x WHERE x.line_no = (SELECT min(y.line_no) FROM {t} y
  WHERE y.hospital_id = x.hospital_id AND y.snapshot_date = x.snapshot_date {extra}) {extra_x})"""


def _first_row(t: str, rated: bool = False) -> str:
    if rated:
        return _FIRST_ROW.format(t=t, extra="AND y.hospital_overall_rating IS NOT NULL", extra_x="AND x.hospital_overall_rating IS NOT NULL")
    return _FIRST_ROW.format(t=t, extra="", extra_x="")


_RELEASES = "(SELECT DISTINCT snapshot_date AS d FROM fact_hospital_ratings)"

RATING_CHANGE_LATEST_VS_PREVIOUS = _with(
    f"""SELECT hospital_id, latest_date, latest_rating, previous_date, previous_rating, latest_rating - previous_rating AS change
FROM (SELECT hospital_id, snapshot_date AS latest_date, hospital_overall_rating AS latest_rating,
             lag(snapshot_date) OVER w AS previous_date, lag(hospital_overall_rating) OVER w AS previous_rating,
             row_number() OVER (PARTITION BY hospital_id ORDER BY snapshot_date DESC) AS k
      FROM {_first_row('fact_hospital_ratings', rated=True)} r
      WINDOW w AS (PARTITION BY hospital_id ORDER BY snapshot_date)) t
WHERE k = 1 AND previous_date IS NOT NULL"""
)
RATING_TRANSITION_MATRIX = _with(
    f""", rel AS (SELECT d, lead(d) OVER (ORDER BY d) AS nd FROM {_RELEASES}),
firsts AS {_first_row('fact_hospital_ratings')}
SELECT a.snapshot_date AS from_date, b.snapshot_date AS to_date, a.hospital_overall_rating AS from_rating,
       b.hospital_overall_rating AS to_rating, count(*) AS n
FROM firsts a JOIN rel ON rel.d = a.snapshot_date JOIN firsts b ON b.hospital_id = a.hospital_id AND b.snapshot_date = rel.nd
GROUP BY ALL"""
)
HIGH_RATING_STREAKS = _with(
    f""", rel AS (SELECT d, row_number() OVER (ORDER BY d) AS i FROM {_RELEASES}),
high AS (SELECT f.hospital_id, f.snapshot_date, rel.i FROM {_first_row('fact_hospital_ratings')} f JOIN rel ON rel.d = f.snapshot_date
         WHERE f.hospital_overall_rating >= 4),
runs AS (SELECT hospital_id, min(snapshot_date) AS streak_start, max(snapshot_date) AS streak_end, count(*) AS len
         FROM (SELECT *, i - row_number() OVER (PARTITION BY hospital_id ORDER BY i) AS g FROM high) t GROUP BY hospital_id, g)
SELECT hospital_id, CAST(len AS INTEGER) AS longest_streak, streak_start, streak_end
FROM (SELECT *, row_number() OVER (PARTITION BY hospital_id ORDER BY len DESC, streak_start) AS k FROM runs) t WHERE k = 1"""
)
_ATTRS = ("hospital_name", "address", "city", "state", "hospital_type", "hospital_ownership", "emergency_services")
ROSTER_ATTRIBUTE_CHANGES = _with(
    f""", firsts AS {_first_row('roster_history')},
paired AS (SELECT f.*, {', '.join(f'lag({a}) OVER w AS prev_{a}' for a in _ATTRS)}, lag(snapshot_date) OVER w AS previous_date
           FROM firsts f WINDOW w AS (PARTITION BY hospital_id ORDER BY snapshot_date))
"""
    + "\nUNION ALL\n".join(
        f"SELECT hospital_id, snapshot_date, '{a}' AS attribute, previous_date, prev_{a} AS old_value, {a} AS new_value "
        f"FROM paired WHERE previous_date IS NOT NULL AND prev_{a} IS DISTINCT FROM {a}"
        for a in _ATTRS
    )
)
_TRACKED = ("hospital_name", "state", "hospital_type", "hospital_ownership", "emergency_services")
ROSTER_VALIDITY_INTERVALS = _with(
    f""", firsts AS {_first_row('roster_history')},
marked AS (SELECT f.*, CASE WHEN lag(snapshot_date) OVER w IS NULL OR {' OR '.join(f'lag({a}) OVER w IS DISTINCT FROM {a}' for a in _TRACKED)}
                            THEN 1 ELSE 0 END AS s
           FROM firsts f WINDOW w AS (PARTITION BY hospital_id ORDER BY snapshot_date)),
numbered AS (SELECT *, sum(s) OVER (PARTITION BY hospital_id ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS run FROM marked),
runs AS (SELECT hospital_id, run, min(snapshot_date) AS valid_from, count(*) AS n, {', '.join(f'any_value({a}) AS {a}' for a in _TRACKED)}
         FROM numbered GROUP BY hospital_id, run)
SELECT hospital_id, valid_from, lead(valid_from) OVER (PARTITION BY hospital_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY hospital_id ORDER BY valid_from) IS NULL AS is_current,
       {', '.join(_TRACKED)}, CAST(n AS INTEGER) AS n_releases
FROM runs"""
)
SNAPSHOT_HOSPITAL_CHURN = _with(
    """, rel AS (SELECT d, lag(d) OVER (ORDER BY d) AS pd FROM (SELECT DISTINCT snapshot_date AS d FROM roster_history)),
present AS (SELECT DISTINCT hospital_id, snapshot_date FROM roster_history)
SELECT rel.d AS snapshot_date,
  (SELECT count(*) FROM present p WHERE p.snapshot_date = rel.d) AS hospitals,
  (SELECT count(*) FROM present p WHERE p.snapshot_date = rel.d
     AND NOT EXISTS (SELECT 1 FROM present q WHERE q.hospital_id = p.hospital_id AND q.snapshot_date = rel.pd)) AS new,
  (SELECT count(*) FROM present p WHERE p.snapshot_date = rel.d
     AND NOT EXISTS (SELECT 1 FROM present q WHERE q.hospital_id = p.hospital_id AND q.snapshot_date = rel.pd)
     AND EXISTS (SELECT 1 FROM present q WHERE q.hospital_id = p.hospital_id AND q.snapshot_date < rel.d)) AS returning,
  (SELECT count(*) FROM present p WHERE p.snapshot_date = rel.pd
     AND NOT EXISTS (SELECT 1 FROM present q WHERE q.hospital_id = p.hospital_id AND q.snapshot_date = rel.d)) AS dropped
FROM rel"""
)
HOSPITALS_ABSENT_FROM_LATEST = _with(
    """SELECT hospital_id, snapshot_date AS last_seen,
       CAST((SELECT count(DISTINCT h.snapshot_date) FROM roster_history h WHERE h.snapshot_date > l.snapshot_date) AS INTEGER) AS releases_missing,
       has_overall_rating
FROM roster_latest l WHERE snapshot_date < (SELECT max(snapshot_date) FROM roster_history)"""
)
RATING_VOLATILITY = _with(
    f"""SELECT hospital_id, CAST(count(*) AS INTEGER) AS n_rated, min(r) AS min_rating, max(r) AS max_rating, avg(r) AS mean_rating,
       CAST(count(*) FILTER (WHERE p IS NOT NULL AND p <> r) AS INTEGER) AS n_changes
FROM (SELECT hospital_id, hospital_overall_rating AS r, lag(hospital_overall_rating) OVER (PARTITION BY hospital_id ORDER BY snapshot_date) AS p
      FROM {_first_row('fact_hospital_ratings', rated=True)} f) t
GROUP BY hospital_id"""
)

BY_JOB.update(
    {
        "state_quality_summary": STATE_QUALITY_SUMMARY,
        "spending_by_tier": SPENDING_BY_TIER,
        "readmission_quartiles_by_type": READMISSION_QUARTILES_BY_TYPE,
        "top_hospitals_per_state": TOP_HOSPITALS_PER_STATE,
        "ownership_state_rollup": OWNERSHIP_STATE_ROLLUP,
        "state_rating_trend": STATE_RATING_TREND,
        "column_value_frequencies": COLUMN_VALUE_FREQUENCIES,
        "worse_than_national_by_state": WORSE_THAN_NATIONAL_BY_STATE,
        "survey_volume_by_state": SURVEY_VOLUME_BY_STATE,
        "rating_satisfaction_correlation": RATING_SATISFACTION_CORRELATION,
        "scorecard_by_snapshot": SCORECARD_BY_SNAPSHOT,
        "measure_summary_by_snapshot": MEASURE_SUMMARY_BY_SNAPSHOT,
        "hcahps_star_distribution": HCAHPS_STAR_DISTRIBUTION,
        "hcahps_answer_percent_by_question": HCAHPS_ANSWER_PERCENT_BY_QUESTION,
        "timely_care_by_condition": TIMELY_CARE_BY_CONDITION,
        "measure_percentile_rank": MEASURE_PERCENTILE_RANK,
        "national_benchmark_deviation": NATIONAL_BENCHMARK_DEVIATION,
        "rating_change_latest_vs_previous": RATING_CHANGE_LATEST_VS_PREVIOUS,
        "rating_transition_matrix": RATING_TRANSITION_MATRIX,
        "high_rating_streaks": HIGH_RATING_STREAKS,
        "roster_attribute_changes": ROSTER_ATTRIBUTE_CHANGES,
        "roster_validity_intervals": ROSTER_VALIDITY_INTERVALS,
        "snapshot_hospital_churn": SNAPSHOT_HOSPITAL_CHURN,
        "hospitals_absent_from_latest": HOSPITALS_ABSENT_FROM_LATEST,
        "rating_volatility": RATING_VOLATILITY,
    }
)

# --------------------------------------------------------------- data quality
_UNQUOTE = "regexp_replace({x}, '^\"(.*)\"$', '\\1')"


def _normalized(x: str) -> str:
    return f"replace(replace(lower(trim({x}, {_WS})), ' ', '_'), '/', '_')"


_FOOTNOTES = {
    "complications_deaths": ("footnote",),
    "hcahps_survey": (
        "patient_survey_star_rating_footnote",
        "hcahps_answer_percent_footnote",
        "number_of_completed_surveys_footnote",
        "survey_response_rate_percent_footnote",
    ),
    "infections_hai": ("footnote",),
    "timely_care": ("footnote",),
    "unplanned_visits": ("footnote",),
    "spending_mspb": ("footnote",),
}
_MEASURE_ID = {f: spec[1] for f, spec in _MEASURES.items()}


def _wide(feed: str, cols: tuple[str, ...]) -> str:
    sel = ", ".join(_nt(c) for c in cols)
    return f"""wide_{feed} AS (
  SELECT DISTINCT t.file_path, t.line_no, {sel}, lf.snapshot_date
  FROM {feed} t JOIN landed_files lf ON t.file_path = lf.file_path)"""


PROFILE_FEEDS = f"""WITH {_FILES},
folders AS (SELECT DISTINCT folder_path FROM files WHERE is_release),
expected AS (SELECT unnest([{_FILE_LIST}]) AS feed_file),
all_lines AS ({' UNION ALL '.join(f'SELECT DISTINCT file_path, line_no FROM {f}' for f in _FEED_FILES)}),
counts AS (SELECT file_path, count(*) AS lines FROM all_lines GROUP BY file_path)
SELECT g.folder_path, e.feed_file, f.file_path IS NOT NULL AS found,
       CASE WHEN f.file_path IS NOT NULL THEN coalesce(c.lines, 0) END AS n_lines,
       CAST(len(string_split(f.header_line, ',')) AS INTEGER) AS n_columns,
       list_transform(string_split(f.header_line, ','), lambda x: {_UNQUOTE.format(x='x')}) AS header_columns
FROM folders g CROSS JOIN expected e
LEFT JOIN files f ON f.folder_path = g.folder_path AND f.source_file = e.feed_file
LEFT JOIN counts c ON c.file_path = f.file_path"""

NORMALIZE_FEED_HEADERS = f"""WITH parts AS (
  SELECT file_path, string_split(header_line, ',') AS p FROM feed_files WHERE header_line IS NOT NULL),
fields AS (
  SELECT file_path, unnest(generate_series(1, len(p))) AS position, unnest(p) AS raw FROM parts),
named AS (
  SELECT file_path, CAST(position AS INTEGER) AS position, {_UNQUOTE.format(x='raw')} AS raw_name FROM fields)
SELECT file_path, position, raw_name, {_normalized('raw_name')} AS normalized_name,
       count(*) OVER (PARTITION BY file_path, {_normalized('raw_name')}) > 1 AS collides
FROM named"""

HEADER_DRIFT = f"""WITH {_FILES},
cols AS (
  SELECT feed, file_path, snapshot_date,
         list_distinct(list_transform(string_split(header_line, ','), lambda x: {_normalized(_UNQUOTE.format(x='x'))})) AS c
  FROM landed_files WHERE header_line IS NOT NULL),
paired AS (
  SELECT feed, snapshot_date, lag(snapshot_date) OVER w AS previous_date, c, lag(c) OVER w AS p
  FROM cols WINDOW w AS (PARTITION BY feed ORDER BY snapshot_date, file_path))
SELECT feed, snapshot_date, previous_date,
       list_sort(list_filter(c, lambda x: NOT list_contains(p, x))) AS added,
       list_sort(list_filter(p, lambda x: NOT list_contains(c, x))) AS removed
FROM paired WHERE previous_date IS NOT NULL"""

LATE_FILE_ARRIVALS = f"""WITH {_FILES}
SELECT a.file_path, a.snapshot_date, a.modified_at, max(b.snapshot_date) AS overtaken_by, count(*) AS n_newer_files
FROM landed_files a JOIN landed_files b ON b.snapshot_date > a.snapshot_date AND b.modified_at < a.modified_at
GROUP BY a.file_path, a.snapshot_date, a.modified_at"""

HOSPITAL_ID_SPELLINGS = _with(
    f""", ids AS ({' UNION ALL '.join(f"SELECT '{f}' AS feed, facility_id AS raw_id FROM land_{f}" for f in _FEED_FILES)})
SELECT raw_id, {_cid('raw_id')} AS hospital_id, raw_id IS DISTINCT FROM {_cid('raw_id')} AS changed,
       count(*) AS n_lines, CAST(count(DISTINCT feed) AS INTEGER) AS n_feeds
FROM ids WHERE raw_id IS NOT NULL GROUP BY raw_id"""
)

FEED_COMPLETENESS = _with(
    """, keys AS (SELECT DISTINCT hospital_id, snapshot_date FROM roster_history),
flags AS (
  SELECT k.hospital_id, k.snapshot_date,
    EXISTS (SELECT 1 FROM silver_complications s WHERE s.hospital_id = k.hospital_id AND s.snapshot_date = k.snapshot_date) AS has_complications,
    EXISTS (SELECT 1 FROM silver_hcahps s WHERE s.hospital_id = k.hospital_id AND s.snapshot_date = k.snapshot_date) AS has_hcahps,
    EXISTS (SELECT 1 FROM silver_infections s WHERE s.hospital_id = k.hospital_id AND s.snapshot_date = k.snapshot_date) AS has_infections,
    EXISTS (SELECT 1 FROM silver_timely_care s WHERE s.hospital_id = k.hospital_id AND s.snapshot_date = k.snapshot_date) AS has_timely_care,
    EXISTS (SELECT 1 FROM silver_unplanned_visits s WHERE s.hospital_id = k.hospital_id AND s.snapshot_date = k.snapshot_date) AS has_unplanned_visits,
    EXISTS (SELECT 1 FROM silver_spending s WHERE s.hospital_id = k.hospital_id AND s.snapshot_date = k.snapshot_date) AS has_spending
  FROM keys k)
SELECT *, CAST(has_complications::INT + has_hcahps::INT + has_infections::INT + has_timely_care::INT
               + has_unplanned_visits::INT + has_spending::INT AS INTEGER) AS n_feeds
FROM flags"""
)

_STALE_PARTS = []
_FOOT_PARTS = []
_WIDE = []
for _f in _MEASURES:
    _WIDE.append(_wide(_f, ("facility_id", "end_date", *_FOOTNOTES[_f])))
    _STALE_PARTS.append(f"SELECT '{_f}' AS feed, snapshot_date, try_strptime(end_date, '%m/%d/%Y')::DATE AS e FROM wide_{_f}")
    for _c in _FOOTNOTES[_f]:
        _FOOT_PARTS.append(
            f"SELECT '{_f}' AS feed, snapshot_date, file_path, line_no, '{_c}' AS field, "
            f"unnest(list_distinct(list_filter(list_transform(string_split({_c}, ','), lambda p: trim(p, {_WS})), lambda p: p <> ''))) AS code "
            f"FROM wide_{_f} WHERE {_c} IS NOT NULL"
        )

STALE_MEASURE_PERIODS = f"""WITH {_FILES}, {', '.join(_WIDE)},
ends AS ({' UNION ALL '.join(_STALE_PARTS)}),
counts AS (SELECT feed, snapshot_date, e, count(*) AS n FROM ends GROUP BY ALL),
normal AS (
  SELECT feed, snapshot_date, e AS normal_end_date FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, snapshot_date ORDER BY n DESC, e DESC) AS k FROM counts WHERE e IS NOT NULL) t
  WHERE k = 1)
SELECT c.feed, c.snapshot_date, sum(n) AS lines,
       CAST(coalesce(sum(n) FILTER (WHERE e < normal_end_date), 0) AS BIGINT) AS stale_lines,
       any_value(normal_end_date) AS normal_end_date, min(e) AS oldest_end_date
FROM counts c LEFT JOIN normal USING (feed, snapshot_date) GROUP BY c.feed, c.snapshot_date"""

FOOTNOTE_CODE_COUNTS = f"""WITH {_FILES}, {', '.join(_WIDE)},
codes AS ({' UNION ALL '.join(_FOOT_PARTS)})
SELECT feed, snapshot_date, code, count(*) AS n_fields, count(DISTINCT (file_path, line_no)) AS n_lines
FROM codes GROUP BY feed, snapshot_date, code"""


def _rejects(feed: str) -> str:
    if feed == "general_information":
        return f"""SELECT 'general_information' AS feed, snapshot_date, line_no,
  CASE WHEN {_cid('facility_id')} IS NULL THEN 'missing_id' ELSE 'type_not_available' END AS reason, CAST(NULL AS BIGINT) AS kept_line_no
FROM land_general_information WHERE {_cid('facility_id')} IS NULL OR hospital_type IS NOT DISTINCT FROM 'Not Available'"""
    name, mid = _MEASURES[feed][0], _MEASURES[feed][1]
    return f"""SELECT '{feed}' AS feed, snapshot_date, line_no,
  CASE WHEN {_cid('facility_id')} IS NULL THEN 'missing_id' ELSE 'missing_measure_id' END AS reason, CAST(NULL AS BIGINT) AS kept_line_no
FROM land_{feed} WHERE {_cid('facility_id')} IS NULL OR {mid} IS NULL
UNION ALL
SELECT '{feed}', a.snapshot_date, a.line_no, 'duplicate_key', k.line_no
FROM {name}_all a JOIN {name} k ON k.hospital_id = a.hospital_id AND k.{mid} = a.{mid} AND k.snapshot_date = a.snapshot_date
WHERE a.line_no > k.line_no"""


SILVER_REJECTS = _with("\nUNION ALL\n".join(_rejects(f) for f in _FEED_FILES))

_NUMERIC = {
    "general_information": ("hospital_overall_rating", *_COUNTS),
    "complications_deaths": ("score", "lower_estimate", "higher_estimate"),
    "hcahps_survey": ("hcahps_answer_percent", "patient_survey_star_rating", "number_of_completed_surveys"),
    "infections_hai": ("score",),
    "timely_care": ("score", "sample"),
    "unplanned_visits": ("score", "denominator"),
    "spending_mspb": ("score",),
}
NUMERIC_PARSE_FAILURES = f"""WITH {_FILES},
{', '.join(_wide(f, cols) for f, cols in _NUMERIC.items())},
cells AS ({' UNION ALL '.join(f"SELECT '{f}' AS feed, '{c}' AS column_name, {c} AS raw_value FROM wide_{f}" for f, cols in _NUMERIC.items() for c in cols)})
SELECT feed, column_name, raw_value, count(*) AS n FROM cells
WHERE raw_value IS NOT NULL AND NOT regexp_matches(raw_value, '{_NUMBER}')
GROUP BY feed, column_name, raw_value"""

BY_JOB.update(
    {
        "profile_feeds": PROFILE_FEEDS,
        "normalize_feed_headers": NORMALIZE_FEED_HEADERS,
        "header_drift": HEADER_DRIFT,
        "late_file_arrivals": LATE_FILE_ARRIVALS,
        "hospital_id_spellings": HOSPITAL_ID_SPELLINGS,
        "feed_completeness": FEED_COMPLETENESS,
        "stale_measure_periods": STALE_MEASURE_PERIODS,
        "footnote_code_counts": FOOTNOTE_CODE_COUNTS,
        "silver_rejects": SILVER_REJECTS,
        "numeric_parse_failures": NUMERIC_PARSE_FAILURES,
    }
)


INGEST_AUDIT_TOTALS = f"SELECT status, count(*) AS files FROM ({INGEST_AUDIT}) a GROUP BY status"
SILVER_REJECTS_BY_REASON = _with(
    "SELECT feed, snapshot_date, reason, count(*) AS lines FROM ("
    + "\nUNION ALL\n".join(_rejects(f) for f in _FEED_FILES)
    + ") r GROUP BY feed, snapshot_date, reason"
)
BY_JOB["ingest_audit_totals"] = INGEST_AUDIT_TOTALS
BY_JOB["silver_rejects_by_reason"] = SILVER_REJECTS_BY_REASON

# Value columns of each measure feed table (every column but file_path and line_no).
_PLACE = ("facility_id", "facility_name", "address", "city_town", "state", "zip_code", "county_parish", "telephone_number")
_FEED_COLUMNS = {
    "complications_deaths": _PLACE
    + ("measure_id", "measure_name", "compared_to_national", "denominator", "score", "lower_estimate", "higher_estimate", "footnote", "start_date", "end_date"),
    "hcahps_survey": _PLACE
    + (
        "hcahps_measure_id",
        "hcahps_question",
        "hcahps_answer_description",
        "patient_survey_star_rating",
        "patient_survey_star_rating_footnote",
        "hcahps_answer_percent",
        "hcahps_answer_percent_footnote",
        "hcahps_linear_mean_value",
        "number_of_completed_surveys",
        "number_of_completed_surveys_footnote",
        "survey_response_rate_percent",
        "survey_response_rate_percent_footnote",
        "start_date",
        "end_date",
    ),
    "infections_hai": _PLACE + ("measure_id", "measure_name", "score", "footnote", "start_date", "end_date", "compared_to_national"),
    "timely_care": _PLACE + ("condition", "measure_id", "measure_name", "score", "sample", "footnote", "start_date", "end_date"),
    "unplanned_visits": _PLACE
    + (
        "measure_id",
        "measure_name",
        "compared_to_national",
        "denominator",
        "score",
        "lower_estimate",
        "higher_estimate",
        "number_of_patients",
        "number_of_patients_returned",
        "footnote",
        "start_date",
        "end_date",
    ),
    "spending_mspb": _PLACE + ("measure_id", "measure_name", "score", "footnote", "start_date", "end_date"),
}


def _duplicates(feed: str) -> str:
    cols = _FEED_COLUMNS[feed]
    mid = _MEASURE_ID[feed]
    signature = "md5(concat_ws('|', " + ", ".join(f"coalesce({c}, chr(0))" for c in cols) + "))"
    return f"""SELECT '{feed}' AS feed, {_cid('facility_id')} AS hospital_id, {mid} AS measure_id, snapshot_date,
       count(*) AS n_lines, min(line_no) AS kept_line_no, count(DISTINCT {signature}) = 1 AS identical
FROM dup_{feed} WHERE {_cid('facility_id')} IS NOT NULL AND {mid} IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2"""


DUPLICATE_MEASURE_KEYS = (
    f"WITH {_FILES}, "
    + ", ".join(
        f"dup_{f} AS (SELECT DISTINCT t.file_path, t.line_no, {', '.join(_nt(c) for c in cols)}, lf.snapshot_date "
        f"FROM {f} t JOIN landed_files lf ON t.file_path = lf.file_path)"
        for f, cols in _FEED_COLUMNS.items()
    )
    + "\n"
    + "\nUNION ALL\n".join(_duplicates(f) for f in _FEED_COLUMNS)
)


def _quality_report(feed: str) -> str:
    mid = _MEASURE_ID.get(feed)
    missing_mid = f"count(*) FILTER (WHERE {mid} IS NULL)" if mid else "CAST(NULL AS BIGINT)"
    unparsed = " + ".join(
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_matches({c}, '{_NUMBER}'))" for c in _NUMERIC[feed]
    )
    return f"""SELECT '{feed}' AS feed, l.snapshot_date, count(*) AS lines,
       any_value(r.n) - count(*) AS exact_repeats,
       count(*) FILTER (WHERE {_cid('facility_id')} IS NULL) AS missing_id,
       {missing_mid} AS missing_measure_id,
       CAST(coalesce(any_value(d.n), 0) AS BIGINT) AS duplicate_lines,
       CAST({unparsed} AS BIGINT) AS unparsed_values
FROM land_{feed} l
JOIN (SELECT lf.snapshot_date, count(*) AS n FROM {feed} t JOIN landed_files lf ON t.file_path = lf.file_path GROUP BY 1) r
  ON r.snapshot_date = l.snapshot_date
LEFT JOIN (SELECT snapshot_date, count(*) AS n FROM rejects WHERE feed = '{feed}' AND reason = 'duplicate_key' GROUP BY 1) d
  ON d.snapshot_date = l.snapshot_date
GROUP BY l.snapshot_date"""


DATA_QUALITY_REPORT = _with(
    ", rejects AS (" + "\nUNION ALL\n".join(_rejects(f) for f in _FEED_FILES) + ")\n" + "\nUNION ALL\n".join(_quality_report(f) for f in _FEED_FILES)
)
BY_JOB["duplicate_measure_keys"] = DUPLICATE_MEASURE_KEYS
BY_JOB["data_quality_report"] = DATA_QUALITY_REPORT

FEED_ARRIVAL_LATENCY = f"""WITH {_FILES},
all_lines AS ({' UNION ALL '.join(f'SELECT DISTINCT file_path, line_no FROM {f}' for f in _FEED_FILES)}),
counts AS (SELECT file_path, count(*) AS lines FROM all_lines GROUP BY file_path)
SELECT feed, snapshot_date, l.file_path, modified_at, CAST(date_diff('day', snapshot_date, CAST(modified_at AS DATE)) AS INTEGER) AS days_after_release,
       coalesce(c.lines, 0) AS lines
FROM landed_files l LEFT JOIN counts c ON c.file_path = l.file_path"""
BY_JOB["feed_arrival_latency"] = FEED_ARRIVAL_LATENCY

_DELTA_FIGURES = ('hospital_overall_rating', 'readmission_avg_score', 'infections_avg_score', 'complications_avg_score', 'medicare_spending_score', 'overall_hcahps_star_rating')
SCORECARD_RELEASE_DELTAS = _with(
    """, sbs AS (
  SELECT h.hospital_id, h.snapshot_date, h.line_no, h.hospital_overall_rating, q.readmission_avg_score,
         q.infections_avg_score, q.complications_avg_score, q.medicare_spending_score, s.overall_hcahps_star_rating
  FROM roster_history h
  LEFT JOIN fact_quality_metrics q USING (hospital_id, snapshot_date)
  LEFT JOIN fact_patient_satisfaction s USING (hospital_id, snapshot_date)),
firsts AS """
    + _first_row("sbs")
    + """
SELECT hospital_id, snapshot_date, lag(snapshot_date) OVER w AS previous_date, """
    + ", ".join(f"{f} - lag({f}) OVER w AS {f}_change" for f in _DELTA_FIGURES)
    + """
FROM firsts WINDOW w AS (PARTITION BY hospital_id ORDER BY snapshot_date)
QUALIFY lag(snapshot_date) OVER w IS NOT NULL"""
)
BY_JOB["scorecard_release_deltas"] = SCORECARD_RELEASE_DELTAS

# Shares of scores up to x are counted afresh for every score x of the two releases.
MEASURE_DISTRIBUTION_SHIFT = _with(
    f""", v AS (SELECT * FROM ({_SCORED}) s WHERE value IS NOT NULL),
r AS (SELECT feed, measure_id, snapshot_date, count(*) AS n,
        lag(snapshot_date) OVER w AS previous_date, lag(count(*)) OVER w AS m
      FROM v GROUP BY feed, measure_id, snapshot_date WINDOW w AS (PARTITION BY feed, measure_id ORDER BY snapshot_date)),
x AS (SELECT DISTINCT r.*, v.value FROM r JOIN v ON v.feed = r.feed AND v.measure_id = r.measure_id AND v.snapshot_date IN (r.snapshot_date, r.previous_date)
      WHERE r.previous_date IS NOT NULL)
SELECT x.feed, x.measure_id, x.snapshot_date, x.previous_date, x.n AS n_scores, x.m AS n_previous, max(abs(c.a / x.n - c.b / x.m)) AS ks_distance
FROM x, LATERAL (SELECT count(*) FILTER (WHERE v.snapshot_date = x.snapshot_date) AS a, count(*) FILTER (WHERE v.snapshot_date = x.previous_date) AS b
                 FROM v WHERE v.feed = x.feed AND v.measure_id = x.measure_id AND v.value <= x.value) c
GROUP BY ALL"""
)
HOSPITAL_MEASURE_TRENDS = _with(
    f""", v AS (SELECT *, date_diff('day', DATE '2000-01-01', snapshot_date) / 365.25 AS years FROM ({_SCORED}) s WHERE value IS NOT NULL)
SELECT feed, hospital_id, measure_id, count(*) AS n_releases, arg_min(value, snapshot_date) AS first_score, arg_max(value, snapshot_date) AS last_score,
       round(sum((years - mean_years) * value) / sum((years - mean_years) * (years - mean_years)), 4) + 0.0 AS slope_per_year
FROM (SELECT *, avg(years) OVER (PARTITION BY feed, hospital_id, measure_id) AS mean_years FROM v) c
GROUP BY feed, hospital_id, measure_id HAVING count(*) > 1"""
)
MEASURE_CORRELATIONS = _with(
    f""", rated AS (SELECT *, row_number() OVER (PARTITION BY hospital_id, snapshot_date ORDER BY line_no) AS place
                 FROM roster_history WHERE hospital_overall_rating IS NOT NULL),
v AS (SELECT * FROM ({_SCORED}) s WHERE value IS NOT NULL
      UNION ALL SELECT 'general_information', hospital_id, 'hospital_overall_rating', snapshot_date, hospital_overall_rating FROM rated WHERE place = 1)
SELECT a.snapshot_date, a.feed AS first_feed, a.measure_id AS first_measure_id, b.feed AS second_feed, b.measure_id AS second_measure_id, count(*) AS n_hospitals,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN round(corr(a.value, b.value), 6) + 0.0 END AS correlation
FROM v a JOIN v b ON a.hospital_id = b.hospital_id AND a.snapshot_date = b.snapshot_date AND (a.feed, a.measure_id) < (b.feed, b.measure_id)
GROUP BY ALL HAVING count(*) > 1"""
)


def _check(table: str, check: str, violations: str) -> str:
    return f"SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) AS rows_checked, CAST({violations} AS BIGINT) AS violations FROM {table}"


_OFF_SCALE = "count(*) FILTER (WHERE hospital_overall_rating NOT IN (1, 2, 3, 4, 5))"
_FACTS = ("fact_hospital_ratings", "fact_quality_metrics", "fact_patient_satisfaction")
GOLD_INTEGRITY_CHECKS = _with(
    "\nUNION ALL ".join(
        [
            *[_check(t, "one_row_per_hospital", "count(*) - count(DISTINCT hospital_id)") for t in ("dim_hospital", "gold_hospital_scorecard")],
            *[_check(t, "one_row_per_release", "count(*) - count(DISTINCT (hospital_id, snapshot_date))") for t in _FACTS],
            *[_check(t, "in_dimension", "count(*) FILTER (WHERE hospital_id NOT IN (SELECT hospital_id FROM dim_hospital))") for t in _FACTS],
            *[_check(t, "rating_in_scale", _OFF_SCALE) for t in ("fact_hospital_ratings", "gold_hospital_scorecard")],
            _check(
                "fact_hospital_ratings",
                "share_in_range",
                "count(*) FILTER (WHERE NOT (coalesce(mort_better_pct, 0) BETWEEN 0 AND 1 AND coalesce(safety_better_pct, 0) BETWEEN 0 AND 1 "
                "AND coalesce(readm_better_pct, 0) BETWEEN 0 AND 1))",
            ),
        ]
    )
)
BY_JOB["measure_distribution_shift"] = MEASURE_DISTRIBUTION_SHIFT
BY_JOB["hospital_measure_trends"] = HOSPITAL_MEASURE_TRENDS
BY_JOB["measure_correlations"] = MEASURE_CORRELATIONS
BY_JOB["gold_integrity_checks"] = GOLD_INTEGRITY_CHECKS
