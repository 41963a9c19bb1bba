"""The seven hospital-quality feeds: file names, keys and typed columns."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeedSpec:
    """How one feed is landed and cleaned.

    ``name`` is the landed table's name, ``file_name`` the CSV file expected in
    each release folder.  Measure feeds have a ``measure_id`` column that,
    with the hospital and the release, keys the silver table.
    """

    name: str
    file_name: str
    silver_name: str
    measure_id: str | None = None
    numeric: tuple[str, ...] = ()
    stripped: tuple[str, ...] = ()
    columns: tuple[str, ...] = ()

    @property
    def is_measure(self) -> bool:
        return self.measure_id is not None


ROSTER = FeedSpec(
    name="general_information",
    file_name="Hospital_General_Information.csv",
    silver_name="silver_roster_history",
)

COMPLICATIONS = FeedSpec(
    name="complications_deaths",
    file_name="Complications_and_Deaths-Hospital.csv",
    silver_name="silver_complications",
    measure_id="measure_id",
    numeric=("score", "lower_estimate", "higher_estimate"),
    stripped=("compared_to_national",),
    columns=("score", "lower_estimate", "higher_estimate", "denominator", "compared_to_national"),
)

HCAHPS = FeedSpec(
    name="hcahps_survey",
    file_name="HCAHPS-Hospital.csv",
    silver_name="silver_hcahps",
    measure_id="hcahps_measure_id",
    numeric=("hcahps_answer_percent", "patient_survey_star_rating", "number_of_completed_surveys"),
    columns=("hcahps_answer_percent", "patient_survey_star_rating", "number_of_completed_surveys"),
)

INFECTIONS = FeedSpec(
    name="infections_hai",
    file_name="Healthcare_Associated_Infections-Hospital.csv",
    silver_name="silver_infections",
    measure_id="measure_id",
    numeric=("score",),
    columns=("score", "compared_to_national"),
)

TIMELY_CARE = FeedSpec(
    name="timely_care",
    file_name="Timely_and_Effective_Care-Hospital.csv",
    silver_name="silver_timely_care",
    measure_id="measure_id",
    numeric=("score", "sample"),
    columns=("condition", "score", "sample"),
)

UNPLANNED_VISITS = FeedSpec(
    name="unplanned_visits",
    file_name="Unplanned_Hospital_Visits-Hospital.csv",
    silver_name="silver_unplanned_visits",
    measure_id="measure_id",
    numeric=("score", "denominator"),
    columns=("score", "denominator", "compared_to_national"),
)

SPENDING = FeedSpec(
    name="spending_mspb",
    file_name="Medicare_Hospital_Spending_Per_Patient-Hospital.csv",
    silver_name="silver_spending",
    measure_id="measure_id",
    numeric=("score",),
    columns=("score",),
)

FEEDS: tuple[FeedSpec, ...] = (ROSTER, COMPLICATIONS, HCAHPS, INFECTIONS, TIMELY_CARE, UNPLANNED_VISITS, SPENDING)
MEASURE_FEEDS: tuple[FeedSpec, ...] = tuple(f for f in FEEDS if f.is_measure)
# Measure feeds scored on a 'score' column (every measure feed but the patient survey).
SCORED_FEEDS: tuple[FeedSpec, ...] = (COMPLICATIONS, INFECTIONS, TIMELY_CARE, UNPLANNED_VISITS, SPENDING)
FEED_BY_NAME = {f.name: f for f in FEEDS}

# Roster columns: raw name to silver name.
ROSTER_RENAMES = {
    "facility_name": "hospital_name",
    "city_town": "city",
    "county_parish": "county",
    "zip_code": "zip",
    "telephone_number": "phone",
}
# Roster columns stripped and title-cased (silver names).
ROSTER_TITLE_CASED = ("hospital_name", "address", "city", "state", "county", "emergency_services")

# Hospital types eligible for an overall rating.
RATED_TYPES = (
    "Acute Care Hospitals",
    "Acute Care - Veterans Administration",
    "Acute Care - Department of Defense",
    "Childrens",
)

# Roster measure-count groups: mortality, safety, readmission.
COUNT_GROUPS = ("mort", "safety", "readm")

# Comparison labels counted by the quality fact (matched exactly).
WORSE_LABEL = "Worse than the national rate"
BETTER_LABEL = "Better than the national rate"

# The overall patient-survey star measure.
OVERALL_STAR_ID = "H_STAR_RATING"
