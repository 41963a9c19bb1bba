"""Landing straight from raw CSV files: header drift, quoting, empty and header-only files."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from snaplake.plans.feeds import FEEDS
from snaplake.plans.lake import HospitalLake
from snaplake.sources.csv_folder import CsvFolderSource
from snaplake.sources.csv_records import CsvRecords

FEED_FILES = {f.name: f.file_name for f in FEEDS}

# Invented roster and measure lines, made up for this test.
ROSTER_OLD = (
    "Facility ID,Facility Name,Address,City/Town,State,ZIP Code,County Name,Hospital Type,Hospital overall rating\n"
    '10001,"ST MARY\'S-EAST, NORTH",1 MAIN ST,TRENTON,NJ,08601,MERCER,Acute Care Hospitals,3\n'
    "20002,OLD MILL,2 MILL RD,OGDEN,UT,84401,WEBER,Childrens,Not Available\n"
)
ROSTER_NEW = (
    "Facility ID,Facility Name,Address,City/Town,State,ZIP Code,County/Parish,Hospital Type,Hospital overall rating\n"
    ' 10001,"ST MARY\'S-EAST, NORTH","1 MAIN ST\nSUITE 2",TRENTON,nj,08601,MERCER,Acute Care Hospitals,4\n'
    "20002,OLD MILL,2 MILL RD,OGDEN,UT,84401,WEBER,Not Available,5\n"
    "3003F,FORT HILL,3 HILL RD,DENVER,CO,80201,DENVER,Childrens,N/A\n"
)
SPENDING = "Facility ID,Measure ID,Score\n10001,MSPB-1,0.98\n10001,MSPB-1,1.50\n"


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="latin-1") as fh:
        fh.write(text)


def test_csv_tree_lands_like_feed_tables(spark):
    root = tempfile.mkdtemp(prefix="snaplake-csv-")
    _write(root, "hospitals_2024/hospitals_10_2024/Hospital_General_Information.csv", ROSTER_OLD)
    _write(root, "hospitals_2025/hospitals_02_2025/Hospital_General_Information.csv", ROSTER_NEW)
    _write(root, "hospitals_2025/hospitals_02_2025/Medicare_Hospital_Spending_Per_Patient-Hospital.csv", SPENDING)
    _write(root, "hospitals_2025/hospitals_02_2025/HCAHPS-Hospital.csv", "")
    _write(root, "hospitals_2025/hospitals_02_2025/Timely_and_Effective_Care-Hospital.csv", "Facility ID,Measure ID,Score\n")
    _write(root, "hospitals_2024/hospitals_13_2024/Hospital_General_Information.csv", ROSTER_OLD)

    source = CsvFolderSource(spark, root, FEED_FILES)
    listing = {r.file_path.rsplit("/", 2)[-2] + "/" + r.file_path.rsplit("/", 1)[-1]: r for r in source.listing().collect()}
    assert listing["hospitals_02_2025/HCAHPS-Hospital.csv"].size_bytes == 0
    assert listing["hospitals_02_2025/Timely_and_Effective_Care-Hospital.csv"].header_line == "Facility ID,Measure ID,Score"

    lines = source.lines("general_information")
    new = lines.filter(F.col("file_path").contains("02_2025")).orderBy("line_no").collect()
    assert [r.line_no for r in new] == [2, 4, 5]
    assert new[0].facility_name == "ST MARY'S-EAST, NORTH"
    assert new[0].address == "1 MAIN ST\nSUITE 2"
    assert new[0].county_parish == "MERCER" and new[0].county_name is None
    old = lines.filter(F.col("file_path").contains("10_2024")).orderBy("line_no").collect()
    assert old[0].county_name == "MERCER" and old[0].county_parish is None

    lake = HospitalLake(source)
    audit = {(r.snapshot_folder, r.feed_file): r for r in lake.ingest_audit.collect()}
    assert audit[("hospitals_02_2025", "HCAHPS-Hospital.csv")].status == "failed"
    assert audit[("hospitals_02_2025", "Timely_and_Effective_Care-Hospital.csv")].lines == 0
    assert audit[("hospitals_13_2024", "Hospital_General_Information.csv")].status == "failed"
    assert audit[("hospitals_10_2024", "HCAHPS-Hospital.csv")].status == "skipped"

    history = {(r.hospital_id, str(r.snapshot_date)): r for r in lake.roster_history.collect()}
    assert set(history) == {("010001", "2024-10-01"), ("020002", "2024-10-01"), ("010001", "2025-02-01"), ("03003F", "2025-02-01")}
    assert history[("010001", "2025-02-01")].hospital_name == "St Mary'S-East, North"
    assert history[("010001", "2025-02-01")].state == "Nj"
    assert history[("03003F", "2025-02-01")].hospital_overall_rating is None
    spending = lake.measure("spending_mspb").collect()
    assert [(r.hospital_id, r.score, r.line_no) for r in spending] == [("010001", 0.98, 2)]


def test_blank_and_plus_in_folder_names_and_root_with_scheme(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="snaplake-csv-"), "raw files+more")
    _write(root, "hospitals_2024/hospitals_10_2024/Hospital_General_Information.csv", ROSTER_OLD)
    for given in (root, f"file://{root}"):
        source = CsvFolderSource(spark, given, FEED_FILES)
        listed = [r.file_path for r in source.listing().collect()]
        assert listed == [f"{given}/hospitals_2024/hospitals_10_2024/Hospital_General_Information.csv"]
        assert {r.file_path for r in source.lines("general_information").collect()} == set(listed)
        assert HospitalLake(source).roster_history.count() == 2


def test_records_of_odd_files(spark):
    # Invented files: quoted names, fields over several lines, blank and short lines, and damaged files.
    texts = {
        "good": 'Facility ID,"Name, Full","State/Area "\r\n\r\n1,"a ""b""\r\n\r\nc",NJ\r\n2\r\n3,"",N/A',
        "open": 'a,b\n1,"2\n3,4\n',
        "long": "a,b\n1,2\n1,2,\n",
        "bare": "a,b\n",
        "void": "",
        "other": "a\n1\n",
    }
    rows = [(f"/in/{k}/{'x' if k == 'other' else 'F'}.csv", v.encode("latin-1")) for k, v in texts.items()]
    parsed = CsvRecords(spark.createDataFrame(rows, "file_path string, content binary"), {"f": "F.csv", "g": "G.csv"})
    got = [(r.file_path, r.line_no, r.header, r.fields) for r in parsed.records.orderBy("line_no").collect()]
    header = ["facility_id", "name,_full", "state_area"]
    assert got == [("/in/good/F.csv", n, header, f) for n, f in [(3, ["1", 'a "b"\r\n\r\nc', "NJ"]), (6, ["2", None, None]), (7, ["3", None, "N/A"])]]
    outcome = {r.file_path.split("/")[2]: (r.status, r.problem, r.records) for r in parsed.outcomes.collect()}
    assert outcome == {
        "good": ("landed", None, 3),
        "open": ("failed", "ends within quotes", 0),
        "long": ("failed", "record longer than the header", 0),
        "bare": ("landed", None, 0),
        "void": ("failed", "empty file", 0),
    }
    assert parsed.lines("g").columns == ["file_path", "line_no"] and parsed.lines("g").count() == 0
    assert {r["name,_full"] for r in parsed.lines("f").collect()} == {'a "b"\r\n\r\nc', None}
