"""Hospital versions, current scores and lasting keys over deliveries made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from carestar import jobs
from carestar.plans import history
from tests.conftest import data_dir
from tests.test_refresh import delivered, hospital, visit

TABLES = {
    "hospital_history": history.hospital_versions,
    "current_scores": history.current_scores,
    "dimension_keys": history.lasting_keys,
}


def in_runs(spark, folder, table, deliveries, cuts):
    """The table after taking in the deliveries up to each of ``cuts``."""
    lines = delivered(spark, deliveries)
    for upto in cuts:
        found = history.refreshed(spark, lines.where(lines["delivery_id"] <= upto), str(folder), table, TABLES[table])
    return sorted((tuple(r) for r in found.collect()), key=repr)


HOSPITAL_FILES = [
    ("hospital_general_2023q1_a.csv", "2023-04-01", [hospital("1", "Alder", "Acute", "3"), hospital("2", "Birch", "Acute")]),
    ("hospital_general_2023q3_a.csv", "2023-10-01", [hospital("1", "ALDER ", "Acute", "4")]),
    ("hospital_general_2023q4_a.csv", "2024-01-01", [hospital("1", "Alder", "Acute", "3"), hospital("2", "Birch", "acute ")]),
    # late: it moves the change of the rating from the third quarter to the second
    ("hospital_general_2023q2_a.csv", "2024-02-01", [hospital("1 ", "Alder", "Acute", "4")]),
]


def test_hospital_versions(spark, tmp_path):
    found = in_runs(spark, tmp_path / "a", "hospital_history", HOSPITAL_FILES, [4])
    day = dt.date
    assert sorted((r[0].strip(), r[1], r[2], r[-1]) for r in found) == [
        ("1", day(2023, 1, 1), day(2023, 3, 31), 3), ("1", day(2023, 4, 1), day(2023, 9, 30), 4),
        ("1", day(2023, 10, 1), None, 3), ("2", day(2023, 1, 1), None, 3)]
    assert in_runs(spark, tmp_path / "b", "hospital_history", HOSPITAL_FILES, [1, 3, 4]) == found


SCORE_FILES = [
    ("unplanned_visits_2023q2_a.csv", "2023-05-01", [visit("1", "15.00"), visit("1", "15.0"), visit("2", "11"), visit("3", "9")]),
    ("unplanned_visits_2023q4_a.csv", "2023-11-01", [visit("1 ", "15.00"), visit("2", "12.5"), visit("3", "n/a"), visit("", "1")]),
    ("timely_care_2023q4_a.csv", "2023-12-01", [("1", "op_18B", "90", "2024-06-30"), ("1", "OP_18b", "90", "TBD")]),
    # late, but about an older quarter, so it becomes the first report and not the current one
    ("unplanned_visits_2023q1_a.csv", "2024-01-01", [visit("2", "10")]),
]


def test_current_scores(spark, tmp_path):
    found = in_runs(spark, tmp_path / "a", "current_scores", SCORE_FILES, [4])
    june = dt.date(2024, 6, 30)
    assert found == sorted([
        ("timely_care", "1", "op_18B", june, 1, D("90.00"), D("90.00"), False),
        ("unplanned_visits", "1 ", "Hybrid_HWR", june, 3, D("15.00"), D("15.00"), False),
        ("unplanned_visits", "2", "Hybrid_HWR", june, 3, D("10.00"), D("12.50"), True),
        ("unplanned_visits", "3", "Hybrid_HWR", june, 2, D("9.00"), None, True),
    ], key=repr)
    assert in_runs(spark, tmp_path / "b", "current_scores", SCORE_FILES, [2, 4]) == found


KEY_FILES = [
    ("hospital_general_2023q4_b.csv", "2023-10-01", [hospital("7", "G", "Acute"), hospital("5", "E", "Critical")]),
    ("hospital_general_2023q1_a.csv", "2023-11-01", [hospital("1", "A", None), hospital("5 ", "E", "ACUTE"), hospital("7", "G", "New")]),
    ("hospital_general_2023q4_b.csv", "2023-12-01", [hospital("7", "G", "Acute"), hospital("5", "E", "Critical")]),
]


def test_lasting_keys(spark, tmp_path):
    found = in_runs(spark, tmp_path / "a", "dimension_keys", KEY_FILES, [3])
    kept = sorted((r[0], r[1], r[2] or r[3] or r[7], r[-1][17:23]) for r in found)
    assert kept == [
        ("hospital", 1, "7", "2023q4"), ("hospital", 2, "5", "2023q4"), ("hospital", 3, "1", "2023q1"),
        ("location", 1, "Aton", "2023q4"),
        ("ownership", 1, "Acute", "2023q4"), ("ownership", 2, "Critical", "2023q4"), ("ownership", 3, "New", "2023q1"),
    ]
    assert in_runs(spark, tmp_path / "b", "dimension_keys", KEY_FILES, [1, 2, 3]) == found


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_tables_hold_together_on_delivered_files(spark, folder):
    directory = data_dir(folder)
    staged = jobs.stage_hospitals(spark, directory).where("facility_id is not null")
    facilities = {r[0].rstrip(" ").lower() for r in staged.select("facility_id").collect()}
    versions = jobs.hospital_history(spark, directory).collect()
    assert {r["facility_id"].rstrip(" ").lower() for r in versions} == facilities
    assert sum(r["valid_to"] is None for r in versions) == len(facilities)
    keys = [r for r in jobs.stable_dimension_keys(spark, directory).collect() if r["dimension"] == "hospital"]
    assert sorted(r["dimension_key"] for r in keys) == list(range(1, len(facilities) + 1))
    scores = jobs.current_scores(spark, directory)
    assert scores.count() == scores.select("feed", "facility_id", "measure_id", "end_date").distinct().count() > 0
