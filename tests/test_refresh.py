"""Refreshing the warehouse from deliveries, releases, the keyed star and the CSV build."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from carestar import jobs
from carestar.operators.integrity import IntegrityError
from carestar.operators.releases import Releases
from carestar.plans import analyses, refresh, warehouse
from carestar.plans.expected_sql import expected_sql
from carestar.plans.star import QualityStar
from carestar.sources.feed_lines import FEED_LINES_SCHEMA
from carestar.sources.feeds import FEED_COLUMNS, Feeds
from tests.conftest import assert_same_bag, data_dir, duckdb_rows, spark_rows
from tests.golden import HOSPITAL_FIELDS, READMISSION_FIELDS, WAIT_FIELDS, golden_feeds

FIELDS = {"hospital_general": HOSPITAL_FIELDS, "unplanned_visits": READMISSION_FIELDS, "timely_care": WAIT_FIELDS}


def hospital(facility, name, type_, rating="3"):
    return (facility, name, "Aton", "AA", "00001", "North", type_, "Private", rating)


def visit(facility, score):
    return (facility, "Hybrid_HWR", "No Different", score, "06/30/2024")


# Deliveries made up for the tests, in order of arrival: (file name, arrival, rows).
DELIVERIES = [
    ("hospital_general_2023q1_a.csv", "2023-04-01", [hospital("1", "Alder", "Acute"), hospital("2", "Birch", "Acute")]),
    ("unplanned_visits_2023q2_a.csv", "2023-05-01", [visit("1", "15.00"), visit("1", "15.00"), visit("9", "12.00")]),
    ("timely_care_2023q2_a.csv", "2023-06-01", [("1", "OP_18b", "100", "06/30/2024"), ("broken",)]),
    ("hospital_general_2024q1_a.csv", "2024-04-01", [hospital("1 ", "Alder", "Critical", "5"), hospital("9", "Ivy", "Acute")]),
    ("unplanned_visits_2023q2_a.csv", "2024-05-01", [visit("1", "15.00"), visit("1", "15.00"), visit("9", "12.00")]),
    # late: older than what is known of Alder, but the only file that lists Cedar
    ("hospital_general_2022q4_a.csv", "2024-06-01", [hospital("1", "Alder", "Old"), hospital("3", "Cedar", "Acute")]),
]


def delivered(spark, deliveries, first_id=1):
    rows = []
    for delivery_id, (name, arrived, records) in enumerate(deliveries, first_id):
        feed = next(f for f in FEED_COLUMNS if name.startswith(f))
        lines = [",".join(FEED_COLUMNS[feed])]
        for r in records:
            values = dict(zip(FIELDS[feed], r))
            lines.append(",".join(values.get(c) or "" for c in FEED_COLUMNS[feed]) if len(r) > 1 else r[0])
        at = dt.datetime.fromisoformat(arrived)
        rows += [(delivery_id, name, at, n, line) for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, FEED_LINES_SCHEMA)


def without_key(spark, built):
    return spark_rows(built.quality_fact(spark).drop("fact_key"))


def test_any_split_into_runs_gives_the_same_rows(spark, tmp_path):
    everything = delivered(spark, DELIVERIES)
    whole = refresh.refresh(spark, everything, str(tmp_path / "whole"))
    rows = without_key(spark, whole)
    # one broken line rejects the wait times; Alder is known by its newest row, Ivy came after its score
    assert sorted((r[0].strip(), r[7], str(r[9])) for r in rows) == [
        ("1", "Critical", "15.00"), ("1", "Critical", "15.00"), ("9", "Acute", "12.00")]
    assert {r["facility_name"] for r in whole.read(spark, "ods_hospitals").collect()} == {"Alder", "Birch", "Cedar", "Ivy"}
    for cuts in ([1, 5, 6], [4, 6]):
        root = str(tmp_path / f"split{cuts[0]}")
        for upto in cuts:
            built = refresh.refresh(spark, everything.where(everything["delivery_id"] <= upto), root)
        assert_same_bag(without_key(spark, built), rows)
        keys = [r[0] for r in built.quality_fact(spark).select("fact_key").collect()]
        assert sorted(keys) == list(range(1, len(rows) + 1))
        assert refresh.refresh(spark, everything, root).root == built.root  # nothing new


def test_failed_run_publishes_nothing_and_loses_no_delivery(spark, tmp_path):
    root = str(tmp_path)
    first = refresh.refresh(spark, delivered(spark, DELIVERIES[:2]), root)
    rows = without_key(spark, first)
    nameless = ("hospital_general_2024q2_a.csv", "2024-07-01", [hospital("9", None, "Acute")])
    with pytest.raises(IntegrityError, match="hospital_name_present"):
        refresh.refresh(spark, delivered(spark, [*DELIVERIES[:2], nameless]), root)
    assert Releases(spark, root).latest() == first.root and without_key(spark, warehouse.published(spark, root)) == rows
    assert len(os.listdir(f"{root}/staged")) == 1
    corrected = ("hospital_general_2024q3_a.csv", "2024-10-01", [hospital("9", "Ivy", "Acute")])
    second = refresh.refresh(spark, delivered(spark, [*DELIVERIES[:2], nameless, corrected]), root)
    assert len(without_key(spark, second)) == len(rows) + 1


def test_refresh_equals_a_build_from_the_newest_hospitals(spark):
    directory = data_dir("sf0.01")
    fact = jobs.warehouse_refresh(spark, directory).drop("fact_key")
    newest = {}
    first = {}
    for r in spark.read.parquet(f"{directory}/feed_files.parquet").select("file_name", "delivered_at").distinct().collect():
        first[r[0]] = min(first.get(r[0], r[1]), r[1])
    for r in jobs.stage_hospitals(spark, directory).collect():
        order = (r["file_name"].split("_")[2], first[r["file_name"]], r["file_name"], r["line_no"])
        key = r["facility_id"].rstrip(" ").lower()
        newest[key] = max(newest.get(key, (order, None)), (order, tuple(r)[2:]), key=lambda x: x[0])
    hospitals = spark.createDataFrame([v[1] for v in newest.values()], ", ".join(f"{c} string" for c in FEED_COLUMNS["hospital_general"]))
    star = QualityStar.from_feeds(
        Feeds(hospitals, jobs.stage_readmissions(spark, directory), jobs.stage_timely_care(spark, directory)))
    expected = star.fact_readmissions().count() + star.fact_wait_times().count()
    assert fact.count() == expected
    readmissions = fact.where("measure_id = 'Hybrid_HWR'").drop("integer_score")
    assert_same_bag(spark_rows(readmissions), spark_rows(star.fact_readmissions()))


def test_findings_stay_as_released(spark, tmp_path):
    reports = {"quality_findings": analyses.quality_findings}
    everything = delivered(spark, DELIVERIES)
    early = refresh.yearly_releases(spark, everything.where("delivery_id <= 3"), str(tmp_path), reports)
    assert list(early) == [2023]
    later = refresh.yearly_releases(spark, everything, str(tmp_path), reports)
    assert sorted(later) == [2023, 2024] and later[2023] == early[2023]
    found = {
        year: {r["finding"]: r["value"] for r in built.read(spark, "quality_findings").collect()}
        for year, built in later.items()
    }
    assert all(len(f) == 9 for f in found.values())
    assert found[2023]["high_star_avg_readmission"] is None and float(found[2024]["high_star_avg_readmission"]) == 15.0


def test_stopped_build_leaves_the_old_release(spark, tmp_path, monkeypatch):
    root, star = str(tmp_path), QualityStar.from_feeds(golden_feeds(spark))
    old = warehouse.publish(star, root)
    tables = {t: spark_rows(old.read(spark, t)) for t in warehouse.WAREHOUSE_TABLES}
    written, write = [], warehouse.write_table

    def stop_at_third(df, path, partition_by=None):
        written.append(path)
        if len(written) > 2:
            raise OSError("made-up failure")
        write(df, path, partition_by)

    monkeypatch.setattr(warehouse, "write_table", stop_at_third)
    with pytest.raises(OSError, match="made-up"):
        warehouse.publish(QualityStar.from_feeds(golden_feeds(spark, readmissions=[])), root)
    monkeypatch.undo()
    current = warehouse.published(spark, root)
    assert current.root == old.root
    assert {t: spark_rows(current.read(spark, t)) for t in tables} == tables
    new = warehouse.publish(QualityStar.from_feeds(golden_feeds(spark, readmissions=[])), root)
    assert warehouse.published(spark, root).root == new.root
    assert spark_rows(old.read(spark, "dim_hospital")) == tables["dim_hospital"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_star_keys_lead_to_the_attributes(spark, folder):
    rows = jobs.star_schema_build(spark, data_dir(folder)).collect()
    expected = [r[1:] for r in duckdb_rows(expected_sql("warehouse_build"), data_dir(folder))]
    keys = ["fact_key", "hospital_key", "location_key", "ownership_key", "measure_key"]
    columns = ["facility_id", "measure_id", "date_key", *warehouse.LOCATION_COLUMNS, *warehouse.OWNERSHIP_COLUMNS,
               "decimal_score", "integer_score", "compared_to_national"]
    assert_same_bag([tuple(r[c] for c in columns) for r in rows], expected)
    assert sorted(r["fact_key"] for r in rows) == list(range(1, len(rows) + 1))
    for key, attributes in zip(keys[1:], (["facility_id"], warehouse.LOCATION_COLUMNS, warehouse.OWNERSHIP_COLUMNS, ["measure_id"])):
        pairs = {(r[key], tuple(r[a] for a in attributes)) for r in rows}
        assert len(pairs) == len({p[0] for p in pairs}) == len({p[1] for p in pairs})


def test_dangling_key_publishes_no_star(spark, tmp_path, monkeypatch):
    root, star = str(tmp_path), QualityStar.from_feeds(golden_feeds(spark))
    old = warehouse.publish_star(star, root)
    assert set(old.read(spark, "fact_measures").columns) == {"fact_key", *warehouse.STAR_FACT_COLUMNS}
    write = warehouse.write_table

    def lose_a_location(df, path, partition_by=None):
        write(df.where("location_key > 1") if path.endswith("dim_location") else df, path, partition_by)

    monkeypatch.setattr(warehouse, "write_table", lose_a_location)
    with pytest.raises(IntegrityError, match="location_key_in_dimension"):
        warehouse.publish_star(star, root)
    assert warehouse.published(spark, root).root == old.root


def test_missing_observation_ids_fail_the_load(spark, tmp_path):
    feeds = golden_feeds(spark, readmissions=[(None, "OTHER", None, "1", None)])
    with pytest.raises(IntegrityError, match="unplanned_visits_ids_present"):
        warehouse.build_warehouse(QualityStar.from_feeds(feeds), str(tmp_path), ["ods_readmissions"])


def write_csv(folder, feed, records):
    path = folder / f"{feed}.csv"
    path.write_text("\n".join([",".join(FEED_COLUMNS[feed]), *records]) + "\n")
    return str(path)


def csv_record(feed, **values):
    return ",".join(values.get(c, "") for c in FEED_COLUMNS[feed])


def test_csv_build_reads_quoted_line_breaks(spark, tmp_path):
    common = dict(city_town="Aton", state="AA", hospital_type="Acute", hospital_ownership='"Private, ""new"""')
    hospitals = write_csv(tmp_path, "hospital_general", [
        csv_record("hospital_general", facility_id="1", facility_name='"Alder\nHouse"', **common),
        csv_record("hospital_general", facility_id="2", facility_name=" Birch ", county_parish='""', **common)])
    visits = write_csv(tmp_path, "unplanned_visits", [csv_record("unplanned_visits", facility_id="1", measure_id="Hybrid_HWR", score="15")])
    waits = write_csv(tmp_path, "timely_care", [csv_record("timely_care", facility_id="2", measure_id="OP_18b", score="90")])
    fact = jobs.warehouse_build_from_csv(spark, hospitals, visits, waits).collect()
    assert sorted((r["facility_id"], r["ownership_type"], r["county"]) for r in fact) == [
        ("1", 'Private, "new"', None), ("2", 'Private, "new"', None)]
    names = Feeds.from_csv(spark, hospitals, visits, waits).hospital_general.select("facility_name").collect()
    assert [r[0] for r in names] == ["Alder\nHouse", " Birch "]


def test_csv_build_parses_the_files_once(spark, tmp_path, monkeypatch):
    paths = [write_csv(tmp_path, feed, []) for feed in FEED_COLUMNS]
    read_from = []
    publish = jobs.warehouse.publish

    def noted(star, *args, **kwargs):
        read_from.extend(star.hospitals.inputFiles() + star.ods_readmissions().inputFiles() + star.ods_wait_times().inputFiles())
        return publish(star, *args, **kwargs)

    monkeypatch.setattr(jobs.warehouse, "publish", noted)
    assert jobs.warehouse_build_from_csv(spark, *paths).count() == 0
    assert read_from and not [f for f in read_from if f.endswith(".csv")]


BROKEN = {
    "open quote in the last field": csv_record("timely_care", facility_id="1", end_date='"open'),
    "open quote": csv_record("timely_care", facility_id='"1'),
    "two open quotes": csv_record("timely_care", end_date='"a') + "\n" + csv_record("timely_care", end_date='"b'),
    "text after a quote": csv_record("timely_care", facility_id='"1"x'),
    "too many fields": csv_record("timely_care", facility_id="1") + ",",
    "too few fields": "1,2,3",
}


@pytest.mark.parametrize("record", BROKEN.values(), ids=BROKEN)
def test_malformed_csv_fails_the_build(spark, tmp_path, record):
    hospitals, visits = (write_csv(tmp_path, feed, []) for feed in ("hospital_general", "unplanned_visits"))
    waits = write_csv(tmp_path, "timely_care", [csv_record("timely_care", facility_id="1"), record])
    with pytest.raises(Exception, match="(?i)malformed|unescaped"):
        jobs.warehouse_build_from_csv(spark, hospitals, visits, waits)
