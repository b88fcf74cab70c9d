"""Staging delivered CSV files: agreement with the expected-result SQL, quoting rules and file rejection."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from carestar import jobs
from carestar.operators.integrity import IntegrityError
from carestar.plans import staging
from carestar.plans.expected_sql import expected_sql
from carestar.sources.feed_lines import FEED_LINES_SCHEMA
from carestar.sources.feeds import FEED_COLUMNS
from tests.conftest import assert_same_bag, data_dir, duckdb_rows, spark_rows

NAMES = ["stage_hospitals", "stage_readmissions", "stage_timely_care", "malformed_feed_lines", "feed_csv_ingest"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, folder, name):
    directory = data_dir(folder)
    actual = spark_rows(getattr(jobs, name)(spark, directory))
    expected = duckdb_rows(expected_sql(name), directory)
    assert_same_bag(actual, expected)


def _lines(spark, files):
    """Feed lines built for the test: {file_name: [(delivery_id, line), ...]}."""
    rows = []
    when = dt.datetime(2024, 7, 1)
    for name, deliveries in files.items():
        for delivery_id, lines in deliveries:
            for i, line in enumerate(lines, start=1):
                rows.append((delivery_id, name, when + dt.timedelta(days=delivery_id), i, line))
    return spark.createDataFrame(rows, FEED_LINES_SCHEMA)


def test_quoting_empty_fields_and_rejection(spark):
    header = ",".join(FEED_COLUMNS["timely_care"])
    good = 'F1,"Name, ""Quoted""",,City,TX,00001,County,555,Cond,OP_18b,Median,120,10,,01/01/2024,03/31/2024\r'
    short = "F2,Short,Addr,City,TX"
    lines = _lines(
        spark,
        {
            "timely_care_2024q1_a.csv": [(1, [header, good, "", good]), (5, [header, good, "", good])],
            "timely_care_2024q1_b.csv": [(2, [header, good, short])],
        },
    )
    staged = staging.stage(lines, "timely_care").orderBy("line_no").collect()
    assert [r["line_no"] for r in staged] == [2, 4]  # empty line skipped, repeat kept, redelivery ignored
    row = staged[0]
    assert row["facility_name"] == 'Name, "Quoted"'
    assert row["address"] is None
    assert row["end_date"] == "03/31/2024"  # trailing carriage return removed
    bad = staging.malformed_feed_lines(lines).collect()
    assert [(r["file_name"], r["line_no"], r["field_count"], r["expected_count"]) for r in bad] == [
        ("timely_care_2024q1_b.csv", 3, 5, 16)
    ]
    report = {r["file_name"]: r for r in staging.ingest_report(lines).collect()}
    assert report["timely_care_2024q1_a.csv"]["deliveries"] == 2
    assert report["timely_care_2024q1_a.csv"]["status"] == "loaded"
    assert report["timely_care_2024q1_b.csv"]["status"] == "rejected"
    assert report["timely_care_2024q1_b.csv"]["data_rows"] == 0


def test_quotes_inside_unquoted_fields_are_text(spark):
    header = ",".join(FEED_COLUMNS["timely_care"])
    names = ['The "Good" Clinic', '5" Pipe Ward', 'a""b']
    lines = [header, *(f"F1,{name}" + "," * 14 for name in names)]
    staged = staging.stage(_lines(spark, {"timely_care_2024q1_a.csv": [(1, lines)]}), "timely_care")
    assert [r["facility_name"] for r in staged.orderBy("line_no").collect()] == names


def test_open_quote_has_no_field_count(spark):
    header = ",".join(FEED_COLUMNS["unplanned_visits"])
    lines = _lines(spark, {"unplanned_visits_2024q1_x.csv": [(1, [header, 'F1,"never closed,' + "," * 18])]})
    bad = staging.malformed_feed_lines(lines).collect()
    assert len(bad) == 1 and bad[0]["field_count"] is None


def test_build_from_files_equals_build_over_staged_rows(spark):
    directory = data_dir("sf0.01")
    feed_files = staging.read_feed_files(spark, os.path.join(directory, "feed_files.parquet"))
    chosen = staging.latest_loadable_files(feed_files)
    actual = spark_rows(jobs.warehouse_build_from_files(spark, directory, chosen))
    staged_dir = tempfile.mkdtemp(prefix="carestar-staged-")
    feeds = staging.feeds_from_files(feed_files, chosen)
    for name in FEED_COLUMNS:
        getattr(feeds, name).write.parquet(os.path.join(staged_dir, f"{name}.parquet"))
    expected = duckdb_rows(expected_sql("warehouse_build"), staged_dir)
    assert len(actual) > 0
    assert_same_bag(actual, expected)


def test_rejected_chosen_file_fails(spark):
    header = ",".join(FEED_COLUMNS["hospital_general"])
    lines = _lines(spark, {"hospital_general_2024q1_x.csv": [(1, [header, "F1,Short"])]})
    chosen = {"hospital_general": "hospital_general_2024q1_x.csv", "unplanned_visits": "u", "timely_care": "t"}
    with pytest.raises(IntegrityError):
        staging.feeds_from_files(lines, chosen)
