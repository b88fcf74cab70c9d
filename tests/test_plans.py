"""Physical plans stay on the JVM, avoid pairwise products and prune columns at the scan."""

from __future__ import annotations

import pytest

from carestar import jobs
from tests.conftest import data_dir

JOBS = [
    "readmission_by_rating",
    "readmission_by_ownership",
    "er_wait_by_hospital_type",
    "er_wait_by_cohort",
    "high_rating_outliers",
    "hospital_scorecard",
    "readmission_by_quarter",
    "measure_profile",
    "integrity_report",
    "graph_match",
    "stage_hospitals",
    "malformed_feed_lines",
]

FORBIDDEN = ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_pairwise_products(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    text = plan_text(df)
    for node in FORBIDDEN:
        assert node not in text, f"{name} plan contains {node}"


def test_observation_scan_reads_only_needed_columns(spark):
    df = jobs.readmission_by_rating(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "unplanned_visits" in line]
    assert scans
    for line in scans:
        assert "address" not in line and "telephone_number" not in line and "measure_name" not in line


def test_observations_are_reduced_before_the_first_shuffle(spark):
    df = jobs.readmission_by_rating(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    # the per-facility aggregate sits directly on the observation scan side
    assert "Aggregate [fac_f" in text
