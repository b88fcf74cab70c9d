"""Audits and findings agree with the expected-result SQL."""

from __future__ import annotations

import pytest

from carestar import jobs
from carestar.plans.expected_sql import expected_sql
from tests.conftest import assert_same_bag, data_dir, duckdb_rows, spark_rows

NAMES = [
    "quality_findings",
    "duplicate_facility_ids",
    "missing_required_fields",
    "overlong_values",
    "orphan_observations",
    "duplicate_observations",
    "text_variant_groups",
    "measure_profile",
    "score_value_dictionary",
    "end_date_dictionary",
    "calendar_from_data",
    "location_fanout_audit",
    "dropped_observation_audit",
    "integrity_report",
    "fact_date_orphans",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, folder, name):
    directory = data_dir(folder)
    actual = spark_rows(getattr(jobs, name)(spark, directory))
    expected = duckdb_rows(expected_sql(name), directory)
    assert_same_bag(actual, expected)
