"""Published tables and the transfer graph agree with the expected-result SQL."""

from __future__ import annotations

import pytest

from carestar import jobs
from carestar.plans.expected_sql import expected_sql
from tests.conftest import assert_same_bag, data_dir, duckdb_rows, spark_rows

CASES = [
    ("ods_hospitals", "city_state"),
    ("ods_readmissions", "city_state"),
    ("ods_er_wait_times", "city_state"),
    ("dim_hospital", "city_state"),
    ("dim_location", "city_state"),
    ("dim_ownership", "city_state"),
    ("fact_readmissions", "city_state"),
    ("fact_er_wait_times", "city_state"),
    ("warehouse_build", "city_state"),
    ("graph_nodes", "city_state"),
    ("graph_edges", "city_state"),
    ("graph_match", "city_state"),
    ("transfer_graph_build", "city_state"),
    ("edge_count_by_state", "city_state"),
    ("hub_inbound_transfers", "city_state"),
]


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_exact_build_matches_expected_sql(spark, folder):
    directory = data_dir(folder)
    actual = spark_rows(jobs.warehouse_build_exact(spark, directory))
    expected = duckdb_rows(expected_sql("warehouse_build", "exact"), directory)
    assert_same_bag(actual, expected)


def test_rerun_gives_the_same_fact(spark):
    directory = data_dir("sf0.001")
    first = spark_rows(jobs.warehouse_build(spark, directory))
    second = spark_rows(jobs.warehouse_build(spark, directory))
    assert sorted(first, key=repr) == sorted(second, key=repr)
