"""Approximate queries stay within their stated error of exact, brute-force answers."""

from __future__ import annotations

import math

import pytest

from carestar import jobs
from carestar.plans.expected_sql import quality_fact_prefix
from tests.conftest import data_dir, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_hospitals_by_rating(spark, folder):
    directory = data_dir(folder)
    exact = {r[0]: r for r in jobs.readmission_by_rating(spark, directory).collect()}
    approx = {r[0]: r for r in jobs.approx_hospitals_by_rating(spark, directory).collect()}
    assert approx.keys() == exact.keys()
    for rating, row in approx.items():
        assert abs(row["approx_total_hospitals"] - exact[rating]["total_hospitals"]) <= 0.05 * exact[rating][
            "total_hospitals"
        ]
        assert tuple(row)[2:] == tuple(exact[rating])[2:]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_wait_quantiles_rank_error(spark, folder):
    directory = data_dir(folder)
    values = duckdb_rows(
        quality_fact_prefix()
        + "\nSELECT lower(rtrim(hospital_type)), list(integer_score ORDER BY integer_score) "
        "FROM fact_wait WHERE integer_score IS NOT NULL GROUP BY 1",
        directory,
    )
    by_type = {k: v for k, v in values}
    got = jobs.approx_wait_quantiles(spark, directory).collect()
    assert len(got) == len(by_type)
    for r in got:
        sorted_values = by_type[r["hospital_type"].rstrip().lower()]
        n = len(sorted_values)
        assert r["rows"] == n
        for q, v in [(0.5, r["approx_median"]), (0.9, r["approx_p90"])]:
            target = math.ceil(q * n)
            low = sum(1 for x in sorted_values if x < v) + 1
            high = sum(1 for x in sorted_values if x <= v)
            assert low <= high, "value must occur in the group"
            assert low - 0.01 * n <= target <= high + 0.01 * n
