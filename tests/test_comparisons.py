"""Hospital comparisons, correlations and the dashboard summary."""

from __future__ import annotations

import math
import random
from decimal import Decimal as D

import numpy as np
import pytest

from carestar import jobs
from carestar.operators.ranks import with_average_rank
from carestar.plans import analyses, comparisons
from carestar.plans.expected_sql import expected_sql
from carestar.plans.star import QualityStar
from tests.conftest import assert_same_bag, data_dir, duckdb_rows, spark_rows
from tests.golden import golden_feeds


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["dashboard_summary", "readmission_vs_wait_by_hospital"])
def test_matches_expected_sql(spark, folder, name):
    actual = spark_rows(getattr(jobs, name)(spark, data_dir(folder)))
    assert_same_bag(actual, duckdb_rows(expected_sql(name), data_dir(folder)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_correlations_match_expected_sql(spark, folder):
    found = {r[0]: tuple(r[1:]) for r in jobs.quality_correlations(spark, data_dir(folder)).collect()}
    expected = {r[0]: r[1:] for r in duckdb_rows(expected_sql("quality_correlations"), data_dir(folder))}
    assert found.keys() == expected.keys()
    for pair, values in expected.items():
        assert found[pair] == pytest.approx(values, rel=1e-9)


def test_average_ranks_share_ties(spark):
    rng = random.Random(2)
    rows = [(g, float(rng.choice([1, 2, 2, 3, rng.random(), -7]))) for g in "ab" for _ in range(400)] + [("c", 5.0)]
    found = with_average_rank(spark.createDataFrame(rows, "g string, v double").repartition(5), "g", "v", "r", slices=7)
    want = []
    for g, v in rows:
        others = [x for h, x in rows if h == g]
        want.append((g, v, sum(x < v for x in others) + (sum(x == v for x in others) + 1) / 2))
    assert sorted(tuple(r) for r in found.select("g", "v", "r").collect()) == sorted(want)


def correlations(spark, **feeds):
    star = QualityStar.from_feeds(golden_feeds(spark, **feeds))
    return {r["pair"]: tuple(r)[1:] for r in comparisons.quality_correlations(star).collect()}


def test_correlations_by_hand(spark):
    # hospitals in the fact: Alder 5, 16.00, 200; Birch 1, 15.50, 181; Cedar 5, 13.00, 100; Fir unrated, 121 minutes
    found = correlations(spark)
    # ratings 5, 1, 5 against scores 16, 15.5, 13: covariance -8/3, variances 32/3 and 31/6, each times 3
    assert found["rating_vs_readmission"][:2] == pytest.approx((3, -8 / 3 / math.sqrt(32 / 3 * 31 / 6)))
    assert found["readmission_vs_wait"][0] == 3 and found["readmission_vs_wait"][2] == pytest.approx(1.0)
    # ranks: ratings 2.5, 1, 2.5 against scores 3, 2, 1
    assert found["rating_vs_readmission"][2] == pytest.approx(0.0)


def test_correlations_without_variance(spark):
    same = [("010001", "Hybrid_HWR", None, "15.00", None), ("010002", "Hybrid_HWR", None, "15.0", None)]
    found = correlations(spark, readmissions=same, waits=[("010001", "OP_18b", "200", None)])
    assert found == {"rating_vs_readmission": (2, None, None), "rating_vs_wait": (1, None, None),
                     "readmission_vs_wait": (1, None, None)}
    assert correlations(spark, readmissions=[], waits=[])["rating_vs_wait"] == (0, None, None)


def test_readmission_vs_wait_by_hand(spark):
    star = QualityStar.from_feeds(golden_feeds(spark))
    found = {r["facility_name"]: tuple(r)[2:] for r in comparisons.readmission_vs_wait(star).collect()}
    assert found == {
        "Alder": (D("1.0000"), D("16.00"), D("200.00")),
        "Birch": (D("0.0000"), D("15.50"), D("181.00")),
        "Cedar": (D("1.0000"), D("13.00"), D("100.00")),
        "Fir": (D("0.0000"), None, D("121.00")),
    }


def test_expected_scores_solve_the_least_squares(spark):
    star = jobs.quality_star(spark, data_dir("sf0.01"), waits=False)
    found = {r["facility_id"]: r for r in jobs.expected_readmission(spark, data_dir("sf0.01")).collect()}
    states = {r[0]: r[1] for r in star.hospital_locations.groupBy("fac_f").agg({"state": "min"}).collect()}
    hospitals = [r for r in star.hospital_profile.collect() if r["facility_id"] in found]
    assert len(hospitals) == len(found) > 50
    keys = [(r["overall_rating"], ("t", r["hospital_type"].rstrip(" ").lower()), ("o", r["ownership_type"].rstrip(" ").lower()),
             ("s", states[r["fac_f"]].rstrip(" ").lower())) for r in hospitals]
    columns = sorted({k for row in keys for k in row}, key=repr)
    design = np.array([[1.0, *[k in row for k in columns]] for row in keys])
    observed = np.array([found[r["facility_id"]]["observed_score"] for r in hospitals])
    fitted = design @ np.linalg.lstsq(design, observed, rcond=None)[0]
    assert [found[r["facility_id"]]["expected_score"] for r in hospitals] == pytest.approx(fitted.tolist(), abs=1e-8)
    # what is left adds up to nothing within every category
    assert np.abs(design.T @ (observed - fitted)).max() < 1e-7


def test_summary_gives_the_means_of_the_analyses(spark):
    summary = jobs.dashboard_summary(spark, data_dir("sf0.01"))
    star = jobs.quality_star(spark, data_dir("sf0.01"))

    def means(measure, by):
        rows = summary.where((summary["measure_id"] == measure) & summary["scored_rows"].__gt__(0)).groupBy(by).sum("score_sum", "scored_rows")
        return {r[0]: round(float(r[1]) / r[2], 2) for r in rows.collect() if r[0] is not None}

    ratings = {r["overall_rating"]: float(r["avg_readmission_score"]) for r in analyses.readmission_by_rating(star).collect()}
    assert means("Hybrid_HWR", "overall_rating") == pytest.approx(ratings, abs=0.011)
    types = {r["hospital_type"]: float(r["avg_er_wait_time_minutes"]) for r in analyses.er_wait_by_hospital_type(star).collect()}
    assert means("OP_18b", "hospital_type") == pytest.approx(types, abs=0.011)
