"""Hand-derived results of the seven-hospital case, and the failure cases around it."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from carestar.operators.integrity import IntegrityError
from carestar.plans import analyses
from carestar.plans.star import QualityStar
from carestar.plans.warehouse import WAREHOUSE_TABLES, build_warehouse
from tests.golden import HOSPITALS, READMISSIONS, golden_feeds, replace

WORSE = "Underperforming (Worse than National)"
OTHER = "Standard / Better"


def star(spark, match="city_state", **kw):
    return QualityStar.from_feeds(golden_feeds(spark, **kw), match).validate()


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("match,readm,waits", [("city_state", 6, 6), ("exact", 4, 4)])
def test_fact_sizes(spark, match, readm, waits):
    s = star(spark, match)
    assert s.fact_readmissions().count() == readm
    assert s.fact_wait_times().count() == waits


def test_readmission_by_rating(spark):
    assert rows(analyses.readmission_by_rating(star(spark))) == [
        (5, 2, D("15.00"), D("13.00"), D("16.00")),
        (1, 1, D("15.50"), D("15.50"), D("15.50")),
    ]
    exact = rows(analyses.readmission_by_rating(star(spark, "exact")))
    assert exact[0][2] == D("14.50")


def test_er_wait_by_cohort_reverses_with_location_match(spark):
    assert rows(analyses.er_wait_by_cohort(star(spark))) == [(WORSE, 2, D("180.00")), (OTHER, 2, D("169.00"))]
    assert rows(analyses.er_wait_by_cohort(star(spark, "exact"))) == [(OTHER, 2, D("151.00")), (WORSE, 2, D("150.00"))]


def test_readmission_by_ownership(spark):
    assert rows(analyses.readmission_by_ownership(star(spark))) == [
        ("Private", 2, D("15.00"), D("13.00"), D("16.00")),
        ("Public", 1, D("15.50"), D("15.50"), D("15.50")),
    ]


def test_er_wait_by_hospital_type(spark):
    assert rows(analyses.er_wait_by_hospital_type(star(spark))) == [
        ("Acute", 2, D("190.50"), 200),
        ("Critical", 2, D("110.50"), 121),
    ]


def test_outliers_gap_and_counts(spark):
    out = [(r["facility_name"], r["readmission_score"]) for r in analyses.high_rating_outliers(star(spark)).collect()]
    assert out == [("Alder", D("16.00")), ("Alder", D("16.00")), ("Cedar", D("13.00"))]
    assert rows(analyses.rating_gap(analyses.readmission_by_rating(star(spark)))) == [
        (D("15.50"), D("15.00"), D("3.33"))
    ]
    assert rows(analyses.rating_gap(analyses.readmission_by_rating(star(spark, "exact")))) == [
        (D("15.50"), D("14.50"), D("6.90"))
    ]
    assert rows(analyses.outlier_count(star(spark))) == [(3, 2)]
    assert rows(analyses.outlier_count(star(spark, "exact"))) == [(2, 2)]


def test_cedar_gets_default_date_key(spark):
    keys = {r["facility_id"]: r["date_key"] for r in star(spark).fact_readmissions().collect()}
    assert keys["010003"] == 20240101


def _publish_fails(spark, feeds_kw):
    out = tempfile.mkdtemp(prefix="carestar-golden-")
    s = QualityStar.from_feeds(golden_feeds(spark, **feeds_kw))
    with pytest.raises(IntegrityError):
        build_warehouse(s, out)
    assert not any(os.path.exists(os.path.join(out, t)) for t in WAREHOUSE_TABLES)


def test_repeated_facility_fails_and_writes_nothing(spark):
    _publish_fails(spark, {"hospitals": HOSPITALS + [("010001 ", "Alder2", "Aton", "AA", "9", "N", "Acute",
                                                       "Private", "5")]})


def test_missing_name_fails(spark):
    _publish_fails(spark, {"hospitals": replace(HOSPITALS, 1, 1, None)})


def test_overlong_state_fails(spark):
    _publish_fails(spark, {"hospitals": replace(HOSPITALS, 1, 3, "AAAAAAAAAAA")})


def test_overlong_comparison_fails(spark):
    _publish_fails(spark, {"readmissions": replace(READMISSIONS, 0, 2, "x" * 101)})


def test_ownership_by_state(spark):
    # Alder (16.00) and Birch (15.50) count twice, Cedar (13.00) once: private 45/3, public 31/2, state 76/5
    got = {tuple(r) for r in analyses.ownership_by_state(star(spark)).collect()}
    assert got == {("AA", "Private", 2, D("15.00"), D("15.20")), ("AA", "Public", 1, D("15.50"), D("15.20"))}


def test_fact_date_outside_calendar_fails(spark):
    _publish_fails(spark, {"readmissions": replace(READMISSIONS, 0, 4, "01/01/2026")})


def test_dropped_row_outside_calendar_is_fine(spark):
    s = QualityStar.from_feeds(golden_feeds(spark, readmissions=replace(READMISSIONS, 3, 4, "01/01/2026")))
    s.validate()


def test_impossible_date_gets_default_key(spark):
    s = star(spark, readmissions=replace(READMISSIONS, 0, 4, "02/30/2024"))
    keys = {r["date_key"] for r in s.fact_readmissions().where("facility_id = '010001'").collect()}
    assert keys == {20240101}


def test_repeated_observation_stays(spark):
    s = star(spark, readmissions=READMISSIONS + [READMISSIONS[1]])
    assert s.fact_readmissions().where("facility_id = '010002'").count() == 4


def test_null_score_outlier_sorts_last(spark):
    s = star(spark, readmissions=replace(READMISSIONS, 0, 3, "Not Available"))
    out = [(r["facility_name"], r["readmission_score"]) for r in analyses.high_rating_outliers(s).collect()]
    assert out == [("Cedar", D("13.00")), ("Alder", None), ("Alder", None)]


def test_mean_overflow_fails(spark):
    s = star(spark, readmissions=replace(READMISSIONS, 1, 3, "1000.00"))
    with pytest.raises(SparkRuntimeException, match="does not fit decimal"):
        analyses.readmission_by_rating(s).collect()
    with pytest.raises(SparkRuntimeException, match="does not fit decimal"):
        analyses.readmission_by_ownership(s).collect()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(SparkRuntimeException, match="does not fit decimal"):
            analyses.readmission_by_rating(s).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_spelling_variants_change_nothing(spark):
    s = star(spark, hospitals=replace(HOSPITALS, 1, 2, "ATON "))
    assert rows(analyses.readmission_by_rating(s)) == rows(analyses.readmission_by_rating(star(spark)))
    assert rows(analyses.er_wait_by_cohort(s)) == rows(analyses.er_wait_by_cohort(star(spark)))


@pytest.mark.parametrize("match", ["city_state", "exact"])
def test_stored_fact_refers_to_every_dimension_by_key(spark, match):
    s = star(spark, match)
    w = build_warehouse(s, tempfile.mkdtemp(prefix="carestar-keys-"))
    fact = w.read(spark, "fact_hospital_quality")
    described = {
        "dim_hospital": ("hospital_key", ["facility_id"]),
        "dim_location": ("location_key", ["city", "state", "zip_code", "county"]),
        "dim_ownership": ("ownership_key", ["hospital_type", "ownership_type"]),
        "dim_measure": ("measure_key", ["measure_id"]),
        "dim_date": ("date_key", []),
    }
    for table, (key, columns) in described.items():
        joined = fact.select(key, *columns).join(w.read(spark, table).select(key, *[F.col(c).alias(f"d_{c}") for c in columns]), key)
        assert joined.count() == fact.count() > 0
        for c in columns:
            assert joined.where(~F.col(c).eqNullSafe(F.col(f"d_{c}"))).count() == 0
    by_rating = analyses.readmission_by_rating_from_fact(fact, w.read(spark, "dim_hospital"))
    assert rows(by_rating) == [
        (5, 2, D("15.00") if match == "city_state" else D("14.50"), D("13.00"), D("16.00")),
        (1, 1, D("15.50"), D("15.50"), D("15.50")),
    ]


def test_observation_table_ignores_hospital_key_problems(spark):
    from carestar.plans.warehouse import build_warehouse as build

    hospitals = HOSPITALS + [HOSPITALS[0]]
    s = QualityStar.from_feeds(golden_feeds(spark, hospitals=hospitals))
    w = build(s, tempfile.mkdtemp(prefix="carestar-ods-"), ["ods_readmissions"])
    assert w.read(spark, "ods_readmissions").count() == 7
    with pytest.raises(IntegrityError):
        build(s, tempfile.mkdtemp(prefix="carestar-ods-"), ["ods_hospitals"])
