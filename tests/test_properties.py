"""Laws of the star: fan-out weights, reaching hospitals, dense keys and partitioning independence."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from carestar.operators.keys import number_rows
from carestar.operators.tables import TransientFolder
from carestar.plans import analyses
from carestar.plans.star import QualityStar
from carestar.sources.feeds import Feeds
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feeds(request, spark):
    return Feeds.from_dir(spark, data_dir(request.param))


@pytest.mark.parametrize("match", ["city_state", "exact"])
def test_reaching_hospitals_equal_the_profile(feeds, match):
    star = QualityStar.from_feeds(feeds, match)
    a = {r[0] for r in star.hospital_profile.select("fac_f").collect()}
    b = {r[0] for r in star.reaching_hospitals().collect()}
    assert a == b


@pytest.mark.parametrize("match", ["city_state", "exact"])
def test_fact_rows_equal_observations_times_fan_out(feeds, match):
    star = QualityStar.from_feeds(feeds, match)
    weighted = (
        star.readmission_obs().join(star.hospital_profile, "fac_f").agg(F.sum("fan_out")).collect()[0][0]
    )
    assert star.fact_readmissions().count() == weighted
    if match == "exact":
        assert star.hospital_profile.where("fan_out <> 1").count() == 0


def test_results_do_not_depend_on_partitioning(spark, feeds):
    shuffled = Feeds(
        feeds.hospital_general.repartition(7),
        feeds.unplanned_visits.repartition(5),
        feeds.timely_care.repartition(3),
    )
    for build in (analyses.readmission_by_rating, analyses.er_wait_by_cohort, analyses.hospital_scorecard):
        a = sorted(map(tuple, build(QualityStar.from_feeds(feeds)).collect()), key=repr)
        b = sorted(map(tuple, build(QualityStar.from_feeds(shuffled)).collect()), key=repr)
        assert a == b


@pytest.mark.parametrize("chunk_rows", [1_000_000, 7])
def test_keys_are_dense_and_repeatable(spark, chunk_rows):
    # many identical rows: groups of copies are split into chunks and spread
    df = spark.range(5000).select((F.col("id") % 3).alias("a"), F.lit("x").alias("b")).repartition(6)
    with TransientFolder(spark, tempfile.mkdtemp(prefix="carestar-keys-")) as tmp:
        first = number_rows(df, "k", tmp.path("one"), chunk_rows=chunk_rows).collect()
        second = number_rows(df.repartition(2), "k", tmp.path("two"), chunk_rows=chunk_rows).collect()
    keys = sorted(r["k"] for r in first)
    assert keys == list(range(1, 5001))
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    # content order: all a=0 rows first
    assert {r["a"] for r in first if r["k"] <= 1667} == {0}
    assert sum(1 for r in first if r["a"] == 0) == 1667


def test_keys_with_nulls_and_a_dominant_copy_group(spark):
    rows = [(None, "b")] * 40 + [("a", None)] * 3 + [("a", "b")] * 2 + [(None, None)]
    df = spark.createDataFrame(rows, "x string, y string")
    with TransientFolder(spark, tempfile.mkdtemp(prefix="carestar-keys-")) as tmp:
        got = sorted((r["k"], r["x"], r["y"]) for r in number_rows(df, "k", tmp.path("t"), chunk_rows=4).collect())
    assert [k for k, _, _ in got] == list(range(1, 47))
    assert got[0][1:] == (None, None)
    assert {g[1:] for g in got[1:41]} == {(None, "b")}


def test_analyses_from_a_published_warehouse_match_the_feeds(spark):
    from carestar.plans.warehouse import build_warehouse, drop_views, register_views, star_from_warehouse

    feeds = Feeds.from_dir(spark, data_dir("odd"))
    star = QualityStar.from_feeds(feeds)
    built = build_warehouse(star, tempfile.mkdtemp(prefix="carestar-wh-"))
    stored = star_from_warehouse(spark, built)
    for build in (analyses.readmission_by_rating, analyses.er_wait_by_cohort, analyses.high_rating_outliers):
        a = sorted(map(tuple, build(star).collect()), key=repr)
        b = sorted(map(tuple, build(stored).collect()), key=repr)
        assert a == b
    names = register_views(spark, built)
    by_sql = spark.sql(
        "SELECT measure_id, count(*) FROM fact_hospital_quality GROUP BY measure_id"
    ).collect()
    assert sum(r[1] for r in by_sql) == built.read(spark, "fact_hospital_quality").count()
    drop_views(spark, names)
    assert not spark.catalog.tableExists("fact_hospital_quality")


def test_results_do_not_depend_on_broadcasting(spark, feeds):
    """With broadcasts disabled every join is a sort-merge join, as for large hospital tables."""
    builds = (analyses.readmission_by_rating, analyses.er_wait_by_cohort, analyses.high_rating_outliers,
              analyses.readmission_by_quarter)
    expected = [sorted(map(tuple, b(QualityStar.from_feeds(feeds)).collect()), key=repr) for b in builds]
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        actual = [sorted(map(tuple, b(QualityStar.from_feeds(feeds)).collect()), key=repr) for b in builds]
        plan = analyses.readmission_by_rating(QualityStar.from_feeds(feeds))._jdf.queryExecution().executedPlan()
        assert "SortMergeJoin" in plan.toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert actual == expected


def test_transient_folder_removes_only_itself(spark):
    import os

    parent = tempfile.mkdtemp(prefix="carestar-parent-")
    keep = os.path.join(parent, "keep.txt")
    with open(keep, "w") as fh:
        fh.write("shared data, not ours")
    with TransientFolder(spark, parent) as tmp:
        spark.range(10).write.parquet(tmp.path("t"))
        assert os.path.isdir(tmp.root.removeprefix("file:"))
    assert not os.path.exists(tmp.root.removeprefix("file:"))
    assert os.path.exists(keep)


def test_recommended_conf_sizes_partitions():
    from carestar.session import recommended_conf

    small = recommended_conf(cores=16, input_bytes=1 << 20)
    large = recommended_conf(cores=8000, input_bytes=100 * (1 << 40))
    assert int(small["spark.sql.shuffle.partitions"]) == 32
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * (1 << 40) // (256 << 20)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_splitting_hot_facilities_changes_no_row(spark, feeds):
    """With a tiny threshold every facility is hot and spread over salts; the fact stays the same bag."""
    # repeated rows make groups of copies larger than the chunk size
    copies = feeds.unplanned_visits.limit(50).withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(9)))).drop("_k")
    feeds = Feeds(feeds.hospital_general, feeds.unplanned_visits.unionByName(copies), feeds.timely_care)
    normal = QualityStar.from_feeds(feeds)
    split = QualityStar.from_feeds(feeds, hot_rows=3)
    for build in (lambda s: s.fact_readmissions(), lambda s: s.fact_wait_times(), analyses.high_rating_outliers):
        a = sorted(map(tuple, build(normal).collect()), key=repr)
        b = sorted(map(tuple, build(split).collect()), key=repr)
        assert a == b
    text = split.fact_readmissions()._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in text


def test_keys_from_counted_rows_equal_keys_from_expanded_rows(spark):
    counted = spark.createDataFrame([("a", 3), ("b", 1), ("a", 2), (None, 4)], "x string, n bigint")
    expanded = counted.select("x", F.explode(F.sequence(F.lit(1).cast("bigint"), "n")).alias("_k")).drop("_k")
    with TransientFolder(spark, tempfile.mkdtemp(prefix="carestar-keys-")) as tmp:
        a = sorted(map(tuple, number_rows(counted, "k", tmp.path("a"), chunk_rows=2, copies="n").collect()))
        b = sorted(map(tuple, number_rows(expanded, "k", tmp.path("b"), chunk_rows=2).collect()))
    assert a == b
    assert [k for k, _ in a] == list(range(1, 11))
