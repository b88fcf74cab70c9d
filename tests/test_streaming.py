"""Streaming jobs: results after a stop and restart equal the batch answers, without repeats."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from carestar import jobs
from carestar.plans.expected_sql import expected_sql
from carestar.plans.star import QualityStar
from carestar.sources.feed_lines import FEED_LINES_SCHEMA
from carestar.sources.feeds import READMISSION_COLUMNS, TIMELY_CARE_COLUMNS, Feeds, feed_schema
from carestar.streaming import feed_load, results
from carestar.streaming.sources import parquet_stream
from tests.conftest import assert_same_bag, data_dir, duckdb_rows, spark_rows


def _land(table, key, landing: str, parts: list) -> None:
    """Write the rows of each group of key values as one file, in the given order."""
    for i, values in enumerate(parts):
        chunk = table.filter(pc.is_in(table[key], value_set=pa.array(values)))
        pq.write_table(chunk, os.path.join(landing, f"part-{i:05d}.parquet"))
        mtime = 1_700_000_000 + i
        os.utime(os.path.join(landing, f"part-{i:05d}.parquet"), (mtime, mtime))


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_incremental_feed_load_matches_expected_sql(spark, folder):
    directory = data_dir(folder)
    actual = spark_rows(jobs.incremental_feed_load(spark, directory))
    expected = duckdb_rows(expected_sql("incremental_feed_load"), directory)
    assert_same_bag(actual, expected)


def test_incremental_feed_load_survives_restart(spark):
    directory = data_dir("odd")
    table = pq.read_table(os.path.join(directory, "feed_files.parquet"))
    order = (
        table.group_by("delivery_id").aggregate([("delivered_at", "min")]).sort_by("delivered_at_min")
    )["delivery_id"].to_pylist()
    landing = tempfile.mkdtemp(prefix="carestar-landing-")
    out = tempfile.mkdtemp(prefix="carestar-load-")
    half = len(order) // 2
    _land(table, "delivery_id", landing, [[d] for d in order[:half]])
    source = parquet_stream(spark, landing, FEED_LINES_SCHEMA, max_files_per_trigger=2)
    feed_load.start_feed_load(source, out + "/output", out + "/checkpoint").awaitTermination()
    # later deliveries arrive after the stop; the job restarts from its checkpoint
    for i, d in enumerate(order[half:], start=half):
        chunk = table.filter(pc.equal(table["delivery_id"], d))
        pq.write_table(chunk, os.path.join(landing, f"part-{i:05d}.parquet"))
    source = parquet_stream(spark, landing, FEED_LINES_SCHEMA, max_files_per_trigger=3)
    feed_load.start_feed_load(source, out + "/output", out + "/checkpoint").awaitTermination()
    actual = spark_rows(feed_load.loaded_feed_rows(spark, out + "/output"))
    expected = duckdb_rows(expected_sql("incremental_feed_load"), directory)
    assert_same_bag(actual, expected)


def _split_rows(directory: str, name: str, landing: str, pieces: int, start: int, stop: int) -> None:
    table = pq.read_table(os.path.join(directory, f"{name}.parquet"))
    size = (table.num_rows + pieces - 1) // pieces
    for i in range(start, stop):
        pq.write_table(table.slice(i * size, size), os.path.join(landing, f"part-{i:05d}.parquet"))


def test_wait_by_type_stream_survives_restart(spark):
    directory = data_dir("odd")
    star = QualityStar.from_feeds(Feeds.from_dir(spark, directory)).validate(readmissions=False, waits=False)
    landing = tempfile.mkdtemp(prefix="carestar-landing-")
    out = tempfile.mkdtemp(prefix="carestar-waits-")
    schema = feed_schema(TIMELY_CARE_COLUMNS)
    _split_rows(directory, "timely_care", landing, 6, 0, 3)
    source = parquet_stream(spark, landing, schema, max_files_per_trigger=1)
    results.start_wait_by_type(star, source, out + "/result", out + "/checkpoint").awaitTermination()
    _split_rows(directory, "timely_care", landing, 6, 3, 6)
    source = parquet_stream(spark, landing, schema, max_files_per_trigger=2)
    results.start_wait_by_type(star, source, out + "/result", out + "/checkpoint").awaitTermination()
    actual = spark_rows(results.read_result(spark, out + "/result"))
    expected = duckdb_rows(expected_sql("er_wait_by_hospital_type"), directory)
    assert_same_bag(actual, expected)


def test_outlier_alert_stream_survives_restart(spark):
    directory = data_dir("odd")
    star = QualityStar.from_feeds(Feeds.from_dir(spark, directory)).validate(readmissions=False, waits=False)
    landing = tempfile.mkdtemp(prefix="carestar-landing-")
    out = tempfile.mkdtemp(prefix="carestar-alerts-")
    schema = feed_schema(READMISSION_COLUMNS)
    _split_rows(directory, "unplanned_visits", landing, 5, 0, 2)
    source = parquet_stream(spark, landing, schema, max_files_per_trigger=1)
    results.start_outlier_alerts(star, source, out + "/alerts", out + "/checkpoint").awaitTermination()
    _split_rows(directory, "unplanned_visits", landing, 5, 2, 5)
    source = parquet_stream(spark, landing, schema, max_files_per_trigger=2)
    results.start_outlier_alerts(star, source, out + "/alerts", out + "/checkpoint").awaitTermination()
    actual = spark_rows(results.read_result(spark, out + "/alerts"))
    expected = duckdb_rows(expected_sql("high_rating_outliers"), directory)
    assert_same_bag(actual, expected)


@pytest.mark.parametrize("name,body", [("stream_er_wait_by_hospital_type", "er_wait_by_hospital_type"),
                                       ("stream_outlier_alerts", "high_rating_outliers")])
def test_registered_stream_jobs_match_batch(spark, name, body):
    directory = data_dir("sf0.01")
    actual = spark_rows(getattr(jobs, name)(spark, directory))
    expected = duckdb_rows(expected_sql(body), directory)
    assert_same_bag(actual, expected)


def test_missing_snapshot_of_seen_files_fails(spark):
    from carestar.streaming.feed_load import FeedLoader

    table = spark.read.parquet(os.path.join(data_dir("sf0.001"), "feed_files.parquet"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        FeedLoader(tempfile.mkdtemp(prefix="carestar-snapshot-"))(table, 3)


def test_replayed_batch_is_idempotent_and_redeliveries_add_nothing(spark):
    from carestar.streaming.feed_load import FeedLoader

    table = spark.read.parquet(os.path.join(data_dir("sf0.001"), "feed_files.parquet"))
    deliveries = [r[0] for r in table.select("delivery_id").distinct().orderBy("delivery_id").collect()]
    first, rest = deliveries[: len(deliveries) // 2], deliveries[len(deliveries) // 2:]
    out = tempfile.mkdtemp(prefix="carestar-replay-")
    loader = FeedLoader(out)
    batch0 = table.where(table.delivery_id.isin(first))
    loader(batch0, 0)
    loader(batch0, 0)  # replay after a failure before the batch was committed
    loader(table.where(table.delivery_id.isin(rest)), 1)
    loader(table, 2)  # every file delivered again later
    loaded = spark_rows(feed_load.loaded_feed_rows(spark, out))
    expected = duckdb_rows(expected_sql("incremental_feed_load"), data_dir("sf0.001"))
    assert_same_bag(loaded, expected)
