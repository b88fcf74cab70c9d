"""Staging delivered CSV files into the three text feeds.

``stage`` parses every file of a feed once (first delivery), rejects files
with a malformed line as a whole and binds fields by position. The ingest
report lists each file with its deliveries, status and row counts. The file
build stages one chosen file per feed and runs the regular warehouse build
on the staged rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.operators.integrity import IntegrityError
from carestar.operators.tables import write_table
from carestar.sources.feed_lines import (
    FEED_LINES_SCHEMA,
    accepted_lines,
    feed_of,
    malformed_lines,
    parsed_lines,
    staged_feed,
)
from carestar.sources.feeds import FEED_COLUMNS, Feeds

STAGED_TABLES = {
    "hospital_general": "stg_hospital",
    "unplanned_visits": "stg_readmission",
    "timely_care": "stg_timely_care",
}


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEED_LINES_SCHEMA).parquet(path)


def stage(feed_files: DataFrame, feed: str) -> DataFrame:
    """The staged text feed of one feed over all delivered files."""
    return staged_feed(parsed_lines(feed_files.where(feed_of("file_name") == feed)), feed)


def malformed_feed_lines(feed_files: DataFrame) -> DataFrame:
    return malformed_lines(parsed_lines(feed_files))


def ingest_report(feed_files: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One row per file name: feed, deliveries, first arrival, status, staged rows and malformed lines."""
    parsed = parsed if parsed is not None else parsed_lines(feed_files)
    # per delivery first (combined map-side), then per file: no distinct aggregate over lines
    deliveries = feed_files.where(feed_of("file_name").isNotNull()).groupBy("file_name", "delivery_id").agg(
        F.min("delivered_at").alias("delivered_at")
    )
    files = deliveries.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
    )
    bad = malformed_lines(parsed).groupBy("file_name").agg(F.count(F.lit(1)).alias("bad_lines"))
    rows = accepted_lines(parsed).groupBy("file_name").agg(F.count(F.lit(1)).alias("data_rows"))
    report = files.join(bad, "file_name", "left").join(rows, "file_name", "left")
    return report.select(
        "file_name",
        feed_of("file_name").alias("feed"),
        "deliveries",
        "first_delivered_at",
        F.when(F.col("bad_lines") > 0, F.lit("rejected")).otherwise(F.lit("loaded")).alias("status"),
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
    )


def write_staged_feeds(feed_files: DataFrame, out_dir: str, parsed: DataFrame | None = None,
                       report: bool = False) -> dict[str, str]:
    """Write the three staged feeds (and optionally the ingest report) concurrently; returns their paths."""
    parsed = parsed if parsed is not None else parsed_lines(feed_files)
    root = out_dir.rstrip("/")
    outputs = {feed: (f"{root}/{table}", staged_feed(parsed, feed)) for feed, table in STAGED_TABLES.items()}
    if report:
        outputs["report"] = (f"{root}/ingest_report", ingest_report(feed_files, parsed))
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        futures = [pool.submit(write_table, df, path) for path, df in outputs.values()]
        for f in futures:
            f.result()
    return {name: path for name, (path, _) in outputs.items()}


def ingest(spark: SparkSession, feed_files: DataFrame, out_dir: str) -> DataFrame:
    """Stage every delivered file into the three feeds, write the per-file report and return it.

    The parsed lines feed three staged tables and the report, so they are kept
    (memory, spilling to disk) while those four are written, then released.
    """
    parsed = parsed_lines(feed_files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        paths = write_staged_feeds(feed_files, out_dir, parsed, report=True)
    finally:
        parsed.unpersist()
    return spark.read.parquet(paths["report"])


def latest_loadable_files(feed_files: DataFrame) -> dict[str, str]:
    """Per feed, the most recently delivered file name that stages without malformed lines.

    The result has at most one row per feed, so collecting it is bounded.
    """
    report = ingest_report(feed_files).where(F.col("status") == "loaded")
    ranked = report.groupBy("feed").agg(
        F.max_by("file_name", F.struct("first_delivered_at", "file_name")).alias("file_name")
    )
    return {r["feed"]: r["file_name"] for r in ranked.collect()}


def feeds_from_files(feed_files: DataFrame, chosen: dict[str, str]) -> Feeds:
    """Stage one chosen file per feed; fails when a chosen file is missing or rejected."""
    missing = [f for f in FEED_COLUMNS if f not in chosen]
    if missing:
        raise ValueError(f"no file chosen for feeds {missing}")
    names = list(chosen.values())
    selected = feed_files.where(F.col("file_name").isin(names))
    parsed = parsed_lines(selected)
    found = {
        r["file_name"]: r["bad_lines"]
        for r in ingest_report(selected).select("file_name", "bad_lines").collect()
    }
    for feed, name in chosen.items():
        if name not in found:
            raise IntegrityError(f"file {name!r} for feed {feed} was never delivered")
        if found[name]:
            raise IntegrityError(f"file {name!r} for feed {feed} has {found[name]} malformed lines")
    frames = {}
    for feed, name in chosen.items():
        rows = staged_feed(parsed.where(F.col("file_name") == name), feed)
        frames[feed] = rows.select(*FEED_COLUMNS[feed])
    return Feeds(frames["hospital_general"], frames["unplanned_visits"], frames["timely_care"])
