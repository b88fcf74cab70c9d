"""Keeping the warehouse current as quarterly feed files arrive.

Each refresh stages the files that no earlier one took in, keeps the newest row of every hospital
and publishes all warehouse tables, together with the list of deliveries taken in, as one
release. So a stopped or failed run neither publishes nor loses anything: the next one takes
in the same deliveries again. A newer hospital row also changes facts of earlier observations;
that is why facts are rebuilt from all staged observations, without parsing their files again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions import fold
from carestar.operators.keys import number_as_written
from carestar.operators.releases import NewRelease, Releases
from carestar.operators.tables import write_table
from carestar.plans import staging
from carestar.plans.star import QualityStar
from carestar.plans.warehouse import Warehouse, build_warehouse, published, star_from_warehouse
from carestar.sources.feeds import FEED_COLUMNS, Feeds, read_feed

# Deliveries taken in so far, and the release that staged their file (NULL for files known before).
TAKEN_SCHEMA = "delivery_id bigint, file_name string, delivered_at timestamp_ntz, staged_in string"
STAGED_SCHEMA = "file_name string, line_no int"


def file_quarter() -> Column:
    """Year and quarter in a feed file's name, such as 2024q1."""
    return F.regexp_extract("file_name", r"_([0-9]{4}q[1-4])_", 1)


def delivery_order() -> Column:
    """Sort key of staged rows from oldest to newest: quarter, first arrival, name and line of their file."""
    return F.struct(file_quarter().alias("quarter"), "first_delivered_at", "file_name", "line_no")


def newest_hospitals(rows: DataFrame) -> DataFrame:
    """One row per facility (ignoring case and trailing spaces), taken whole from the newest file that lists it."""
    columns = FEED_COLUMNS["hospital_general"]
    newest = rows.groupBy(fold("facility_id").alias("_facility")).agg(
        F.max_by(F.struct(*columns), delivery_order()).alias("row")
    )
    return newest.select("row.*")


class FeedHistory:
    """Everything that the releases under one root have taken in."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.releases = spark, Releases(spark, root)

    def has_new(self, feed_files: DataFrame) -> bool:
        """Whether ``feed_files`` holds a delivery that no release has taken in."""
        return not feed_files.join(self.taken(), "delivery_id", "left_anti").isEmpty()

    def take_in(self, feed_files: DataFrame, release: NewRelease) -> DataFrame:
        """Stage the files that no earlier release has, and list all deliveries taken in up to ``release``.

        A file name is staged once; delivering it again only adds to the list.
        """
        before = self.taken()
        deliveries = feed_files.groupBy("delivery_id", "file_name").agg(F.min("delivered_at").alias("delivered_at"))
        new = deliveries.join(before.select("delivery_id"), "delivery_id", "left_anti")
        known = before.select("file_name", F.lit(True).alias("known")).distinct()
        staged_in = F.when(F.col("known").isNull(), F.lit(release.name)).alias("staged_in")
        marked = new.join(known, "file_name", "left").select("delivery_id", "file_name", "delivered_at", staged_in)
        write_table(before.unionByName(marked), f"{release.path}/taken_deliveries")
        taken = self.taken(release.path)
        fresh = taken.where(F.col("staged_in") == release.name).select("delivery_id")
        staging.ingest(self.spark, feed_files.join(fresh, "delivery_id", "left_semi"), release.beside("staged"))
        return taken

    def taken(self, release: str | None = None) -> DataFrame:
        """Deliveries taken in up to a release (default: the newest)."""
        folder = release or self.releases.latest()
        if folder is None:
            return self.spark.createDataFrame([], TAKEN_SCHEMA)
        return self.spark.read.schema(TAKEN_SCHEMA).parquet(f"{folder}/taken_deliveries")

    def staged(self, feed: str, taken: DataFrame) -> DataFrame:
        """Staged text rows of one feed from all files among ``taken``, with file name and line number."""
        # one short name per run that staged files
        runs = [r[0] for r in taken.where("staged_in is not null").select("staged_in").distinct().collect()]
        schema = STAGED_SCHEMA + "".join(f", {c} string" for c in FEED_COLUMNS[feed])
        folders = [f"{self.releases.root}/staged/{run}/{staging.STAGED_TABLES[feed]}" for run in sorted(runs)]
        return self.spark.read.schema(schema).parquet(*folders) if runs else self.spark.createDataFrame([], schema)

    def dated(self, feed: str, taken: DataFrame) -> DataFrame:
        """``staged`` rows with the first arrival of their file."""
        arrivals = taken.groupBy("file_name").agg(F.min("delivered_at").alias("first_delivered_at"))
        return self.staged(feed, taken).join(arrivals, "file_name")


def refresh(
    spark: SparkSession,
    feed_files: DataFrame,
    root: str,
    label: str = "",
    reports: dict[str, Callable[[QualityStar], DataFrame]] | None = None,
) -> Warehouse | None:
    """Take in the deliveries of ``feed_files`` not seen before and publish the warehouse over all so far.

    ``reports`` are further tables computed from the release's own tables and published with them.
    Without a new delivery the newest release stays; None if there is none. However deliveries are
    split into runs, the last release holds the same rows, apart from surrogate keys.
    """
    history = FeedHistory(spark, root)
    if not history.has_new(feed_files):
        return published(spark, root)
    with history.releases.new(label) as release:
        taken = history.take_in(feed_files, release)
        # every dimension and fact starts from the hospitals, so they are written down once
        write_table(newest_hospitals(history.dated("hospital_general", taken)), f"{release.path}/current_hospitals")
        feeds = Feeds(
            read_feed(spark, f"{release.path}/current_hospitals", "hospital_general"),
            history.staged("unplanned_visits", taken),
            history.staged("timely_care", taken),
        )
        built = build_warehouse(QualityStar.from_feeds(feeds), release.path, number=number_as_written)
        for name, report in (reports or {}).items():
            write_table(report(star_from_warehouse(spark, built)), built.path(name))
    return built


def yearly_releases(
    spark: SparkSession, feed_files: DataFrame, root: str, reports: dict[str, Callable[[QualityStar], DataFrame]]
) -> dict[int, Warehouse]:
    """One release per calendar year in which files arrived, each over all deliveries up to that year's end.

    Years published by an earlier run stay as they are unless further deliveries of theirs arrived.
    """
    # one number per calendar year
    years = sorted(r[0] for r in feed_files.select(F.year("delivered_at")).distinct().collect())
    for year in years:
        refresh(spark, feed_files.where(F.year("delivered_at") <= year), root, str(year), reports)
    labelled = {int(name.split("-")[1]): name for name in Releases(spark, root).names()}
    return {year: Warehouse(f"{root.rstrip('/')}/{name}") for year, name in labelled.items()}
