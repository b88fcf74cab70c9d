"""Incremental loading of delivered feed files.

Each micro-batch holds whole deliveries. A file name is loaded the first
time it is seen; redeliveries and files already seen (loaded or rejected) in
earlier batches add nothing, and files with a malformed line are recorded
as rejected. Late files load whenever they arrive: nothing is dropped for
lateness.

Exactly once: every batch writes its rows and its file list into folders
named by the batch id, replacing them if the batch is replayed after a
failure, and compares only against batches before it. It also writes a
snapshot of every file name seen so far; the next batch reads just that one
snapshot (by its batch id, without listing earlier batches), so the cost per
batch does not grow with the number of batches. The stream's checkpoint
records which batches are committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.sources.feed_lines import accepted_lines, feed_of, malformed_lines, parsed_lines
from carestar.sources.feeds import FEED_COLUMNS

LOADED_COLUMNS = ["feed", "file_name", "line_no", "facility_id", "measure_id", "score", "end_date"]


def _field(feed: str, column: str):
    columns = FEED_COLUMNS[feed]
    return F.get("fields", columns.index(column)) if column in columns else F.lit(None).cast("string")


def loaded_rows(parsed: DataFrame) -> DataFrame:
    """Accepted data lines reduced to feed, file, line and the key observation fields."""
    rows = accepted_lines(parsed)

    def pick(column):
        out = F.lit(None).cast("string")
        for feed in FEED_COLUMNS:
            if feed == "hospital_general" and column != "facility_id":
                continue
            out = F.when(F.col("feed") == feed, _field(feed, column)).otherwise(out)
        return out

    return rows.select(
        "feed",
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        pick("facility_id").alias("facility_id"),
        pick("measure_id").alias("measure_id"),
        pick("score").alias("score"),
        pick("end_date").alias("end_date"),
    )


class FeedLoader:
    """foreachBatch handler appending new files' rows under ``out_dir``."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir.rstrip("/")
        self.rows_path = f"{self.out_dir}/rows"
        self.files_path = f"{self.out_dir}/files"
        self.seen_path = f"{self.out_dir}/seen"

    def _seen_before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """File names seen by all batches before ``batch_id`` (the previous batch's snapshot).

        Every batch leaves one, so a missing snapshot raises: going on would load all files again.
        """
        if batch_id == 0:
            return None
        return spark.read.schema("file_name string").parquet(f"{self.seen_path}/batch_id={batch_id - 1}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.where(feed_of("file_name").isNotNull())
        # the first delivery of a name within the batch; identical redeliveries are ignored
        first = Window.partitionBy("file_name").orderBy("delivered_at", "delivery_id")
        deliveries = lines.select("file_name", "delivery_id", "delivered_at").distinct()
        chosen = deliveries.withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n")
        seen = self._seen_before(spark, batch_id)
        if seen is not None:
            chosen = chosen.join(seen, "file_name", "left_anti")
        new_lines = lines.join(chosen.select("file_name", "delivery_id"), ["file_name", "delivery_id"], "left_semi")
        parsed = parsed_lines(new_lines).cache()
        try:
            bad = malformed_lines(parsed).groupBy("file_name").agg(F.count(F.lit(1)).alias("bad_lines"))
            files = chosen.join(bad, "file_name", "left").select(
                "file_name",
                feed_of("file_name").alias("feed"),
                "delivery_id",
                "delivered_at",
                F.when(F.col("bad_lines") > 0, F.lit("rejected")).otherwise(F.lit("loaded")).alias("status"),
            )
            loaded_rows(parsed).write.mode("overwrite").parquet(f"{self.rows_path}/batch_id={batch_id}")
            files.write.mode("overwrite").parquet(f"{self.files_path}/batch_id={batch_id}")
            snapshot = chosen.select("file_name")
            if seen is not None:
                snapshot = snapshot.unionByName(seen)
            snapshot.distinct().write.mode("overwrite").parquet(f"{self.seen_path}/batch_id={batch_id}")
        finally:
            parsed.unpersist()


def start_feed_load(feed_lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Start the incremental load of a stream of feed lines; returns the StreamingQuery."""
    writer = (
        feed_lines.writeStream.foreachBatch(FeedLoader(out_dir))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def loaded_feed_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything loaded so far: one row per staged data line."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/rows").select(*LOADED_COLUMNS)


def rejected_files(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/files").where(F.col("status") == "rejected")
