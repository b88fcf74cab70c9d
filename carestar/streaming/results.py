"""Results kept current while observations stream in.

Observations are cleaned and resolved exactly as in the batch fact load,
against the hospital profile of the fixed hospital table (a stream-static
join). A row whose date key falls outside the calendar stops the stream, as
it would fail the batch load.

* Wait time by hospital type: the running state is one row per (hospital
  type, facility) with exact sums, so distinct hospitals stay exact and the
  state is bounded by the number of hospitals, not by the stream. Every
  micro-batch rolls the full state up per type and replaces the result.
* Outlier alerts: every qualifying readmission fact row is appended once to
  a file sink, whose commit log makes the output exactly-once. The join to
  the hospital side is per micro-batch, so its size is bounded by the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions import fold, in_calendar, mentions_worse, rounded_mean
from carestar.plans import analyses, ods
from carestar.plans.star import QualityStar


def _calendar_guard(star: QualityStar) -> F.Column:
    """A filter that raises on a resolved row whose date key is outside the calendar.

    It references the hospital side of the join, so it is evaluated on
    resolved rows only (rows of unknown or unresolved hospitals never raise).
    """
    start, end = star.calendar
    outside = ~in_calendar("date_key", start, end) & (F.col("fan_out") > 0)
    return F.when(outside, F.raise_error(F.lit("fact date key outside the calendar"))).otherwise(F.lit(True))


def wait_state(star: QualityStar, timely_care_stream: DataFrame) -> DataFrame:
    """Streaming aggregate per (hospital type, facility): fact rows with minutes, minute total, maximum."""
    waits = star.wait_obs(ods.typed_wait_times(timely_care_stream))
    rows = waits.join(star.hospital_profile, "fac_f").where(_calendar_guard(star))
    k = F.col("fan_out")
    return rows.groupBy(fold("hospital_type").alias("_type"), "fac_f").agg(
        F.min("hospital_type").alias("hospital_type"),
        F.sum(F.when(F.col("integer_score").isNotNull(), k).otherwise(0)).alias("w_n"),
        F.sum(F.col("integer_score").cast("bigint") * k).alias("w_total"),
        F.max("integer_score").alias("worst"),
    )


def wait_rollup(state: DataFrame) -> DataFrame:
    """er_wait_by_hospital_type from the per-(type, facility) state."""
    scored = state.where(F.col("w_n") > 0)
    s = scored.groupBy("_type").agg(
        F.min("hospital_type").alias("hospital_type"),
        F.count(F.lit(1)).alias("total_hospitals"),
        F.sum("w_total").alias("w_total"),
        F.sum("w_n").alias("w_n"),
        F.max("worst").alias("worst_er_wait_time"),
    )
    return s.select(
        "hospital_type",
        "total_hospitals",
        rounded_mean("w_total", "w_n", 6).alias("avg_er_wait_time_minutes"),
        "worst_er_wait_time",
    )


class ReplaceResult:
    """foreachBatch handler: roll the complete state up and replace the result table."""

    def __init__(self, path: str, rollup):
        self.path = path
        self.rollup = rollup

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.rollup(batch).write.mode("overwrite").parquet(self.path)


def start_wait_by_type(star: QualityStar, timely_care_stream: DataFrame, result_path: str, checkpoint: str,
                       available_now: bool = True):
    writer = (
        wait_state(star, timely_care_stream)
        .writeStream.outputMode("complete")
        .foreachBatch(ReplaceResult(result_path, wait_rollup))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def outlier_alerts(star: QualityStar, unplanned_visits_stream: DataFrame,
                   min_rating: int = analyses.DEFAULT_MIN_RATING) -> DataFrame:
    """Streaming high-rating outlier fact rows (same columns as the batch listing)."""
    obs = star.readmission_obs(ods.typed_readmissions(unplanned_visits_stream))
    rows = obs.join(star.hospital_resolution, "fac_f").where(_calendar_guard(star))
    alerts = rows.where((F.col("overall_rating") >= min_rating) & mentions_worse("compared_to_national"))
    return alerts.select(
        "facility_id", "facility_name", "state", "overall_rating",
        F.col("decimal_score").alias("readmission_score"), "compared_to_national",
    )


def start_outlier_alerts(star: QualityStar, unplanned_visits_stream: DataFrame, sink_path: str, checkpoint: str,
                         available_now: bool = True):
    writer = (
        outlier_alerts(star, unplanned_visits_stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_result(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
