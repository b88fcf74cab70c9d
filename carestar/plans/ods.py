"""Cleaning the feeds into the typed operational tables.

* hospitals: nine columns, an integer star rating; no filter, no deduplication.
* readmissions: the hospital-wide readmission measure of known hospitals, with a
  typed comparison, score and period end date.
* wait times: the emergency-department median-time measure of known hospitals,
  as integer minutes with a typed period end date.

Measures and facilities are matched ignoring letter case and trailing spaces;
unknown facilities are dropped by a semi-join, which never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions import fold, parse_date, parse_decimal, parse_int, without_sentinel

# Measure codes the warehouse keeps: hospital-wide readmission and median
# emergency-department minutes.
READMISSION_MEASURE = "Hybrid_HWR"
WAIT_MEASURE = "OP_18b"

# Typed width of each hospital column (characters); the feed is wider.
HOSPITAL_WIDTHS = {
    "facility_id": 50,
    "facility_name": 200,
    "city": 100,
    "state": 10,
    "zip_code": 20,
    "county": 100,
    "hospital_type": 100,
    "ownership_type": 150,
}
HOSPITAL_COLUMNS = [
    "facility_id", "facility_name", "city", "state", "zip_code", "county",
    "hospital_type", "ownership_type", "overall_rating",
]
# Characters that the fact's comparison column holds.
COMPARISON_WIDTH = 100


def clean_hospitals(hospital_general: DataFrame, *more: str | Column) -> DataFrame:
    """ods_hospitals: one row per feed row, text copied unchanged, rating as an integer; ``more`` columns follow."""
    return hospital_general.select(
        "facility_id",
        "facility_name",
        F.col("city_town").alias("city"),
        "state",
        "zip_code",
        F.col("county_parish").alias("county"),
        "hospital_type",
        F.col("hospital_ownership").alias("ownership_type"),
        parse_int("overall_rating").alias("overall_rating"),
        *more,
    )


def measure_rows(feed: DataFrame, measure_id: str) -> DataFrame:
    """Rows of one measure, the code compared ignoring case and trailing spaces."""
    return feed.where(fold("measure_id") == F.lit(measure_id.lower()))


def known_facility_rows(observations: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Observations whose facility is a known hospital (semi-join on the folded id)."""
    keys = hospitals.select(fold("facility_id").alias("_hospital"))
    return observations.join(keys, fold(observations["facility_id"]) == F.col("_hospital"), "left_semi")


def typed_readmissions(unplanned_visits: DataFrame) -> DataFrame:
    """Rows of the readmission measure with a typed comparison, score and period end (all facilities)."""
    return measure_rows(unplanned_visits, READMISSION_MEASURE).select(
        "facility_id",
        "measure_id",
        without_sentinel("compared_to_national").alias("compared_to_national"),
        parse_decimal("score", 8, 2).alias("score"),
        parse_date("end_date").alias("end_date"),
    )


def typed_wait_times(timely_care: DataFrame) -> DataFrame:
    """Rows of the emergency median-time measure as integer minutes with a typed period end (all facilities)."""
    return measure_rows(timely_care, WAIT_MEASURE).select(
        "facility_id",
        "measure_id",
        parse_int("score").alias("wait_time_minutes"),
        parse_date("end_date").alias("end_date"),
    )
