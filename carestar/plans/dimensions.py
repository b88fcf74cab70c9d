"""Dimensions of the quality star (without their surrogate keys).

Location and ownership are distinct attribute combinations of the hospitals,
compared ignoring case and trailing spaces with NULLs equal; each column shows
the smallest original spelling of its group. The measure catalog is a fixed
two-row table and the calendar a contiguous range of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.functions import date_key, fold
from carestar.functions.dates import CALENDAR_END, CALENDAR_START

LOCATION_COLUMNS = ["city", "state", "zip_code", "county"]
OWNERSHIP_COLUMNS = ["hospital_type", "ownership_type"]

# The measure catalog: code, display name and metric category.
MEASURES = [
    ("Hybrid_HWR", "Hospital-Wide All-Cause Readmission", "Readmission"),
    ("OP_18b", "Median Time Spent in Emergency Department", "TimelyCare"),
]

MEASURE_SCHEMA = T.StructType(
    [
        T.StructField("measure_id", T.StringType(), False),
        T.StructField("measure_name", T.StringType(), False),
        T.StructField("metric_category", T.StringType(), False),
    ]
)


def folded_name(c: str) -> str:
    return f"{c}_folded"


def distinct_spellings(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per folded combination, with the smallest spelling of each column and its folded key."""
    return df.groupBy(*[fold(c).alias(folded_name(c)) for c in columns]).agg(
        *[F.min(c).alias(c) for c in columns]
    )


def location_dimension(hospitals: DataFrame) -> DataFrame:
    """Distinct (city, state, zip_code, county) of hospitals that have a city, plus folded keys."""
    return distinct_spellings(hospitals.where(F.col("city").isNotNull()), LOCATION_COLUMNS)


def ownership_dimension(hospitals: DataFrame) -> DataFrame:
    """Distinct (hospital_type, ownership_type) where the type is present, plus folded keys."""
    return distinct_spellings(hospitals.where(F.col("hospital_type").isNotNull()), OWNERSHIP_COLUMNS)


def measure_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(MEASURES, MEASURE_SCHEMA)


def date_dimension(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """dim_date: one row per day in [start, end] with its key, year, month and quarter."""
    bounds = spark.range(1).select(F.lit(start).alias("start"), F.lit(end).alias("end"))
    return calendar_rows(bounds)


def calendar_rows(bounds: DataFrame) -> DataFrame:
    """Expand a frame of (start, end) date rows into calendar days, both ends included.

    Days are generated month by month; the row count is bounded by the span of
    the bounds, never by the size of any table.
    """
    months = bounds.where(F.col("start").isNotNull() & F.col("end").isNotNull()).select(
        "start",
        "end",
        F.explode(
            F.sequence(F.trunc("start", "month"), F.trunc("end", "month"), F.expr("interval 1 month"))
        ).alias("month_start"),
    )
    days = months.select(
        F.explode(
            F.sequence(
                F.greatest("month_start", "start"),
                F.least(F.last_day("month_start"), "end"),
            )
        ).alias("full_date")
    )
    return days.select(
        date_key("full_date").cast("int").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.quarter("full_date").alias("quarter"),
    )
