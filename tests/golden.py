"""A seven-hospital case with hand-derived results.

All rows are made up for the tests. Alder and Birch share a city (Aton) with
different ZIPs, so in the default fact each of their observations becomes two
fact rows. Dogwood has no city, Elm no ownership and Gum no type, so their
observations never reach the fact. Fir is unrated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestar.sources.feeds import FEED_COLUMNS, Feeds, feed_schema

HOSPITALS = [
    # facility_id, facility_name, city_town, state, zip_code, county_parish, hospital_type, hospital_ownership, rating
    ("010001", "Alder", "Aton", "AA", "00001", "North", "Acute", "Private", "5"),
    ("010002", "Birch", "Aton", "AA", "00002", "North", "Acute", "Public", "1"),
    ("010003", "Cedar", "Bton", "AA", "00003", None, "Critical", "Private", "5"),
    ("010004", "Dogwood", None, "AA", "00004", "South", "Acute", "Private", "2"),
    ("010005", "Elm", "Cton", "BB", "00005", "East", "Acute", None, "4"),
    ("010006", "Fir", "Dton", "BB", "00006", "East", "Critical", "Public", "Not Available"),
    ("010007", "Gum", "Eton", "BB", "00007", "West", None, "Public", "3"),
]
HOSPITAL_FIELDS = ["facility_id", "facility_name", "city_town", "state", "zip_code", "county_parish",
                   "hospital_type", "hospital_ownership", "overall_rating"]

READMISSIONS = [
    # facility_id, measure_id, compared_to_national, score, end_date
    ("010001", "Hybrid_HWR", "Worse Than National", "16.00", "06/30/2024"),
    ("010002", "Hybrid_HWR", "No Different", "15.50", "06/30/2024"),
    ("010003", "Hybrid_HWR", "worse than national", "13.00", "Not Available"),
    ("010004", "Hybrid_HWR", "Worse Than National", "18.00", "06/30/2024"),
    ("010005", "Hybrid_HWR", "Worse Than National", "17.00", "06/30/2024"),
    ("010006", "Hybrid_HWR", "Too Few Cases", "Not Available", "2024-06-30"),
    ("010007", "Hybrid_HWR", "Not Available", "14.00", "06/30/2024"),
    ("010001", "OTHER", "No Different", "99.00", "06/30/2024"),
    ("999999", "Hybrid_HWR", "No Different", "10.00", "06/30/2024"),
]
READMISSION_FIELDS = ["facility_id", "measure_id", "compared_to_national", "score", "end_date"]

WAITS = [
    # facility_id, measure_id, score, end_date
    ("010001", "OP_18b", "200", "03/31/2025"),
    ("010002", "OP_18b", "181", "03/31/2025"),
    ("010003", "OP_18b", "100", "03/31/2025"),
    ("010004", "OP_18b", "Not Available", "03/31/2025"),
    ("010006", "OP_18b", "121", "03/31/2025"),
    ("010001", "OTHER", "high", "03/31/2025"),
    ("999999", "OP_18b", "50", "03/31/2025"),
]
WAIT_FIELDS = ["facility_id", "measure_id", "score", "end_date"]


def feed_frame(spark: SparkSession, feed: str, fields: list[str], rows: list[tuple]) -> DataFrame:
    columns = FEED_COLUMNS[feed]
    full = [tuple(dict(zip(fields, r)).get(c) for c in columns) for r in rows]
    return spark.createDataFrame(full, feed_schema(columns))


def golden_feeds(spark: SparkSession, hospitals=None, readmissions=None, waits=None) -> Feeds:
    return Feeds(
        feed_frame(spark, "hospital_general", HOSPITAL_FIELDS, HOSPITALS if hospitals is None else hospitals),
        feed_frame(spark, "unplanned_visits", READMISSION_FIELDS,
                   READMISSIONS if readmissions is None else readmissions),
        feed_frame(spark, "timely_care", WAIT_FIELDS, WAITS if waits is None else waits),
    )


def replace(rows: list[tuple], index: int, position: int, value) -> list[tuple]:
    out = list(rows)
    row = list(out[index])
    row[position] = value
    out[index] = tuple(row)
    return out
