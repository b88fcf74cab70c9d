"""The three raw feeds.

Every feed column is text, exactly as delivered, and columns bind by position
to the layouts below. Readers always apply the fixed schema (never inference),
so an empty feed still has its columns and types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Hospital feed layout: 38 text columns, in delivery order. The 24 trailing
# m/s/r/p/t columns are counts the warehouse does not use.
HOSPITAL_COLUMNS = [
    "facility_id", "facility_name", "address", "city_town", "state", "zip_code",
    "county_parish", "telephone_number", "hospital_type", "hospital_ownership",
    "emergency_services", "birthing_friendly", "overall_rating", "overall_rating_footnote",
    "m1", "m2", "m3", "m4", "m5", "m6",
    "s1", "s2", "s3", "s4", "s5", "s6",
    "r1", "r2", "r3", "r4", "r5", "r6",
    "p1", "p2", "p3",
    "t1", "t2", "t3",
]

# Unplanned hospital visits (readmission) feed layout: 20 text columns.
READMISSION_COLUMNS = [
    "facility_id", "facility_name", "address", "city_town", "state", "zip_code",
    "county_parish", "telephone_number", "measure_id", "measure_name",
    "compared_to_national", "denominator", "score", "lower_estimate", "higher_estimate",
    "number_of_patients", "number_returned", "footnote", "start_date", "end_date",
]

# Timely and effective care feed layout: 16 text columns.
TIMELY_CARE_COLUMNS = [
    "facility_id", "facility_name", "address", "city_town", "state", "zip_code",
    "county_parish", "telephone_number", "condition", "measure_id", "measure_name",
    "score", "sample", "footnote", "start_date", "end_date",
]

FEED_COLUMNS = {
    "hospital_general": HOSPITAL_COLUMNS,
    "unplanned_visits": READMISSION_COLUMNS,
    "timely_care": TIMELY_CARE_COLUMNS,
}


def feed_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read one feed stored as Parquet with its fixed all-text schema."""
    return spark.read.schema(feed_schema(FEED_COLUMNS[feed])).parquet(path)


@dataclass(frozen=True)
class Feeds:
    """The three feeds a warehouse load starts from."""

    hospital_general: DataFrame
    unplanned_visits: DataFrame
    timely_care: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, directory: str) -> "Feeds":
        """Read ``<directory>/<feed>.parquet`` for each of the three feeds."""
        directory = directory.rstrip("/")
        return cls(
            *(read_feed(spark, f"{directory}/{name}.parquet", name) for name in FEED_COLUMNS)
        )

    @classmethod
    def from_csv(cls, spark: SparkSession, hospitals: str, readmissions: str, timely_care: str) -> "Feeds":
        """Read the feeds from CSV files or folders, quoted line breaks included.

        A record with the wrong number of fields or an open quote fails the load.
        """
        paths = (hospitals, readmissions, timely_care)
        return cls(*(
            read_feed_csv(spark, path, name, has_quoted_breaks(spark, path)) for path, name in zip(paths, FEED_COLUMNS)
        ))

    def stored(self, directory: str) -> "Feeds":
        """Write the feeds as ``<directory>/<feed>.parquet`` and go on from there."""
        for name in FEED_COLUMNS:
            getattr(self, name).write.parquet(f"{directory}/{name}.parquet")
        return Feeds.from_dir(self.hospital_general.sparkSession, directory)


def has_quoted_breaks(spark: SparkSession, path: str) -> bool:
    """Whether records of a CSV file or folder run over several lines; raises when a file leaves a quote open.

    A line that a quoted break cuts in two holds an odd number of quotes, and so does a whole file with an
    open quote. Only files with such breaks must be read by one task each.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), (quotes % 2).alias("odd"))
    files = lines.groupBy("file").agg(F.sum("odd").alias("odd"))
    found = files.agg(F.max("odd").alias("cut"), F.min(F.when(F.col("odd") % 2 == 1, F.col("file"))).alias("open")).first()
    if found["open"]:
        raise ValueError(f"malformed CSV: {found['open']} leaves a quote open")
    return bool(found["cut"])


def read_feed_csv(spark: SparkSession, path: str, feed: str, multi_line: bool = False) -> DataFrame:
    """Read delivered CSV files of one feed: header skipped, fields bound by position as text.

    Doubled quotes inside quoted fields are read as one quote; empty fields,
    quoted or not, become NULL. A row with the wrong number of fields fails
    the read (FAILFAST), and so does text after a closing quote. ``multi_line`` allows quoted line breaks but stops
    Spark from splitting a file across tasks, so it is off by default.
    """
    return (
        spark.read.schema(feed_schema(FEED_COLUMNS[feed]))
        .option("header", True)
        .option("enforceSchema", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("columnPruning", False)  # else a short row passes when its missing columns are not used
        .option("multiLine", multi_line)
        .option("unescapedQuoteHandling", "RAISE_ERROR")
        .csv(path)
    )
