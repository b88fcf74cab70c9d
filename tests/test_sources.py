"""Feed sources: CSV files round-trip exactly, and parsing rules of single values."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from carestar.functions import parse_date, parse_decimal, parse_int, without_sentinel
from carestar.sources.feeds import FEED_COLUMNS, read_feed, read_feed_csv
from tests.conftest import data_dir


def test_csv_round_trip_keeps_every_value(spark):
    feed = read_feed(spark, os.path.join(data_dir("odd"), "hospital_general.parquet"), "hospital_general")
    # empty strings become NULL in CSV, as in delivered feeds
    original = feed.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in FEED_COLUMNS["hospital_general"]])
    folder = os.path.join(tempfile.mkdtemp(prefix="carestar-csv-"), "hospital_general")
    (
        original.write.option("header", True).option("escape", '"').option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
    back = read_feed_csv(spark, folder, "hospital_general")
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0


def test_csv_short_row_fails(spark):
    folder = tempfile.mkdtemp(prefix="carestar-csv-")
    with open(os.path.join(folder, "timely_care_2024q1.csv"), "w") as fh:
        fh.write(",".join(FEED_COLUMNS["timely_care"]) + "\n")
        fh.write("F1,Name,Addr\n")
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        read_feed_csv(spark, folder, "timely_care").collect()
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        read_feed_csv(spark, folder, "timely_care").select("facility_id").collect()


CASES = [
    # text, as int, as decimal(8,2), as date
    (" 3", 3, D("3.00"), None),
    ("4.0", None, D("4.00"), None),
    ("14.525", None, D("14.53"), None),
    ("-0.005", None, D("-0.01"), None),
    ("1e2", None, None, None),
    ("15,2", None, None, None),
    ("1234567.5", None, None, None),
    ("", None, None, None),
    ("123\n", None, None, None),
    ("12.5\r", None, None, None),
    ("Not Available", None, None, None),
    ("06/30/2024", None, None, dt.date(2024, 6, 30)),
    ("6/3/2024", None, None, dt.date(2024, 6, 3)),
    (" 2024-06-30 ", None, None, dt.date(2024, 6, 30)),
    ("02/30/2024", None, None, None),
    ("13/31/2023", None, None, None),
    ("TBD", None, None, None),
    (None, None, None, None),
]


def test_lenient_parsing(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    got = df.select(parse_int("t"), parse_decimal("t"), parse_date("t")).collect()
    assert [tuple(r) for r in got] == [c[1:] for c in CASES]


def test_sentinel_in_any_case(spark):
    df = spark.createDataFrame([(" not available ",), ("NOT AVAILABLE",), ("Worse",), (None,)], "t string")
    assert [r[0] for r in df.select(without_sentinel("t")).collect()] == [None, None, "Worse", None]
