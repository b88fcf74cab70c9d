"""Parsing delivered CSV feed files, line by line, with built-in expressions.

``feed_files`` holds the physical lines of each delivery. A file's feed is
given by its name prefix. Line 1 is the header and empty lines are skipped;
every other line is one record: comma-separated fields, where a field in
double quotes may contain commas and a doubled quote stands for one quote.
A quote inside a field that does not start with one is plain text.
One trailing carriage return is ignored. An empty field, quoted or not, is
NULL. A line that leaves a quote open (or otherwise breaks the quoting rule)
has no field count; a file with any line whose count differs from its feed's
is rejected whole.

Redeliveries repeat a file byte for byte under the same name, so each
file name is read from its first delivery only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.sources.feeds import FEED_COLUMNS

# One field followed by its comma; applied to the line with a comma appended,
# so every match consumes at least one character.
# A quote only opens a quoted field at the field's start; further on it is text.
FIELD_WITH_COMMA = r'("(?:[^"]|"")*+"|(?:[^,"][^,]*+)?+),'
WELL_FORMED = r'^(?:(?:"(?:[^"]|"")*+"|(?:[^,"][^,]*+)?+),)++\z'

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("delivered_at", T.TimestampNTZType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


def feed_of(file_name) -> F.Column:
    """The feed a file belongs to, from its name prefix (NULL for other files)."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    out = F.lit(None).cast("string")
    for feed in reversed(list(FEED_COLUMNS)):
        out = F.when(c.startswith(feed + "_"), F.lit(feed)).otherwise(out)
    return out


def expected_fields(feed) -> F.Column:
    c = F.col(feed) if isinstance(feed, str) else feed
    out = F.lit(None).cast("int")
    for name, columns in FEED_COLUMNS.items():
        out = F.when(c == name, F.lit(len(columns))).otherwise(out)
    return out


def first_deliveries(feed_files: DataFrame) -> DataFrame:
    """Lines of the first delivery of every file name."""
    first = feed_files.groupBy("file_name").agg(F.min("delivery_id").alias("delivery_id"))
    return feed_files.join(first, ["file_name", "delivery_id"], "left_semi")


def split_fields(text) -> F.Column:
    """The fields of a CSV line (NULL when its quoting is broken); quotes removed, empty fields NULL."""
    t = F.col(text) if isinstance(text, str) else text
    padded = F.concat(t, F.lit(","))
    raw = F.regexp_extract_all(padded, F.lit(FIELD_WITH_COMMA), 1)
    unquoted = F.transform(
        raw,
        lambda x: F.nullif(
            F.when(
                x.startswith('"'),
                F.replace(F.substr(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')),
            ).otherwise(x),
            F.lit(""),
        ),
    )
    return F.when(padded.rlike(WELL_FORMED), unquoted)


def parsed_lines(feed_files: DataFrame) -> DataFrame:
    """Data lines of the three feeds' files (first delivery), with fields and counts.

    Columns: file_name, feed, line_no, fields, field_count, expected_count.
    """
    lines = first_deliveries(feed_files).select(
        "file_name",
        feed_of("file_name").alias("feed"),
        "line_no",
        F.regexp_replace("line", r"\r\z", "").alias("text"),
    )
    data = lines.where((F.col("line_no") > 1) & (F.col("text") != "") & F.col("feed").isNotNull())
    return data.select(
        "file_name",
        "feed",
        "line_no",
        split_fields("text").alias("fields"),
        expected_fields("feed").alias("expected_count"),
    ).withColumn("field_count", F.size("fields"))


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Lines whose field count differs from their feed's, or whose quoting is broken (count NULL)."""
    bad = parsed.where(
        F.col("fields").isNull() | (F.col("field_count") != F.col("expected_count"))
    )
    return bad.select(
        "file_name",
        "line_no",
        F.when(F.col("fields").isNotNull(), F.col("field_count")).cast("int").alias("field_count"),
        F.col("expected_count").cast("int").alias("expected_count"),
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Lines of files without any malformed line."""
    rejected = malformed_lines(parsed).select("file_name").distinct()
    return parsed.join(rejected, "file_name", "left_anti")


def staged_feed(parsed: DataFrame, feed: str) -> DataFrame:
    """The text feed of one feed from accepted lines: file_name, line_no, then its columns by position."""
    columns = FEED_COLUMNS[feed]
    rows = accepted_lines(parsed).where(F.col("feed") == feed)
    return rows.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        *[F.get("fields", i).alias(name) for i, name in enumerate(columns)],
    )
