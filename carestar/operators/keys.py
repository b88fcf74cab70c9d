"""Dense surrogate keys (1..n without gaps) that are the same on every run.

Rows are put in a total order by their content, so identical rows hold a
contiguous block of keys and a rerun over the same input yields the same bag
of (key, row). Every step is deterministic, so a task or stage recomputed
after a lost executor sends each row where the first attempt did:

1. identical rows are collapsed to one row with its number of copies
   (combined map-side before the shuffle);
2. a row with many copies is split into chunks of at most ``chunk_rows``
   copies; (content, chunk) is unique, so the range partitioner can spread
   even a group of copies holding a large share of all rows;
3. the chunks are range-sorted, expanded back into rows in place, and
   written once to a transient folder. Each written file is one sorted range
   (its name carries the task's partition number) and Parquet exposes every
   row's position in its file, so a key is the file's offset plus that
   position. Offsets come from a table with one row per file, a size bound
   known before it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_CHUNK_ROWS = 1_000_000


def number_rows(
    df: DataFrame,
    key: str,
    staging_path: str,
    order_by: list[str] | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    copies: str | None = None,
) -> DataFrame:
    """``df`` with a leading ``key`` column numbering its rows 1..n in content order.

    ``order_by`` lists the leading sort columns (the remaining columns follow).
    ``copies`` may name a column saying how many rows each input row stands for;
    the result then holds that many rows for it (and no ``copies`` column).
    ``staging_path`` must be a new folder in shared storage; it has to stay
    until the result is written, and the caller removes it afterwards.
    """
    spark = df.sparkSession
    columns = [c for c in df.columns if c != copies]
    order = list(order_by or []) + [c for c in columns if c not in (order_by or [])]
    weight = F.sum(copies) if copies else F.count(F.lit(1))
    counted = df.groupBy(*columns).agg(weight.cast("bigint").alias("_copies"))
    chunks = counted.select(
        *columns,
        "_copies",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("_copies") / chunk_rows) - 1)).alias("_chunk"),
    ).select(
        *columns,
        "_chunk",
        F.least(F.lit(chunk_rows).cast("bigint"), F.col("_copies") - F.col("_chunk") * chunk_rows).alias("_n"),
    )
    (
        chunks.orderBy(*[F.col(c).asc_nulls_first() for c in order], "_chunk")
        .select(*columns, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"))).alias("_copy"))
        .drop("_copy")
        .write.mode("errorifexists")
        .parquet(staging_path)
    )
    return _keyed_by_position(spark, staging_path, df.select(*columns).schema, key)


def number_as_written(df: DataFrame, key: str, staging_path: str, copies: str | None = None) -> DataFrame:
    """``df`` with a leading ``key`` column numbering its rows 1..n in the order in which they were written.

    Takes the arguments of ``number_rows`` but neither groups nor sorts: the rows are written once
    and numbered by their place. A rerun may give a row another number.
    """
    if copies:
        df = df.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), copies))).drop("_copy", copies)
    df.write.mode("errorifexists").parquet(staging_path)
    return _keyed_by_position(df.sparkSession, staging_path, df.schema, key)


def _keyed_by_position(spark: SparkSession, path: str, schema: T.StructType, key: str) -> DataFrame:
    """Rows of the files in ``path``, numbered by the rows in earlier files plus the position in their own."""
    columns = schema.names
    staged = spark.read.schema(schema).parquet(path).select(
        *columns, F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    files = staged.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    part = F.regexp_extract("_file", r"^part-([0-9]+)", 1).cast("bigint")
    piece = F.coalesce(F.regexp_extract("_file", r"-c([0-9]+)\.", 1).cast("bigint"), F.lit(0))
    before = Window.orderBy(part, piece).rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    keyed = staged.join(F.broadcast(offsets), "_file").withColumn(
        key, (F.col("_offset") + F.col("_row") + 1).cast("bigint")
    )
    return keyed.select(key, *columns)
