"""Streaming sources over Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def parquet_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder, a file or a glob) as they appear.

    A path naming a single file is turned into a glob that matches exactly
    that name, because the file source lists folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)
