"""Reading and writing warehouse tables as Parquet, and run-owned transient folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carestar.operators.releases import hadoop_path

def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write as Parquet, replacing the previous output of the same job."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class TransientFolder:
    """A new folder under ``parent`` for one run's intermediate tables, removed when the run ends.

    Only the folder this object created is ever removed.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.spark = spark
        self.root = f"{parent.rstrip('/')}/_transient-{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def __enter__(self) -> "TransientFolder":
        return self

    def __exit__(self, *exc) -> None:
        folder, fs = hadoop_path(self.spark, self.root)
        if fs.exists(folder):
            fs.delete(folder, True)
