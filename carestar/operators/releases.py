"""Publishing several tables together, so that readers never see a mix of old and new ones.

A release is a folder of tables. It counts as published once a marker with its name
stands in ``published/``. A file system creates that empty file in one step, so a stopped run
leaves either a complete new release or the one before it. Earlier releases stay readable; how
long they are kept is up to those who run the jobs. One writer at a time publishes under a root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, as Spark's own readers resolve them."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class NewRelease:
    """A folder to write tables into; published when the ``with`` block ends, removed when it fails."""

    def __init__(self, releases: "Releases", name: str):
        self.releases, self.name, self.path = releases, name, f"{releases.root}/{name}"
        self.made = [self.path]

    def beside(self, folder: str) -> str:
        """A folder of this run's own in ``folder``, for tables that later releases go on using."""
        self.made.append(f"{self.releases.root}/{folder}/{self.name}")
        return self.made[-1]

    def __enter__(self) -> "NewRelease":
        return self

    def __exit__(self, failed, *exc) -> None:
        spark = self.releases.spark
        if failed is None:
            marker, fs = hadoop_path(spark, f"{self.releases.root}/published/{self.name}")
            fs.mkdirs(marker.getParent())
            if not fs.createNewFile(marker):
                raise RuntimeError(f"release {self.name} is already published")
        else:
            for path in self.made:
                folder, fs = hadoop_path(spark, path)
                fs.delete(folder, True)


class Releases:
    """The published releases under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def names(self) -> list[str]:
        """Names of all published releases, oldest first."""
        folder, fs = hadoop_path(self.spark, f"{self.root}/published")
        return sorted(f.getPath().getName() for f in fs.listStatus(folder)) if fs.exists(folder) else []

    def latest(self) -> str | None:
        """Folder of the newest release, or None before the first."""
        names = self.names()
        return f"{self.root}/{names[-1]}" if names else None

    def new(self, label: str = "") -> NewRelease:
        """Begin a release that will follow all published ones; ``label`` becomes the second part of its name."""
        names = self.names()
        number = int(names[-1].split("-")[0]) + 1 if names else 1
        return NewRelease(self, f"{number:08d}-{label}-{uuid.uuid4().hex[:12]}")
