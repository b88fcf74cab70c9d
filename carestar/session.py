"""Where jobs keep intermediate and output tables.

Jobs cut lineage with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``; they never fall back to a machine-local folder. Job
outputs go under ``carestar.output.root`` when that is set, else under the
checkpoint folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from carestar import __version__

OUTPUT_ROOT_CONF = "carestar.output.root"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises when none is configured."""
    directory = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder (for example on HDFS "
            "or object storage) so jobs can checkpoint and write intermediate tables"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(directory)
    return directory


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/carestar-output"


def recommended_conf(cores: int, input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings for a cluster with ``cores`` task slots reading about ``input_bytes``.

    Shuffle partitions are sized so a partition holds about
    ``target_partition_bytes`` (at least two per core); adaptive execution
    coalesces small ones, splits skewed joins and turns joins into broadcasts
    only after measuring a side at run time.
    """
    partitions = max(2 * cores, input_bytes // target_partition_bytes)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes // 2),
        "spark.sql.ansi.enabled": "true",
    }


def job_folder(spark: SparkSession, input_dir: str, job: str) -> str:
    """Stable output folder of one job over one input folder, so a rerun replaces its outputs."""
    tag = hashlib.sha1(input_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    # versioned, so a stream never resumes from a checkpoint written by another release
    return f"{output_root(spark)}/v{__version__}/{tag}/{job}"
