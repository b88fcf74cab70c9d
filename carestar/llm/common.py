"""Helpers shared by the text operators."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession

from carestar.session import checkpoint_dir

#: The six white-space characters of ASCII; words and line keys are cut at these.
ASCII_SPACE = " \t\n\x0b\f\r"

#: ``bytes.translate`` table that lower-cases A-Z and leaves every other byte alone.
LOWER_AZ = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: The hash function's seed; hashes made with another one cannot be compared.
SEED = 42


def lower_words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z lower-cased, in UTF-8. NULL has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(LOWER_AZ).split()


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """XXH64 of every ``size`` consecutive words joined by spaces; of all words where they are fewer."""
    if not words:
        return np.zeros(0, np.uint64)
    joined, size = b" ".join(words), min(size, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *(ends[: len(words) - size]).tolist()]
    digest = xxhash.xxh64_intdigest
    found = [digest(joined[a:b], SEED) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist())]
    return np.array(found, np.uint64)


def table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from the written rows.

    Later stages that lose an executor reread these files instead of recomputing.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
