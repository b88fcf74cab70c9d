"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 200


def with_average_rank(df: DataFrame, group: str, value: str, rank: str, slices: int = SLICES) -> DataFrame:
    """Add the rank of a number ``value`` among the rows of its ``group``; equal values share the mean of their ranks.

    Approximate quantiles, a fixed number per group, cut the values into slices; each is counted by itself and
    starts after the rows of the slices before. The quantiles only spread the work: ranks are exact.
    """
    shares = [i / slices for i in range(1, slices)]
    # one short list per group, fixed here so that every step cuts alike
    found = df.groupBy(group).agg(F.percentile_approx(value, shares, 100 * slices).alias("cuts")).collect()
    cuts = F.lit(None).cast("array<double>")
    for r in found:
        if r["cuts"]:
            cuts = F.when(F.col(group) == r[group], F.array(*map(F.lit, sorted(set(r["cuts"]))))).otherwise(cuts)
    slice_ = F.size(F.filter(cuts, lambda cut: cut < F.col("_value")))
    counts = df.groupBy(F.col(group).alias("_group"), F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumnRenamed("_group", group).withColumn("_slice", slice_)
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.groupBy(group, "_slice").agg(F.sum("_n").alias("_rows")).select(
        group, "_slice", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    smaller = Window.partitionBy(group, "_slice").orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    inside = counts.withColumn("_before", F.coalesce(F.sum("_n").over(smaller), F.lit(0)))
    ranks = inside.join(starts, [group, "_slice"]).select(
        group, F.col("_value").alias(value), (F.col("_start") + F.col("_before") + (F.col("_n") + 1) / 2).alias(rank))
    return df.join(ranks, [group, value])
