"""Connected components of an edge table, computed by joins and aggregates only."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.common import cut_lineage
from carestar.operators.tables import TransientFolder
from carestar.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a`` and ``b``) with the smallest node it reaches.

    Returns ``node`` and ``component``, one row per node that has an edge to another
    node. NULL ends and self-loops are ignored; an empty table gives an empty result.

    Every round hangs each node's larger neighbours, then its smaller ones, under the
    smallest node it sees, until all components are stars (a few rounds, as paths
    halve). Minima are aggregated before the join and written first, so that adaptive
    execution can split the rows of a node with very many neighbours.

    Tables of a round are files of its own, removed after the next one. Their sizes are known, whereas a checkpoint keeps
    the estimate of its plan, which every join multiplies until such numbers alone fill the driver's memory.
    """
    spark = edges.sparkSession
    folder = lambda: TransientFolder(spark, checkpoint_dir(spark))
    with ExitStack() as kept:
        pairs = _stored(
            edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
            kept.enter_context(folder()).path("pairs"),
        )
        state = _state(pairs)
        while state[0]:
            with kept.pop_all() as older:
                made = older.enter_context(folder())
                both = pairs.unionAll(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
                lowest = _stored(both.groupBy("u").agg(F.min("v").alias("m")), made.path("lowest"))
                larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
                larger = _stored(larger.distinct(), made.path("larger"))
                lowest = _stored(larger.groupBy("u").agg(F.min("v").alias("m")), made.path("lowest_of_larger"))
                smaller = larger.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                pairs = _stored(
                    smaller.unionAll(lowest.select("u", F.col("m").alias("v"))).distinct(),
                    kept.enter_context(folder()).path("pairs"),
                )
            before, state = state, _state(pairs)
            if state == before:
                break
        roots = pairs.select(F.col("v").alias("node")).distinct()
        return cut_lineage(pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
            roots.select("node", F.col("node").alias("component"))
        ))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _state(pairs: DataFrame) -> tuple:
    """Number of pairs and a sum over their hashes: equal between rounds once nothing moves."""
    total = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(pairs.agg(F.count("*"), total).first())
