"""Merkle manifest of a dataset: content-addressed records from each digest to its children.

Leaves form one tree per group and the groups' roots form one more tree above them. Every two
neighbours are hashed to their parent, level by level, until one node is left. Eight levels at a
time are hashed in one task and their records stored together under the digest at their top, so
a billion leaves take four steps, up when building and down when proving.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.common import cut_lineage

LEVELS = 8
PATH = "array<struct<before:string,after:string>>"


def row_digest(*columns: str) -> Column:
    """SHA-256 of the columns' values, each with its length in bytes before it; ``-`` stands for NULL."""
    texts = [F.col(c).cast("string") for c in columns]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def path_digest(path: str) -> Column:
    """SHA-256 of all siblings on a path, from the leaf up."""
    return F.sha2(F.concat_ws("", F.flatten(F.transform(path, lambda s: F.array(s["before"], s["after"])))), 256)


def folded(leaf: str, path: str) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, F.col(leaf), lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def _joined(left: DataFrame, right: DataFrame, *names: str) -> DataFrame:
    """Inner join on equal columns, where NULL equals NULL."""
    named = right.withColumnsRenamed({c: f"_{c}" for c in names})
    return left.join(named, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names]).drop(*[f"_{c}" for c in names])


def ranked(df: DataFrame) -> DataFrame:
    """Add each row's ``rank`` (from 0) by ``place`` among the rows of its ``tree``, and their number ``of``.

    Rows are range-sorted once, and only the number of rows of each tree in each partition is
    summed up, so large trees stay spread.
    """
    keys = [F.col(c).asc_nulls_first() for c in ("tree", "place")]
    placed = cut_lineage(df.repartitionByRange(*keys).sortWithinPartitions(*keys)).withColumn(
        "at", F.monotonically_increasing_id())
    placed = placed.withColumn("part", F.shiftright("at", 33))
    counts = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("of"))
    return _joined(placed, starts, "tree", "part").select(*df.columns, (F.col("at") + F.col("shift")).alias("rank"), "of")


def _height() -> Column:
    """Levels above the leaves of a tree."""
    return F.when(F.col("of") > 1, F.length(F.bin(F.col("of") - 1))).otherwise(0)


HASHED = "top string, records array<struct<digest:string,children:array<string>>>"
DESCENDED = f"array<struct<digest:string,path:{PATH}>>"


def _hashed(digests, levels):
    """Hash neighbours upwards for some levels; the record of every new node."""
    nodes, records = list(digests), []
    for _ in range(levels):
        pairs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        nodes = [hashlib.sha256("".join(p).encode()).hexdigest() for p in pairs]
        records += zip(nodes, pairs)
    return nodes[0], records


def _descended(top, records, levels, places):
    """Go down from ``top`` to each place by the digits of its number, noting the children not taken."""
    children, found = {r["digest"]: r["children"] for r in records}, []
    for place in places:
        node, path = top, []
        for level in reversed(range(levels)):
            below, digit = children[node], place >> level & 1
            path.append(("".join(below[:digit]), "".join(below[digit + 1 :])))
            node = below[digit]
        found.append((node, path[::-1]))
    return found


class Trees:
    """Stored Merkle trees: the leaves of each ``tree``, and the records above them.

    There is one table for every eight levels, with rows of ``top`` (a digest) and the ``records`` below it.
    """

    def __init__(self, leaves: DataFrame, steps: list[DataFrame]):
        self.leaves, self.steps = leaves, steps

    @classmethod
    def build(cls, leaves: DataFrame, folder: str) -> "Trees":
        """Hash leaves up to one root per tree.

        ``leaves`` have a ``tree``, their ``place`` in its order, a digest ``top`` and anything in ``row``.
        """
        spark = leaves.sparkSession
        ranked(leaves).drop("place").write.mode("overwrite").parquet(f"{folder}/leaves")
        stored = spark.read.parquet(f"{folder}/leaves")
        nodes, steps = stored, []
        tallest = stored.agg(F.max(_height())).first()[0] or 0
        for below in range(0, max(tallest, 1), LEVELS):
            members = F.sort_array(F.collect_list(F.struct("rank", "top")))
            blocks = nodes.groupBy("tree", "of", F.shiftright("rank", LEVELS).alias("rank")).agg(members.alias("nodes"))
            levels = F.least(F.lit(LEVELS), _height() - below)
            hashed = F.udf(_hashed, HASHED, useArrow=True)("nodes.top", levels)
            path = f"{folder}/levels-{below}"
            blocks.select("tree", "of", "rank", levels.alias("levels"), hashed.alias("h")).select(
                "tree", "of", "rank", "levels", "h.*").write.mode("overwrite").parquet(path)
            steps.append(spark.read.parquet(path))
            nodes = steps[-1].where(_height() > below + LEVELS)
        return cls(stored, steps)

    def _ending_at(self, step: int) -> DataFrame:
        last = _height() <= (step + 1) * LEVELS
        if step:
            last &= _height() > step * LEVELS
        return self.steps[step].where(last).select("tree", "rank", F.col("top").alias("root"))

    def roots(self) -> DataFrame:
        """(``tree``, ``root``) of every tree."""
        return reduce(DataFrame.unionByName, [self._ending_at(i) for i in range(len(self.steps))]).drop("rank")

    def paths(self, above: DataFrame | None = None) -> DataFrame:
        """(``row``, ``root``, ``path``) of every leaf: what it carries, its tree's root and the siblings up to there.

        ``above`` may hold a ``path`` per tree, which goes on from its root. The leaves of a block ask
        for their paths together, and blocks ask for theirs one step higher up, so no record is asked
        for by more than 256 others.
        """
        found = None
        for step in reversed(range(len(self.steps))):
            starts = self._ending_at(step).withColumn("node", F.col("root"))
            if above is None:
                starts = starts.withColumn("path", F.array().cast(PATH))
            else:
                starts = _joined(starts, above.select("tree", "path"), "tree")
            found = starts if found is None else found.unionByName(starts)
            wanted = self.steps[step - 1].select("tree", "rank", F.lit(None).alias("row")) if step else self.leaves
            grouped = wanted.groupBy("tree", F.shiftright("rank", LEVELS).alias("rank")).agg(
                F.collect_list(F.struct(F.col("rank").alias("at"), "row")).alias("wanted"))
            # equal digests have equal children, wherever they stand
            records = self.steps[step].groupBy(F.col("top").alias("node")).agg(
                F.first("levels").alias("levels"), F.first("records").alias("records"))
            places = F.transform("wanted.at", lambda at: at.bitwiseAND(2**LEVELS - 1))
            down = F.udf(_descended, DESCENDED, useArrow=True)("node", "records", "levels", places)
            each = _joined(found, grouped, "tree", "rank").join(records, "node").withColumn("down", down).select(
                "tree", "root", "path", F.explode(F.arrays_zip("wanted", "down")).alias("e"))
            found = each.select(
                "tree", F.col("e.wanted.at").alias("rank"), F.col("e.wanted.row").alias("row"), "root",
                F.col("e.down.digest").alias("node"), F.concat("e.down.path", "path").alias("path"))
            if step:
                found = found.drop("row")
        return found.select("row", "root", "path")


def prove(leaves: DataFrame, folder: str, order: list[str], group: str = "lang", digest: str = "leaf") -> DataFrame:
    """Store the manifest of ``leaves`` under ``folder`` and prove every leaf from its records.

    There is one tree per value of ``group``, its leaves in the order of the columns ``order``, and a
    tree over the groups' roots, in the order of ``group``; NULL comes first. Returns the
    columns of ``leaves``, ``subroot`` (its group's), ``root`` and ``path``: for each level from the
    leaf up, the siblings ``before`` and ``after`` the node, empty where there are none. Repeated rows
    are leaves of their own; an empty table gives no rows.
    """
    places = F.struct(*order, digest).alias("place")
    rows = leaves.select(F.col(group).alias("tree"), places, F.col(digest).alias("top"), F.struct("*").alias("row"))
    groups = Trees.build(rows, f"{folder}/groups")
    subroots = groups.roots().select(
        F.lit(0).alias("tree"), F.struct("tree").alias("place"), F.col("root").alias("top"), F.struct("tree").alias("row"))
    whole = Trees.build(subroots, f"{folder}/whole")
    root = whole.roots().first()
    proven = groups.paths(whole.paths().select("row.tree", "path"))
    return proven.select("row.*", F.col("root").alias("subroot"), F.lit(root and root["root"]).alias("root"), "path")


def audit(
    df: DataFrame, folder: str, id_col: str, group: str, columns: list[str], received: dict[str, str] | None = None
) -> DataFrame:
    """Store the manifest of ``df`` and check each row of a copy against its root.

    ``columns`` are those that a row's leaf is made of. ``received`` says for each of them that may
    have changed in the copy which column holds the copy's value. Returns id, ``leaf``,
    ``subroot``, ``root``, ``proof_sha256`` (of the siblings from the leaf up), ``folded_root`` (what
    the copy's row leads to) and ``verified``.
    """
    received = received or {}
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(r)) for c, r in received.items()], F.lit(False))
    copied = F.when(changed, row_digest(*[received.get(c, c) for c in columns]))
    leaves = df.select(F.col(id_col).alias("id"), F.col(group).alias("group"), row_digest(*columns).alias("leaf"), copied.alias("copy"))
    proven = prove(leaves, folder, ["id"], "group").withColumn("copy", F.coalesce("copy", "leaf"))
    return proven.select(
        F.col("id").alias(id_col), "leaf", "subroot", "root", path_digest("path").alias("proof_sha256"),
        folded("copy", "path").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
