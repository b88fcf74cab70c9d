"""The Merkle manifest against a plain recomputation in the driver."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from carestar.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    """All levels of a tree over ``nodes``, from its leaves up."""
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([h(*found[-1][i : i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def siblings(tree, rank):
    return [level[rank >> i ^ 1] for i, level in enumerate(tree[:-1]) if rank >> i ^ 1 < len(level)]


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def check(spark, folder, rows):
    """Rows of (doc_id, lang, text)."""
    df = spark.createDataFrame([(*r, 1, "x", "y", 2) for r in rows], "doc_id long, lang string, text string, rank int, path string, top string, of int")
    df = df.repartition(5).withColumn("leaf", manifest.row_digest("doc_id", "lang", "text"))
    found = manifest.prove(df.drop("path"), str(folder), ["doc_id"]).withColumns({
        "siblings": manifest.path_digest("path"), "folded": manifest.folded("leaf", "path")}).collect()
    groups = {}
    for doc, lang, text in rows:
        groups.setdefault(lang, []).append((doc is not None, doc or 0, h(field(doc), field(lang), field(text))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([leaf for *_, leaf in sorted(groups[g])]) for g in order}
    top = levels([trees[g][-1][0] for g in order])
    want = []
    for i, g in enumerate(order):
        for rank, leaf in enumerate(trees[g][0]):
            want.append((leaf, trees[g][-1][0], top[-1][0], h(*siblings(trees[g], rank), *siblings(top, i)), top[-1][0]))
    assert sorted((r["leaf"], r["subroot"], r["root"], r["siblings"], r["folded"]) for r in found) == sorted(want)


def test_trees_of_many_sizes(spark, tmp_path):
    rng = random.Random(1)
    sizes = {None: 1, "": 2, "de": 3, "é": 255, "en": 256, "fr": 257, "Z": 700}
    rows = [(rng.randint(-(10**9), 10**9), g, rng.choice(["", None, "text", "é中"])) for g, n in sizes.items() for _ in range(n)]
    check(spark, tmp_path / "a", rows)
    check(spark, tmp_path / "b", [(5, "en", "alone")])
    check(spark, tmp_path / "c", [(i, "en", "x" * i) for i in range(5)])


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    check(spark, tmp_path / "a", [(7, "en", "same")] * 600 + [(None, None, None), (None, "en", "a"), (None, "en", "b")])


def test_more_levels_than_two_steps(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 2)
    check(spark, tmp_path / "a", [(i, "en" if i % 3 else "de", "t") for i in range(100)])


def test_only_changed_rows_fail_the_audit(spark, tmp_path):
    df = spark.range(300).select("id", F.lit("en").alias("lang"), F.when(F.col("id") % 2 == 0, F.col("id")).alias("size"))
    df = df.withColumn("new_size", F.when(F.col("id") % 7 == 0, F.col("size") + 1).otherwise(F.col("size")))
    found = manifest.audit(df, str(tmp_path / "a"), "id", "lang", ["id", "size"], {"size": "new_size"}).collect()
    assert len(found) == 300 and {r["id"] for r in found if not r["verified"]} == set(range(0, 300, 14))
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in found)
    same = manifest.audit(df, str(tmp_path / "b"), "id", "lang", ["id", "size"])
    assert same.where("verified").count() == 300
    assert manifest.audit(df.limit(0), str(tmp_path / "c"), "id", "lang", ["id"]).count() == 0
