"""Near-duplicate documents by SimHash fingerprints and pigeonring candidate search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from carestar.llm.common import cut_lineage, lower_words, shingle_hashes
from carestar.llm.components import connected_components

BITS = 64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit SimHash of a text: a bit is set when over half of the shingles' hashes set it.

    Words are runs of anything but ASCII white space, A-Z lower-cased. Repeated shingles
    count each time. A text of fewer words is one shingle; a text of none gives zero.
    """
    hashes = shingle_hashes(lower_words(text), shingle_words)
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 255 * 64):
        counts += _bit_counts(hashes[at : at + 255 * 64])
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes set each bit. Adds eight byte-wide counters at a time, 255 rows before any overflows."""
    rows = np.zeros(-(-len(hashes) // 255) * 255, dtype="<u8")
    rows[: len(hashes)] = hashes
    bits = np.unpackbits(rows.view(np.uint8), bitorder="little").view(np.uint64)
    lanes = bits.reshape(-1, 255, BITS // 8).sum(axis=1)
    return lanes.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 3, to: str = "simhash") -> DataFrame:
    """Add the fingerprint of ``text`` as a signed long column."""

    @pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.fromiter((fingerprint(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
            yield pd.Series(found.view(np.int64))

    return docs.withColumn(to, simhash(F.col(text)))


def fingerprint_hex(simhash: Column) -> Column:
    return F.lpad(F.lower(F.hex(simhash)), BITS // 4, "0")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of twice as many segments as bits may differ, so each segment's budget is half a bit."""
    n = 2 * max_bits
    edges = [BITS * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _part(fp: Column, segments: list[tuple[int, int]]) -> Column:
    mask = sum(((1 << width) - 1) << first for first, width in segments)
    return fp.bitwiseAND(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask))


def _has_chain(diff: Column, segments: list[tuple[int, int]]) -> Column:
    """Whether some segment starts a chain whose running difference never exceeds half a bit per segment."""
    n = len(segments)
    each = [F.bit_count(_part(diff, [s])) for s in segments]
    found = F.lit(False)
    for start in range(n):
        total, fits = F.lit(0), F.lit(True)
        for length in range(1, n + 1):
            total = total + each[(start + length - 1) % n]
            fits = fits & (total * 2 <= length)
        found = found | fits
    return found


def near_fingerprints(fps: DataFrame, max_bits: int = 2, pair_bucket: int = 32) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints (distinct longs in ``fp``) at most ``max_bits`` apart.

    Pigeonring filter: the fingerprint is a ring of ``2 * max_bits`` segments. When at
    most ``max_bits`` bits differ, some segment starts a chain whose running difference
    stays within half a bit per segment. Such a chain begins with an equal segment, and
    then its next segment is equal, or has one difference and the one after is equal. So
    fingerprints meet in buckets of two equal segments; pairs in a bucket that
    have such a chain get the full bit count.

    A bucket of more than ``pair_bucket`` fingerprints is not compared pair by pair. For
    the distance of two, members are linked through the values one bit away from them:
    two fingerprints are at most two bits apart exactly when they share one. That takes
    a fixed number of rows per member. Not all pairs are listed then, but every two
    that are near are connected.
    """
    if max_bits < 2:
        raise ValueError("max_bits must be at least 2")
    ring = _segments(max_bits)
    n = len(ring)
    keys = list(dict.fromkeys(tuple(sorted((i, (i + step) % n))) for step in (1, 2) for i in range(n)))
    buckets = fps.select(
        "fp",
        F.explode(F.array(*[
            F.struct(F.lit(k).alias("k"), _part(F.col("fp"), [ring[i] for i in key]).alias("part"))
            for k, key in enumerate(keys)
        ])).alias("bucket"),
    ).select("fp", "bucket.k", "bucket.part")
    sizes = cut_lineage(buckets.groupBy("k", "part").count().where("count > 1"))
    small = buckets.join(sizes.where(F.col("count") <= pair_bucket) if max_bits == 2 else sizes, ["k", "part"])
    a, b = small.select("k", "part", F.col("fp").alias("a")), small.select("k", "part", F.col("fp").alias("b"))
    diff = F.col("a").bitwiseXOR(F.col("b"))
    near = (F.col("a") < F.col("b")) & _has_chain(diff, ring) & (F.bit_count(diff) <= max_bits)
    pairs = a.join(b, ["k", "part"]).where(near).select("a", "b")
    if max_bits > 2:
        return pairs
    large = buckets.join(sizes.where(F.col("count") > pair_bucket), ["k", "part"])
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << bit)) for bit in range(BITS)])
    free = F.create_map(*[
        x for k, key in enumerate(keys)
        for x in (F.lit(k), _part(F.lit(-1), [s for i, s in enumerate(ring) if i not in key]))
    ])
    shared = large.withColumn("free", free[F.col("k")]).select("k", "fp", "free", F.explode(flips).alias("flip"))
    shared = shared.where(F.col("flip").bitwiseAND(F.col("free")) == F.col("flip")).select(
        "k", "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("via"))
    stars = shared.select(F.col("fp").alias("a"), F.min("fp").over(Window.partitionBy("k", "via")).alias("b"))
    return pairs.unionAll(stars.where("a <> b").distinct())


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links between fingerprints at most
    ``max_bits`` bits apart. NULL and blank texts have fingerprint zero and link like any
    other. Rows with a NULL id keep their fingerprint and take part in links, but never
    name a group of others. Other columns are ignored, an empty table gives no rows.

    Equal fingerprints are collapsed before the search, so the copies of one text
    cost one row, however many there are.
    """
    marked = cut_lineage(with_fingerprint(docs.select(id_col, text), text, shingle_words).select(id_col, "simhash"))
    values = cut_lineage(marked.groupBy(F.col("simhash").alias("fp")).agg(F.min(id_col).alias("first_id")))
    linked = connected_components(near_fingerprints(values.select("fp"), max_bits))
    labelled = values.join(linked, values["fp"] == linked["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = cut_lineage(labelled.join(smallest, "component").select(F.col("fp").alias("simhash"), "component_id"))
    return marked.join(groups, "simhash").select(
        id_col, fingerprint_hex(F.col("simhash")).alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, all columns unchanged."""
    groups = near_duplicate_groups(docs, id_col, text, shingle_words, max_bits)
    return docs.join(groups.where(F.col(id_col) == F.col("component_id")).select(id_col), id_col, "left_semi")
