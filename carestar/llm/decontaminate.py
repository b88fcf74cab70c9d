"""Finding and removing passages of benchmark items inside training documents."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Words are runs of digits, letters and everything beyond ASCII; A-Z are lower-cased, other bytes separate.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
WINDOW_WORDS = 13
#: Bytes of benchmark text that one broadcast index may be built from; more text is scanned for in several passes.
INDEX_TEXT_BYTES = 32 << 20
#: Odd multiplier of the rolling window hash. Every hash match is verified word by word.
BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class WindowIndex:
    """Hash set of the word windows of benchmark items, with the words behind each for verification.

    A window is ``size`` consecutive words of an item; an item of fewer words is one window.
    """

    def __init__(self, items: list[tuple[str, str | None]], size: int = WINDOW_WORDS):
        self.number: dict[bytes, int] = {}
        self.windows: dict[int, dict[int, list[tuple[np.ndarray, set[str]]]]] = {}
        for item, text in items:
            ids = np.array([self.number.setdefault(w, len(self.number) + 1) for w in words_of(text)], np.uint64)
            if len(ids):
                n = min(size, len(ids))
                for at, key in enumerate(_hashes(ids, n).tolist()):
                    same = self.windows.setdefault(n, {}).setdefault(key, [])
                    words = ids[at : at + n]
                    for known, of in same:
                        if np.array_equal(known, words):
                            of.add(item)
                            break
                    else:
                        same.append((words, {item}))
        self.keys = {n: np.array(sorted(found), np.uint64) for n, found in self.windows.items()}

    def scan(self, text: str | None) -> tuple[int, list[int], list[str]]:
        """(words, flat list of first and end word of each hit span, items with occurring windows)."""
        words = words_of(text)
        ids = np.fromiter(map(self.number.get, words, repeat(0)), np.uint64, len(words))
        hit, items = np.zeros(len(ids) + 1, np.int64), set()
        for n, keys in self.keys.items():
            # Only runs of at least n words that the benchmark knows can hold a window.
            starts = _known_runs(ids, n)
            if not len(starts):
                continue
            found = _hashes(ids, n)[starts]
            at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            for start, key in zip(starts[keys[at] == found].tolist(), found[keys[at] == found].tolist()):
                for window, of in self.windows[n][key]:
                    if np.array_equal(window, ids[start : start + n]):
                        items |= of
                        hit[start] += 1
                        hit[start + n] -= 1
        inside = np.r_[0, np.cumsum(hit) > 0].astype(np.int8)
        return len(words), np.flatnonzero(np.diff(inside)).tolist(), sorted(items)


def _hashes(ids: np.ndarray, n: int) -> np.ndarray:
    """Polynomial hash of every window of ``n`` numbers, modulo 2**64."""
    out = np.zeros(max(0, len(ids) - n + 1), np.uint64)
    for i in range(n):
        out = out * BASE + ids[i : i + len(out)]
    return out


def _known_runs(ids: np.ndarray, n: int) -> np.ndarray:
    if len(ids) < n:
        return np.zeros(0, np.int64)
    unknown = np.r_[0, np.cumsum(ids == 0)]
    return np.flatnonzero(unknown[n:] == unknown[:-n])


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    size: int = WINDOW_WORDS,
    index_bytes: int = INDEX_TEXT_BYTES,
) -> DataFrame:
    """Per document: ``n_words``, ``spans`` (first and end word of each stretch found in the benchmark), ``items``.

    The benchmark's windows are broadcast as a hash set. Its text is measured first: if it
    exceeds ``index_bytes``, items are dealt into blocks within that bound and the documents are
    scanned once for each block, so no broadcast grows with the benchmark. NULL texts have no
    words; items with a NULL id or no words are ignored; repeated items count once.
    """
    items = items.where(F.col(item_id).isNotNull() & F.col(item_text).isNotNull())
    items = items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-2 * total // index_bytes)) if total > index_bytes else 1
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        index = WindowIndex([tuple(r) for r in part.collect()], size)
        scanned = _scan(docs, index, id_col, text)
        found = scanned if found is None else found.unionAll(scanned)
    if blocks == 1:
        return found
    merged = found.groupBy(id_col).agg(
        F.max("n_words").alias("n_words"), F.collect_list("spans").alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return merged.withColumn("spans", pandas_udf(_union, "array<int>")("spans"))


def _scan(docs: DataFrame, index: WindowIndex, id_col: str, text: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @pandas_udf("n_words long, spans array<int>, items array<string>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.scan(t) for t in texts], columns=["n_words", "spans", "items"])

    return docs.select(id_col, scan(F.col(text)).alias("found")).select(id_col, "found.*")


def _union(lists: pd.Series) -> pd.Series:
    """Union of the span lists of several passes over one document."""
    return lists.map(lambda of: merge_spans([s for spans in of for s in zip(spans[::2], spans[1::2])]))


def merge_spans(spans: list[tuple[int, int]]) -> list[int]:
    """Flat, ascending list of first and end of the stretches that the given ones cover."""
    out: list[int] = []
    for a, b in sorted(spans):
        if out and a <= out[-1]:
            out[-1] = max(out[-1], b)
        else:
            out += [a, b]
    return [int(x) for x in out]


def contamination_report(docs: DataFrame, items: DataFrame, share: int = 20, **columns: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items found, and whether it counts as contaminated.

    A document is contaminated when at least one in ``share`` of its words lies inside an
    occurrence of a benchmark window. ``items_sha256`` digests the sorted ids of the items.
    """
    hits = benchmark_hits(docs, items, **columns)
    length = "aggregate(transform(spans, (x, i) -> if(i % 2 = 1, x, -x)), 0L, (n, x) -> n + x)"
    counted = hits.withColumn("n_hit", F.expr(length))
    return counted.select(
        columns.get("id_col", "doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, share: int = 20, id_col: str = "doc_id") -> DataFrame:
    """Keep the documents that are not contaminated, all columns unchanged."""
    report = contamination_report(docs, items, share, id_col=id_col)
    return docs.join(report.where("contaminated").select(id_col), id_col, "left_anti")


def cut_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep every document but remove the stretches found in the benchmark from its text.

    Other columns are unchanged. ``id_col`` must be unique.
    """
    hits = benchmark_hits(docs, items, id_col, text).where("size(spans) > 0").select(id_col, F.col("spans").alias("_s"))

    @pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else _without(t, s) for t, s in zip(texts, spans)], dtype=object)

    return docs.join(hits, id_col, "left").withColumn(text, cut(F.col(text), F.col("_s"))).select(*docs.columns)


def _without(text: str, spans: list[int]) -> str:
    data = text.encode("utf-8", "surrogatepass")
    is_word = np.frombuffer(data.translate(WORD_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.r_[False, is_word, False]))
    out, at = [], 0
    for first, end in zip(spans[::2], spans[1::2]):
        out.append(data[at : edges[2 * first]])
        at = edges[2 * end - 1]
    return b"".join([*out, data[at:]]).decode("utf-8", "surrogatepass")
