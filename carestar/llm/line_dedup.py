"""Removal of lines that many documents share, kept reversible as documents come and go."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from carestar.llm.common import ASCII_SPACE, LOWER_AZ, cut_lineage

AZ = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SLOTS = 4
#: Keys per filter; the number of shards follows from it, so a filter stays small however many keys there are.
SHARD_KEYS = 50_000
#: Total size up to which all filters together are sent to every executor.
BROADCAST_BYTES = 64 << 20


class CuckooFilter:
    """Set of 64-bit keys that may report a key it does not hold, but never misses one it holds.

    Each key leaves a 16-bit mark in one of two buckets, so it can be removed again.
    """

    def __init__(self, buckets: int | None = None, data: bytes | None = None):
        if data is None:
            self.marks = np.zeros((max(1, buckets or 1), SLOTS), np.uint16)
        else:
            self.marks = np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy()

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of distinct keys, built larger until every key finds a place."""
        buckets = 1 << max(0, int(len(keys) / (SLOTS * 0.85))).bit_length()
        while True:
            made = cls(buckets)
            if all(map(made.add, keys.tolist())):
                return made
            buckets *= 2

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = np.asarray(keys, np.uint64)
        last = np.uint64(len(self.marks) - 1)
        mark = (keys >> np.uint64(48)) | np.uint64(1)
        first = keys & last
        return mark.astype(np.uint16), first.astype(np.int64), (first ^ (self._jump(mark) & last)).astype(np.int64)

    @staticmethod
    def _jump(mark: np.ndarray) -> np.ndarray:
        return mark * np.uint64(0x5BD1E995)

    def add(self, key: int) -> bool:
        """Store a key; False if no place was found, and then the filter must be rebuilt larger."""
        last = len(self.marks) - 1
        mark, at = (key >> 48) | 1, key & last
        for turn in range(500):
            for bucket in (at, at ^ (mark * 0x5BD1E995 & last)):
                free = np.flatnonzero(self.marks[bucket] == 0)
                if len(free):
                    self.marks[bucket, free[0]] = mark
                    return True
            at ^= mark * 0x5BD1E995 & last
            slot = turn % SLOTS
            mark, self.marks[at, slot] = int(self.marks[at, slot]), mark
            at ^= mark * 0x5BD1E995 & last
        return False

    def remove(self, key: int) -> None:
        """Take out a key that was stored."""
        last = len(self.marks) - 1
        mark, at = (key >> 48) | 1, key & last
        for bucket in (at, at ^ (mark * 0x5BD1E995 & last)):
            held = np.flatnonzero(self.marks[bucket] == mark)
            if len(held):
                self.marks[bucket, held[0]] = 0
                return
        raise KeyError(key)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        mark, first, second = self._places(keys)
        return ((self.marks[first] == mark[:, None]) | (self.marks[second] == mark[:, None])).any(axis=1)

    def tobytes(self) -> bytes:
        return self.marks.tobytes()


def line_key(line: str, min_chars: int = 40) -> bytes | None:
    """Identity of a line without outer white space and letter case; None for lines too short to judge."""
    line = line.strip(ASCII_SPACE)
    return md5(line.encode("utf-8", "surrogatepass").translate(LOWER_AZ)).digest() if len(line) >= min_chars else None


def line_references(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_chars: int = 40) -> DataFrame:
    """Which document holds which lines: its id and ``keys``, each distinct line once."""

    @pandas_udf("array<binary>")
    def keys_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list({k for line in t.split("\n") if (k := line_key(line, min_chars))}))

    return docs.select(F.col(id_col).alias("doc"), keys_of(F.coalesce(F.col(text), F.lit(""))).alias("keys"))


def reference_counts(references: DataFrame) -> DataFrame:
    """Exact table of ``key``, ``n_docs`` that hold it and ``last_doc``, the largest id among them."""
    return references.select("doc", F.explode("keys").alias("key")).groupBy("key").agg(
        F.count("*").alias("n_docs"), F.max("doc").alias("last_doc"))


class LineLedger:
    """Knows which lines at least ``min_docs`` documents share, and follows insertions and deletions.

    ``references`` is the exact record. ``shared`` holds the count and last document of every
    shared line. ``filters`` has one cuckoo filter of the shared keys per shard; lines it does
    not report need no look-up in ``shared``. All three are DataFrames written to the
    checkpoint folder; save and reload them as tables to go on another day.
    """

    def __init__(self, references: DataFrame, min_docs: int = 5, filters: DataFrame | None = None,
                 before: DataFrame | None = None, shards: int | None = None):
        self.references, self.min_docs = references, min_docs
        self.shared = cut_lineage(reference_counts(references).where(F.col("n_docs") >= min_docs))
        if filters is None:
            self.shards = max(1, -(-self.shared.count() // SHARD_KEYS))
            before = self.shared.limit(0)
            filters = before.select(F.lit(0).alias("shard"), F.lit(b"").alias("filter"))
        else:
            self.shards = shards
        self.filters = cut_lineage(self._follow(filters, before))

    def _follow(self, filters: DataFrame, before: DataFrame) -> DataFrame:
        """Bring every shard's filter up to date with the keys that became shared or no longer are."""
        gone = before.join(self.shared, "key", "left_anti").select("key", F.lit(False).alias("is_new"))
        new = self.shared.join(before, "key", "left_anti").select("key", F.lit(True).alias("is_new"))
        shard = _shard(F.col("key"), self.shards)
        changes = gone.unionAll(new).select(shard.alias("shard"), "key", "is_new")
        kept = self.shared.select(shard.alias("shard"), "key", F.lit(None).cast("boolean").alias("is_new"))

        def update(old: pd.DataFrame, changed: pd.DataFrame) -> pd.DataFrame:
            of = changed["shard"].iloc[0] if len(changed) else old["shard"].iloc[0]
            found = changed[changed["is_new"].notna()]
            is_new = found["is_new"].to_numpy(bool)
            made = CuckooFilter(data=old["filter"].iloc[0]) if len(old) else None
            if made:
                for key in _numbers(found["key"][~is_new]).tolist():
                    made.remove(key)
            if made is None or not all(map(made.add, _numbers(found["key"][is_new]).tolist())):
                made = CuckooFilter.of(_numbers(changed["key"][changed["is_new"].isna()]))
            return pd.DataFrame({"shard": [of], "filter": [made.tobytes()]})

        return filters.groupBy("shard").cogroup(changes.unionAll(kept).groupBy("shard")).applyInPandas(
            update, "shard int, filter binary")

    def insert(self, docs: DataFrame, **columns: str) -> LineLedger:
        """The ledger after adding documents whose ids it does not know yet."""
        added = cut_lineage(self.references.unionAll(line_references(docs, **columns)))
        return LineLedger(added, self.min_docs, self.filters, self.shared, self.shards)

    def delete(self, ids: DataFrame) -> LineLedger:
        """The ledger as if the documents in ``ids`` (column ``doc``) had never been added."""
        left = cut_lineage(self.references.join(ids.select("doc"), "doc", "left_anti"))
        return LineLedger(left, self.min_docs, self.filters, self.shared, self.shards)

    def lines_to_drop(self) -> DataFrame:
        """Per document, the keys of the shared lines that a later document holds as well."""
        suspects = self.references
        size = self.filters.agg(F.sum(F.octet_length("filter"))).first()[0] or 0
        if size <= BROADCAST_BYTES:
            suspects = suspects.withColumn("keys", self._reported()("keys"))
        suspects = suspects.select("doc", F.explode("keys").alias("key"))
        dropped = suspects.join(self.shared, "key").where("doc < last_doc")
        return dropped.groupBy("doc").agg(F.collect_list("key").alias("keys"))

    def _reported(self):
        """Function that leaves of an array of keys those that the filters report."""
        found = {r["shard"]: bytes(r["filter"]) for r in self.filters.collect()}
        shared, shards = self.filters.sparkSession.sparkContext.broadcast(found), self.shards

        @pandas_udf("array<binary>")
        def reported(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            filters = {of: CuckooFilter(data=data) for of, data in shared.value.items()}
            for lists in batches:
                sizes = lists.map(len).to_numpy()
                flat = np.array([k for keys in lists for k in keys], dtype=object)
                numbers = _numbers(flat)
                of, hit = (numbers % np.uint64(shards)).astype(np.int64), np.zeros(len(flat), bool)
                for shard, known in filters.items():
                    here = of == shard
                    hit[here] = known.holds(numbers[here])
                owner = np.repeat(np.arange(len(sizes)), sizes)[hit]
                parts = np.split(flat[hit], np.searchsorted(owner, np.arange(1, len(sizes))))
                yield pd.Series([list(p) for p in parts[: len(sizes)]], dtype=object)

        return reported


def _numbers(keys) -> np.ndarray:
    """The first eight bytes of each key as an unsigned number."""
    return np.frombuffer(b"".join(bytes(k)[:8] for k in keys), ">u8").astype(np.uint64)


def _shard(key, shards: int):
    number = F.conv(F.hex(F.substring(key, 1, 8)), 16, 10).cast("decimal(20,0)")
    return (number % shards).cast("int")


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5,
    counts: bool = False,
) -> DataFrame:
    """Remove each line that at least ``min_docs`` documents hold from all of them but the one with the largest id.

    Lines are compared without outer white space and letter case, and only judged from
    ``min_chars`` characters on; all other lines stay as they are. NULL texts count as one
    empty line. Other columns are unchanged; ``counts`` adds ``n_lines`` and ``n_dropped``.
    ``id_col`` must be unique and without NULL. An empty table gives no rows.
    """
    ledger = LineLedger(cut_lineage(line_references(docs, id_col, text, min_chars)), min_docs)
    drops = cut_lineage(ledger.lines_to_drop()).select(F.col("doc").alias(id_col), F.col("keys").alias("_drop"))

    @pandas_udf("text string, n_lines long, n_dropped long")
    def rewrite(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        rows = []
        for t, keys in zip(texts, dropped):
            lines = t.split("\n")
            gone = set(map(bytes, keys)) if keys is not None else None
            kept = [x for x in lines if line_key(x, min_chars) not in gone] if gone else lines
            rows.append((t if not gone else "\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    done = docs.join(drops, id_col, "left").withColumn("_new", rewrite(F.coalesce(F.col(text), F.lit("")), F.col("_drop")))
    same = [F.col("_new.text").alias(text) if c == text else F.col(c) for c in docs.columns]
    return done.select(*same, *(["_new.n_lines", "_new.n_dropped"] if counts else []))


def line_report(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: lines, dropped lines and the SHA-256 digest of the text that stays."""
    done = drop_shared_lines(docs.select(id_col, text), id_col, text, counts=True)
    return done.select(id_col, "n_lines", "n_dropped", F.sha2(F.col(text), 256).alias("kept_sha256"))
