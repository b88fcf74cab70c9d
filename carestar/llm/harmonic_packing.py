"""Harmonic packing of tokenized documents: each worker fills sequences with pieces of one length class."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.common import cut_lineage
from carestar.llm.word_tokens import WordTokenizer

SEQUENCE_TOKENS = 4096
#: A piece stays whole where its class leaves at most one in so many places of a sequence empty.
LEAST_SHARE = 32
#: Workers whose unfinished sequences one worker takes over.
MERGED_WORKERS = 32
#: Documents tokenized at a time.
TOGETHER = 500

COLUMNS = {"start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(),
           "ids": pa.binary(), "sequence_id": pa.int64(), "offset": pa.int64()}
Piece = tuple[object, int, int, bytes]


@lru_cache(maxsize=1)
def _tokenizer(name: str) -> WordTokenizer:
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return WordTokenizer(f.read())


def piece_lengths(tokens: int, size: int = SEQUENCE_TOKENS) -> Iterator[int]:
    """Cut a document so that every piece nearly fills a whole fraction of a sequence.

    Class k holds the pieces of which k fit into a sequence, but not k + 1. A length that would
    leave too much of the sequence empty gives up the largest fraction below it, 1 / (k + 1).
    """
    while tokens:
        fit = size // tokens
        if fit == 0:
            length = size
        elif size - fit * tokens <= size // LEAST_SHARE:
            length = tokens
        else:
            length = size // (fit + 1)
        yield length
        tokens -= length


class Filler:
    """Open sequences of one worker, one for each class."""

    def __init__(self, first_id: int, size: int, with_ids: bool):
        self.next_id, self.size, self.with_ids = first_id, size, with_ids
        self.open: dict[int, list[Piece]] = defaultdict(list)
        self.rows: list[tuple] = []

    def add(self, piece: Piece) -> None:
        """Put a piece into its class's sequence, which is done when it holds as many as the class says."""
        fit = self.size // (len(piece[3]) // 4)
        self.open[fit].append(piece)
        if len(self.open[fit]) == fit:
            self.close(self.open.pop(fit))

    def close(self, pieces: list[Piece]) -> None:
        offset = 0
        for doc, start, doc_tokens, ids in pieces:
            length = len(ids) // 4
            self.rows.append((doc, start, length, zlib.crc32(ids), doc_tokens, ids if self.with_ids else None, self.next_id, offset))
            offset += length
        self.next_id += 1

    def hand_over(self) -> None:
        """Pass on the pieces of unfinished sequences, with their ids."""
        for pieces in self.open.values():
            self.rows += [(d, start, len(ids) // 4, zlib.crc32(ids), n, ids, None, None) for d, start, n, ids in pieces]
        self.open.clear()

    def finish(self) -> None:
        """Join what is left, cut it into whole sequences and the rest into powers of two, which need no padding."""
        left = [p for fit in sorted(self.open) for p in self.open[fit]]
        self.open.clear()
        total = sum(len(p[3]) // 4 for p in left)
        sizes = [self.size] * (total // self.size)
        sizes += [1 << bit for bit in reversed(range(self.size.bit_length())) if total % self.size >> bit & 1]
        for room in sizes:
            inside = []
            while room:
                doc, start, doc_tokens, ids = left.pop(0)
                inside.append((doc, start, doc_tokens, ids[: 4 * room]))
                if len(ids) > 4 * room:
                    left.insert(0, (doc, start + room, doc_tokens, ids[4 * room :]))
                room -= len(inside[-1][3]) // 4
            self.close(inside)

    def taken(self, key: pa.DataType) -> pa.RecordBatch:
        """The rows since the last call."""
        rows, self.rows = self.rows, []
        types = {"id": key, **COLUMNS}
        columns = zip(*rows) if rows else [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))


def _first_id(round_: int) -> int:
    """Sequence numbers of one task in one round; no other task uses them."""
    return (round_ << 56) + (TaskContext.get().partitionId() << 32)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text: str = "text",
    end_id: int = 2,
    size: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize documents and place all their tokens in sequences of at most ``size``.

    Every document ends with the token ``end_id``; a NULL or empty text is that token alone.
    Workers fill their sequences independently. Each leaves less than one sequence per class, which
    fewer workers take over until one is left; only that one puts pieces of several classes
    together. Returns per piece: id, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``ids`` (little-endian unsigned 32-bit numbers; NULL without ``with_ids``), ``sequence_id``
    and ``offset``. Repeated rows are packed each time they occur; an empty table gives no rows.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name, end = os.path.basename(tokenizer_file), np.array([end_id], "<u4").tobytes()
    key = docs.schema[id_col].dataType.simpleString()
    schema = (f"id {key}, start long, length long, ids_crc32 long, doc_tokens long, ids binary, "
              "sequence_id long, offset long")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, filler, of = _tokenizer(name), Filler(_first_id(0), size, with_ids), pa.null()
        for batch in batches:
            of = batch.column("id").type
            for at in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(at, TOGETHER)
                texts = [t or "" for t in part.column("text").to_pylist()]
                for doc, ids in zip(part.column("id").to_pylist(), tokenizer.encode(texts)):
                    ids, start = ids + end, 0
                    for length in piece_lengths(len(ids) // 4, size):
                        filler.add((doc, start, len(ids) // 4, ids[4 * start : 4 * (start + length)]))
                        start += length
                yield filler.taken(of)
        filler.hand_over()
        if filler.rows:
            yield filler.taken(of)

    def take_over(round_: int, last: bool):
        def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filler, of = Filler(_first_id(round_), size, with_ids), pa.null()
            for batch in batches:
                of = batch.column("id").type
                for piece in zip(*(batch.column(c).to_pylist() for c in ("id", "start", "doc_tokens", "ids"))):
                    filler.add(piece)
                yield filler.taken(of)
            filler.finish() if last else filler.hand_over()
            if filler.rows:
                yield filler.taken(of)

        return fill

    source = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    # written down, so that a lost executor can't deal the same pieces out in another way
    placed = cut_lineage(source.mapInArrow(tokenize, schema))
    done, workers, round_ = placed.where("sequence_id is not null"), placed.rdd.getNumPartitions(), 0
    while round_ == 0 or workers > 1:
        round_, workers = round_ + 1, -(-workers // MERGED_WORKERS)
        open_pieces = placed.where("sequence_id is null").coalesce(max(workers, 1))
        placed = cut_lineage(open_pieces.mapInArrow(take_over(round_, workers <= 1), schema))
        done = done.unionByName(placed.where("sequence_id is not null"))
    return done.withColumnRenamed("id", id_col)
