"""Packing of tokenized documents into fixed-length training sequences by minimum bin slack."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from carestar.llm.common import cut_lineage
from carestar.llm.word_tokens import WordTokenizer

SEQUENCE_TOKENS = 4096
#: Pieces of one length that are numbered together; more common lengths are spread over several groups.
NUMBERED_TOGETHER = 2_000


@lru_cache(maxsize=1)
def _tokenizer(name: str) -> WordTokenizer:
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return WordTokenizer(f.read())


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text: str = "text",
    end_id: int = 1,
    size: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``size`` tokens.

    Every document ends with the token ``end_id``; a NULL or empty text is that token alone.
    Returns per piece: id, ``piece`` (from 0), ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32`` and, with ``with_ids``, ``ids`` (little-endian unsigned
    32-bit numbers in one binary value).
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name, end, width = os.path.basename(tokenizer_file), np.array([end_id], "<u4").tobytes(), 4 * size
    key = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(name)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                rows = [
                    (of, i, i * size, len(ids) // 4, zlib.crc32(ids), *([ids] if with_ids else []))
                    for of, all_ids in zip(part["id"], tokenizer.encode(part["text"].fillna("").tolist()))
                    for i, ids in enumerate(_slices(all_ids + end, width))
                ]
                yield pd.DataFrame(rows, columns=columns)

    columns = ["id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    schema = f"id {key}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    source = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    return source.mapInPandas(cut, schema).withColumnRenamed("id", id_col)


def _slices(data: bytes, width: int) -> Iterator[bytes]:
    return (data[at : at + width] for at in range(0, len(data), width))


def fullest_bins(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, list[tuple[int, int]]]]:
    """Fill bins one after the other, each with the largest length left and the rest that leaves least slack.

    ``counts`` says how many pieces there are of each length. Sums that the available
    lengths can reach are the bits of one integer; the walk stops at the first exact fill.
    Returns (bins filled alike, [(length, pieces in each bin)]). A filling is repeated until
    one of its lengths runs short, so the list is bounded by the number of lengths
    however many pieces there are.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    lengths = sorted(left, reverse=True)
    bins = []
    while lengths:
        largest = lengths[0]
        left[largest] -= 1
        gap = size - largest
        steps, reach, mask = [], 1, (1 << (gap + 1)) - 1
        for n in lengths:
            if reach >> gap & 1:
                break
            for _ in range(min(left[n], gap // n)):
                grown = (reach | reach << n) & mask
                if grown == reach:
                    break
                steps.append((n, reach))
                reach = grown
                if reach >> gap & 1:
                    break
        at, inside = reach.bit_length() - 1, {largest: 1}
        for n, before in reversed(steps):
            if not before >> at & 1:
                inside[n] = inside.get(n, 0) + 1
                at -= n
        left[largest] += 1
        times = min(left[n] // k for n, k in inside.items())
        for n, k in inside.items():
            left[n] -= k * times
        bins.append((times, list(inside.items())))
        lengths = [n for n in lengths if left[n]]
    return bins


def assign_sequences(pieces: DataFrame, order: list[str], size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``, in as few sequences as the fullest bins give.

    Only the number of pieces of each length (at most ``size`` rows) reaches the driver.
    Pieces are then numbered within their length, and the number decides bin and place.
    ``order`` names columns that make rows distinct, so a recomputed task numbers them alike.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    first, each, sequence, offset, taken, next_sequence = [], [], [], [], dict.fromkeys(counts, 0), 0
    for times, inside in fullest_bins(counts, size):
        place = 0
        for n, k in inside:
            first.append((n, taken[n]))
            each.append(k)
            sequence.append(next_sequence)
            offset.append(place)
            taken[n] += k * times
            place += n * k
        next_sequence += times
    by_length = sorted(range(len(first)), key=first.__getitem__)
    keys = np.array([(first[i][0] << 48) + first[i][1] for i in by_length], np.int64)
    each, sequence, offset = (np.array([x[i] for i in by_length], np.int64) for x in (each, sequence, offset))

    @pandas_udf("sequence_id long, offset long")
    def place_of(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy() << 48) + number.to_numpy()
        at = np.searchsorted(keys, key, side="right") - 1
        round_, slot = np.divmod(key - keys[at], each[at])
        return pd.DataFrame({"sequence_id": sequence[at] + round_, "offset": offset[at] + slot * length.to_numpy()})

    common = {n: -(-c // NUMBERED_TOGETHER) for n, c in counts.items() if c > NUMBERED_TOGETHER}
    groups = F.lit(1)
    if common:
        spread = F.create_map(*[F.lit(x) for item in common.items() for x in item])
        groups = F.coalesce(spread[F.col("length")], groups)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), groups))
    upto = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("length", "_group").count().select(
        "length", "_group", F.coalesce(F.sum("count").over(upto), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order)) - 1
    numbered = dealt.withColumn("_number", number).join(before, ["length", "_group"])
    placed = numbered.withColumn("_place", place_of("length", (F.col("_before") + F.col("_number")).cast("long")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text: str = "text",
    end_id: int = 1,
    size: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize documents and place every piece in a sequence of at most ``size`` tokens.

    Returns the columns of ``token_pieces`` and ``sequence_id`` and ``offset``; the pieces of
    a sequence follow each other without gaps from offset 0. Repeated rows are packed
    each time they occur. An empty table gives no rows.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer_file, id_col, text, end_id, size, with_ids))
    return assign_sequences(pieces, [id_col, "piece", "ids_crc32"], size)


def packed_sequences(packed: DataFrame) -> DataFrame:
    """Join the pieces of each sequence (packed ``with_ids``) to its token ids, in one binary value."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.expr("aggregate(parts, binary(''), (all, p) -> concat(all, p.ids))").alias("ids"))
