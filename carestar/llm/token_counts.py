"""Token counts of whole texts under a sentencepiece BPE model, by batched array merging."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from carestar.llm.ragged_bpe import RaggedMerger

#: The character that stands for a space inside the model's pieces.
SPACE = "▁"
#: Pre-tokens: a line break with what follows it, or a run of spaces with the word behind it.
PRE_TOKEN = re.compile(r"\n[^ \n]*| +[^ \n]*")
#: Remembered pre-tokens per Python worker; the memory is emptied when full, which costs only time.
REMEMBERED = 500_000
#: Types of pieces in a sentencepiece model file.
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
#: Symbol number of characters outside the vocabulary; they become byte tokens.
UNKNOWN = -1


class PieceCounter:
    """Counts tokens as the sentencepiece library does for a BPE model with byte fallback.

    The vocabulary has no piece with a space behind another character and none with a
    line break, so merges never cross the pre-tokens and each distinct one is merged once.
    A model for which this does not hold is refused.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as pb

        proto = pb.ModelProto()
        proto.ParseFromString(model)
        spec = proto.normalizer_spec
        pieces = [(p.piece, p.score) for p in proto.pieces if p.type == NORMAL]
        if (
            proto.trainer_spec.model_type != pb.TrainerSpec.BPE
            or spec.precompiled_charsmap
            or not spec.add_dummy_prefix
            or spec.remove_extra_whitespaces
            or not any(p.type == BYTE for p in proto.pieces)
            or any(p.type == USER_DEFINED for p in proto.pieces)
            or any("\n" in p or re.search(f"[^{SPACE}]{SPACE}", p) for p, _ in pieces)
        ):
            raise ValueError("only unnormalised BPE models with byte fallback and space-led pieces are supported")
        self.number = {p: i for i, (p, _) in enumerate(pieces)}
        known = len(pieces)
        for p, _ in pieces:
            for c in p:
                self.number.setdefault(c, len(self.number))
        merges = [
            (self.number[p[:i]], self.number[p[i:]], -score, self.number[p])
            for p, score in pieces
            for i in range(1, len(p))
            if p[:i] in self.number and p[i:] in self.number
        ]
        left, right, score, merged = (np.array(x) for x in zip(*merges))
        rank = np.unique(score, return_inverse=True)[1]
        self.merger = RaggedMerger(left, right, rank, merged, len(self.number))
        # Tokens that a surviving symbol stands for: one, or its bytes when the vocabulary lacks it.
        self.cost = np.ones(len(self.number), np.int64)
        for p, i in self.number.items():
            if i >= known:
                self.cost[i] = len(p.encode())
        self.blank = max((len(p) for p, _ in pieces if not p.strip(SPACE)), default=1)
        self.of_char = np.full(0x110000, UNKNOWN, np.int32)
        for p, i in self.number.items():
            if len(p) == 1:
                self.of_char[ord(p)] = i
        self.long_run = " " * (4 * self.blank)
        self.seen: dict[str, int] = {}

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text, without begin, end or other added tokens."""
        split = [PRE_TOKEN.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        new = list({p for parts in split for p in parts if p not in self.seen})
        for at in range(0, len(new), 100_000):
            part = new[at : at + 100_000]
            self.seen.update(zip(part, self._merged(part).tolist()))
        return np.fromiter((sum(map(self.seen.__getitem__, parts)) for parts in split), np.int64, len(texts))

    def _merged(self, parts: list[str]) -> np.ndarray:
        parts, extra = list(parts), np.zeros(len(parts), np.int64)
        for i, p in enumerate(parts):
            # A long run of spaces gives the longest blank piece again and again from its left end.
            if p.startswith(self.long_run):
                extra[i] = spare = (len(p) - len(p.lstrip(" "))) // self.blank - 2
                parts[i] = p[spare * self.blank :]
        flat = "".join(parts).replace(" ", SPACE)
        symbols = self.of_char[np.frombuffer(flat.encode("utf-32-le", "surrogatepass"), "<u4")]
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        missing = np.flatnonzero(symbols == UNKNOWN)
        if len(missing):
            more = np.fromiter((len(flat[i].encode("utf-8", "surrogatepass")) - 1 for i in missing), np.int64)
            np.add.at(extra, np.searchsorted(np.cumsum(lengths), missing, side="right"), more)
        out, sizes = self.merger.merge(symbols, lengths)
        cost = np.where(out >= 0, self.cost[out], 1)
        return extra + np.add.reduceat(cost, np.cumsum(sizes) - sizes)


@lru_cache(maxsize=1)
def _counter(name: str) -> PieceCounter:
    with open(SparkFiles.get(name), "rb") as f:
        return PieceCounter(f.read())


def count_tokens(docs: DataFrame, model_file: str, text: str = "text", to: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of ``text`` under the sentencepiece model ``model_file``.

    The whole text counts, as ordinary text: strings such as ``</s>`` inside it are no
    special tokens. NULL and empty texts have none. The model file is sent to every
    executor. All other columns pass through.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    @pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(name)
        for texts in batches:
            values = texts.fillna("").tolist()
            found = [counter.count(values[at : at + 500]) for at in range(0, len(values), 500)]
            yield pd.Series(np.concatenate(found) if found else np.zeros(0, np.int64))

    return docs.withColumn(to, tokens(F.col(text)))


def token_report(
    docs: DataFrame, model_file: str, limit: int = 4096, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether the tokens exceed ``limit``."""
    counted = count_tokens(docs.select(id_col, text), model_file, text)
    return counted.select(
        id_col,
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
