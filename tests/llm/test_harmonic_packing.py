"""Harmonic packing as an exact round trip of every document's tokens."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from carestar.llm import harmonic_packing as packing
from carestar.llm.jobs import tokenizer_file

WORDS = tokenizer_file("word_bpe_49k.json")


def check(df, size=4096, padding=0.01):
    library = Tokenizer.from_file(WORDS)
    want = {r["doc_id"]: [*library.encode(r["text"] or "", add_special_tokens=False).ids, 2] for r in df.collect()}
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(df, WORDS, size=size, with_ids=True).collect():
        assert r["ids_crc32"] == zlib.crc32(r["ids"]) and r["length"] * 4 == len(r["ids"]) > 0
        assert r["doc_tokens"] == len(want[r["doc_id"]])
        documents[r["doc_id"]].append((r["start"], bytes(r["ids"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert documents.keys() == want.keys()
    for doc, parts in documents.items():
        parts.sort()
        assert [p[0] for p in parts] == [sum(len(q[1]) // 4 for q in parts[:i]) for i in range(len(parts))]
        assert np.frombuffer(b"".join(p[1] for p in parts), "<u4").tolist() == want[doc]
    padded = 0
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:i]) for i in range(len(parts))]
        total = sum(p[1] for p in parts)
        assert total <= size
        padded += 0 if total & (total - 1) == 0 else size - total
    assert padded <= padding * sum(map(len, want.values()))


def test_every_token_is_packed_once(spark, docs, real_docs):
    check(docs)
    check(real_docs)
    check(docs, size=64, padding=0.1)


def test_leftovers_of_many_workers(spark, monkeypatch):
    monkeypatch.setattr(packing, "MERGED_WORKERS", 3)
    rng = random.Random(8)
    rows = [(i, "word " * rng.choice([0, 1, 5, 700, 2047, 3000, 9000])) for i in range(150)]
    check(spark.createDataFrame(rows, "doc_id long, text string").repartition(11))


def test_small_and_empty_tables(spark, docs):
    check(spark.createDataFrame([(1, None)], "doc_id long, text string"))
    check(spark.createDataFrame([(None, "a few words"), (2**62 + 1, "")], "doc_id long, text string"))
    assert packing.pack_documents(docs.limit(0), WORDS).count() == 0


@pytest.mark.parametrize("size", [1, 7, 64, 4096])
def test_pieces_fill_their_class(size):
    for tokens in range(1, 3 * size):
        lengths = list(packing.piece_lengths(tokens, size))
        assert sum(lengths) == tokens
        for n in lengths[:-1]:
            assert size - size // n * n < size // n  # a cut piece is a whole fraction of a sequence
        assert size - size // lengths[-1] * lengths[-1] <= size // packing.LEAST_SHARE
