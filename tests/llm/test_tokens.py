"""Token counts and packed sequences against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from carestar.llm import packing, token_counts
from carestar.llm.jobs import tokenizer_file
from carestar.llm.ragged_bpe import RaggedMerger

PIECES, WORDS = tokenizer_file("piece_bpe_32k.model"), tokenizer_file("word_bpe_49k.json")
#: Parts that are awkward to merge: long blanks, unknown characters, special strings, control characters.
PARTS = ["a", "the", "The", " ", "  ", " " * 40, "\n", "\t", "\x1c", "\x85", "▁", "é", "É", "İ", "中", "😀", "<s>", "<0x0A>",
         "<|endoftext|>", "'s", "ing", "1", "²", "...", "aaaaaaaa", "\x00", "ΑΣ", "----"]


def odd_strings(n):
    rng = random.Random(2)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 30))) for _ in range(n)] + [" " * n for n in range(70)]


def test_counts_equal_the_library(spark, docs, real_docs):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    odd = spark.createDataFrame(list(enumerate(odd_strings(3000))), "doc_id long, text string")
    for df in (docs, real_docs, odd):
        want = {}
        for r in df.collect():
            n = len(library.encode(r["text"] or ""))
            want[r["doc_id"]] = (len((r["text"] or "").encode()), n, n > 4096)
        assert {r[0]: tuple(r[1:]) for r in token_counts.token_report(df, PIECES).collect()} == want
    assert token_counts.token_report(docs.limit(0), PIECES).count() == 0


def test_merging_keeps_rank_order():
    # "ab" ranks before "bc"; overlapping "aa" merges from the left; a negative symbol never merges
    merger = RaggedMerger([0, 1, 0], [1, 2, 0], [0, 1, 2], [3, 4, 5], 6)
    symbols, sizes = merger.merge(np.array([0, 1, 2, 1, 2, 0, 0, 0, -1, -1]), np.array([3, 2, 3, 2]))
    assert symbols.tolist() == [3, 2, 4, 5, 0, -1, -1]
    assert sizes.tolist() == [2, 1, 2, 2]


def check_packing(df):
    library = Tokenizer.from_file(WORDS)
    want = {r["doc_id"]: [*library.encode(r["text"] or "", add_special_tokens=False).ids, 1] for r in df.collect()}
    packed = packing.pack_documents(df, WORDS, with_ids=True)
    rows, sequences, pieces = packed.collect(), defaultdict(list), defaultdict(list)
    for r in rows:
        assert r["ids_crc32"] == zlib.crc32(r["ids"]) and r["length"] * 4 == len(r["ids"])
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"], bytes(r["ids"])))
    assert pieces.keys() == want.keys()
    for doc, parts in pieces.items():
        parts.sort(key=lambda r: r["piece"])
        assert [r["piece"] for r in parts] == list(range(len(parts)))
        assert [r["start"] for r in parts] == [4096 * i for i in range(len(parts))]
        assert all(r["length"] == 4096 for r in parts[:-1])
        assert np.frombuffer(b"".join(r["ids"] for r in parts), "<u4").tolist() == want[doc]
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:i]) for i in range(len(parts))]
        assert sum(p[1] for p in parts) <= 4096
    assert len(sequences) <= -(-sum(map(len, want.values())) // 4096) + 1
    joined = {r["sequence_id"]: bytes(r["ids"]) for r in packing.packed_sequences(packed).collect()}
    assert joined == {s: b"".join(p[2] for p in parts) for s, parts in sequences.items()}


def test_packing_round_trip(spark, docs, real_docs):
    check_packing(docs)
    check_packing(real_docs)
    check_packing(spark.createDataFrame(list(enumerate(odd_strings(2000))), "doc_id long, text string"))
    assert packing.pack_documents(docs.limit(0), WORDS).count() == 0


def test_common_lengths_are_numbered_in_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "NUMBERED_TOGETHER", 7)
    check_packing(spark.createDataFrame([(i, "same words here") for i in range(500)], "doc_id long, text string"))


def test_fullest_bins_use_every_piece():
    rng = random.Random(6)
    for size in (10, 64):
        counts = {n: rng.randint(0, 30) for n in range(1, size + 1)}
        used = defaultdict(int)
        for times, inside in packing.fullest_bins(counts, size):
            assert times > 0 and sum(n * k for n, k in inside) <= size
            for n, k in inside:
                used[n] += k * times
        assert used == {n: c for n, c in counts.items() if c}


def test_files_come_from_the_environment():
    assert os.path.exists(PIECES) and os.path.exists(WORDS)
