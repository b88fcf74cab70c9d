"""Documents that share long passages, against planted copies."""

from __future__ import annotations

import random

import numpy as np

from carestar.llm import passages
from tests.llm.conftest import edited, made_up_text


def test_windows_cover_every_stretch_once():
    rng = random.Random(2)
    for size in (0, 3, 40, 90):
        for most in (3, 10**6):
            order = np.array([rng.randrange(most) for _ in range(size)], np.uint64)
            found = passages.compact_windows(order, 5)
            for i in range(size):
                for j in range(i + 5, size + 1):
                    lowest = order[i:j].min()
                    around = [order[c] for a, c, b in found if a <= i and j <= b]
                    assert lowest in around
            assert all(order[c] == order[a:b].min() for a, c, b in found)


def groups_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    return {r["doc_id"]: (r["component_id"], r["n_shared_words"]) for r in passages.passage_groups(docs).collect()}


def test_planted_passages(spark):
    rng = random.Random(11)
    prose = lambda n: made_up_text(rng, n)
    passage, other, short = prose(60), prose(120), prose(40)
    texts = [
        prose(80) + " " + passage + " " + prose(30),  # 0, 1, 2 share 60 words
        passage + "\n" + prose(200),
        prose(5) + " " + "".join(c.upper() if c.isascii() else c for c in passage),
        prose(50) + " " + other,  # 3, 4: near copies of 120 words
        edited(rng, other, 2) + " " + prose(90),
        short + " " + prose(100),  # 5, 6 share 40 words only
        prose(100) + " " + short,
        short, short,  # copies, but too short for a passage
        prose(70), None, "", "x " * 500,
    ]
    texts += [texts[9], "x " * 500]
    found = groups_of(spark, texts)
    assert [found[i][0] for i in range(len(texts))] == [0, 0, 0, 3, 3, 5, 6, 7, 8, 9, 10, 11, 12, 9, 12]
    assert all(60 <= found[i][1] <= 64 for i in range(3)) and found[4][1] >= 100 and found[9][1] == 70
    assert all(found[i][1] == 0 for i in (5, 6, 7, 8, 10, 11))


def test_passages_that_end_in_runs_of_one_word(spark):
    rng = random.Random(14)
    prose = lambda n: made_up_text(rng, n)
    texts = []
    for _ in range(12):
        texts += [f"{prose(60)} {'so ' * rng.randrange(30, 90)}{'it ' * 25}{prose(60)}" for _ in range(2)]
    found = groups_of(spark, [t.replace("so ", f"so{i // 2} ").replace("it ", f"it{i // 2} ") for i, t in enumerate(texts)])
    assert [found[i][0] for i in range(24)] == [i - i % 2 for i in range(24)]


def test_a_passage_in_very_many_documents(spark):
    rng = random.Random(12)
    passage = made_up_text(rng, 55)
    texts = [f"{made_up_text(rng, 30)} {passage} {made_up_text(rng, 30)}" for _ in range(300)] + [made_up_text(rng, 90) for _ in range(50)]
    found = groups_of(spark, texts)
    assert {found[i][0] for i in range(300)} == {0}
    assert all(found[i] == (i, 0) for i in range(300, 350))


def test_every_two_documents_of_a_bucket_are_compared(spark):
    # value, doc, then marks beside the minimum, room before and after: 5 has too little room for a passage
    rows = [(7, d, 10 + d, 20 + d, 0, 0, 30, 30) for d in (1, 2, 3, 4)] + [(7, 5, 15, 0, 0, 0, 45, 5), (8, 9, 12, 22, 0, 0, 30, 30)]
    schema = "value long, doc long, left int, right int, left_2 int, right_2 int, before int, after int"
    pairs = lambda rows: {tuple(r) for r in passages.candidate_pairs(passages.window_buckets(spark.createDataFrame(rows, schema))).collect()}
    assert pairs(rows) == {(a, b) for a in (1, 2, 3, 4) for b in (1, 2, 3, 4) if a < b}
    # a common phrase inside many different passages: only 1 and 2 go on alike
    many = [(7, d, 100 + d // 3, 200 + d, 0, 0, 30, 30) for d in range(1, 3)] + [(7, d, 500 + d, 600 + d, 0, 0, 30, 30) for d in range(3, 99)]
    assert pairs(many) == {(1, 2)}


def test_large_buckets_are_compared_across_groups(spark):
    rows = [(1, d, 30, 30, 40, 0, 39) for d in range(40)]
    buckets = spark.createDataFrame(rows, "key long, doc long, before int, after int, n long, first long, last long")
    groups = spark.createDataFrame([(d, 0) for d in range(38) if d != 20], "node long, component long")
    found = {tuple(r) for r in passages.pairs_across(buckets, groups).collect()}
    assert found == {(min(a, b), max(a, b)) for a in (20, 38, 39) for b in range(40) if a != b}


def test_texts_with_only_a_notice_in_common_are_not_compared(spark):
    rng = random.Random(19)
    notice, passage = made_up_text(rng, 40), made_up_text(rng, 12)
    # of 60 texts with the notice, the last two go on alike for long enough to share a passage
    texts = [f"{made_up_text(rng, 30)} {notice} {passage if i > 57 else made_up_text(rng, 12)} {made_up_text(rng, 30)}" for i in range(60)]
    marks = spark.createDataFrame([(i, bytearray(passages.word_marks(t))) for i, t in enumerate(texts)], "doc long, marks binary")
    buckets = spark.createDataFrame([(1, i, 35, 72, 60) for i in range(60)], "key long, doc long, before int, after int, n long")
    groups = spark.createDataFrame([], "node long, component long")
    assert [tuple(r) for r in passages.pairs_across(buckets, groups, marks).collect()] == [(58, 59)]
    assert passages.pairs_across(buckets, groups).count() == 60 * 59 // 2
    found = groups_of(spark, texts)
    assert [found[i][0] for i in range(60)] == [*range(59), 58]


def test_near_copies_with_changes_all_over_are_not_compared_with_every_other(spark):
    rng = random.Random(20)
    base = [f"word{i}" for i in range(120)]
    changed = lambda at: " ".join(f"new{rng.random()}" if i in at else w for i, w in enumerate(base))
    # 40 near copies, then 20 that share the middle with them, but no 50 words with less than two changes, then one with one change
    texts = [changed({i}) for i in range(40)] + [changed({8, 28, 48, 70, 90, 110}) for _ in range(20)] + [changed({20})]
    marks = spark.createDataFrame([(i, bytearray(passages.word_marks(t))) for i, t in enumerate(texts)], "doc long, marks binary")
    buckets = spark.createDataFrame([(1, i, 58, 57, 61) for i in range(61)], "key long, doc long, before int, after int, n long")
    groups = spark.createDataFrame([(i, 0) for i in range(40)], "node long, component long")
    assert {tuple(r) for r in passages.pairs_across(buckets, groups, marks).collect()} == {(i, 60) for i in range(40)}


def test_texts_that_share_a_passage_may_hold_one():
    rng = random.Random(21)
    shared = 0
    for _ in range(3000):
        words = [f"w{rng.randrange(rng.choice([9, 400]))}" for _ in range(rng.randrange(50, 120))]
        a, b = list(words), list(words)
        for text in (a, b):
            for _ in range(rng.randrange(3)):
                at, size = rng.randrange(len(text) - 3), rng.randrange(4)
                text[at : at + size] = rng.choice([[], [f"new{rng.randrange(99)}"], text[at - 2 : at]])
        marks = [passages.word_marks(" ".join(text)) for text in (a, b)]
        x, y = (np.frombuffer(m, "<u2") for m in marks)
        if passages.shared_spans(x, y):
            shared += 1
            places = np.flatnonzero(np.isin(passages._word_shingles(x), passages._word_shingles(y)))
            assert passages.may_hold_passage(marks[0], places)
    assert 1000 < shared < 3000


def test_a_changed_word_beside_a_common_phrase(spark):
    rng = random.Random(18)
    prose = lambda n: made_up_text(rng, n).split(" ")
    phrase, texts = prose(8), []
    for _ in range(60):  # all hold the phrase; every two share 50 words but the one in the middle
        before, after = prose(21), prose(20)
        texts += [" ".join([*prose(30), *before, *phrase, f"changed{i}", *after, *prose(30)]) for i in range(2)]
    found = groups_of(spark, texts)
    assert [found[i][0] for i in range(120)] == [i - i % 2 for i in range(120)]


def test_inserted_and_deleted_words(spark):
    rng = random.Random(15)
    prose = lambda n: made_up_text(rng, n)
    texts = []
    for size in (60, 80, 88) * 8:
        words = prose(size).split(" ")
        more = [*words[: size // 2], "inserted", *words[size // 2 :]]
        texts += [f"{prose(40)} {' '.join(words)} {prose(40)}", f"{prose(20)} {' '.join(more)} {prose(60)}"]
    long = prose(400).split(" ")
    texts += [" ".join(long), " ".join(w + " inserted" if i % 45 == 44 else w for i, w in enumerate(long))]
    found = groups_of(spark, texts)
    together = [found[i][0] == found[i + 1][0] for i in range(0, len(texts), 2)]
    assert sum(together) >= 0.9 * len(together) and together[-1]
    assert found[len(texts) - 2][1] >= 390
    marks = lambda text: np.frombuffer(passages.word_marks(text), "<u2")
    for a, b in zip(texts[::2], texts[1::2]):
        assert passages.shared_spans(marks(a), marks(b)) and passages.shared_spans(marks(b), marks(a))


def test_successive_revisions_stay_together(spark):
    rng = random.Random(16)
    texts = []
    for _ in range(40):
        words = made_up_text(rng, 60).split(" ")
        for version in range(9):
            words[rng.randrange(60)] = f"revised{version}"
            texts.append(" ".join(words))
    found = groups_of(spark, texts)
    # neighbours are 0.84 similar, so two hash functions meet in 97 of 100 of them
    together = [found[i][0] == found[i + 1][0] for i in range(len(texts) - 1) if i % 9 < 8]
    assert sum(together) >= 0.95 * len(together)


def test_passages_around_a_phrase_that_a_text_repeats(spark):
    order = np.array([9, 1, 8, 1, 7, 1, 6, 1, 5, 1, 9], np.uint64)
    assert {at for _, at, _ in passages.compact_windows(order, 5)} == {1, 3, 5, 7, 9}
    rng = random.Random(17)
    texts = []
    for _ in range(30):
        notice = made_up_text(rng, 35)
        around = [f"{made_up_text(rng, 10)} {notice} {made_up_text(rng, 10)}" for _ in range(12)]
        texts += [" ".join(around), f"{made_up_text(rng, 50)} {around[4]} {made_up_text(rng, 50)}"]
    found = groups_of(spark, texts)
    assert all(found[i][0] == found[i + 1][0] for i in range(0, 60, 2))


def test_equal_passages_share_a_far_shingle(spark):
    rng = random.Random(13)
    passage = made_up_text(rng, 50)
    texts = [f"{made_up_text(rng, n)} {passage} {made_up_text(rng, 70 - n)}" for n in (5, 35, 60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc long, text string")
    marks: dict = {}
    for r in passages.passage_windows(docs).collect():
        for side in ("left", "right"):
            if r[side]:
                marks.setdefault((r["value"], side, r[side]), set()).add(r["doc"])
    assert {0, 1, 2} in marks.values()


def test_empty_table(spark):
    assert passages.passage_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
