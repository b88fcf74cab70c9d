"""Line removal, benchmark passages and quality measures against plain statements of the rules."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from carestar.llm import decontaminate, line_dedup, quality
from carestar.llm.common import table
from tests.conftest import data_dir
from tests.llm.conftest import made_up_text

BLANK = " \t\n\x0b\f\r"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_lines(rows):
    key = lambda line: lower(line.strip(BLANK))
    holders = defaultdict(set)
    for r in rows:
        for line in (r["text"] or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(r["doc_id"])
    out = {}
    for r in rows:
        lines = (r["text"] or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 5 or max(holders[key(x)]) == r["doc_id"]]
        digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
        out[r["doc_id"]] = (len(lines), len(lines) - len(kept), digest)
    return out


def test_shared_lines_go(docs, real_docs):
    for df in (docs, real_docs):
        want = plain_lines(df.collect())
        assert sum(n for _, n, _ in want.values()) > 0
        assert {r[0]: tuple(r[1:]) for r in line_dedup.line_report(df).collect()} == want
    kept = line_dedup.drop_shared_lines(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert line_dedup.line_report(docs.limit(0)).count() == 0


def drops(ledger):
    return {(r["doc"], bytes(k)) for r in ledger.lines_to_drop().collect() for k in r["keys"]}


def test_insertions_and_deletions_equal_a_new_ledger(docs):
    some, rest = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")
    whole = line_dedup.LineLedger(line_dedup.line_references(docs))
    first = line_dedup.LineLedger(line_dedup.line_references(some), min_docs=5)
    grown = first.insert(rest)
    assert drops(whole) and drops(grown) == drops(whole)
    shrunk = grown.delete(rest.selectExpr("doc_id as doc"))
    assert drops(shrunk) == drops(first)
    assert shrunk.shared.count() == first.shared.count()


def test_without_filters_the_result_is_the_same(docs, monkeypatch):
    want = drops(line_dedup.LineLedger(line_dedup.line_references(docs)))
    monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 1)
    assert drops(line_dedup.LineLedger(line_dedup.line_references(docs))) == want


def test_cuckoo_filter_never_misses_and_forgets():
    rng = random.Random(8)
    keys = np.array([rng.getrandbits(64) for _ in range(5000)], np.uint64)
    made = line_dedup.CuckooFilter.of(keys)
    assert made.holds(keys).all()
    others = np.array([rng.getrandbits(64) for _ in range(5000)], np.uint64)
    assert made.holds(others).mean() < 0.01
    for k in keys[:2500].tolist():
        made.remove(k)
    again = line_dedup.CuckooFilter(data=made.tobytes())
    assert again.holds(keys[2500:]).all() and again.holds(keys[:2500]).mean() < 0.01
    with pytest.raises(KeyError):
        line_dedup.CuckooFilter(4).remove(1)


def plain_contamination(docs, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = defaultdict(set)
    for item in items:
        w = words(item["text"])
        for i in range(max(1, len(w) - 12)) if w else ():
            windows[tuple(w[i : i + 13])].add(str(item["item_id"]))
    sizes, out = {len(w) for w in windows}, {}
    for r in docs:
        w, hit, found = words(r["text"]), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[r["doc_id"]] = (len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w))
    return out


def test_benchmark_passages(spark, docs, real_docs):
    rng = random.Random(9)
    bench = table(spark, data_dir("odd"), "benchmark")
    long = next(r["text"] for r in docs.collect() if r["text"] and len(r["text"]) > 5000)
    made = [(100, " ".join(long.split()[50:90])), (101, "now THEN spam"), (102, None), (103, " .. "), (101, "now then, spam"),
            (104, "ham eggs now then spam " * 4), (None, long), (105, made_up_text(rng, 30))]
    own = spark.createDataFrame(made, "item_id long, text string")
    for df, items in ((real_docs, bench), (docs, own)):
        want = plain_contamination(df.collect(), items.where("item_id is not null").collect())
        assert any(v[4] for v in want.values())
        assert {r[0]: tuple(r[1:]) for r in decontaminate.contamination_report(df, items).collect()} == want
        in_blocks = decontaminate.contamination_report(df, items, index_bytes=3000)
        assert {r[0]: tuple(r[1:]) for r in in_blocks.collect()} == want
        kept = decontaminate.drop_contaminated(df, items)
        assert {r["doc_id"] for r in kept.collect()} == {i for i, v in want.items() if not v[4]}
        assert sorted(kept.columns) == sorted(df.columns)
    assert decontaminate.contamination_report(docs, own.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.contamination_report(docs.limit(0), own).count() == 0


def test_passages_are_cut_out(spark):
    docs = spark.createDataFrame([(1, "Start, of-it ONE two. Three end."), (2, "clean"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "one two three")], "item_id long, text string")
    assert {r[0]: r[1] for r in decontaminate.cut_passages(docs, items).collect()} == {1: "Start, of-it  end.", 2: "clean", 3: None}


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            inside |= set(range(i, i + 5))
    lines = [x for x in (text or "").split("\n") if x.strip(BLANK)]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside), failed


def test_quality_measures(docs, real_docs):
    for df in (docs, real_docs):
        rows = quality.quality_verdicts(df).collect()
        assert {r[0]: tuple(r[1:7]) for r in rows} == {r["doc_id"]: plain_measures(r["text"]) for r in df.collect()}
        assert not any(r["kept"] and r["base_failed"] for r in rows)
    assert quality.quality_verdicts(docs.limit(0)).count() == 0


def test_limits_follow_each_group(spark):
    """Marks that are rare in one source and usual in another fail only where they are rare."""
    rng = random.Random(3)
    prose = [(i, made_up_text(rng, 60), "en", "prose") for i in range(200)]
    code = [(i, made_up_text(rng, 60).replace(" ", " # "), "en", "code") for i in range(200, 400)]
    junk = [(400, made_up_text(rng, 60).replace(" ", " # "), "en", "prose")]
    docs = spark.createDataFrame(prose + code + junk, "doc_id long, text string, lang string, source string")
    assert {r["doc_id"] for r in quality.keep_good(docs).collect()} == set(range(400))


def test_small_groups_do_not_set_their_own_limits(spark):
    rng = random.Random(4)
    prose = [(i, made_up_text(rng, 60), "en", "prose") for i in range(200)]
    small = [(200 + i, made_up_text(rng, 60), "en", f"small{i % 3}") for i in range(6)]
    junk = [(300 + i, made_up_text(rng, 60).replace(" ", " ## "), ["en", "de"][i % 2], f"junk{i // 2}") for i in range(6)]
    docs = spark.createDataFrame(prose + small + junk, "doc_id long, text string, lang string, source string")
    assert {r["doc_id"] for r in quality.keep_good(docs).collect()} == set(range(206))
