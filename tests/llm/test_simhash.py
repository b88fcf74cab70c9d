"""SimHash groups against a plain count of bits and a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import xxhash

from carestar.llm import simhash
from carestar.llm.components import connected_components


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fingerprints):
    """Smallest id of each component, by comparing every two fingerprints."""
    label = {i: i for i in fingerprints}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(fingerprints)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {i: root(i) for i in ids}


def check(df):
    want = {r["doc_id"]: plain_fingerprint(r["text"]) for r in df.collect()}
    groups = plain_groups(want)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicate_groups(df).collect()}
    assert got == {i: (f"{fp:016x}", groups[i]) for i, fp in want.items()}
    return groups


def test_groups_of_odd_and_copied_texts(docs):
    assert max(Counter(check(docs).values()).values()) > 2


def test_groups_of_real_rows(real_docs):
    check(real_docs)


def test_one_document_of_each_group_stays_unchanged(docs):
    groups = {r["component_id"] for r in simhash.near_duplicate_groups(docs).collect()}
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(kept.columns) == sorted(docs.columns)
    assert {r["doc_id"] for r in kept.collect()} == groups


def test_empty_table(docs):
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_large_buckets_connect_what_all_pairs_connect(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    values = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(300)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    fps = spark.createDataFrame([(v,) for v in signed], "fp long")
    want = plain_groups({s: v for s, v in zip(signed, [v & (1 << 64) - 1 for v in signed])})
    for bucket in (1, 8, 10_000):
        edges = simhash.near_fingerprints(fps, 2, pair_bucket=bucket)
        got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
        assert {v: got.get(v, v) for v in signed} == want


def test_wider_distances_find_every_near_pair(spark):
    rng = random.Random(4)
    values = [rng.getrandbits(63) for _ in range(40)]
    values += [v ^ sum(1 << b for b in rng.sample(range(63), n)) for v in values for n in (2, 3, 4)]
    edges = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in set(values)], "fp long"), 3)
    want = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}
    assert {tuple(r) for r in edges.collect()} == want


def test_components_of_long_paths_and_hubs(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(1000, i) for i in range(1001, 1400)] + [(5, 5), (None, 7), (2000, 2001)]
    rng = random.Random(1)
    rng.shuffle(edges)
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 1000 for i in range(1000, 1400)}, 2000: 2000, 2001: 2000}


def test_size_estimates_of_components_stay_small(spark, capsys):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    connected_components(edges).explain("cost")
    sizes = re.findall(r"sizeInBytes=[\d.]+(?:E\+(\d+))?", capsys.readouterr().out)
    assert sizes and all(int(power or 0) < 100 for power in sizes)
