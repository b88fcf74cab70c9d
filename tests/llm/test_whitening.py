"""Whitened embeddings against a plain eigendecomposition in the driver."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from carestar.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n int, x string, id string, component string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x", "y", "z") for i, v in enumerate(vectors)], SCHEMA).repartition(4)


def check(spark, vectors, components=16):
    rows = whitening.whiten(frame(spark, vectors), components=components).collect()
    kept = {
        i: [math.floor(c * 64) + 1_000_000 for c in v]
        for i, v in enumerate(vectors) if v and all(c is not None and math.isfinite(c) for c in v)
    }
    fitted = sorted(set(map(tuple, kept.values())))
    n, sums = len(fitted), [sum(c) for c in zip(*fitted)]
    centred = np.array([[n * c - s for c, s in zip(v, sums)] for v in fitted]) / n
    _, singular, directions = np.linalg.svd(centred, full_matrices=False)
    values = singular**2 / n
    count = min(components, int((singular > 1e-12 * singular[0]).sum())) if singular[0] else 0
    found = {(r["vec_id"], r["component"]): r for r in rows}
    assert len(rows) == len(found) and found.keys() == {(i, c + 1) for i in kept for c in range(count)}
    for c in range(count):
        want = {i: (np.array([n * a - s for a, s in zip(v, sums)]) / n) @ directions[c] / np.sqrt(values[c]) for i, v in kept.items()}
        sign = np.sign(sum(want[i] * found[i, c + 1]["whitened"] for i in kept))
        for i, v in kept.items():
            r = found[i, c + 1]
            assert r["whitened"] * sign == pytest.approx(want[i], abs=1e-7)
            assert r["explained"] == pytest.approx(values[c] / values.sum(), rel=1e-9)
            assert int(r["deviation"]) == sum((n * a - s) ** 2 for a, s in zip(v, sums))
            assert r["n"] == n and r["identity_error"] < 1e-9
    return count


def test_components_equal_a_plain_decomposition(spark):
    rng = random.Random(3)
    vectors = [[rng.gauss(0, 1 + d) for d in range(20)] for _ in range(300)]
    odd = [None, [], [None] * 20, [math.nan] + [1.0] * 19, [math.inf] * 20]
    assert check(spark, vectors + vectors[:90] + [vectors[0]] * 100 + odd) == 16


def test_dependent_and_nearly_dependent_dimensions(spark):
    rng = random.Random(4)
    vectors = []
    for i in range(200):
        a, b = rng.randint(-(10**6), 10**6), rng.randint(-(10**6), 10**6)
        # the third number repeats the first, the fourth is constant, the fifth differs from the second in one row
        vectors.append([float(x) for x in (a, b, a, 7, b + 10 * (i == 9), 64 * rng.random())])
    assert check(spark, vectors) == 4


def test_sums_beyond_a_long_stay_exact(spark):
    check(spark, [[1e9 * i, -1e9 * i * i] for i in range(30)])


def test_vectors_without_variance(spark):
    assert check(spark, [[1.0, 2.0]] * 5) == 0
    assert whitening.whiten(frame(spark, [[1.0]]).limit(0)).count() == 0
    assert whitening.whiten(frame(spark, [None, []])).count() == 0
    with pytest.raises(ValueError, match="dimensions"):
        whitening.whiten(frame(spark, [[1.0], [1.0, 2.0]]))
