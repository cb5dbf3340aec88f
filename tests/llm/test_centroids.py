"""k-means with ruled-out distances against a plain version."""

from __future__ import annotations

import hashlib

import numpy as np

from cohortkit.llm.centroids import clustered, lower_bounds

VECTORS = "vec_id long, embedding array<double>, cluster string, v int"  # two columns that clash with results


def test_same_as_comparing_all_centroids(spark):
    random = np.random.default_rng(6)
    x = random.normal(size=(6, 8))[random.integers(0, 6, 400)] + random.normal(size=(400, 8)) * 0.2
    x[50:60], x[60:70] = x[0], np.round(x[60:70])
    rows = [(i, v.tolist(), "", 0) for i, v in enumerate(x)] + [(3, x[5].tolist(), "", 0)]
    odd = [None, [], [1.0] * 7, [1.0] * 7 + [None], [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    docs = spark.createDataFrame(rows + [(900 + i, v, "", 0) for i, v in enumerate(odd)], VECTORS)
    found = clustered(docs, k=5, rounds=4, seed=1, width=8).collect()

    whole = [[int(np.floor(1024 * c)) for c in v] for _, v, *_ in rows]
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest(), whole[i]))
    centres = [whole[i] for i in order[:5]]
    for turn in range(5):
        far = [[sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centres] for v in whole]
        at = [d.index(min(d)) for d in far]
        for k in set(at) if turn < 4 else ():
            own = [v for v, a in zip(whole, at, strict=True) if a == k]
            centres[k] = [sum(c) // len(own) for c in zip(*own, strict=True)]
    inertia = [sum(min(d) for d, a in zip(far, at, strict=True) if a == k) for k in range(5)]
    assert sorted((r["vec_id"], r["cluster"], r["distance"], r["cluster_inertia"], r["inertia"], r["centroid"]) for r in found) == sorted(
        (row[0], a, min(d), inertia[a], sum(inertia), centres[a]) for row, a, d in zip(rows, at, far, strict=True))


def test_few_and_large_vectors(spark):
    assert clustered(spark.createDataFrame([], VECTORS)).count() == 0
    two = [(None, [1e300, 0.0], "", 0), (1, [-1e300, 0.0], "", 0)]
    found = clustered(spark.createDataFrame(two, VECTORS), width=2).collect()
    assert sorted(r["cluster"] for r in found) == [0, 1] and {r["inertia"] for r in found} == {0}


def test_bounds_hold_and_rule_out():
    random = np.random.default_rng(2)
    x, pivots = random.integers(-900, 900, (300, 6)), random.integers(-900, 900, (5, 6))
    far = np.sqrt(((x[:, None] - pivots) ** 2).sum(2))
    bound = lower_bounds(far, x[:50], pivots)
    exact = np.sqrt(((x[:, None] - x[:50]) ** 2).sum(2))
    assert (bound <= exact).all() and (bound > exact.min(1, keepdims=True)).mean() > 0.1
