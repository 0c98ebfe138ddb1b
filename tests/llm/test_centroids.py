"""Exact clusters against plain k-means over vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from visitlens.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def _expected(rows, k, rounds, size):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in kept[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for n, vs in members.items():
            centroids[n] = [sum(column) // len(vs) for column in zip(*vs)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = {n: sum(d for _, c, d in found if c == n) for _, n, _ in found}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia.values()), digest[c]) for i, c, d in found)


def test_equals_plain_rounds(spark):
    random = np.random.default_rng(5)
    middles = random.normal(size=(4, 6))
    rows = [(k, (middles[k % 4] + random.normal(size=6) * random.choice([0.05, 0.6])).tolist(), "x") for k in range(400)]
    rows += [(500 + k, [0.0] * 6, None) for k in range(30)]  # a hot vector, and ties between equal centroids
    rows += [(None, [1.0] * 6, "x"), (7, [2e5] * 6, "x"), (600, None, "x"), (601, [1.0] * 5, "x"),
             (602, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (603, [math.nan] * 6, "x"), (604, [math.inf] * 6, "x")]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = cluster_vectors(vectors.where("vec_id IS NOT NULL"), k=9, rounds=5, size=6)
    assert sorted(map(tuple, got.collect())) == _expected([r for r in rows if r[0] is not None], 9, 5, 6)
    assert cluster_vectors(vectors, k=9, rounds=2, size=6).where("vec_id IS NULL").count() == 1


def test_few_vectors_and_none(spark):
    rows = [(1, [0.5, 1.0], None), (2, [-3.0, 1.0], None), (2, [-3.0, 1.0], None)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, cluster_vectors(vectors, k=5, rounds=2, size=2).collect())) == _expected(rows, 5, 2, 2)
    empty = cluster_vectors(vectors.where("vec_id < 0"), size=2)
    assert empty.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"] and empty.count() == 0
