"""Clustering with kept products against distances computed anew in plain integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from cabflow.llm import centroids


def brute_force(vectors: dict, count: int, rounds: int) -> tuple[dict, list]:
    points = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    first = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:count]
    centres = [points[i] for i in first]

    def assign() -> dict:
        gap = lambda p, c: sum((a - b) ** 2 for a, b in zip(p, c, strict=True))
        return {i: min((gap(p, c), k) for k, c in enumerate(centres)) for i, p in points.items()}

    for _ in range(rounds):
        found = assign()
        for k in range(len(centres)):
            members = [points[i] for i, (_, c) in found.items() if c == k]
            if members:
                centres[k] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    return assign(), centres


def check(spark, vectors: dict, odd: list, count: int = 16) -> None:
    rows = [(i, [float(x) for x in v], 7) for i, v in vectors.items()]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, cluster int")
    expected, centres = brute_force(vectors, count, 3)
    rows = centroids.with_cluster_figures(*centroids.cluster_vectors(table, count)).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in rows} == expected and len(rows) == len(vectors)
    for r in rows:
        assert r.cluster_inertia == sum(d for d, c in expected.values() if c == r.cluster)
        assert r.inertia == sum(d for d, _ in expected.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


# Made-up vectors that cannot be clustered.
ODD = [(900, None, 0), (901, [1.0] * 63, 0), (902, [float("nan")] * 64, 0), (903, [None] * 64, 0), (904, [math.inf] * 64, 0), (905, [], 0)]


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(5, 64))
    vectors = {i: base[i % 5] + rng.normal(scale=0.3, size=64) for i in range(200)}
    vectors |= {200 + i: vectors[0] for i in range(60)} | {300: np.zeros(64), 301: np.full(64, -0.001)}
    check(spark, vectors, ODD)


def test_fewer_vectors_than_centroids(spark):
    check(spark, {1: np.ones(64), 2: -np.ones(64), 3: np.ones(64)}, ODD)


def test_nothing_to_cluster(spark):
    table = spark.createDataFrame(ODD, "vec_id bigint, embedding array<double>, cluster int")
    assert centroids.with_cluster_figures(*centroids.cluster_vectors(table)).isEmpty()


def test_huge_components_are_held(spark):
    table = spark.createDataFrame([(1, [1e300] * 64), (2, [-1e300] * 64), (3, [0.5] * 64)], "vec_id bigint, embedding array<double>")
    found, _ = centroids.cluster_vectors(table, count=1)
    assert {r.vec_id for r in found.collect() if r.distance > 0} == {1, 2, 3}
