"""Vector clusters against plain Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from stagekit.llm import clusters, queries


def plain_clusters(vectors: list[tuple[int, list[float]]]) -> tuple[dict[int, tuple[int, int]], list[list[int]]]:
    points = {i: [math.floor(1024 * x) for x in v] for i, v in vectors}
    centroids = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]]

    def nearest(point: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(point, c)), k) for k, c in enumerate(centroids))

    for _ in range(10):
        own = {i: nearest(p)[1] for i, p in points.items()}
        members = [[points[i] for i in points if own[i] == k] for k in range(len(centroids))]
        centroids = [[sum(xs) // len(m) for xs in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return {i: nearest(p)[::-1] for i, p in points.items()}, centroids


def random_vectors(count: int, seed: int) -> list[tuple[int, list[float]]]:
    pick = random.Random(seed)
    middles = [[pick.gauss(0, 0.2) for _ in range(64)] for _ in range(5)]
    return [(i, [m + pick.gauss(0, 0.1) for m in pick.choice(middles)]) for i in range(count)]


def test_transform_keeps_distances_and_inverts():
    rows = np.random.default_rng(1).integers(-999, 999, (5, 64))
    changed = clusters.walsh_hadamard(rows)
    assert (clusters.walsh_hadamard(changed) == 64 * rows).all()
    assert ((changed[0] - changed[1]) ** 2).sum() == 64 * ((rows[0] - rows[1]) ** 2).sum()
    assert (changed[:, 0] == rows.sum(axis=1)).all()


def test_progressive_search_equals_full_search_with_ties():
    rows = np.random.default_rng(2).integers(-2, 3, (400, 16))
    found, distance = clusters.nearest(rows, np.concatenate((rows[:5], rows[:5])))
    every = ((rows[:, None] - rows[None, :5]) ** 2).sum(axis=2)
    assert (found == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_query_equals_plain_integers(spark, tmp_path):
    vectors = random_vectors(300, 1) + [(900, [3e8] + [0.0] * 63), (901, [-1e6] * 64)]  # far beyond the others
    odd = [(1000, None), (1001, []), (1002, [0.5] * 63), (1003, [None] + [0.5] * 63), (1004, [float("nan")] * 64), (1005, [float("inf")] * 64)]
    table = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<double>").selectExpr("*", "1 AS cluster", "2 AS coefficients", "3 AS distance")
    table.repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, centroids = plain_clusters(vectors)
    longest = 2**63 - 1
    found = {r["vec_id"]: r for r in queries.vector_clusters(spark, str(tmp_path)).collect()}
    assert {i: (r["cluster"], r["distance"]) for i, r in found.items()} == {i: (k, min(d, longest)) for i, (k, d) in expected.items()}
    for i, (k, _) in expected.items():
        assert found[i]["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()
        assert found[i]["cluster_inertia"] == min(longest, sum(d for c, d in expected.values() if c == k))


def test_few_repeated_and_no_vectors(spark):
    rows = [(5, [1.0] * 64), (5, [1.0] * 64), (None, [0.0] * 64)]
    few = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assigned, centroids = clusters.cluster_vectors(few)
    assert len(centroids) == 3 and sorted(tuple(r) for r in assigned.fillna(-1).collect()) == [(-1, 2, 0), (5, 0, 0), (5, 0, 0)]
    assigned, centroids = clusters.cluster_vectors(few.limit(0))
    assert centroids == [] and assigned.count() == 0
