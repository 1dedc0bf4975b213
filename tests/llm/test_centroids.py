"""Clusters of vectors, against plain integer arithmetic."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from threadpulse.llm.centroids import Simplex, cluster_vectors, nearest, vector_clusters

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_clusters(rows, size, k, rounds):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    def by_hash(r): return (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1])
    centroids = [v for _, v in sorted(kept, key=by_hash)[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for j in range(len(centroids)):
            if own := [v for (_, v), (_, c) in zip(kept, found) if c == j]:
                centroids[j] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((str(i), c, d) for (i, _), (d, c) in zip(kept, assign())), centroids


def made_vectors(size, n=260):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, size))
    rows = [(i, (centres[i % 6] + rng.normal(size=size) * 0.3).astype(np.float32).tolist()) for i in range(n)]
    rows += [(900 + i, rows[3][1]) for i in range(40)]  # copies, which tie
    return rows + [(1000, None), (1001, []), (1002, [0.5] * (size - 1)), (1003, [math.nan] * size), (1004, [math.inf] + [0.0] * (size - 1)),
                   (1005, [None] + [0.0] * (size - 1)), (None, [0.25] * size), (5, [-0.25] * size)]


def test_clusters_equal_plain_arithmetic(spark):
    for size, k, rounds in ((8, 12, 4), (3, 400, 1), (64, 5, 2)):
        rows = made_vectors(size)
        table = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA).repartition(3)
        found, centroids = cluster_vectors(table, clusters=k, rounds=rounds, size=size)
        want, plain = plain_clusters(rows, size, k, rounds)
        assert centroids.tolist() == plain
        assert sorted((str(r.vec_id), r.cluster, r.distance) for r in found.collect()) == want


def test_bounds_filter_most_centroids_and_lose_none():
    rng = np.random.default_rng(6)
    centroids = rng.integers(-4000, 4000, (40, 64))
    vectors = centroids[rng.integers(0, 40, 500)] + rng.integers(-300, 300, (500, 64))
    simplex = Simplex.over(centroids)
    cluster, distance, compared = nearest(vectors, simplex.apexes(vectors), centroids, simplex.apexes(centroids))
    every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert compared < 500 * 10


def test_query_columns(spark, tmp_path):
    rows = made_vectors(64)
    spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    want, plain = plain_clusters(rows, 64, 40, 5)
    found = vector_clusters(spark, str(tmp_path)).collect()
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in found) == want
    assert {r.inertia for r in found} == {sum(d for *_, d in want)}
    for r in found:
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, plain[r.cluster])).encode()).hexdigest()


def test_no_vectors(spark):
    found, centroids = cluster_vectors(spark.createDataFrame([(1, [1.0], 0)], SCHEMA))
    assert found.count() == len(centroids) == 0 and found.columns == ["vec_id", "cluster", "distance"]
