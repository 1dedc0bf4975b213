"""Cluster embedding vectors around centroids, in whole numbers, with bounds from an n-simplex.

Distances from a vector to a few pivots fix where it lies in the space that the pivots span, and
how far above that space: the apex of a simplex over the pivots. Apexes are computed once a vector
and written with it. From two apexes follow a lower and an upper bound of the distance
between their vectors. A centroid whose lower bound is above another's upper bound can't be the
nearest, and only the remaining ones are compared exactly, in integers.

Centroids are a fixed number of vectors on the driver; vectors never are. Every task sums its own
vectors by cluster before anything is shuffled, so a cluster may hold any share of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadpulse.llm.tables import map_batches, read_llm_table, staged

SCALE, PIVOTS, CHUNK_ROWS = 256, 32, 1024
LARGEST = 1 << 19  # Components of this size or more could overflow a distance.


def whole_numbers(vectors: pa.Array, size: int) -> np.ndarray:
    """Each component x as floor(SCALE * x); ``vectors`` all have ``size`` of them."""
    return np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE).astype(np.int64).reshape(-1, size)


@dataclass
class Simplex:
    """Pivots, and what turns distances from them into coordinates."""

    pivots: np.ndarray
    solve: np.ndarray
    lengths: np.ndarray

    @classmethod
    def over(cls, candidates: np.ndarray, most: int = PIVOTS) -> Simplex:
        """A simplex of some candidates, each as far as possible from the space of those before."""
        rest = (candidates - candidates[0]).astype(float)
        chosen, far = [0], max(1.0, (rest ** 2).sum(axis=1).max())
        while len(chosen) < most:
            height = (rest ** 2).sum(axis=1)
            if height.max() <= 1e-3 * far:
                break
            chosen.append(int(height.argmax()))
            way = rest[chosen[-1]] / np.sqrt(height.max())
            rest = rest - np.outer(rest @ way, way)
        pivots = candidates[chosen].astype(float)
        edges = pivots[1:] - pivots[0]
        base = np.linalg.qr(edges.T, mode="r").T if len(edges) else np.empty((0, 0))
        return cls(pivots, np.linalg.inv(base), (edges ** 2).sum(axis=1))

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of ``vectors`` from their distances to the pivots; the height comes last."""
        vectors = vectors.astype(float)
        away = (vectors ** 2).sum(axis=1)[:, None] + (self.pivots ** 2).sum(axis=1) - 2 * vectors @ self.pivots.T
        within = (away[:, :1] - away[:, 1:] + self.lengths) / 2 @ self.solve.T
        height = np.sqrt(np.maximum(away[:, 0] - (within ** 2).sum(axis=1), 0))
        return np.column_stack((within, height))


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of each vector, the lowest of equal ones, its squared distance, and
    how many exact comparisons it took. ``tops`` are the apexes of ``centroids``."""
    sizes = (apexes ** 2).sum(axis=1)[:, None] + (tops ** 2).sum(axis=1)
    low = sizes - 2 * apexes @ tops.T
    high = low + 4 * np.outer(apexes[:, -1], tops[:, -1])
    # The slack is far above the rounding of the bounds, so no nearest centroid is filtered out.
    row, near = np.nonzero(low <= high.min(axis=1, keepdims=True) + 1e-6 * (sizes + 1))
    distance = np.full(low.shape, np.iinfo(np.int64).max)
    distance[row, near] = ((vectors[row] - centroids[near]) ** 2).sum(axis=1)
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(vectors)), cluster], len(row)


def cluster_vectors(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, seed: int = 2,
                    ) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every vector, and the final centroids.

    Takes ``vec_id`` and ``embedding``. Vectors with another number of components than ``size``, or
    with a component that is NULL, not finite or of LARGEST or more, have no row. Components become
    floor(256 * x). The first centroids are the vectors with the smallest SHA-256 of
    ``seed:vec_id``; those without an id come last, and of one id the smallest vector is first. Each
    of ``rounds`` moves the centroids to the floor of their vectors' mean; an empty one stays.
    ``distance`` is squared. Of fewer vectors than ``clusters``, each starts a cluster. The
    number of clusters must be small: a task compares each vector with all of them.
    """
    fit = (F.size("embedding") == size) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    kept = embeddings.select("vec_id", "embedding").where(fit)
    first = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "embedding")
    starts = first.limit(clusters).toArrow().column("embedding").combine_chunks()
    schema = T.StructType([kept.schema["vec_id"], *T.StructType.fromDDL("cluster int, distance long").fields])
    if not len(starts):
        return embeddings.sparkSession.createDataFrame([], schema), np.empty((0, size), np.int64)
    centroids = whole_numbers(starts, size)
    simplex = Simplex.over(centroids)

    def cached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = whole_numbers(batch.column("embedding"), size)
            packed = [pa.array([x.tobytes() for x in rows], pa.binary()) for rows in (vectors.astype(np.int32), simplex.apexes(vectors))]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), *packed], names=["vec_id", "vector", "apex"])

    vectors = staged(map_batches(kept, cached, T.StructType([
        kept.schema["vec_id"], *T.StructType.fromDDL("vector binary, apex binary").fields])), "vectors")

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
        tops = simplex.apexes(centroids)
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(at, CHUNK_ROWS)
                own, apexes = (np.frombuffer(b"".join(part.column(name).to_pylist()), kind).reshape(part.num_rows, -1)
                               for name, kind in (("vector", np.int32), ("apex", float)))
                own = own.astype(np.int64)
                yield part.column("vec_id"), own, *nearest(own, apexes, centroids, tops)[:2]

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            total, n = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for _, own, cluster, _ in assigned(batches, centroids):
                np.add.at(total, cluster, own)
                n += np.bincount(cluster, minlength=len(n))
            some = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(n[some]), pa.array(list(total[some]), pa.list_(pa.int64()))],
                                             names=["cluster", "n", "total"])

        found = map_batches(vectors, sums, "cluster int, n long, total array<long>").groupBy("cluster").agg(
            F.sum("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(size)])).collect()  # one row a cluster
        centroids = centroids.copy()
        for cluster, n, total in found:
            centroids[cluster] = [x // n for x in total]

    def final(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=schema.names)

    return map_batches(vectors, final, schema), centroids


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every vector of ``embeddings``, with how tight its cluster and the whole are."""
    found, centroids = cluster_vectors(read_llm_table(spark, data_dir, "embeddings"))
    found = staged(found, "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # one row a cluster
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame([(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
