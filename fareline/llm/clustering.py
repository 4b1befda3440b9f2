"""Cluster vectors around centroids (k-means) in whole numbers, with the threshold algorithm.

For each dimension the centroids are listed by their value.  From a vector's own value the list is
walked outward, so each step meets the nearest centroid not met yet in that dimension.  A centroid that no
walk has met lies at least as far off, in every dimension, as the walk has come; once the squares of
these frontier distances sum to strictly more than the best exact distance, the search ends.  Sums and
distances are whole numbers, so neither the order of rows nor the number of tasks changes a result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import stored

SCALE = 64
LARGEST = 1 << 27  # squares of differences below this still sum to a long
ROWS = 2048  # vectors compared at once
FAR = np.iinfo(np.int64).max

ASSIGNED = "vec_id long, cluster int, distance long"
SUMS = "cluster int, dimension int, sum long, vectors long"


def assign(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    k, dimensions = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable").T
    # One row per dimension, with a value beyond every reach at both ends.
    values = np.pad(np.take_along_axis(centroids.T, order, 1), ((0, 0), (1, 1)))
    right = np.stack([np.searchsorted(values[d, 1:-1], vectors[:, d]) for d in range(dimensions)], axis=1) + 1
    left = right - 1
    at = np.arange(dimensions)
    seen = np.zeros((len(vectors), k), dtype=bool)
    best, distance = np.zeros(len(vectors), dtype=np.int64), np.full(len(vectors), FAR)
    open_rows = np.arange(len(vectors))
    while len(open_rows):
        x, lo, hi = vectors[open_rows], left[open_rows], right[open_rows]
        below = np.where(lo >= 1, x - values[at, lo], FAR)
        above = np.where(hi <= k, values[at, np.minimum(hi, k)] - x, FAR)
        down = below <= above
        met = order[at, np.where(down, lo, hi) - 1]
        left[open_rows], right[open_rows] = lo - down, hi + ~down
        new = np.zeros((len(open_rows), k), dtype=bool)
        new[np.arange(len(open_rows))[:, None], met] = True
        new &= ~seen[open_rows]
        seen[open_rows] |= new
        for c in range(k):
            rows = open_rows[new[:, c]]
            exact = ((vectors[rows] - centroids[c]) ** 2).sum(axis=1)
            nearer = (exact < distance[rows]) | ((exact == distance[rows]) & (c < best[rows]))
            best[rows[nearer]], distance[rows[nearer]] = c, exact[nearer]
        frontier = (np.minimum(below, above) ** 2).sum(axis=1)
        open_rows = open_rows[(frontier <= distance[open_rows]) & ~seen[open_rows].all(axis=1)]
    return best, distance


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray):
    """Blocks of a batch: where the block begins, its vectors, their centroids and distances."""
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, centroids.shape[1])
    for i in range(0, len(values), ROWS):
        yield i, values[i : i + ROWS], *assign(values[i : i + ROWS], centroids)


def whole_vectors(rows: DataFrame, dimensions: int) -> DataFrame:
    """vec_id, vector: floor(64 * x) of each component, for vectors that take part."""
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST / SCALE, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return rows.where((F.size("embedding") == dimensions) & sound).select(F.col("vec_id").cast("long"), whole.alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose hashed ids come first; the vector itself breaks ties of repeated ids."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r.vector for r in vectors.orderBy(place, "vector").limit(clusters).collect()], dtype=np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of the mean of its vectors; one without vectors stays."""

    def sums(batches):
        for batch in batches:
            total, count = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
            for _, values, cluster, _ in _assigned(batch, centroids):
                np.add.at(total, cluster, values)
                count += np.bincount(cluster, minlength=len(centroids))
            cluster, dimension = np.indices(total.shape, dtype=np.int32).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in (cluster, dimension, total.ravel(), count[cluster])], ["cluster", "dimension", "sum", "vectors"])

    exact = [F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("sum", "vectors")]
    after = centroids.copy()
    for r in vectors.mapInArrow(sums, SUMS).groupBy("cluster", "dimension").agg(*exact).collect():
        if r["vectors"]:
            after[r["cluster"], r["dimension"]] = int(r["sum"]) // int(r["vectors"])
    return after


def cluster_vectors(rows: DataFrame, clusters: int = 16, dimensions: int = 64, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """vec_id, cluster, distance (squared) of each vector, and the centroids.

    Vectors of another length, or with a null, non-finite or huge component (2 ** 21 or more, whose
    distances would not fit a long), take no part.  Repeated rows count as often as they occur; of equally
    near centroids the one with the smaller number wins.  With fewer vectors than clusters each vector
    starts one; an empty table gives an empty result.  Other columns are ignored.
    """
    vectors = stored(whole_vectors(rows, dimensions), "whole-vectors")
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], ASSIGNED), centroids
    for _ in range(rounds):
        centroids = moved(vectors, centroids)

    def nearest(batches):
        for batch in batches:
            for i, _, cluster, distance in _assigned(batch, centroids):
                ids = batch.column("vec_id").slice(i, len(cluster))
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return stored(vectors.mapInArrow(nearest, ASSIGNED), "clusters"), centroids


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the summed distances of each vector's cluster and of all, and a digest of its centroid."""
    spark = assigned.sparkSession
    sums = {r["cluster"]: r["sum"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    known = [(c, s, sum(sums.values()), digests[c]) for c, s in sums.items()]
    clusters = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
