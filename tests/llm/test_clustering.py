import hashlib
import math
import random

import numpy as np
from pyspark.sql.types import ArrayType, FloatType, IntegerType, LongType, StructField, StructType

from fareline.llm.clustering import assign, cluster_vectors, with_inertia

SCHEMA = StructType([StructField("vec_id", LongType()), StructField("embedding", ArrayType(FloatType())), StructField("cluster", IntegerType())])


def brute_force(rows, clusters, dimensions, rounds):
    """Every vector against every centroid, in Python's own whole numbers."""
    fit = lambda v: v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    vectors = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v, _ in rows if fit(v)]
    first = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in vectors)
    centroids = [v for _, v in first[:clusters]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((distance(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in vectors:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(i, *nearest(v)) for i, v in vectors]
    total = sum(d for _, d, _ in found)
    of = lambda n: sum(d for _, d, m in found if m == n)
    digest = lambda n: hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()
    return sorted((i, n, d, of(n), total, digest(n)) for i, d, n in found)


def test_equals_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        middle = rng.randrange(5)
        rows.append((i, [rng.gauss(middle * (d % 3), 0.7) for d in range(8)], 9))
    rows += [(i, [1.0] * 8, 9) for i in range(1000, 1200)]
    rows += [(3, rows[3][1], 9), (2000, [-0.5] * 7 + [-3e4], 1)]
    rows += [(3000, None, 1), (3001, [], 1), (3002, [1.0] * 7, 1), (3003, [None] + [1.0] * 7, 1), (3004, [math.nan] * 8, 1), (3005, [math.inf] * 8, 1)]
    found = with_inertia(*cluster_vectors(spark.createDataFrame(rows, SCHEMA), 6, 8, 3))
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, 6, 8, 3)


def test_few_vectors_and_empty_table(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0), (None, [4.0, 2.0], 0)], SCHEMA)
    found = {r.vec_id: (r.distance, r.inertia) for r in with_inertia(*cluster_vectors(few, 16, 2)).collect()}
    assert found == {1: (0, 0), 2: (0, 0), None: (0, 0)}
    assert with_inertia(*cluster_vectors(few.limit(0), 16, 2)).count() == 0


def test_ties_go_to_the_smaller_number():
    centroids = np.array([[9, 9], [0, 4], [4, 0], [0, 4], [2, 2]])
    vectors = np.array([[0, 0], [2, 2], [0, 4], [100, 100], [6, 6]])
    exact = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    cluster, distance = assign(vectors, centroids)
    assert list(cluster) == list(exact.argmin(axis=1)) and list(distance) == list(exact.min(axis=1))
