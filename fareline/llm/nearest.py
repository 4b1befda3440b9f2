"""Approximate nearest neighbours by several Hilbert orderings of projected vectors.

Each ordering rotates the vectors at random, keeps a few directions, shifts them and places every
vector on a Hilbert curve; vectors that are near each other mostly lie near each other on one of the
curves.  A curve is cut into blocks of equal row counts, a query is compared with the blocks around its
own place, and the best of all curves are reranked by exact cosine.  Rows that share one place, such as
copies of a vector, are dealt over as many blocks as they fill, and a query visits all of these or none.

How wide the window must be depends on the data.  It is measured on a bounded sample against brute
force.  Where vectors have no structure that a curve could keep, the window grows until one curve
covers all blocks, and the result is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import stored
from fareline.llm.words import mix

CURVES = 4
DIRECTIONS = 6
LEVELS = 10
BLOCK_ROWS = 4096
QUERIES_PER_TASK = 4096
SAMPLE_ROWS = 4000
RECALL = 0.95
SHARES = (1 / 64, 1 / 32, 1 / 16, 1 / 8, 1 / 4)


def hilbert_keys(points: np.ndarray, levels: int = LEVELS) -> np.ndarray:
    """Place of each row on a Hilbert curve; points are whole numbers below 2 ** levels."""
    x = points.T.astype(np.int64).copy()
    n = len(x)
    for shift in range(levels - 1, 0, -1):
        bit = 1 << shift
        for i in range(n):
            high = (x[i] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(high, bit - 1, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for shift in range(levels - 1, 0, -1):
        turn ^= np.where((x[-1] >> shift) & 1, (1 << shift) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for shift in range(levels - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> shift) & 1)
    return key


@dataclass
class Ordering:
    """One curve: a random projection of unit vectors and a shift of the grid."""

    directions: np.ndarray
    shift: np.ndarray

    def keys(self, unit: np.ndarray) -> np.ndarray:
        spread = np.einsum("ij,jk->ik", unit, self.directions) * np.sqrt(len(self.directions)) / 8 + 0.5 + self.shift
        return hilbert_keys(np.clip(spread * (1 << LEVELS), 0, (1 << LEVELS) - 1).astype(np.int64))


def orderings(dimensions: int, curves: int = CURVES, seed: int = 1) -> list[Ordering]:
    rng = np.random.default_rng(seed)
    return [Ordering(np.linalg.qr(rng.normal(size=(dimensions, min(DIRECTIONS, dimensions))))[0], rng.uniform(-0.05, 0.05, min(DIRECTIONS, dimensions))) for _ in range(curves)]


def window_share(sample: np.ndarray, curves: list[Ordering], k: int, recall: float = RECALL) -> float:
    """The least share of a curve around a query that finds enough of the true neighbours; 1 if none does
    with less work than one full pass."""
    n = len(sample)
    if n < 20 * k:
        return 1.0
    queries = np.arange(0, n, max(1, n // 200))
    score = np.einsum("ij,kj->ik", sample[queries], sample)
    score[np.arange(len(queries)), queries] = -9
    near = np.argpartition(-score, k, axis=1)[:, :k]
    apart = []
    for curve in curves:
        rank = np.argsort(np.argsort(curve.keys(sample), kind="stable"))
        apart.append(np.abs(rank[near] - rank[queries][:, None]))
    closest = np.min(apart, axis=0)
    return next((s for s in SHARES if s * len(curves) < 1 and (closest <= s * n / 2).mean() >= recall), 1.0)


def _runs(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each block the first and the last block that hold the same place of the curve, mostly itself."""
    block = np.arange(1, len(edges) + 1)
    first, last = np.searchsorted(edges, edges, side="left") + 1, np.searchsorted(edges, edges, side="right")
    return np.concatenate(([0], np.minimum(first, block))), np.concatenate(([0], np.maximum(last, block)))


def _without_surplus_copies(held: np.ndarray, most: int) -> np.ndarray:
    """Row numbers, in order, of the first `most` rows of each distinct vector."""
    _, same = np.unique(np.ascontiguousarray(held).view(f"V{held.shape[1] * held.itemsize}").ravel(), return_inverse=True)
    order = np.argsort(same, kind="stable")
    ranked = same[order]
    return np.sort(order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < most])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Per query: query_id, rank (from 1), vec_id and score, the k nearest by cosine, nearest first.

    Both tables have vec_id and embedding.  A query's own row is no candidate; ties go to the smaller
    vec_id.  Vectors that are null, zero, of another length than most, or hold null or non-finite
    components take no part.  Rows that repeat an id count once.  Other columns are not read.
    """
    ok = "vec_id IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(embedding, x -> x != 0)"
    shape = "vec_id long, embedding array<double>"
    clean = vectors.selectExpr("cast(vec_id AS long) vec_id", "cast(embedding AS array<double>) embedding").where(ok)
    asked = queries.selectExpr("cast(vec_id AS long) vec_id", "cast(embedding AS array<double>) embedding").where(ok)
    result = "query_id long, rank int, vec_id long, score double"
    usual = clean.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return no_rows(vectors, result)
    clean, asked = (t.where(F.size("embedding") == usual["n"]).dropDuplicates(["vec_id"]) for t in (clean, asked))
    sample = clean.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("embedding").toArrow()
    known = _matrix(sample["embedding"])
    curves = orderings(usual["n"], seed=seed)
    share = window_share(known / np.linalg.norm(known, axis=1)[:, None], curves, k)
    curves = curves if share < 1 else curves[:1]

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                held = _matrix(pa.chunked_array([batch.column("embedding")]))
                unit = held / np.linalg.norm(held, axis=1)[:, None]
                for i, curve in enumerate(curves):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(unit), i, np.int32)), pa.array(curve.keys(unit)), *batch.columns], ["curve", "key", *batch.schema.names])

    placed = "curve int, key long, " + shape
    rows = stored(clean.mapInArrow(place, placed), "curves")
    blocks = max(1, rows.where("curve = 0").count() // BLOCK_ROWS)
    cuts = [i / blocks for i in range(1, blocks)]
    edges = {r["curve"]: r["edges"] or [] for r in rows.groupBy("curve").agg((F.percentile_approx("key", cuts, 100 * blocks) if cuts else F.array().cast("array<long>")).alias("edges")).collect()}
    edges = {c: np.array(e, dtype=np.int64) for c, e in edges.items()}
    runs = {c: _runs(e) for c, e in edges.items()}
    reach = blocks if share == 1 else int(np.ceil(share * blocks / 2)) + 1
    parts = asked.count() // QUERIES_PER_TASK + 1

    def spread(queries: bool):
        def into(batches):
            for batch in batches:
                c, key = batch.column("curve").to_numpy(), batch.column("key").to_numpy()
                key = key.astype(np.float64).astype(np.int64)  # percentiles are doubles, so edges are rounded like this
                ids = batch.column("vec_id").to_numpy()
                block = np.array([np.searchsorted(edges[i], x, side="right") for i, x in zip(c, key)], dtype=np.int64)
                if queries:
                    low, high = np.maximum(block - reach, 0), np.minimum(block + reach, blocks - 1)
                    low = np.array([runs[i][0][b] for i, b in zip(c, low)], dtype=np.int64)
                    high = np.array([runs[i][1][b] for i, b in zip(c, high)], dtype=np.int64)
                else:
                    # A place that several edges name ends in its last block; its rows go to all blocks of the run.
                    first = np.array([runs[i][0][b] if b and edges[i][b - 1] == x else b for i, b, x in zip(c, block, key)], dtype=np.int64)
                    low = high = block = first + (mix(ids.view(np.uint64)) % (block - first + 1).astype(np.uint64)).astype(np.int64)
                part = ids // 50 % parts if queries else None
                times = high - low + 1 if queries else np.full(len(c), parts)
                row = np.repeat(np.arange(len(c)), times)
                step = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c[row]), pa.array(low[row] + step if queries else block[row]), pa.array(part[row] if queries else step), *(batch.column(n).take(pa.array(row)) for n in ("vec_id", "embedding"))],
                    ["curve", "block", "part", "vec_id", "embedding"],
                )

        return into

    dealt = "curve int, block long, part long, " + shape

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if len(left) and len(right):
            ids, order = right["vec_id"].to_numpy(), np.argsort(right["vec_id"].to_numpy())
            ids, held = ids[order], _matrix(right["embedding"])[order]
            kept = _without_surplus_copies(held, k + 1)  # one of them may be the query itself
            ids, held = ids[kept], held[kept]
            unit = held / np.linalg.norm(held, axis=1)[:, None]
            asked_ids, wanted = left["vec_id"].to_numpy(), _matrix(left["embedding"])
            for a in range(0, len(asked_ids), 256):
                rough = (wanted[a : a + 256] / np.linalg.norm(wanted[a : a + 256], axis=1)[:, None]) @ unit.T
                rough[asked_ids[a : a + 256, None] == ids[None, :]] = -np.inf
                bar = -np.partition(-rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1] - 1e-9
                for i in range(len(rough)):
                    near = np.flatnonzero((rough[i] >= bar[i]) & (rough[i] > -np.inf))
                    q, v = wanted[a + i], held[near]
                    score = (v * q).sum(axis=1) / (np.sqrt((v * v).sum(axis=1)) * np.sqrt((q * q).sum()))
                    best = np.lexsort((ids[near], -score))[:k]
                    out += zip([asked_ids[a + i]] * len(best), ids[near][best], score[best])
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], names=["query_id", "vec_id", "score"])

    by = ["curve", "block", "part"]
    asked_rows = asked.mapInArrow(place, placed).mapInArrow(spread(True), dealt).groupBy(*by)
    found = asked_rows.cogroup(rows.mapInArrow(spread(False), dealt).groupBy(*by)).applyInArrow(compare, "query_id long, vec_id long, score double")
    best = F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k)
    return found.groupBy("query_id").agg(best.alias("near")).select("query_id", F.posexplode("near").alias("at", "hit")).selectExpr("query_id", "at + 1 AS rank", "hit.vec_id", "-hit.far AS score")


def no_rows(frame: DataFrame, shape: str) -> DataFrame:
    """No rows, with the given columns."""
    return frame.sparkSession.createDataFrame([], shape)
