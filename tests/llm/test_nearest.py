import math

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from fareline.llm import nearest as module
from fareline.llm.nearest import hilbert_keys, nearest, orderings, window_share


def brute(rows, k=5):
    ok = {i: v for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v) and len(v) == 8}
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a)) / math.sqrt(sum(y * y for y in b))
    return {q: sorted((-round(cosine(ok[q], v), 9), i) for i, v in ok.items() if i != q)[:k] for q in ok if q % 50 == 0}


def found(spark, rows):
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, key int")
    out = {}
    for r in nearest(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((-round(r.score, 9), r.vec_id))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_neighbouring_keys_are_neighbouring_cells():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    path = cells[np.argsort(hilbert_keys(cells, 3))]
    assert len(set(hilbert_keys(cells, 3))) == 512
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_odd_vectors_and_ties(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(60)]
    rows += [(i, rows[3][1]) for i in range(100, 112)]
    rows += [(200, None), (201, [0.0] * 8), (250, [float("nan")] * 8), (300, [None] * 8), (301, [1.0]), (350, [float("inf")] + [1.0] * 7), (302, [])]
    assert found(spark, rows) == brute(rows)
    assert found(spark, rows[:3]) == brute(rows[:3])
    assert found(spark, []) == {}


def test_recall_with_narrow_windows(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(400, 8)) * 3
    rows = [(i, (centres[i % 400] + rng.normal(size=8) * 0.05).tolist()) for i in range(12000)]
    unit = np.array([v for _, v in rows[:4000]])
    assert window_share(unit / np.linalg.norm(unit, axis=1)[:, None], orderings(8), 5) < 0.25
    want, got = brute(rows), found(spark, rows)
    hits = sum(len({i for _, i in want[q]} & {i for _, i in got[q]}) for q in want)
    assert hits >= 0.9 * 5 * len(want)


def test_copies_are_spread_over_blocks(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(1200)]
    rows = [(i, rows[7][1] if i % 3 == 1 else v) for i, v in rows]
    largest = []
    compared = PandasCogroupedOps.applyInArrow

    def watched(pairs, *how):
        sizes = pairs._gd2._df.groupBy("curve", "block", "part").count()
        largest.append(sizes.agg(F.max("count")).first()[0])
        return compared(pairs, *how)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", watched)
    monkeypatch.setattr(module, "BLOCK_ROWS", 40)
    for share in (1.0, 1 / 16):
        monkeypatch.setattr(module, "window_share", lambda *_: share)
        want, got = brute(rows), found(spark, rows)
        of_copies = [q for q in want if q % 3 == 1]
        assert of_copies and all(got[q] == want[q] for q in of_copies)
        assert share < 1 or got == want
    assert len(largest) == 2 and max(largest) <= 3 * 40
