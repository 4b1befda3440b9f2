import random

from pyspark.sql import functions as F

from fareline.operators.deltas import trip_deltas
from fareline.operators.ordered import global_position, ordinal, previous_values, prior_maximum, with_split_blocks


def _rows(n=600, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot key holds most rows; times repeat so the tie-breaker matters.
        key = "hot" if rnd.random() < 0.7 else f"k{rnd.randrange(20)}"
        rows.append((key, rnd.randrange(0, 5000), i * 7 + 1, rnd.randrange(-50, 500)))
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "key string, t long, off long, v long")


def test_previous_values_across_blocks(spark):
    rows = _rows()
    df = _frame(spark, rows)
    got = {r.off: r.prev_v for r in previous_values(df, ["key"], ["t", "off"], F.floor(F.col("t") / 97), ["v"]).collect()}
    want = {}
    by_key = {}
    for key, t, off, v in rows:
        by_key.setdefault(key, []).append((t, off, v))
    for items in by_key.values():
        prev = None
        for t, off, v in sorted(items):
            want[off] = prev
            prev = v
    assert got == want


def test_ordinal_across_blocks(spark):
    rows = _rows(seed=5)
    df = _frame(spark, rows)
    got = {r.off: r.ordinal for r in ordinal(df, ["key"], ["t", "off"], F.floor(F.col("t") / 131)).collect()}
    want = {}
    by_key = {}
    for key, t, off, v in rows:
        by_key.setdefault(key, []).append((t, off))
    for items in by_key.values():
        for i, (t, off) in enumerate(sorted(items)):
            want[off] = i
    assert got == want


def test_prior_maximum_across_blocks(spark):
    rows = _rows(seed=7)
    df = _frame(spark, rows)
    got = {r.off: r.prior_max for r in prior_maximum(df, "off", "v", F.floor(F.col("off") / 250)).collect()}
    want, best = {}, None
    for key, t, off, v in sorted(rows, key=lambda r: r[2]):
        want[off] = best
        best = v if best is None else max(best, v)
    assert got == want


def test_global_position(spark):
    rows = _rows(seed=11)
    got = {r.off: r.position for r in global_position(_frame(spark, rows), ["t", "off"], 7).collect()}
    want = {off: i + 1 for i, (t, off) in enumerate(sorted((t, off) for _, t, off, _ in rows))}
    assert got == want


def test_positioned_rows_write_files_in_order(spark, scratch):
    import glob
    import json
    import os

    rows = _rows(seed=13)
    out = os.path.join(scratch, "ordered")
    global_position(_frame(spark, rows), ["t", "off"], 5).select("off", "position").write.json(out)
    seen = []
    for path in sorted(glob.glob(os.path.join(out, "part-*"))):
        with open(path) as f:
            seen += [json.loads(line)["position"] for line in f]
    assert seen == list(range(1, len(rows) + 1))


def test_a_busy_key_is_cut_into_many_blocks(spark):
    rows = [("hot", 5 if i % 2 else i // 100, i, i * i) for i in range(4000)] + [(f"k{i % 50}", i, i, i) for i in range(500)]
    df = spark.createDataFrame(rows, "trip_id string, timestamp long, log_offset long, tip_micros long")
    cut = with_split_blocks(df, ["trip_id"], ["timestamp", "log_offset"], F.lit(0), 100, "block")
    sizes = {(r.trip_id, r.block): r["count"] for r in cut.groupBy("trip_id", "block").count().collect()}
    hot = [n for (key, _), n in sizes.items() if key == "hot"]
    assert len(hot) > 20 and max(hot) < 1000 and len(sizes) - len(hot) == 50
    got = {r.log_offset: r.tip_delta_micros for r in trip_deltas(df.where("trip_id = 'hot'"), values=("tip_micros",), block_rows=100).collect()}
    ordered = sorted((t, o, v) for k, t, o, v in rows if k == "hot")
    assert got == {o: v - before for (_, o, v), before in zip(ordered, [0, *(v for _, _, v in ordered)])}
