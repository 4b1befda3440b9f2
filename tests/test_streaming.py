import os
import time

import pytest
from pyspark.sql import functions as F

from fareline.streaming import statistics as ST
from fareline.streaming.raw_archive import raw_rows

from .logdata import event, log_frame

# The hand-worked lateness case: one file per micro-batch, rows are (trip, ms, running tip, running total).
BATCHES = [
    [("a", 1000, 0, 0), ("b", 2000, 0, 0), ("a", 10000, 1, 6)],
    [("a", 15000, 2, 12), ("b", 20000, 1, 11)],
    [("c", 40000, 0, 0)],
    [("b", 5000, 2, 21), ("c", 30500, 1, 5)],
    [("b", 50000, 3, 31)],
    [("z", 200000, 0, 0)],
]
EXPECTED = {15000: 20.0, 30000: 100 * 2 / 15, 45000: 25.0, 60000: 100 / 9, 210000: None}


def _append(spark, log_dir, batch_no, offset):
    rows = [event(t, ms, tip, total) for t, ms, tip, total in BATCHES[batch_no]]
    log_frame(spark, rows, first_offset=offset).coalesce(1).write.mode("append").parquet(log_dir)
    time.sleep(1.1)  # the file source takes files in modification-time order


def _run(spark, log_dir, work):
    q = ST.start_tip_statistics(spark, log_dir, work, available_now=True, max_files_per_trigger=1)
    q.awaitTermination()


def _check(table):
    got = {r.timestamp: r.tip_percent for r in table.collect()}
    assert got.keys() == EXPECTED.keys()
    for k, v in EXPECTED.items():
        assert got[k] == pytest.approx(v) if v is not None else got[k] is None


@pytest.mark.parametrize("restart", [False, True])
def test_lateness_and_restart(spark, scratch, restart):
    log_dir = os.path.join(scratch, "log")
    work = os.path.join(scratch, "job")
    offset = 0
    for b in range(len(BATCHES)):
        _append(spark, log_dir, b, offset)
        offset += 100
        if restart and b == 2:
            _run(spark, log_dir, work)
    _run(spark, log_dir, work)
    _check(ST.statistics_table(spark, work))
    late = ST.late_records(spark, work).collect()
    assert [(r.trip_id, r.timestamp, r.tip_delta, r.total_delta, r.watermark) for r in late] == [("b", 5000, 1.0, 10.0, 39000)]
    deltas = {(r.trip_id, r.timestamp): (r.tip_delta, r.total_delta) for r in ST.stream_deltas(spark, work).collect()}
    assert deltas[("b", 50000)] == (1.0, 10.0)


def test_raw_rows_typing(spark):
    # Made-up payloads: a good one, one with a string amount and an out-of-range count, and a broken one.
    good = event("a", 1000, 0.5, 2.5, passenger_count=3, remote_addr="192.0.2.9", location={"lat": 1.5, "lon": 2.5})
    odd = event("b", "2000", 0.0, "7.5", passenger_count=400)
    rows = raw_rows(log_frame(spark, [good, odd, b'{"trip_id":']).orderBy("log_offset")).collect()
    assert rows[0].passenger_count == 3 and rows[0].remote_addr == "192.0.2.9" and rows[0].location.lat == 1.5
    assert rows[1].passenger_count is None and rows[1].total_amount == 7.5 and rows[1].timestamp is not None
    assert rows[2].raw == '{"trip_id":' and rows[2].trip_id is None


def test_raw_archive_restart_keeps_each_record_once(spark, scratch):
    from fareline.streaming.raw_archive import read_raw_table, start_raw_archive

    log_dir, table, ckpt = (os.path.join(scratch, n) for n in ("log", "raw", "ckpt"))
    first = [event("a", 1000 * i, 0.0, 1.0 * i) for i in range(5)]
    # A repeated record and a broken payload are archived like any other record.
    second = [event("a", 9000, 0.0, 9.0), event("a", 9000, 0.0, 9.0), b"\xff{"]
    log_frame(spark, first).coalesce(1).write.mode("append").parquet(log_dir)
    start_raw_archive(spark, log_dir, table, ckpt).awaitTermination()
    time.sleep(1.1)
    log_frame(spark, second, first_offset=100).coalesce(1).write.mode("append").parquet(log_dir)
    start_raw_archive(spark, log_dir, table, ckpt).awaitTermination()
    start_raw_archive(spark, log_dir, table, ckpt).awaitTermination()
    rows = read_raw_table(spark, table).collect()
    assert sorted(r.log_offset for r in rows) == [0, 3, 6, 9, 12, 100, 103, 106]
    assert [r.raw for r in rows if r.log_offset == 106] == ["�{"]


def test_a_rebuild_leaves_no_old_row_and_becomes_visible_when_whole(spark, scratch):
    log_dir, work = f"{scratch}/log", f"{scratch}/job"
    log_frame(spark, [event("a", 1000, 0, 0), event("a", 20000, 1, 5)]).coalesce(1).write.parquet(log_dir)
    ST.ensure_stats_table(spark, f"{work}/stats")
    old = spark.sql("SELECT 15000L window_end, 7D tip_percent, 0L run_id, 0L batch_id, timestamp'2030-01-01' written_at UNION ALL SELECT 99L, 8, 0, 0, timestamp'2030-01-01'")
    old.write.mode("append").parquet(f"{work}/stats/run=0/batch=0")
    read = lambda: {r.timestamp: r.tip_percent for r in ST.statistics_table(spark, work).collect()}
    _run(spark, log_dir, work)
    assert read() == {15000: 7.0, 99: 8.0, 30000: 25.0}
    with pytest.raises(Exception):
        ST.rebuild_tip_statistics(spark, log_dir, work, F.raise_error(F.lit("broken off")).cast("boolean"))
    assert read() == {15000: 7.0, 99: 8.0, 30000: 25.0}
    ST.rebuild_tip_statistics(spark, log_dir, work)
    assert read() == {15000: None, 30000: 25.0}
    _run(spark, log_dir, work)
    assert read() == {15000: None, 30000: 25.0}
