import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from fareline.operators import ingest as I
from fareline.operators import stats_table as STT
from fareline.sinks import keyed_log

DAY = 86_400_000


def _lines(spark, rows):
    return spark.createDataFrame(rows, "recording string, file_name string, line_no bigint, line string")


def _rec(ts, trip="t", **extra):
    d = {"event_type": "route", "trip_id": trip, "timestamp": ts, "lat": 40.0, "lon": -73.0, "timestamp_str": "x"}
    d.update(extra)
    return json.dumps(d)


def _posts(spark, bodies):
    rows = [(i + 1, dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc), "192.0.2.5", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "post_id bigint, received_at timestamp, remote_addr string, body string")


def test_payload_cases(spark):
    bodies = ['{"k":"a"}', '[{"k":1},{"x":2}]', "[]", "3", "{bad", '[{"k":1},3]', '{"k":"a","remote_addr":"x"}', "", " [ {\"k\" : null} ] "]
    posts = _posts(spark, bodies)
    rejected = sorted(r.post_id for r in I.payload_rejects(posts).collect())
    assert rejected == [4, 5, 6, 8]
    msgs = {(r.post_id, r.position): r for r in I.ingest(posts, routing_field="k").collect()}
    assert sorted(msgs) == [(1, 0), (2, 0), (2, 1), (7, 0), (9, 0)]
    assert msgs[(1, 0)].routing_key == '"a"'
    assert msgs[(2, 0)].routing_key == "1" and msgs[(2, 1)].routing_key == "null" and msgs[(9, 0)].routing_key == "null"
    assert json.loads(msgs[(7, 0)].message) == {"k": "a", "remote_addr": "192.0.2.5"}
    by_addr = {(r.post_id, r.position): r.routing_key for r in I.ingest(posts).collect()}
    assert set(by_addr.values()) == {'"192.0.2.5"'}


def test_stats_upsert_newest_wins_and_documents(spark):
    t = lambda s: dt.datetime(2026, 12, 1, 0, 0, s, tzinfo=dt.timezone.utc)
    writes = [
        (15000, 1.0, 1, 0, t(1)),
        (15000, 2.0, 1, 1, t(2)),
        (15000, 3.0, 0, 9, t(2)),
        (30000, float("nan"), 1, 0, t(1)),
        (45000, None, 1, 0, t(1)),
    ]
    df = spark.createDataFrame(writes, STT.STATS_WRITE_SCHEMA)
    cur = {r.window_end: r.tip_percent for r in STT.current(df.unionByName(df)).collect()}
    assert cur[15000] == 2.0 and math.isnan(cur[30000]) and cur[45000] is None
    docs = {r.window_end: json.loads(r.document) for r in STT.documents(STT.current(df)).collect()}
    assert docs[30000] == {"timestamp": 30000, "tip_percent": "NaN"} and docs[45000] == {"timestamp": 45000, "tip_percent": None}
    series = STT.chart_series(STT.current(df)).first()
    assert (series.bucket, series.tip_percent, series.windows) == (0, 2.0, 1)


def test_ingested_messages_feed_the_delta_jobs(spark):
    from fareline.operators.deltas import trip_deltas
    from fareline.sinks.keyed_log import as_event_log
    from fareline.sources.event_log import metered_records

    bodies = [
        json.dumps([{"trip_id": "t", "timestamp": 1000, "tip_amount": 0, "total_amount": 0},
                    {"trip_id": "t", "timestamp": 2000, "tip_amount": 1, "total_amount": 5}]),
        json.dumps({"trip_id": "t", "timestamp": 3000, "tip_amount": 2, "total_amount": 9, "remote_addr": "stale"}),
        "{bad",
    ]
    messages = I.ingest(_posts(spark, bodies))
    log = as_event_log(messages, ["post_id", "position"])
    rows = log.orderBy("log_offset").collect()
    assert [r.log_offset for r in rows] == [0, 1, 2] and len({r.segment for r in rows}) == 1
    deltas = {r.log_offset: (r.tip_delta_micros, r.total_delta_micros) for r in trip_deltas(metered_records(log)).collect()}
    assert deltas == {0: (0, 0), 1: (1_000_000, 5_000_000), 2: (1_000_000, 4_000_000)}


def test_keys_stay_in_order_over_appends(spark, scratch):
    frame = lambda ids: spark.createDataFrame([(f"k{i % 3}", i, 0, "{}") for i in ids], "routing_key string, post_id long, position int, message string")
    for name, ids in [("mon", range(500, 900)), ("tue", range(300)), ("mon", range(500, 900)), ("wed", range(300, 500))]:
        keyed_log.append(frame(ids), scratch, ["post_id", "position"], name)
    log = keyed_log.with_key_position(keyed_log.read(spark, scratch), ["post_id", "position"], F.floor(F.col("post_id") / 64)).collect()
    sent = [*range(500, 900), *range(300), *range(300, 500)]
    for key in range(3):
        mine = sorted((r.key_position, r.post_id) for r in log if r.routing_key == f"k{key}")
        assert mine == list(enumerate(i for i in sent if i % 3 == key))
