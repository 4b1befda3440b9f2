import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fareline.operators import dashboards
from fareline.operators.deltas import trip_deltas
from fareline.sources import event_log as L

from .logdata import event, log_frame

# Made-up log records, with odd ones: bad bytes, truncated and doubled JSON, numbers as text,
# missing amounts, a repeated record, a trip id that is not text, a missing timestamp.
PAYLOADS = [
    event("a", 1000, 0.0, 0.0, event_type="pickup", location={"lat": 40.75, "lon": -73.99}),
    event("b", 2000, 0.0, 0.0, event_type="pickup", location={"lat": 0, "lon": 0}),
    event("a", 10000, 1.0, 6.0),
    event("a", 10000, 1.0, 6.0),
    event("a", 15000, 2.0, "12.000000"),
    {"event_type": "route", "trip_id": "b", "timestamp": 20000, "total_amount": 11.0, "meter_fw": "x"},
    b'{"event_type":"route","trip_id":"b","timestamp":21000,"tip_amount":\xff1}',
    b'{"event_type":"route","trip_id":"b","timestamp":21000',
    b'{"trip_id":"b","timestamp":21000} {"x":1}',
    event(7, 22000, 5.0, 5.0),
    event("c", 40000, 0.0, 0.0, event_type="dropoff", location={"lat": 91.0, "lon": 0.0}),
    event("b", 5000, 2.0, 21.0, event_type="dropoff", location={"lat": "40.0", "lon": -73.0}),
    {"event_type": "route", "trip_id": "d", "tip_amount": 0.25, "total_amount": 1.0},
    event("c", 30500, 1.0, 5.0),
    event("b", 50000, 3.0, 31.0),
]


def _micros(v):
    if v is None:
        return 0
    return int(math.floor(float(v) * 1e6 + 0.5))


def _kept():
    rows = []
    for i, p in enumerate(PAYLOADS):
        if isinstance(p, bytes) or not isinstance(p.get("trip_id"), str):
            continue
        rows.append((i * 3, p["trip_id"], p.get("timestamp") or 0, _micros(p.get("tip_amount")), _micros(p.get("total_amount"))))
    return rows


def test_rejects_and_readable(spark):
    log = log_frame(spark, PAYLOADS)
    rej = {r.log_offset: r.reason for r in L.rejects(log).collect()}
    assert rej == {18: "encoding", 21: "syntax", 24: "syntax"}
    assert L.readable(log).count() == len(PAYLOADS) - 3


def test_trip_deltas_match_brute_force(spark):
    log = log_frame(spark, PAYLOADS)
    got = {r.log_offset: (r.tip_delta_micros, r.total_delta_micros) for r in trip_deltas(L.metered_records(log)).collect()}
    want = {}
    by_trip = defaultdict(list)
    for r in _kept():
        by_trip[r[1]].append(r)
    for rows in by_trip.values():
        prev = (0, 0)
        for off, _, _, tip, total in sorted(rows, key=lambda r: (r[2], r[0])):
            want[off] = (tip - prev[0], total - prev[1])
            prev = (tip, total)
    assert got == want
    # A repeated record next to its copy adds nothing.
    assert got[9] == (0, 0)


def test_dashboards(spark):
    r = L.readable(log_frame(spark, PAYLOADS))
    counts = {x.event_type: x.events for x in dashboards.event_counts(r).collect()}
    assert counts == {"dropoff": 2, "pickup": 2, "route": 8}
    cells = {x.geohash: x.events for x in dashboards.heatmap(r).collect()}
    assert cells == {"dr5ru66": 1, "s000000": 1}
    latest = [x.log_offset for x in dashboards.latest_events(r, limit=3).collect()]
    assert latest == [42, 30, 39]  # 50000, 40000, 30500
    drops = {x.log_offset: x.timestamp for x in dashboards.events_of_type(r, "dropoff").collect()}
    assert drops == {30: 40000, 33: 5000}


def test_typed_events_reads_missing_numbers_as_zero(spark):
    r = L.typed_events(L.readable(log_frame(spark, PAYLOADS)))
    row = r.where(F.col("log_offset") == 36).first()
    assert (row.timestamp, row.tip_amount, row.total_amount, row.location) == (0, 0.25, 1.0, None)
    row = r.where(F.col("log_offset") == 12).first()
    assert row.total_amount == 12.0


def test_dashboard_time_range(spark):
    r = dashboards.between_times(L.readable(log_frame(spark, PAYLOADS)), 10000, 40000)
    assert sorted(x.log_offset for x in dashboards.latest_events(r).collect()) == [6, 9, 12, 15, 27, 39]
