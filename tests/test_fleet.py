import json
import random
import statistics
from collections import Counter, defaultdict

import pytest

from fareline.operators.fleet import flows, rebuilt_trips, under_way
from fareline.operators.medians import exact_median
from fareline.sources.event_log import readable
from tests.logdata import log_frame

TRIP_COLUMNS = "trip_id string, pickup_time long, pickup_lat double, pickup_lon double, dropoff_time long, dropoff_lat double, dropoff_lon double, total_amount double"


def event(trip, kind, timestamp, **fields):
    return json.dumps({"trip_id": trip, "event_type": kind, "timestamp": timestamp, **fields}).encode()


def test_trips_ignore_copies_and_keep_the_newest_record(spark):
    """Events made up for the test."""
    point = {"lat": 40.5, "lon": -73}
    payloads = [
        event("a", "pickup", 1000, location=point, total_amount=0),
        event("a", "dropoff", 5000, location={"lat": "40.5", "lon": None}, total_amount="12.5", tip_amount=2, passenger_count=3),
        event("a", "dropoff", 5000, location=point, total_amount=13, trip_distance=1.5),
        event("a", "dropoff", 4000, total_amount=99),
        event("a", "route", 2000),
        event("b", "dropoff", 7000, payment_type=1),
        event("c", "Pickup", 1),
        event(7, "pickup", 1),
        b"[]",
    ]
    want = {
        ("a", 1000, 40.5, -73.0, 5000, 40.5, -73.0, 0, 0, 1.5, 0.0, 13.0, 5),
        ("b", None, None, None, 7000, None, None, 0, 1, 0.0, 0.0, 0.0, 1),
        ("c", *[None] * 11, 1),
    }
    for log in (payloads, payloads + payloads[1::-1] * 3):
        assert {tuple(r) for r in rebuilt_trips(readable(log_frame(spark, log))).collect()} == want


@pytest.fixture(scope="module")
def made_up_trips():
    rng = random.Random(1)
    rows = []
    for i in range(900):
        start = rng.randrange(0, 20_000_000, 500)
        at = (0.0, 0.0, 0.1, 0.1) if i % 3 else (rng.choice([40.0, 41.0, 95.0, None]), -73.0, 41.0, -73.0)
        rows.append((str(i), start, at[0], at[1], start + rng.choice([0, -5, 60_000, rng.randrange(10**7)]), at[2], at[3], rng.choice([5.0, -1.0, rng.random() * 100])))
    return rows + [("x", None, 1.0, 1.0, 5, 1.0, 1.0, 1.0), ("y", 5, 1.0, 1.0, None, 1.0, 1.0, 1.0)]


def test_under_way_equals_counting_at_every_moment(spark, made_up_trips):
    driven = [(r[1], r[4]) for r in made_up_trips if None not in (r[1], r[4]) and r[1] < r[4]]
    got = {r.timestamp: r.under_way for r in under_way(spark.createDataFrame(made_up_trips, TRIP_COLUMNS)).collect()}
    assert got == {t: sum(a <= t < b for a, b in driven) for t in {t for d in driven for t in d}}
    moments = sorted(got)
    assert sum(got[a] * (b - a) for a, b in zip(moments, moments[1:])) == sum(b - a for a, b in driven)


def test_flows_equal_brute_force(spark, made_up_trips):
    got = flows(spark.createDataFrame(made_up_trips, TRIP_COLUMNS)).collect()
    groups = defaultdict(list)
    for _, start, lat, lon, end, to_lat, to_lon, total in made_up_trips:
        if None not in (start, end, lat) and start <= end and lat <= 90:
            groups[lat, lon, to_lat, to_lon].append(((end - start) / 60_000, total))
    want = Counter((len(g), statistics.median(m for m, _ in g), statistics.median(t for _, t in g)) for g in groups.values())
    assert Counter((r.trips, r.median_minutes, r.median_total) for r in got) == want


@pytest.mark.parametrize("most_values", [3, 200, 100_000])
def test_medians_of_large_groups(spark, most_values):
    rng = random.Random(9)
    rows = [("hot", rng.choice([1.0, -3.5, rng.gauss(0, 1e6), rng.random()])) for _ in range(5001)]
    rows += [("even", float(i)) for i in range(10)] + [("one", 2.5), ("two", 1.0), ("two", 2.0), ("none", None)]
    got = {r.k: r.median for r in exact_median(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", "median", most_values).collect()}
    groups = defaultdict(list)
    for k, v in rows:
        groups[k] += [v] if v is not None else []
    assert got == {k: statistics.median(v) for k, v in groups.items() if v}
