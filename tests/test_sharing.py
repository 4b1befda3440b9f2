import math
import random

import pytest

from fareline.operators.sharing import REACH_M, REACH_MS, ride_partners


def metres(a, b):
    (lat, lon), (other_lat, other_lon) = [[math.radians(x) for x in p] for p in (a, b)]
    half = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(half)))


@pytest.mark.parametrize("cell_trips", [4000, 3])
def test_partners_equal_all_pairs(spark, cell_trips):
    rng = random.Random(5)
    # In a city, on the date line, close to both poles, and on a cell's edge.
    places = [(40.75, -73.98), (12.0, 179.999), (12.0, -179.999), (89.995, 10.0), (89.995, -170.0), (-89.999, 0.0), (0.001, 0.0)]
    near = lambda p: (max(-90.0, min(90.0, p[0] + rng.uniform(-0.01, 0.01))), (p[1] + rng.uniform(-0.012, 0.012) + 180) % 360 - 180)
    trips = []
    for i in range(400):
        start, end = near(rng.choice(places)), near(rng.choice(places[:3] if i % 2 else places))
        trips.append((f"t{i}", 1_700_000_000_000 + rng.randrange(3_000_000), *start, *end))
    trips += [(f"copy{i}", *trips[i][1:]) for i in range(5)]
    unknown = [("nowhere", 1_700_000_000_000, 0.0, 0.0, 40.75, -73.98), ("nowhere too", 1_700_000_000_000, 40.75, -73.98, 0.0, 0.0)]
    df = spark.createDataFrame(trips + unknown, "trip_id string, pickup_time long, pickup_lat double, pickup_lon double, dropoff_lat double, dropoff_lon double")
    found = {r.trip_id: r for r in ride_partners(df, cell_trips=cell_trips).collect()}

    assert found.keys() == {t[0] for t in trips}
    linked = 0
    for t in trips:
        apart = {}
        for o in trips:
            if o is not t and abs(o[1] - t[1]) <= REACH_MS:
                at_start, at_end = metres(t[2:4], o[2:4]), metres(t[4:6], o[4:6])
                if at_start <= REACH_M and at_end <= REACH_M:
                    apart[o[0]] = at_start + at_end
        row = found[t[0]]
        assert row.partners == len(apart)
        linked += len(apart)
        if apart:
            assert row.apart_metres == pytest.approx(min(apart.values()), abs=1e-3)
            assert apart[row.best_partner] == pytest.approx(min(apart.values()), abs=1e-3)
        else:
            assert (row.best_partner, row.apart_metres) == (None, None)
    assert linked > 300


def test_no_trips(spark):
    df = spark.createDataFrame([], "trip_id string, pickup_time long, pickup_lat double, pickup_lon double, dropoff_lat double, dropoff_lon double")
    assert ride_partners(df).isEmpty()
