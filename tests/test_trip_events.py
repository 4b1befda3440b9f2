"""Speed and annotations of trip events, with results worked out by hand."""

from fareline.plans import log_jobs

from .logdata import event, log_frame


def _driven(trip, ms, distance, minutes):
    return event(trip, ms, 0.0, 0.0, trip_distance=distance, trip_duration_minutes=minutes)


def test_average_speed_uses_increments_of_all_trips(spark, scratch):
    # Made-up running totals; trip c gains distance in no time.
    log = [_driven("a", 1000, 0, 0), _driven("a", 10000, 0.5, 1), _driven("b", 3000, 0.25, 0.5), _driven("a", 20000, 2.0, 3), _driven("c", 40000, 1, 0)]
    log_frame(spark, log).write.parquet(f"{scratch}/event_log.parquet")
    rows = log_jobs.average_speed(spark, scratch).collect()
    assert {tuple(r) for r in rows} == {(15000, 30.0), (30000, 45.0), (45000, None)}


def test_annotated_events_add_up_and_keep_every_trip_event(spark, scratch):
    # Made-up records: one without a place, one out of range, one without a trip, one unreadable.
    log = [
        event("a", 1000, 0.0, 3.0, event_type="pickup", location={"lat": 57.64911, "lon": 10.40744}),
        event("a", 15000, 1.5, 8.0),
        event("b", 2000, 0.5, 4.0, location={"lat": 91, "lon": 0}),
        event(None, 2000, 9.0, 9.0),
        b"{",
    ]
    log_frame(spark, log).write.parquet(f"{scratch}/event_log.parquet")
    rows = log_jobs.annotate_events(spark, scratch).orderBy("log_offset").collect()
    assert [tuple(r) for r in rows] == [
        (0, "a", "pickup", 1000, 15000, "u4pruyd", 0.0, 3.0),
        (3, "a", "route", 15000, 30000, None, 1.5, 5.0),
        (6, "b", "route", 2000, 15000, None, 0.5, 4.0),
    ]
