"""Statistics put right after the stream, and statistics of replayed recordings.  All events are made up for the tests."""

import json

from fareline.operators.deltas import trip_deltas
from fareline.sources.event_log import metered_records
from fareline.streaming.replayed import replayed_statistics
from fareline.streaming.statistics import start_tip_statistics, statistics_table


def event(trip, timestamp, tip, total):
    return json.dumps({"trip_id": trip, "timestamp": timestamp, "tip_amount": tip, "total_amount": total})


def test_each_recording_is_played_alone(spark):
    columns = "recording string, seq long, routing_key string, message string"
    first = [("one/ä", 0, "k", event("a", 1_000, 1, 11)), ("one/ä", 1, "k", event("a", 20_000, 3, 23))]
    second = [("two", 0, "k", event("a", 500_000, 1, 3)), ("two", 1, "k", "no event")]
    rows = lambda messages: {tuple(r) for r in replayed_statistics(spark, spark.createDataFrame(messages, columns)).collect()}
    alone = rows(first)
    assert alone == {("one/ä", 15_000, 10.0), ("one/ä", 30_000, 20.0)}
    assert rows(first + second) == alone | {("two", 510_000, 50.0)}
    assert rows([]) == set()
