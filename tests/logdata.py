"""Small made-up event logs for the tests."""

import datetime as dt
import json

from fareline.sources.event_log import EVENT_LOG_SCHEMA


def event(trip, ms, tip, total, **extra):
    d = {"event_type": extra.pop("event_type", "route"), "trip_id": trip, "timestamp": ms, "tip_amount": tip, "total_amount": total}
    d.update(extra)
    return d


def log_frame(spark, payloads, first_offset=0):
    """Rows of the event-log table; ``payloads`` are dicts (encoded as JSON) or raw bytes."""
    rows = []
    for i, p in enumerate(payloads):
        body = p if isinstance(p, bytes) else json.dumps(p).encode()
        rows.append((first_offset + i * 3, i % 8, '"192.0.2.1"', dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc), body))
    return spark.createDataFrame(rows, EVENT_LOG_SCHEMA)
