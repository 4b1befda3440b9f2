"""The saved dashboard queries over readable log events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions import jsonfields as J
from fareline.functions.geohash import valid_point, with_geohash
from fareline.sources.event_log import event_time, location_point

# The event viewer shows this many of the newest events.
LATEST_EVENTS_LIMIT = 500
# The event-type chart shows this many types, in name order.
EVENT_TYPES_SHOWN = 5
# Geohash precision of the heatmaps.
HEATMAP_PRECISION = 7


def between_times(readable_log: DataFrame, start_ms: int | None = None, end_ms: int | None = None) -> DataFrame:
    """Readable events whose ``timestamp`` lies in [start_ms, end_ms); either bound may be left open.

    The dashboards apply a time range like this before any of their queries.
    """
    ts = event_time(F.col("doc"))
    if start_ms is not None:
        readable_log = readable_log.where(ts >= F.lit(start_ms))
    if end_ms is not None:
        readable_log = readable_log.where(ts < F.lit(end_ms))
    return readable_log


def event_counts(readable_log: DataFrame, shown: int = EVENT_TYPES_SHOWN) -> DataFrame:
    """Events per ``event_type`` (exact text), the first ``shown`` types in ascending code-point order."""
    typed = readable_log.select(J.text_field(F.col("doc"), "$.event_type").alias("event_type"))
    counts = typed.where(F.col("event_type").isNotNull()).groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    # Sorting the few aggregated types and taking the first ones is a top-k, not a global sort.
    return counts.orderBy("event_type").limit(shown)


def geohash_cells(readable_log: DataFrame, precision: int = HEATMAP_PRECISION) -> DataFrame:
    """``log_offset, lat, lon, geohash`` for every readable record; geohash NULL when unlocated."""
    lat, lon = location_point(F.col("doc"))
    located = readable_log.select("log_offset", lat.alias("lat"), lon.alias("lon"))
    return with_geohash(located, "lat", "lon", "geohash", precision)


def heatmap(readable_log: DataFrame, event_type: str | None = None, precision: int = HEATMAP_PRECISION) -> DataFrame:
    """Count and centroid per geohash cell over located events, optionally of one type."""
    doc = F.col("doc")
    lat, lon = location_point(doc)
    d = readable_log
    if event_type is not None:
        d = d.where(J.text_field(doc, "$.event_type") == F.lit(event_type))
    pts = d.select(lat.alias("lat"), lon.alias("lon")).where(valid_point(F.col("lat"), F.col("lon")))
    return with_geohash(pts, "lat", "lon", "geohash", precision).groupBy("geohash").agg(
        F.count(F.lit(1)).alias("events"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon")
    )


def latest_events(readable_log: DataFrame, limit: int = LATEST_EVENTS_LIMIT) -> DataFrame:
    """The ``limit`` newest events (timestamp, then log_offset, descending) with type, trip and point."""
    doc = F.col("doc")
    lat, lon = location_point(doc)
    rows = readable_log.select(
        "log_offset",
        event_time(doc).alias("timestamp"),
        J.text_field(doc, "$.event_type").alias("event_type"),
        J.text_field(doc, "$.trip_id").alias("trip_id"),
        lat.alias("lat"),
        lon.alias("lon"),
    )
    # orderBy + limit plans as a per-partition top-k merged once: no global sort.
    return rows.orderBy(F.desc("timestamp"), F.desc("log_offset")).limit(limit)


def events_of_type(readable_log: DataFrame, event_type: str) -> DataFrame:
    """``log_offset, trip_id, timestamp`` of records whose ``event_type`` text equals ``event_type``."""
    doc = F.col("doc")
    return readable_log.where(J.text_field(doc, "$.event_type") == F.lit(event_type)).select(
        "log_offset", J.text_field(doc, "$.trip_id").alias("trip_id"), event_time(doc).alias("timestamp")
    )
