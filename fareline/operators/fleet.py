"""Trips rebuilt from the event log, and what they tell about the fleet.

The log may hold an event several times, late or not at all.  A trip's row depends only on its set of
distinct payloads, so appending copies of records, in any order, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.geohash import valid_point, with_geohash
from fareline.operators.medians import exact_median
from fareline.operators.ordered import running_total
from fareline.session import new_work_dir
from fareline.sources.event_log import location_point, typed_events

AREA_PRECISION = 5
SWEEP_BLOCK_MS = 3_600_000

_AT_DROPOFF = ("passenger_count", "payment_type", "trip_distance", "tip_amount", "total_amount")


def rebuilt_trips(readable_log: DataFrame) -> DataFrame:
    """One row per trip id: start, end, final amounts and number of distinct events.

    Of equal payloads the first record counts.  Of several pickups or dropoffs the one with the greatest
    timestamp counts, then the one that stands later in the log.  What a missing event would tell is null.
    """
    lat, lon = location_point(F.col("doc"))
    fingerprint = F.sha2("payload", 256)
    events = typed_events(readable_log.withColumns({"fingerprint": fingerprint, "lat": lat, "lon": lon}), keep=("fingerprint", "lat", "lon"))
    told = ["trip_id", "event_type", "timestamp", "lat", "lon", *_AT_DROPOFF]
    # All columns follow from the payload, so grouping by them adds no groups.
    distinct = events.where("trip_id IS NOT NULL").groupBy("fingerprint", *told).agg(F.min("log_offset").alias("log_offset"))

    row, newest = F.struct("timestamp", "lat", "lon", *_AT_DROPOFF), F.struct("timestamp", "log_offset")
    last = lambda kind: F.max_by(row, F.when(F.col("event_type") == kind, newest)).alias(kind)
    trips = distinct.groupBy("trip_id").agg(last("pickup"), last("dropoff"), F.count("*").alias("events"))
    ends = [F.col(f"{end}.{field}").alias(f"{end}_{name}") for end in ("pickup", "dropoff") for field, name in (("timestamp", "time"), ("lat", "lat"), ("lon", "lon"))]
    return trips.select("trip_id", *ends, *(f"dropoff.{c}" for c in _AT_DROPOFF), "events")


def under_way(trips: DataFrame) -> DataFrame:
    """timestamp, under_way: how many trips are under way from each moment at which one starts or ends.

    A trip is under way from its pickup up to, but not including, its dropoff.  Starts and ends are summed
    per moment; the running sum over time is taken per hour and carried from hour to hour.
    """
    driven = trips.where("pickup_time < dropoff_time")
    steps = F.array(F.struct(F.col("pickup_time").alias("timestamp"), F.lit(1).alias("step")), F.struct(F.col("dropoff_time").alias("timestamp"), F.lit(-1).alias("step")))
    moments = driven.select(F.inline(steps)).groupBy("timestamp").agg(F.sum("step").alias("step"))
    hour = F.floor(F.col("timestamp") / SWEEP_BLOCK_MS)
    return running_total(moments, "timestamp", "step", hour, "under_way").select("timestamp", "under_way")


def located_trips(trips: DataFrame) -> DataFrame:
    """Trips with both ends at valid points, the dropoff not before the pickup."""
    valid = [valid_point(F.col(f"{end}_lat"), F.col(f"{end}_lon")) for end in ("pickup", "dropoff")]
    return trips.where((F.col("pickup_time") <= F.col("dropoff_time")) & valid[0] & valid[1])


def flows(trips: DataFrame, precision: int = AREA_PRECISION) -> DataFrame:
    """Trips, median minutes and median total between each pair of geohash areas, in the direction driven."""
    areas = with_geohash(located_trips(trips), "pickup_lat", "pickup_lon", "pickup_area", precision)
    areas = with_geohash(areas, "dropoff_lat", "dropoff_lon", "dropoff_area", precision)
    minutes = (F.col("dropoff_time") - F.col("pickup_time")) / F.lit(60_000.0)
    path = new_work_dir(trips.sparkSession, "trip-areas")
    areas.select("pickup_area", "dropoff_area", minutes.alias("minutes"), "total_amount").write.mode("overwrite").parquet(path)
    areas = trips.sparkSession.read.parquet(path)

    pair = ["pickup_area", "dropoff_area"]
    counted = areas.groupBy(*pair).agg(F.count("*").alias("trips"))
    counted = counted.join(exact_median(areas, pair, "minutes", "median_minutes"), pair, "left")
    return counted.join(exact_median(areas, pair, "total_amount", "median_total"), pair, "left")
