"""Batch jobs over the keyed event log (table ``event_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.geohash import with_geohash
from fareline.functions.jsonfields import text_field
from fareline.functions.timeconv import window_end
from fareline.operators import dashboards, fleet, sharing
from fareline.operators.deltas import trip_deltas as _trip_deltas
from fareline.operators.windows import STATS_WINDOW_MS, hourly_average, micros_to_amount, window_sums, windowed_speed, windowed_tip_percent
from fareline.sources import event_log as L
from fareline.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_log")


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's payload as text, invalid UTF-8 replaced, and whether it was valid."""
    return L.decoded(_log(spark, tables_dir)).select("log_offset", "text", "valid")


def event_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot be read as one JSON event, with the reason (encoding or syntax)."""
    return L.rejects(_log(spark, tables_dir))


def parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable records as typed trip events; missing numbers read 0, unknown fields ignored."""
    return L.typed_events(L.readable(_log(spark, tables_dir)))


def geohash_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each readable record's point and its precision-7 geohash cell."""
    return dashboards.geohash_cells(L.readable(_log(spark, tables_dir)))


def event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: events per type, the first five types by name."""
    return dashboards.event_counts(L.readable(_log(spark, tables_dir)))


def geo_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: count and centroid per geohash cell over all located events."""
    return dashboards.heatmap(L.readable(_log(spark, tables_dir)))


def pickup_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: count and centroid per geohash cell over pickups."""
    return dashboards.heatmap(L.readable(_log(spark, tables_dir)), "pickup")


def dropoff_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: count and centroid per geohash cell over dropoffs."""
    return dashboards.heatmap(L.readable(_log(spark, tables_dir)), "dropoff")


def latest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: the 500 newest events with type, location and trip."""
    return dashboards.latest_events(L.readable(_log(spark, tables_dir)))


def dropoff_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter: the dropoff events."""
    return dashboards.events_of_type(L.readable(_log(spark, tables_dir)), "dropoff")


def _deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trip_deltas(L.metered_records(_log(spark, tables_dir)))


def trip_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-trip increments of running tip and total, in event-time order."""
    d = _deltas(spark, tables_dir)
    return d.select(
        "log_offset",
        "trip_id",
        "timestamp",
        micros_to_amount(F.col("tip_delta_micros")).alias("tip_delta"),
        micros_to_amount(F.col("total_delta_micros")).alias("total_delta"),
    )


def _window_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_sums(_deltas(spark, tables_dir))


def window_delta_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tip and total increments summed across trips per 15 s window, labelled by the window end."""
    s = _window_sums(spark, tables_dir)
    return s.select(
        "timestamp",
        micros_to_amount(F.col("tip_micros")).alias("tip_sum"),
        micros_to_amount(F.col("total_micros")).alias("total_sum"),
    )


def tip_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tip as a percentage of the pre-tip amount per 15 s window, from per-trip increments."""
    return windowed_tip_percent(_window_sums(spark, tables_dir))


def hourly_tip_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-window tip percentages averaged per hour, as the statistics chart shows them."""
    return hourly_average(tip_percent(spark, tables_dir))


def average_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average speed over all trips per 15 s window: distance gained by the time it took, per hour."""
    totals = {"distance_micros": "trip_distance", "minutes_micros": "trip_duration_minutes"}
    records = L.metered_records(_log(spark, tables_dir), totals=totals)
    return windowed_speed(_trip_deltas(records, values=tuple(totals)))


def annotate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip event with what it added to tip and total, the end of its 15 s window and its geohash cell."""
    doc = F.col("doc")
    lat, lon = L.location_point(doc)
    more = (text_field(doc, "$.event_type").alias("event_type"), lat.alias("lat"), lon.alias("lon"))
    events = with_geohash(_trip_deltas(L.metered_records(_log(spark, tables_dir), more=more)), "lat", "lon", "cell")
    return events.select(
        "log_offset",
        "trip_id",
        "event_type",
        "timestamp",
        window_end(F.col("timestamp"), STATS_WINDOW_MS).alias("window_end"),
        "cell",
        micros_to_amount(F.col("tip_delta_micros")).alias("tip_delta"),
        micros_to_amount(F.col("total_delta_micros")).alias("total_delta"),
    )


def sort_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readable events ranked by (timestamp, log_offset) and written as time-ordered JSON-lines files.

    Each line holds ``log_offset``, ``timestamp``, ``position`` and the ``event`` object.  The
    files go to a fresh folder under the shared folder; the positions are read back from them.
    """
    from fareline.operators.ordered import global_position
    from fareline.session import new_work_dir

    r = L.readable(_log(spark, tables_dir)).select("log_offset", L.event_time(F.col("doc")).alias("timestamp"), F.col("doc").alias("event"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranked = global_position(r, ["timestamp", "log_offset"], partitions)
    out = new_work_dir(spark, "sorted-events")
    ranked.select("log_offset", "timestamp", "position", "event").write.mode("overwrite").json(out)
    return spark.read.schema("log_offset long, timestamp long, position long").json(out)


def trips_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip table rebuilt from the log: one row per trip, whatever was repeated, late or lost."""
    return fleet.rebuilt_trips(L.readable(_log(spark, tables_dir)))


def trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many trips are under way at every moment at which one starts or ends."""
    return fleet.under_way(trips_from_log(spark, tables_dir))


def trip_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, typical duration and typical price between each pair of areas."""
    return fleet.flows(trips_from_log(spark, tables_dir))


def shareable_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each trip, how many others could have shared the ride, and the one that fits best."""
    return sharing.ride_partners(fleet.located_trips(trips_from_log(spark, tables_dir)))
