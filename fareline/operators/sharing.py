"""Trips that could have shared a ride: from near the same place to near the same place at about the same time.

Time and both places are cut into cells twice as wide as the reach.  A trip stands in one cell and looks for
partners in every cell that its reach touches, mostly two each way, so each trip meets each partner exactly once
and no cell is compared with all others.  Cells that hold very many trips are split into parts, which
every trip that looks there visits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.session import new_work_dir

EARTH_RADIUS_M = 6_371_000
REACH_M = 1000
REACH_MS = 600_000
CELL_TRIPS = 4000

_CELL = ["slot", "pickup_cell", "dropoff_cell"]
_TRIP = ["trip_id", "pickup_time", "pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon"]


def metres_between(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    up, across = F.sin(F.radians(other_lat - lat) / 2), F.sin(F.radians(other_lon - lon) / 2)
    half = F.sqrt(up * up + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * across * across)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(half, F.lit(1.0)))


def _band(lat: Column, height: float) -> Column:
    return F.floor((F.greatest(F.least(lat, F.lit(90.0)), F.lit(-90.0)) + 90) / height)


def _columns(band: Column, height: float) -> Column:
    """Into how many cells a band of latitude is cut; they are about as wide as high."""
    return F.greatest(F.floor(360 / height * F.cos(F.radians((band + 0.5) * height - 90))), F.lit(1))


def _place(lon: Column, band: Column, height: float) -> Column:
    return F.floor((lon + 180) / 360 * _columns(band, height))


def _cell(band: Column, place: Column, height: float) -> Column:
    return F.shiftleft(band, 32) + F.pmod(place, _columns(band, height))


def own_cell(lat: Column, lon: Column, reach_m: float) -> Column:
    height = math.degrees(2 * reach_m / EARTH_RADIUS_M)
    return _cell(_band(lat, height), _place(lon, _band(lat, height), height), height)


def cells_in_reach(lat: Column, lon: Column, reach_m: float) -> Column:
    """All cells that may hold a point at most ``reach_m`` from this one, also across the date line and the poles."""
    height = math.degrees(2 * reach_m / EARTH_RADIUS_M)
    reach = 1.000001 * reach_m / EARTH_RADIUS_M  # a little more, for rounding
    slope = math.sin(reach) / F.greatest(F.cos(F.radians(lat)), F.lit(1e-12))
    across = F.when(slope < 1, F.degrees(F.asin(F.least(slope, F.lit(1.0))))).otherwise(F.lit(180.0))

    def of_band(band: Column) -> Column:
        first, last = _place(lon - across, band, height), _place(lon + across, band, height)
        places = F.sequence(first, F.least(last, first + _columns(band, height) - 1))
        return F.transform(places, lambda place: _cell(band, place, height))

    bands = F.sequence(_band(lat - math.degrees(reach), height), _band(lat + math.degrees(reach), height))
    return F.flatten(F.transform(bands, of_band))


def ride_partners(trips: DataFrame, reach_m: float = REACH_M, reach_ms: int = REACH_MS, cell_trips: int = CELL_TRIPS) -> DataFrame:
    """Per trip: trip_id, partners, best_partner and apart_metres.

    Partners start at most ``reach_ms`` apart and have both pickups and dropoffs at most ``reach_m`` apart.  The best
    one has the smallest sum of both distances, ``apart_metres``.  Trips with an end at exactly (0, 0), where
    the position is unknown, are left out.
    """
    spark = trips.sparkSession
    unknown = [(F.col(f"{end}_lat") == 0) & (F.col(f"{end}_lon") == 0) for end in ("pickup", "dropoff")]
    path = f"{new_work_dir(spark, 'ride-partners')}/trips"
    trips.where(~(unknown[0] | unknown[1])).select(*_TRIP).write.parquet(path)
    known = spark.read.parquet(path)

    ends = {f"{end}_cell": (F.col(f"{end}_lat"), F.col(f"{end}_lon"), reach_m) for end in ("pickup", "dropoff")}
    slot = lambda time: F.floor(time / (2 * reach_ms))
    standing = known.withColumns({"slot": slot(F.col("pickup_time")), **{name: own_cell(*end) for name, end in ends.items()}})
    looking = known.withColumn("slot", F.explode(F.sequence(slot(F.col("pickup_time") - reach_ms), slot(F.col("pickup_time") + reach_ms))))
    for name, end in ends.items():
        looking = looking.withColumn(name, F.explode(cells_in_reach(*end)))

    crowded = standing.groupBy(*_CELL).count().where(F.col("count") > cell_trips).select(*_CELL, F.ceil(F.col("count") / cell_trips).alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    standing = standing.join(crowded, _CELL, "left").withColumn("part", F.pmod(F.xxhash64("trip_id"), parts)).drop("parts")
    looking = looking.join(crowded, _CELL, "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1))).drop("parts")

    other = standing.select(*_CELL, "part", *[F.col(c).alias(f"other_{c}") for c in _TRIP])
    met = looking.join(other, [*_CELL, "part"]).where((F.col("trip_id") != F.col("other_trip_id")) & (F.abs(F.col("pickup_time") - F.col("other_pickup_time")) <= reach_ms))
    for end in ("pickup", "dropoff"):
        metres = metres_between(*[F.col(f"{whose}{end}_{axis}") for whose in ("", "other_") for axis in ("lat", "lon")])
        met = met.withColumn(f"{end}_metres", metres).where(F.col(f"{end}_metres") <= reach_m)
    apart = F.col("pickup_metres") + F.col("dropoff_metres")
    found = met.groupBy("trip_id").agg(F.count("*").alias("partners"), F.min_by("other_trip_id", apart).alias("best_partner"), F.min(apart).alias("apart_metres"))
    return known.select("trip_id").join(found, "trip_id", "left").na.fill(0, ["partners"])
