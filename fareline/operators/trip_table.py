"""The trip table, loaded from folders of trip CSV files.

A load reads every file of a folder and adds its trips, its faulty lines and one row per file, all
with file name and line number.  The newest load of a file replaces what earlier loads held of it, so
loading a folder again leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.sinks import appends
from fareline.sources.text_files import list_files, read_numbered_lines
from fareline.sources.trips import TRIP_COLUMNS, TRIP_SCHEMA, parse_trip_csv

_PLACE = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
TRIPS = T.StructType([*_PLACE, *TRIP_SCHEMA.fields])
FAULTY = T.StructType([*_PLACE, T.StructField("line", T.StringType())])
FILES = "file_name string, trips long, faulty long, first_pickup timestamp_ntz, last_pickup timestamp_ntz"


def load_trip_files(spark: SparkSession, folder: str, table: str) -> None:
    """Load all trip CSV files below `folder` into the trip table at `table`."""
    load = appends.begin(spark, table)
    parsed = f"{load.folder(table, 'parsed')}"
    parse_trip_csv(read_numbered_lines(spark, folder)).write.parquet(parsed)
    rows = spark.read.parquet(parsed)
    rows.select("file_name", "line_no", *TRIP_COLUMNS).write.parquet(load.folder(table, "trips"))
    rows.where("NOT fits").select("file_name", "line_no", "line").write.parquet(load.folder(table, "faulty"))
    held = rows.groupBy("file_name").agg(
        F.count("*").alias("trips"),
        F.count_if(~F.col("fits")).alias("faulty"),
        F.min("tpep_pickup_datetime").alias("first_pickup"),
        F.max("tpep_pickup_datetime").alias("last_pickup"),
    )
    files = list_files(spark, folder).join(held, "file_name", "left").na.fill(0, ["trips", "faulty"])
    files.write.parquet(load.folder(table, "files"))
    appends.commit(spark, table, load)


def loaded_files(spark: SparkSession, table: str) -> DataFrame:
    """What each file held when it was last loaded: trips, faulty lines, first and last pickup; and that load's number."""
    files = appends.read_part(spark, table, "files", FILES)
    row = F.struct("append_no", "trips", "faulty", "first_pickup", "last_pickup")
    newest = files.groupBy("file_name").agg(F.max_by(row, "append_no").alias("row"))
    return newest.select("file_name", "row.*")


def _newest(spark: SparkSession, table: str, part: str, schema: T.StructType) -> DataFrame:
    rows = appends.read_part(spark, table, part, schema)
    return rows.join(loaded_files(spark, table).select("file_name", "append_no"), ["file_name", "append_no"], "left_semi").drop("append_no")


def loaded_trips(spark: SparkSession, table: str) -> DataFrame:
    """The typed trips, one per data line, fields that do not parse null."""
    return _newest(spark, table, "trips", TRIPS)


def faulty_lines(spark: SparkSession, table: str) -> DataFrame:
    """Data lines that do not fit the trip schema, as they stand in the file."""
    return _newest(spark, table, "faulty", FAULTY)
