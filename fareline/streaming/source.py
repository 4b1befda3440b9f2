"""The event log as a stream: Parquet files of event-log records, read from the start."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fareline.sources.event_log import EVENT_LOG_SCHEMA


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether the path is one file; asked of the file system it is on, since a folder may have any name."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(place) and system.getFileStatus(place).isFile()


def read_log_stream(
    spark: SparkSession, log_path: str, max_files_per_trigger: int | None = None, rebalance: int | None = None
) -> DataFrame:
    """A streaming DataFrame over event-log files.

    ``log_path`` is a folder the log's files land in, or one Parquet file.  New files become
    new micro-batches; files are taken in modification-time order, so each append should be
    written as whole files.  Within a micro-batch the jobs order records by ``log_offset``.
    ``rebalance`` optionally spreads each micro-batch evenly over that many partitions right
    after the source (useful when a few large files arrive at once).
    """
    reader = spark.readStream.schema(EVENT_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, log_path):
        folder, name = os.path.split(log_path.rstrip("/"))
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(log_path)
    return stream.repartition(rebalance) if rebalance else stream


def start_console(stream: DataFrame, rows_per_batch: int = 20):
    """Echo a stream to the console (each micro-batch's first rows), for watching a job run."""
    return stream.writeStream.format("console").option("numRows", rows_per_batch).option("truncate", "false").start()
