"""Put the published statistics right after the fact.

The stream drops late records and takes increments in the order of arrival.  A batch job over the whole log
does neither, so its values are the right ones; this step finds the windows that differ and writes only these.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.session import new_work_dir
from fareline.streaming.statistics import StatsPaths, current_job, statistics_table

TOLERANCE = 0.001


def repair_statistics(spark: SparkSession, right: DataFrame, work_dir: str, tolerance: float = TOLERANCE) -> DataFrame:
    """Upsert the windows of ``right`` that the table of ``work_dir`` lacks or holds with another value, and return them.

    ``right`` has ``timestamp`` and ``tip_percent``.  Returned: ``timestamp, missing, published, corrected``.  Windows
    that ``right`` does not have stay.  Run it while the stream is stopped: a window that is still open when the
    stream goes on is written again from the stream's own sums.
    """
    held = statistics_table(spark, work_dir).select("timestamp", F.col("tip_percent").alias("published"), F.lit(True).alias("held"))
    both = right.select("timestamp", F.col("tip_percent").alias("corrected")).join(held, "timestamp", "left")
    missing = F.col("held").isNull()
    one_null = F.col("published").isNull() != F.col("corrected").isNull()
    apart = F.coalesce(F.abs(F.col("published") - F.col("corrected")) > tolerance, F.lit(False))
    # Written down first: once the table is mended, the comparison would find nothing.
    path = f"{new_work_dir(spark, 'statistics-repair')}/windows"
    both.where(missing | one_null | apart).select("timestamp", missing.alias("missing"), "published", "corrected").write.parquet(path)
    repairs = spark.read.parquet(path)

    run_id = int(time.time() * 1000)
    upserts = repairs.select(
        F.col("timestamp").alias("window_end"),
        F.col("corrected").alias("tip_percent"),
        F.lit(run_id).cast("long").alias("run_id"),
        F.lit(0).cast("long").alias("batch_id"),
        F.current_timestamp().alias("written_at"),
    )
    upserts.write.parquet(f"{StatsPaths(current_job(spark, work_dir)).stats}/run={run_id}/batch=0")
    return repairs
