"""Tip statistics of replayed recordings: every recording has a log, a stream and a statistics table of its own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.session import new_work_dir
from fareline.streaming.statistics import start_tip_statistics, statistics_table


def replayed_statistics(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """``recording, timestamp, tip_percent`` from replayed messages: ``recording, seq, routing_key, message``.

    A message's ``seq`` is its offset in its recording's log.  Recordings are played one after the other, each
    over all executors; there are few of them, as each is the output folder of one preprocessing run.
    """
    work = new_work_dir(spark, "replayed-statistics")
    records = messages.select(
        F.sha2("recording", 256).alias("log"),
        "recording",
        F.col("seq").cast("long").alias("log_offset"),
        F.lit(0).alias("segment"),
        "routing_key",
        F.current_timestamp().alias("appended_at"),
        F.encode("message", "UTF-8").alias("payload"),
    )
    records.drop("recording").write.partitionBy("log").parquet(f"{work}/logs")
    tables = [spark.createDataFrame([], "recording string, timestamp long, tip_percent double")]
    for recording, log in messages.select("recording", F.sha2("recording", 256)).distinct().collect():
        start_tip_statistics(spark, f"{work}/logs/log={log}", f"{work}/jobs/{log}").awaitTermination()
        tables.append(statistics_table(spark, f"{work}/jobs/{log}").select(F.lit(recording).alias("recording"), "timestamp", "tip_percent"))
    return reduce(DataFrame.union, tables)
