"""Gateway ingest jobs over posted request bodies (table ``gateway_posts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators import ingest as I
from fareline.session import new_work_dir
from fareline.sinks import keyed_log
from fareline.sources.tables import read_table


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gateway_posts")


def explode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request bodies split into individual messages (objects give one, arrays one per element)."""
    e = I.explode_payloads(_posts(spark, tables_dir))
    return e.select("post_id", F.col("position").cast("int").alias("position"), F.to_json("element").alias("message"))


def payload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose body cannot be ingested; each is rejected whole."""
    return I.payload_rejects(_posts(spark, tables_dir))


def routing_key_by_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing keys when the gateway keys messages on ``trip_id``."""
    e = I.explode_keyed_payloads(_posts(spark, tables_dir), "trip_id")
    return e.select("post_id", F.col("position").cast("int").alias("position"), "routing_key")


POST_BLOCK = 4096


def keyed_log_appends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway ingest in one append per UTC day, and each message's place among those of its key."""
    posts = _posts(spark, tables_dir)
    log = f"{new_work_dir(spark, 'daily-ingest')}/log"
    day = F.expr("unix_seconds(received_at) div 86400 - if(unix_seconds(received_at) % 86400 < 0, 1, 0)")
    for (number,) in posts.select(day.alias("day")).distinct().orderBy("day").collect():
        start, end = (F.timestamp_seconds(F.lit(d * 86_400)) for d in (number, number + 1))
        of_day = posts.where((F.col("received_at") >= start) & (F.col("received_at") < end))
        keyed_log.append(I.ingest(of_day), log, ["post_id", "position"], name=f"day {number}")
    messages = keyed_log.read(spark, log).select("routing_key", "append_no", "post_id", "position")
    block = F.floor(F.col("post_id") / POST_BLOCK)
    return keyed_log.with_key_position(messages, ["post_id", "position"], block).select("routing_key", "key_position", "append_no", "post_id", "position")


def ingest_gateway_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway ingest: split, stamp the sender, key on ``remote_addr``, append to the keyed log; reject bad bodies.

    The log and the rejects table are written to fresh folders under the shared folder; the
    messages are read back from the log.
    """
    posts = _posts(spark, tables_dir)
    messages = I.ingest(posts)
    work = new_work_dir(spark, "gateway-ingest")
    keyed_log.append(messages, f"{work}/log", ["post_id", "position"])
    I.payload_rejects(posts).write.mode("append").parquet(f"{work}/rejects")
    return keyed_log.read(spark, f"{work}/log").select("post_id", "position", "routing_key", "message")
