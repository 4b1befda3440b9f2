"""An append-only keyed log kept as Parquet files.

Each append is written range-partitioned on ``(routing_key, order...)`` and sorted within
each file, so a routing key's records are contiguous and in order across consecutive part
files.  Range bounds are sampled, so a routing key that carries a large share of the
traffic is split over several writers instead of one.  Appends are committed one by one and
numbered, so a key's records stay in order over any number of appends, and an append that broke
off is invisible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.ordered import ordinal
from fareline.sinks import appends


def append(messages: DataFrame, log: str, order: Sequence[str], name: str | None = None) -> bool:
    """Append ``messages`` (with ``routing_key``) to the log, ordered by ``order`` per key.

    Nothing is added, and False returned, if an append of that ``name`` is in the log already.
    """
    attempt = appends.begin(messages.sparkSession, log, name)
    if attempt is None:
        return False
    keys = [F.col("routing_key"), *[F.col(c) for c in order]]
    messages.repartitionByRange(*keys).sortWithinPartitions(*keys).write.parquet(attempt.folder(log, "messages"))
    appends.commit(messages.sparkSession, log, attempt)
    return True


def read(spark: SparkSession, log: str) -> DataFrame:
    """All messages of finished appends, with ``append_no``, by which the appends are ordered."""
    return appends.read_part(spark, log, "messages")


def with_key_position(messages: DataFrame, order: Sequence[str], block: Column) -> DataFrame:
    """Adds ``key_position``: how many messages of the same routing key stand before it in the log.

    ``block`` cuts an append along ``order``, so that the messages of a busy key spread over many tasks.
    """
    return ordinal(messages, ["routing_key"], ["append_no", *order], F.struct("append_no", block), "key_position")


def as_event_log(messages: DataFrame, order: Sequence[str], segments: int = 8) -> DataFrame:
    """Keyed-log messages as event-log records, the shape the batch and stream jobs read.

    ``log_offset`` is the 0-based position in ``order`` over the whole append (a global,
    range-partitioned numbering, see ``operators.ordered.global_position``); ``segment`` is a
    hash of the routing key modulo ``segments``, so a key's records stay in one segment;
    ``payload`` is the message as UTF-8 bytes.
    """
    from fareline.operators.ordered import global_position

    partitions = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranked = global_position(messages, list(order), partitions, "__position")
    return ranked.select(
        (F.col("__position") - 1).alias("log_offset"),
        F.pmod(F.xxhash64("routing_key"), F.lit(segments)).cast("int").alias("segment"),
        "routing_key",
        F.current_timestamp().alias("appended_at"),
        F.encode(F.col("message"), "UTF-8").alias("payload"),
    )
