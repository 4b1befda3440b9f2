"""The tip-percent statistics table, kept as an append-only log of writes.

A statistic's id is its window end, so a later write replaces an earlier one.  Writes are
appended with ``run_id``, ``batch_id`` and ``written_at``; the current table is the newest
write per window end (greatest ``written_at``, then ``run_id``, then ``batch_id``).  Reading
it is an aggregate with ``max_by``, which combines on the map side, so a window written many
times costs no more than others, and applying the same writes twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators.windows import hourly_average

STATS_WRITE_SCHEMA = T.StructType(
    [
        T.StructField("window_end", T.LongType(), False),
        T.StructField("tip_percent", T.DoubleType(), True),
        T.StructField("run_id", T.LongType(), False),
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("written_at", T.TimestampType(), False),
    ]
)

NEWEST_FIRST = ("written_at", "run_id", "batch_id")


def current(writes: DataFrame) -> DataFrame:
    """One row per ``window_end``: the newest write, all its columns copied (NULL and NaN included)."""
    version = F.struct(*[F.col(c) for c in NEWEST_FIRST])
    newest = F.max_by(F.struct(*[F.col(c) for c in ("tip_percent", *NEWEST_FIRST)]), version)
    return writes.groupBy("window_end").agg(newest.alias("w")).select(
        "window_end", "w.tip_percent", "w.run_id", "w.batch_id", "w.written_at"
    )


def documents(current_rows: DataFrame) -> DataFrame:
    """The JSON document stored for each window: ``{"timestamp": window_end, "tip_percent": value}``.

    NULL is written as JSON null and NaN as the string ``"NaN"``.
    """
    doc = F.to_json(
        F.struct(F.col("window_end").alias("timestamp"), F.col("tip_percent").alias("tip_percent")),
        {"ignoreNullFields": "false"},
    )
    return current_rows.select("window_end", doc.alias("document"))


def chart_series(current_rows: DataFrame) -> DataFrame:
    """Hourly unweighted mean of the stored percentages (NULL and NaN skipped): ``bucket, tip_percent, windows``."""
    return hourly_average(current_rows, time_col="window_end")
