"""The statistics stream: per-trip increments, 15 s event-time windows, tip percent upserted by window end.

Event time comes with one second of allowed disorder: the watermark seen by a record is the
largest timestamp of the records before it in the log, minus 1000 ms.  A record is late when
its window has already closed (window end - 1 <= watermark); its deltas are dropped, yet it
still becomes its trip's previous record.  Spark's own watermark only moves between
micro-batches, so this job evaluates the rule per record inside each micro-batch:

* the increments of a micro-batch are written once, per batch id (re-running a batch
  overwrites its own output, which keeps the sinks exactly-once);
* a running maximum of ``timestamp`` in ``log_offset`` order (block-split, see
  ``operators.ordered.prior_maximum``) plus the maximum carried from earlier batches gives
  each record's watermark;
* on-time increments are summed per window and added to the sums carried for windows that
  are still open; every touched window is upserted into the statistics table;
* the carried state -- the maximum timestamp and the sums of the (at most two) windows not
  yet closed -- is written per batch id in the job's work folder.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareline.functions.timeconv import window_end
from fareline.operators.ordered import prior_maximum
from fareline.operators.stats_table import STATS_WRITE_SCHEMA, current
from fareline.operators.windows import STATS_WINDOW_MS, micros_to_amount, tip_percent
from fareline.sinks import appends
from fareline.sources.event_log import MICROS, metered_records
from fareline.streaming.source import read_log_stream
from fareline.streaming.trip_state import DELTA_SCHEMA, trip_delta_stream

# Allowed disorder of event time, in ms.
ALLOWED_DISORDER_MS = 1000
# Records are split into blocks of this many offsets for the running maximum.
OFFSET_BLOCK = 1 << 20
# State carried between micro-batches: one "max" row and one "open" row per open window.
CARRY_SCHEMA = f"kind string, max_ts long, window_end long, tip_micros {MICROS}, total_micros {MICROS}"


@dataclass(frozen=True)
class StatsPaths:
    """Folders of one statistics job: checkpoint, per-batch increments, late records, carried state, statistics table."""

    work: str

    @property
    def checkpoint(self) -> str:
        return f"{self.work}/checkpoint"

    @property
    def deltas(self) -> str:
        return f"{self.work}/deltas"

    @property
    def late(self) -> str:
        return f"{self.work}/late"

    @property
    def carry(self) -> str:
        return f"{self.work}/carry"

    @property
    def stats(self) -> str:
        return f"{self.work}/stats"


def current_job(spark: SparkSession, work_dir: str) -> str:
    """The folder of the job that readers of ``work_dir`` see: the last finished rebuild, or the first job."""
    rebuilt = appends.committed(spark, f"{work_dir}/rebuilds")
    return rebuilt[-1].folder(f"{work_dir}/rebuilds", "job") if rebuilt else work_dir


def ensure_stats_table(spark: SparkSession, path: str) -> None:
    """Create the statistics table with its declared columns if it does not exist yet."""
    try:
        spark.read.schema(STATS_WRITE_SCHEMA).parquet(path).limit(0).collect()
        exists = True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        exists = False
    if not exists:
        spark.createDataFrame([], STATS_WRITE_SCHEMA).write.mode("append").parquet(path)


def _previous_carry(spark: SparkSession, paths: StatsPaths, batch_id: int) -> tuple[int | None, DataFrame | None]:
    """State carried out of the previous micro-batch (ids are consecutive, and every batch that
    runs writes its state), or nothing for the first batch."""
    if batch_id == 0:
        return None, None
    # State that cannot be read must stop the job: going on without it would write partial sums.
    rows = spark.read.schema(CARRY_SCHEMA).parquet(f"{paths.carry}/batch_id={batch_id - 1}")
    max_ts = rows.where(F.col("kind") == "max").agg(F.max("max_ts")).first()[0]
    open_windows = rows.where(F.col("kind") == "open").select("window_end", "tip_micros", "total_micros")
    return max_ts, open_windows


def _late_flag(d: DataFrame, carried_max: int | None) -> DataFrame:
    # The batch's increments were just written and are read back cheaply, so no checkpoint here.
    d = prior_maximum(d, "log_offset", "timestamp", F.floor(F.col("log_offset") / F.lit(OFFSET_BLOCK)), "__prior", materialize=False)
    seen = F.greatest(F.col("__prior"), F.lit(carried_max).cast("long")) if carried_max is not None else F.col("__prior")
    d = d.withColumn("watermark", seen - F.lit(ALLOWED_DISORDER_MS)).drop("__prior")
    d = d.withColumn("window_end", window_end(F.col("timestamp"), STATS_WINDOW_MS))
    return d.withColumn("late", F.coalesce((F.col("window_end") - 1) <= F.col("watermark"), F.lit(False)))


def process_batch(spark: SparkSession, paths: StatsPaths, run_id: int, batch: DataFrame, batch_id: int) -> None:
    """Handle one micro-batch of increments (see the module docstring)."""
    batch.write.mode("overwrite").parquet(f"{paths.deltas}/batch_id={batch_id}")
    d = spark.read.schema(DELTA_SCHEMA).parquet(f"{paths.deltas}/batch_id={batch_id}")
    carried_max, carried_open = _previous_carry(spark, paths, batch_id)

    flagged = _late_flag(d, carried_max)
    flagged.where(F.col("late")).select(
        "log_offset", "trip_id", "timestamp", "tip_delta_micros", "total_delta_micros", "watermark"
    ).write.mode("overwrite").parquet(f"{paths.late}/batch_id={batch_id}")

    sums = flagged.where(~F.col("late")).groupBy("window_end").agg(
        F.sum("tip_delta_micros").alias("tip_micros"), F.sum("total_delta_micros").alias("total_micros")
    )
    touched = sums.select("window_end")
    if carried_open is not None:
        sums = sums.unionByName(carried_open).groupBy("window_end").agg(
            F.sum("tip_micros").alias("tip_micros"), F.sum("total_micros").alias("total_micros")
        )
    written_at = F.current_timestamp()
    upserts = sums.join(touched, "window_end").select(
        "window_end",
        tip_percent(F.col("tip_micros"), F.col("total_micros")).alias("tip_percent"),
        F.lit(run_id).cast("long").alias("run_id"),
        F.lit(batch_id).cast("long").alias("batch_id"),
        written_at.alias("written_at"),
    )
    upserts.write.mode("overwrite").parquet(f"{paths.stats}/run={run_id}/batch={batch_id}")

    batch_max = d.agg(F.max("timestamp")).first()[0]
    maxes = [m for m in (carried_max, batch_max) if m is not None]
    new_max = max(maxes) if maxes else None
    carry = sums.select(
        F.lit("open").alias("kind"), F.lit(None).cast("long").alias("max_ts"), "window_end", F.col("tip_micros").cast(MICROS), F.col("total_micros").cast(MICROS)
    )
    if new_max is not None:
        carry = carry.where(F.col("window_end") - 1 > F.lit(new_max - ALLOWED_DISORDER_MS))
    head = spark.createDataFrame([("max", new_max, None, None, None)], CARRY_SCHEMA)
    head.unionByName(carry).coalesce(1).write.mode("overwrite").parquet(f"{paths.carry}/batch_id={batch_id}")


def start_tip_statistics(
    spark: SparkSession,
    log_path: str,
    work_dir: str,
    event_filter: Column | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    rebalance: int | None = None,
) -> StreamingQuery:
    """Start the statistics stream over the log at ``log_path``, keeping its state under ``work_dir``.

    ``event_filter`` is a predicate over typed event columns, applied before the deltas
    (default: keep every record).  With ``available_now`` the query processes what is in the
    log and stops; restarting with the same ``work_dir`` resumes from the checkpoint.
    """
    return _start(spark, log_path, StatsPaths(current_job(spark, work_dir)), event_filter, available_now, max_files_per_trigger, rebalance)


def rebuild_tip_statistics(spark: SparkSession, log_path: str, work_dir: str, event_filter: Column | None = None) -> None:
    """Replace the statistics table by one that is filled from the start of the log.

    The new table, with its own checkpoint, is created empty and filled beside the old one.  Readers
    and later runs of the stream switch over in one step once it is complete; if the run breaks off,
    the old table stays as it is.  No old row survives.  There need not be an old table.
    """
    attempt = appends.begin(spark, f"{work_dir}/rebuilds")
    paths = StatsPaths(attempt.folder(f"{work_dir}/rebuilds", "job"))
    _start(spark, log_path, paths, event_filter).awaitTermination()
    appends.commit(spark, f"{work_dir}/rebuilds", attempt)


def _start(
    spark: SparkSession,
    log_path: str,
    paths: StatsPaths,
    event_filter: Column | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    rebalance: int | None = None,
) -> StreamingQuery:
    ensure_stats_table(spark, paths.stats)
    run_id = int(time.time() * 1000)
    records = metered_records(read_log_stream(spark, log_path, max_files_per_trigger, rebalance), event_filter)
    deltas = trip_delta_stream(records)
    writer = deltas.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(
        lambda batch, batch_id: process_batch(spark, paths, run_id, batch, batch_id)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def statistics_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """The statistics table as it stands: ``timestamp`` (window end) and ``tip_percent``, newest write per window."""
    writes = spark.read.schema(STATS_WRITE_SCHEMA).parquet(StatsPaths(current_job(spark, work_dir)).stats)
    return current(writes).select(F.col("window_end").alias("timestamp"), "tip_percent")


def late_records(spark: SparkSession, work_dir: str) -> DataFrame:
    """Records whose increments the statistics stream dropped as late, with the watermark they missed."""
    late = spark.read.parquet(StatsPaths(current_job(spark, work_dir)).late)
    return late.select(
        "log_offset",
        "trip_id",
        "timestamp",
        micros_to_amount(F.col("tip_delta_micros")).alias("tip_delta"),
        micros_to_amount(F.col("total_delta_micros")).alias("total_delta"),
        "watermark",
    )


def stream_deltas(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every kept record's per-trip increments as the stream computed them."""
    d = spark.read.parquet(StatsPaths(current_job(spark, work_dir)).deltas)
    return d.select(
        "log_offset",
        "trip_id",
        "timestamp",
        micros_to_amount(F.col("tip_delta_micros")).alias("tip_delta"),
        micros_to_amount(F.col("total_delta_micros")).alias("total_delta"),
    )
