"""Streaming jobs over the event log (table ``event_log``), run until the log is drained.

Each job keeps its checkpoint and output in a fresh folder under the shared folder and
returns the output table as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.plans import log_jobs, replay_jobs
from fareline.session import new_work_dir
from fareline.sources.tables import table_path
from fareline.streaming import raw_archive as RA
from fareline.streaming import statistics as ST
from fareline.streaming.repair import repair_statistics
from fareline.streaming.replayed import replayed_statistics


def run_tip_statistics(spark: SparkSession, log_path: str, work_dir: str) -> None:
    """Run the statistics stream over everything in the log, then stop."""
    query = ST.start_tip_statistics(spark, log_path, work_dir, available_now=True)
    query.awaitTermination()


def _drained_statistics(spark: SparkSession, tables_dir: str) -> str:
    work = new_work_dir(spark, "tip-statistics")
    run_tip_statistics(spark, table_path(tables_dir, "event_log"), work)
    return work


def stream_tip_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming job: per-trip increments -> 15 s windows with 1 s disorder -> tip percent upserted by window end."""
    return ST.statistics_table(spark, _drained_statistics(spark, tables_dir))


def stream_trip_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming: per-trip increments in arrival order, one row per kept record."""
    return ST.stream_deltas(spark, _drained_statistics(spark, tables_dir))


def stream_late_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming: records whose increments the statistics stream drops as late, with the watermark they missed."""
    return ST.late_records(spark, _drained_statistics(spark, tables_dir))


def stream_raw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default streaming job: every log record copied into the raw serving table with typed columns."""
    work = new_work_dir(spark, "raw-archive")
    query = RA.start_raw_archive(spark, table_path(tables_dir, "event_log"), f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return RA.read_raw_table(spark, f"{work}/table")


def repair_tip_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows that the statistics stream left missing or wrong, compared with the whole log and put right in the table."""
    published = _drained_statistics(spark, tables_dir)
    return repair_statistics(spark, log_jobs.tip_percent(spark, tables_dir), published)


def replay_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recording replayed into a log of its own, and the tip statistics that the stream makes of it."""
    return replayed_statistics(spark, replay_jobs.replay_into_event_log(spark, tables_dir))
