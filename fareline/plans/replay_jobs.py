"""Replay jobs over recorded JSON-lines events (table ``recorded_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators import replay as R
from fareline.operators.ordered import ordinal
from fareline.session import new_work_dir
from fareline.sinks import keyed_log
from fareline.sources import recorded as REC
from fareline.sources.tables import read_table

# Replay clock and seek used by the jobs: "now" (2026-12-02 05:00 UTC) and a twelve-hour fast-forward.
REPLAY_NOW_MS = 1796230800000
FAST_FORWARD_MINUTES = 720
# Sender address stamped on replayed messages, and the preview length.
REPLAY_SENDER = "203.0.113.250"
PREVIEW_EVENTS = 1000


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "recorded_lines")


def scan_recorded_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded lines read with the recorded schema, keeping source file and line."""
    return REC.scan_recorded(_lines(spark, tables_dir))


def recorded_skips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recording, the number of lines skipped because they are not one JSON object."""
    return REC.skipped_line_count(_lines(spark, tables_dir))


def order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events earlier than the event before them in their recording, within or across files."""
    return R.order_violations(REC.counted_lines(_lines(spark, tables_dir)))


def rebase_period_aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recording's day-aligned replay shift."""
    return R.rebase_period_aligned(REC.counted_lines(_lines(spark, tables_dir)), REPLAY_NOW_MS, FAST_FORWARD_MINUTES)


def rebase_first_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recording's shift that puts its first event at now minus the fast-forward."""
    return R.rebase_first_event(REC.counted_lines(_lines(spark, tables_dir)), REPLAY_NOW_MS, FAST_FORWARD_MINUTES)


def seek_from_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where replay starts in each recording, and how many counted lines it skips and emits."""
    counted = REC.counted_lines(_lines(spark, tables_dir))
    shifts = R.rebase_period_aligned(counted, REPLAY_NOW_MS, FAST_FORWARD_MINUTES)
    return R.seek(counted, shifts, REPLAY_NOW_MS, FAST_FORWARD_MINUTES)


def first_n_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview: the first 1000 readable events of each recording in file and line order."""
    return R.first_events(_lines(spark, tables_dir), PREVIEW_EVENTS)


def _replayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    counted = REC.counted_lines(lines)
    shifts = R.rebase_period_aligned(counted, REPLAY_NOW_MS, FAST_FORWARD_MINUTES)
    starts = R.start_lines(counted, shifts, REPLAY_NOW_MS, FAST_FORWARD_MINUTES)
    return R.replayed_lines(lines, shifts, starts)


def replay_recorded_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay preparation: shift by whole days, seek, and reshape into wire events in recorded order."""
    return R.wire_events(_replayed(spark, tables_dir)).orderBy("recording", "file_name", "line_no")


def replay_into_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay plus ingest: replayed wire events stamped with a sender, keyed and appended to a log.

    The log is written to a fresh folder under the shared folder; the messages are read back from it.
    """
    replayed = _replayed(spark, tables_dir)
    msgs = R.wire_messages(replayed, REPLAY_SENDER)
    msgs = ordinal(msgs, ["recording"], R.LINE_ORDER, R.line_block(), "seq")
    msgs = msgs.select("recording", "file_name", "line_no", "seq", "routing_key", "message")
    path = new_work_dir(spark, "replay-log")
    keyed_log.append(msgs, path, ["recording", "seq"])
    return keyed_log.read(spark, path).select("recording", "file_name", "line_no", "seq", "routing_key", "message")
