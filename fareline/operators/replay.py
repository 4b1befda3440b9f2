"""Replay preparation over recorded lines: order checks, time shifts, seek point, wire events.

Every recording is handled on its own, lines in ``file_name`` then ``line_no`` order.
Per-recording first values are aggregates (``min_by``), so they combine on the map side;
order-dependent values (previous line, position) use the block-split helpers, so one huge
recording is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions import jsonfields as J
from fareline.operators.ordered import ordinal, previous_values
from fareline.session import new_work_dir
from fareline.sources.recorded import RECORDED_SCHEMA, kept_lines, with_document
from fareline.sources.text_files import list_files, read_numbered_lines

DAY_MS = 86_400_000
WEEK_MS = 7 * DAY_MS
# Epoch day 0 was a Thursday; weeks start on Monday, three days earlier.
WEEK_ORIGIN_MS = -3 * DAY_MS
# Lines of one file are split into blocks of this many line numbers for ordered work.
LINE_BLOCK = 65_536

LINE_ORDER = ["file_name", "line_no"]


def line_block() -> Column:
    return F.struct(F.col("file_name"), F.floor(F.col("line_no") / F.lit(LINE_BLOCK)).cast("long"))


def first_timestamps(counted: DataFrame) -> DataFrame:
    """``recording, first_timestamp``: timestamp of each recording's first counted line."""
    first = F.min_by(F.col("timestamp"), F.struct(*[F.col(c) for c in LINE_ORDER]))
    return counted.groupBy("recording").agg(first.alias("first_timestamp"))


def _period_index(ms: Column, period: str) -> Column:
    if period == "day":
        return F.floor(ms / F.lit(DAY_MS)).cast("long")
    if period == "week":
        return F.floor((ms - F.lit(WEEK_ORIGIN_MS)) / F.lit(WEEK_MS)).cast("long")
    raise ValueError(f"unknown period {period!r}; use 'day' or 'week'")


def period_shift(first_ms: Column, start_ms: int, period: str = "day", offset_minutes: int = 0) -> Column:
    """Whole periods that move ``first_ms`` to the period before the one holding ``start_ms``."""
    length = DAY_MS if period == "day" else WEEK_MS
    periods = _period_index(F.lit(start_ms), period) - _period_index(first_ms, period) - 1
    return periods * F.lit(length) + F.lit(offset_minutes * 60_000)


def rebase_period_aligned(
    counted: DataFrame, now_ms: int, fast_forward_minutes: int, period: str = "day", offset_minutes: int = 0
) -> DataFrame:
    """``recording, first_timestamp, shift_ms, start_original`` for period-aligned replay."""
    start = now_ms - fast_forward_minutes * 60_000
    f = first_timestamps(counted)
    f = f.withColumn("shift_ms", period_shift(F.col("first_timestamp"), start, period, offset_minutes))
    return f.withColumn("start_original", F.lit(start) - F.col("shift_ms"))


def rebase_first_event(counted: DataFrame, now_ms: int, fast_forward_minutes: int) -> DataFrame:
    """``recording, first_timestamp, shift_ms`` that put each first event at ``now - fast_forward``."""
    start = now_ms - fast_forward_minutes * 60_000
    f = first_timestamps(counted)
    return f.withColumn("shift_ms", F.lit(start) - F.col("first_timestamp"))


def start_lines(counted: DataFrame, shifts: DataFrame, now_ms: int, fast_forward_minutes: int) -> DataFrame:
    """``recording, start`` where ``start`` is the (file_name, line_no) of the first counted line
    whose shifted time reaches ``now - fast_forward`` (NULL when none does)."""
    start = now_ms - fast_forward_minutes * 60_000
    c = counted.join(shifts.select("recording", "shift_ms"), "recording")
    reached = (F.col("timestamp") + F.col("shift_ms")) >= F.lit(start)
    first = F.min(F.when(reached, F.struct(*[F.col(n) for n in LINE_ORDER])))
    return c.groupBy("recording").agg(first.alias("start"))


def seek(counted: DataFrame, shifts: DataFrame, now_ms: int, fast_forward_minutes: int) -> DataFrame:
    """``recording, file_name, line_no, skipped, emitted`` for the replay start of each recording."""
    starts = start_lines(counted, shifts, now_ms, fast_forward_minutes)
    c = counted.join(starts, "recording")
    at_or_after = F.col("start").isNotNull() & (F.struct(*[F.col(n) for n in LINE_ORDER]) >= F.col("start"))
    counts = c.groupBy("recording", "start").agg(
        F.count(F.when(~at_or_after, 1)).alias("skipped"), F.count(F.when(at_or_after, 1)).alias("emitted")
    )
    return counts.select("recording", "start.file_name", "start.line_no", "skipped", "emitted")


def order_violations(counted: DataFrame) -> DataFrame:
    """Counted lines whose timestamp is below the previous counted line's in the same recording."""
    d = previous_values(counted, ["recording"], LINE_ORDER, line_block(), ["timestamp"])
    v = d.where(F.col("timestamp") < F.col("prev_timestamp"))
    return v.select("recording", "file_name", "line_no", "timestamp", F.col("prev_timestamp").alias("previous_timestamp"))


def first_events(lines: DataFrame, n: int) -> DataFrame:
    """The first ``n`` kept lines of each recording (all when ``n`` is 0): line keys, timestamp, trip_id."""
    k = kept_lines(lines).select(
        "recording",
        "file_name",
        "line_no",
        J.strict_integer_field(F.col("doc"), "$.timestamp").alias("timestamp"),
        J.text_field(F.col("doc"), "$.trip_id").alias("trip_id"),
    )
    if n <= 0:
        return k
    ranked = ordinal(k, ["recording"], LINE_ORDER, line_block(), "__rank")
    return ranked.where(F.col("__rank") < n).drop("__rank")


WIRE_DROPPED = ("lat", "lon", "timestamp_str")


def replayed_lines(lines: DataFrame, shifts: DataFrame, starts: DataFrame) -> DataFrame:
    """Kept lines at or after each recording's start line, with ``doc`` and ``shift_ms``."""
    k = kept_lines(lines).join(shifts.select("recording", "shift_ms"), "recording").join(starts, "recording")
    after = F.col("start").isNotNull() & (F.struct(*[F.col(n) for n in LINE_ORDER]) >= F.col("start"))
    return k.where(after).drop("start")


def wire_events(replayed: DataFrame) -> DataFrame:
    """Replayed lines as typed wire events: shifted ``timestamp``, ``original_timestamp`` and ``location``."""
    doc = F.col("doc")
    ts = J.strict_integer_field(doc, "$.timestamp")
    lat = J.strict_number_field(doc, "$.lat")
    lon = J.strict_number_field(doc, "$.lon")
    given = lambda name: J.field(doc, f"$.{name}").isNotNull() & ~F.is_variant_null(J.field(doc, f"$.{name}"))
    location = F.when(given("lat") | given("lon"), F.struct(lat.alias("lat"), lon.alias("lon")))
    copied = []
    for f in RECORDED_SCHEMA.fields:
        if f.name in (*WIRE_DROPPED, "timestamp"):
            continue
        path = f"$.{f.name}"
        if f.dataType.typeName() == "long":
            copied.append(J.strict_integer_field(doc, path).alias(f.name))
        elif f.dataType.typeName() == "double":
            copied.append(J.strict_number_field(doc, path).alias(f.name))
        else:
            copied.append(J.text_field(doc, path).alias(f.name))
    return replayed.select(
        "recording",
        "file_name",
        "line_no",
        (ts + F.col("shift_ms")).alias("timestamp"),
        ts.alias("original_timestamp"),
        *copied,
        location.alias("location"),
    )


def wire_messages(replayed: DataFrame, sender: str) -> DataFrame:
    """Replayed lines as JSON wire messages from ``sender``; fields missing from a line stay absent.

    Adds ``message`` and ``routing_key`` (the JSON text of ``remote_addr``, quotes included).
    """
    doc = F.col("doc")
    fields = F.try_variant_get(doc, "$", "map<string,variant>")
    replaced = ("timestamp", "original_timestamp", "location", "remote_addr", *WIRE_DROPPED)
    rest = F.map_filter(fields, lambda k, v: ~k.isin(*replaced))
    ts = J.field(doc, "$.timestamp")
    ts_int = J.strict_integer_field(doc, "$.timestamp")
    shifted = F.when(ts_int.isNotNull(), (ts_int + F.col("shift_ms")).cast("variant")).otherwise(ts)
    lat, lon = J.field(doc, "$.lat"), J.field(doc, "$.lon")
    point_parts = F.map_from_entries(
        F.filter(
            F.array(F.struct(F.lit("lat").alias("k"), lat.alias("v")), F.struct(F.lit("lon").alias("k"), lon.alias("v"))),
            lambda e: e["v"].isNotNull(),
        )
    )
    location = F.when(lat.isNotNull() | lon.isNotNull(), F.parse_json(F.to_json(point_parts)))
    added = F.map_from_entries(
        F.filter(
            F.array(
                F.struct(F.lit("timestamp").alias("k"), shifted.alias("v")),
                F.struct(F.lit("original_timestamp").alias("k"), ts.alias("v")),
                F.struct(F.lit("location").alias("k"), location.alias("v")),
                F.struct(F.lit("remote_addr").alias("k"), F.lit(sender).cast("variant").alias("v")),
            ),
            lambda e: e["v"].isNotNull(),
        )
    )
    message = F.to_json(F.map_concat(rest, added))
    return replayed.withColumn("message", message).withColumn("routing_key", F.to_json(F.lit(sender).cast("variant")))


def recording_files_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per recorded file below `folder`: its lines, unreadable ones, first and last event time and order violations.

    The folder holds one subfolder per recording.  A violation is a counted line that is earlier than the
    recording's counted line before it, also if that one stands in an earlier file.
    """
    lines = read_numbered_lines(spark, folder).withColumn("recording", F.substring_index("file_name", "/", 1))
    documents = with_document(lines)
    timestamp = J.strict_integer_field(F.col("doc"), "$.timestamp").alias("timestamp")
    path = f"{new_work_dir(spark, 'recorded-times')}/times"
    documents.select("recording", "file_name", "line_no", F.col("doc").isNotNull().alias("readable"), timestamp).write.parquet(path)
    times = spark.read.parquet(path)

    counted = times.where("timestamp IS NOT NULL")
    late = order_violations(counted).groupBy("file_name").agg(F.count("*").alias("violations"))
    place = F.when(F.col("timestamp").isNotNull(), F.col("line_no"))
    held = times.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(~F.col("readable")).alias("unreadable"),
        F.min_by("timestamp", place).alias("first_timestamp"),
        F.max_by("timestamp", place).alias("last_timestamp"),
    )
    files = list_files(spark, folder).join(held, "file_name", "left").join(late, "file_name", "left").na.fill(0, ["lines", "unreadable", "violations"])
    return files.select(F.substring_index("file_name", "/", 1).alias("recording"), "file_name", "lines", "unreadable", "first_timestamp", "last_timestamp", "violations")
