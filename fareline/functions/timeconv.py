"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset the trip files' wall clock is shifted by: five hours, with no daylight saving.
EST_OFFSET_MS = 5 * 60 * 60 * 1000

# Dropoff cutoff of the recorded trips: 2015-03-03 00:00 at UTC-5, in epoch milliseconds.
DROPOFF_CUTOFF_MS = 1425358800000



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock_to_epoch_ms(ts_ntz: Column, offset_ms: int = EST_OFFSET_MS) -> Column:
    """Whole seconds of a zone-less wall clock read as UTC, in ms, plus a fixed offset."""
    seconds = F.timestamp_diff("SECOND", _epoch_ntz(), ts_ntz)
    # timestamp_diff truncates towards zero; step back for fractional times before 1970.
    whole = F.when(F.timestamp_add("SECOND", seconds, _epoch_ntz()) > ts_ntz, seconds - 1).otherwise(seconds)
    return whole * 1000 + F.lit(offset_ms)


def epoch_ms_to_ntz(ms: Column) -> Column:
    """Epoch milliseconds as a zone-less UTC wall clock."""
    return F.timestamp_add("MILLISECOND", ms, _epoch_ntz())


def utc_text(ms: Column) -> Column:
    """Epoch milliseconds formatted as UTC ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(epoch_ms_to_ntz(ms), "yyyy-MM-dd HH:mm:ss")


def window_end(ms: Column, width_ms: int) -> Column:
    """End of the epoch-aligned, half-open window of ``width_ms`` that holds ``ms``."""
    return (F.floor(ms / F.lit(width_ms)) + 1).cast("long") * F.lit(width_ms)


def bucket_start(ms: Column, width_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_ms`` that holds ``ms``."""
    return F.floor(ms / F.lit(width_ms)).cast("long") * F.lit(width_ms)
