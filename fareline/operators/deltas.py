"""Per-trip running totals turned into increments.

Amounts on an event are running totals for its trip, so they must be differenced per trip
before they can be summed across trips.  Amounts are whole millionths (``*_micros``), which
keeps every sum exact whatever order Spark adds them in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.ordered import previous_values, with_split_blocks
from fareline.session import shared_dir
from fareline.sources.event_log import MICROS

# Rows of one trip are split into blocks of this much event time, and these where a trip has many more
# rows than BLOCK_ROWS in one, so that a trip id that holds a large share of the data spreads over many tasks.
DELTA_BLOCK_MS = 3_600_000
BLOCK_ROWS = 100_000


def trip_deltas(
    records: DataFrame,
    trip_col: str = "trip_id",
    time_col: str = "timestamp",
    tie_col: str = "log_offset",
    values: tuple[str, ...] = ("tip_micros", "total_micros"),
    block_ms: int = DELTA_BLOCK_MS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Adds ``<value>_delta`` = value minus the trip's previous value in (time, tie) order, 0 before the first.

    One row out per row in.  Negative deltas are kept; a trip's deltas add up to its last value.
    """
    shared_dir(records.sparkSession)
    order = [time_col, tie_col]
    hour = F.floor(F.col(time_col) / F.lit(block_ms)).cast("long")
    d = with_split_blocks(records.checkpoint(eager=True), [trip_col], order, hour, block_rows, "__cut")
    d = previous_values(d, [trip_col], order, F.col("__cut"), list(values), materialize=False).drop("__cut")
    for v in values:
        before = F.coalesce(F.col("prev_" + v), F.lit(0).cast(MICROS))
        d = d.withColumn(v.replace("_micros", "") + "_delta_micros", (F.col(v) - before).cast(MICROS))
    return d.drop(*["prev_" + v for v in values])
