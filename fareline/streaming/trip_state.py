"""Per-trip running totals to increments, as a stateful streaming operator.

State per trip is the last record's (tip, total) in whole millionths; it is kept in the
checkpointed state store and never cleared, so a trip's next record is always compared
with what arrived before it.  Within a micro-batch a trip's records are ordered by
``log_offset``.  A micro-batch bounds how many records one trip can bring at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

AMOUNT = T.DecimalType(38, 0)
DELTA_SCHEMA = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("tip_delta_micros", AMOUNT),
        T.StructField("total_delta_micros", AMOUNT),
    ]
)
STATE_SCHEMA = T.StructType([T.StructField("tip_micros", AMOUNT), T.StructField("total_micros", AMOUNT)])


def _trip_deltas(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    frames = list(batches)
    rows = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
    offsets = rows["log_offset"].to_numpy(dtype=np.int64)
    order = None
    if len(offsets) > 1 and not bool((offsets[1:] > offsets[:-1]).all()):
        order = np.argsort(offsets, kind="stable")
        offsets = offsets[order]
    tip = rows["tip_micros"].to_numpy()
    total = rows["total_micros"].to_numpy()
    ts = rows["timestamp"].to_numpy(dtype=np.int64)
    if order is not None:
        tip, total, ts = tip[order], total[order], ts[order]
    prev_tip, prev_total = state.get if state.exists else (Decimal(0), Decimal(0))
    with localcontext(prec=38):
        tip_delta = np.diff(tip, prepend=prev_tip)
        total_delta = np.diff(total, prepend=prev_total)
    state.update((tip[-1], total[-1]))
    yield pd.DataFrame(
        {
            "log_offset": offsets,
            "trip_id": np.full(len(offsets), key[0], dtype=object),
            "timestamp": ts,
            "tip_delta_micros": tip_delta,
            "total_delta_micros": total_delta,
        }
    )


def trip_delta_stream(records: DataFrame) -> DataFrame:
    """``log_offset, trip_id, timestamp, tip_delta_micros, total_delta_micros`` per kept record, in append mode."""
    cols = records.select("log_offset", "trip_id", "timestamp", "tip_micros", "total_micros")
    return cols.groupBy("trip_id").applyInPandasWithState(
        _trip_deltas, DELTA_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
