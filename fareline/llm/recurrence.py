"""Which keys of one batch of documents also occur in other batches.

Documents are dealt into batches that fit one task.  A batch hands in each of its distinct 64-bit
keys once, packed into one row per bucket of the key space; a bucket merges what all batches handed
in and answers each batch with the keys it shares with others.  A key held by a third of all
documents so costs one entry per batch, not one per document, and no task holds more than a batch
or a bucket.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 8 << 20

PACKED = "bucket long, batch long, keys binary, vals binary"
ANSWER = "batch long, keys binary, vals binary"


def with_batches(docs: DataFrame, key: Column, text: str = "text", batch_bytes: int = BATCH_BYTES) -> tuple[DataFrame, int]:
    """Add a column `batch`, the same for equal keys, so that a batch has about batch_bytes of text."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = total // batch_bytes + 1
    return docs.withColumn("batch", F.pmod(F.xxhash64(key), F.lit(n))), n


def packed(batch: int, keys: np.ndarray, vals: np.ndarray, buckets: int) -> pa.Table:
    """One row per bucket; keys are sorted, distinct and uniform over 64 bits."""
    edges = np.array([((i << 64) + buckets - 1) // buckets for i in range(buckets)], dtype=np.uint64)
    cuts = np.append(np.searchsorted(keys, edges), len(keys))
    full = np.flatnonzero(np.diff(cuts))
    return pa.table(
        {
            "bucket": pa.array(full, pa.int64()),
            "batch": pa.array(np.full(len(full), batch), pa.int64()),
            "keys": pa.array([keys[cuts[i] : cuts[i + 1]].tobytes() for i in full], pa.binary()),
            "vals": pa.array([vals[cuts[i] : cuts[i + 1]].tobytes() for i in full], pa.binary()),
        }
    )


def unpacked(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The keys, sorted, and their values, of all rows of a table of packed rows."""
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), dtype=np.uint64)
    vals = np.frombuffer(b"".join(table["vals"].to_pylist()), dtype=kind)
    order = np.argsort(keys, kind="stable")
    return keys[order], vals[order] if len(vals) else vals


def shared_keys(handed_in: DataFrame, merge: np.ufunc | None = None, kind: type = np.int64, wanted: Callable = lambda batches, vals: batches > 1) -> DataFrame:
    """Answer each batch with its keys that are wanted, with their merged value over all batches.

    merge: np.add or np.minimum for the values, None if there are none.  wanted: picks keys by the
    number of batches that hold them and by their merged values.
    """

    def answer(table: pa.Table) -> pa.Table:
        blobs = table["keys"].to_pylist()
        sizes = np.array([len(b) // 8 for b in blobs])
        keys = np.frombuffer(b"".join(blobs), dtype=np.uint64)
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        heads = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
        batches = np.diff(np.append(heads, len(ranked)))
        vals = None
        if merge is not None:
            vals = merge.reduceat(np.frombuffer(b"".join(table["vals"].to_pylist()), dtype=kind)[order], heads)
        keep = wanted(batches, vals)
        chosen = np.zeros(len(keys), dtype=bool)
        chosen[order] = np.repeat(keep, batches)
        merged = None
        if vals is not None:
            merged = np.empty(len(keys), dtype=kind)
            merged[order] = np.repeat(vals, batches)
        rows, at = [], 0
        for batch, size in zip(table["batch"].to_pylist(), sizes):
            mine = at + np.flatnonzero(chosen[at : at + size])
            at += size
            if len(mine):
                rows.append((batch, keys[mine].tobytes(), b"" if merged is None else merged[mine].tobytes()))
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.binary())], names=["batch", "keys", "vals"])

    return handed_in.groupBy("bucket").applyInArrow(answer, ANSWER)


def member(values: np.ndarray, ranked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is among the ranked ones, and where."""
    if not len(ranked):
        return np.zeros(len(values), dtype=bool), np.zeros(len(values), dtype=np.int64)
    at = np.minimum(np.searchsorted(ranked, values), len(ranked) - 1)
    return ranked[at] == values, at
