"""Order-dependent computations (previous row, ordinal, running maximum) that survive hot keys.

A window partitioned only by a key puts every row of that key into one task, so a key that
holds a third of the data would stall the job.  These helpers split each key's rows into
*blocks*: a block column must never decrease along the order within a key (for example an
hour of event time, or a range of line numbers).  Rows are windowed per ``(key, block)``;
a small per-block summary carries what a block needs from the blocks before it, and is
joined back on ``(key, block)``.  The summary has one row per non-empty block, so its size
is bounded by the block layout rather than by how hot a key is.

The rows are read twice (windowed, and summarised).  Column pruning gives the two reads
different exchanges, so Spark would compute the input twice; with ``materialize`` (the
default) the input is checkpointed once to the shared folder first, which also cuts its
lineage.  Pass ``materialize=False`` when the input is itself a cheap table read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.session import new_work_dir, shared_dir


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _with_block(df: DataFrame, block: Column, materialize: bool) -> DataFrame:
    d = df.withColumn("__block", block)
    if not materialize:
        return d
    shared_dir(df.sparkSession)
    return d.checkpoint(eager=True)


def with_split_blocks(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column, rows: int, name: str) -> DataFrame:
    """Adds ``name``: the block, cut further where one key has many more than ``rows`` rows in it.

    One row in ``rows`` is drawn by a hash of its order columns.  Where a key's block yields several of these, they are
    the bounds at which it is cut, so rows that share a moment are split too.  ``df`` is read twice.
    """
    d = df.withColumn("__coarse", block)
    place = F.struct(*_cols(order))
    drawn = d.where(F.pmod(F.xxhash64(*_cols(order)), F.lit(rows)) == 0)
    bounds = drawn.groupBy(*keys, "__coarse").agg(F.collect_list(place).alias("__bounds")).where(F.size("__bounds") > 1)
    # Stored, so that Spark knows its size: mostly it is empty or tiny, and the join then needs no shuffle.
    path = new_work_dir(df.sparkSession, "block-bounds")
    bounds.write.mode("overwrite").parquet(path)
    d = d.join(df.sparkSession.read.schema(bounds.schema).parquet(path), [*keys, "__coarse"], "left")
    cut = F.coalesce(F.size(F.filter("__bounds", lambda b: b <= place)), F.lit(0))
    cut = F.when(F.col("__bounds").isNull(), F.lit(0)).otherwise(cut)
    return d.withColumn(name, F.struct(F.col("__coarse"), cut.alias("cut"))).drop("__coarse", "__bounds")


def previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    values: Sequence[str],
    prefix: str = "prev_",
    materialize: bool = True,
) -> DataFrame:
    """Adds ``prev_<v>`` for each value: the value on the previous row of the same key in ``order``.

    NULL on a key's first row.  ``order`` must be unique within a key.
    """
    blk = "__block"
    d = _with_block(df, block, materialize)
    part = [*keys, blk]
    w = Window.partitionBy(*part).orderBy(*_cols(order))
    for v in values:
        d = d.withColumn(prefix + v, F.lag(v).over(w))
    d = d.withColumn("__first", F.row_number().over(w) == 1)

    # Last row of every block, then the last row of the previous non-empty block of the key.
    last = F.max_by(F.struct(*_cols(values)), F.struct(*_cols(order)))
    summary = d.groupBy(*part).agg(last.alias("__last"))
    wb = Window.partitionBy(*keys).orderBy(blk)
    summary = summary.select(*part, F.lag("__last").over(wb).alias("__carry"))

    d = d.join(summary, part, "left")
    for v in values:
        d = d.withColumn(prefix + v, F.when(F.col("__first"), F.col("__carry." + v)).otherwise(F.col(prefix + v)))
    return d.drop(blk, "__first", "__carry")


def ordinal(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    name: str = "ordinal",
    materialize: bool = True,
) -> DataFrame:
    """Adds ``name``: the 0-based position of each row within its key in ``order``."""
    blk = "__block"
    d = _with_block(df, block, materialize)
    part = [*keys, blk]
    w = Window.partitionBy(*part).orderBy(*_cols(order))
    d = d.withColumn("__local", F.row_number().over(w) - 1)
    sizes = d.groupBy(*part).agg(F.count(F.lit(1)).alias("__n"))
    wb = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*part, F.coalesce(F.sum("__n").over(wb), F.lit(0)).alias("__before"))
    d = d.join(sizes, part, "left")
    return d.withColumn(name, (F.col("__before") + F.col("__local")).cast("long")).drop(blk, "__local", "__before")


def prior_maximum(
    df: DataFrame,
    order: str,
    value: str,
    block: Column,
    name: str = "prior_max",
    materialize: bool = True,
) -> DataFrame:
    """Adds ``name``: the largest ``value`` over all rows strictly earlier in ``order`` (NULL for the first).

    A running maximum over the whole table in one order.  Blocks split the table; each block's
    maximum is summarised and an exclusive running maximum over the block summaries is joined
    back, so no task ever holds more than one block.
    """
    blk = "__block"
    d = _with_block(df, block, materialize)
    w = Window.partitionBy(blk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("__inside", F.max(value).over(w))
    # One summary row per block; the running maximum over them is a small, single-partition window.
    summary = d.groupBy(blk).agg(F.max(value).alias("__blockmax"))
    wb = Window.orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(blk, F.max("__blockmax").over(wb).alias("__before"))
    d = d.join(summary, blk, "left")
    return d.withColumn(name, F.greatest(F.col("__before"), F.col("__inside"))).drop(blk, "__inside", "__before")


def running_total(df: DataFrame, order: str, value: str, block: Column, name: str = "total", materialize: bool = True) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over all rows up to and including this one in ``order``.

    A running sum over the whole table in one order, split into blocks as in ``prior_maximum``.
    """
    blk = "__block"
    d = _with_block(df, block, materialize)
    d = d.withColumn("__inside", F.sum(value).over(Window.partitionBy(blk).orderBy(order)))
    summary = d.groupBy(blk).agg(F.sum(value).alias("__sum"))
    before = F.sum("__sum").over(Window.orderBy(blk).rowsBetween(Window.unboundedPreceding, -1))
    d = d.join(summary.select(blk, F.coalesce(before, F.lit(0)).alias("__before")), blk)
    return d.withColumn(name, F.col("__before") + F.col("__inside")).drop(blk, "__inside", "__before")


def global_position(df: DataFrame, order: Sequence[str], partitions: int, name: str = "position") -> DataFrame:
    """Range-partitions ``df`` by ``order`` and adds ``name``: the 1-based rank in that order.

    ``order`` must be unique.  Range partitioning samples the data, so a hot value is split
    across partitions; each partition is sorted and numbered locally, and the row counts of
    earlier partitions (one small row per partition) are added.  The result stays range
    partitioned and sorted, ready to be written as ordered files.

    The numbered rows are checkpointed to the shared checkpoint folder, so the partition
    counts and the rows come from the same materialisation (column pruning would otherwise
    give the count its own, separately sampled exchange) and the lineage is cut.
    """
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *_cols(order)).sortWithinPartitions(*_cols(order))
    ranged = ranged.withColumn("__mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    ranged = ranged.withColumn("__part", F.shiftright(F.col("__mid"), 33)).withColumn(
        "__local", F.col("__mid").bitwiseAND((1 << 33) - 1)
    )
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a size bound fixed by ``partitions``, so broadcasting it is safe.
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    out = ranged.join(F.broadcast(offsets), "__part", "left")
    return out.withColumn(name, (F.col("__before") + F.col("__local") + 1).cast("long")).drop(
        "__mid", "__part", "__local", "__before"
    )
