"""Exact medians per group that never gather a group in one task.

Equal values are counted together first.  A group that still has many distinct values is narrowed: cut
points close to its quantiles divide its range, the rows between them are counted, and only the range that
holds the middle is kept.  What is left of every group is then small enough to be ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.session import new_work_dir

MOST_VALUES = 100_000  # distinct values of one group that a task may rank
CUTS = 64


def _written(frame: DataFrame) -> DataFrame:
    path = new_work_dir(frame.sparkSession, "medians")
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _holds_rank(order: str, rows: str, group: Sequence[str]) -> tuple[Column, Column]:
    """Whether a row, taken in order within its group, covers the wanted rank, and how many rows lie before it."""
    before = F.sum(rows).over(Window.partitionBy(*group).orderBy(order)) - F.col(rows)
    return F.col("rank").between(before + 1, before + F.col(rows)), before


def _narrowed(values: DataFrame, group: Sequence[str]) -> DataFrame:
    """Of each group, the values of the range that holds the wanted rank; `rank` then counts from its start."""
    cuts = values.groupBy(*group).agg(F.percentile_approx("value", [i / CUTS for i in range(1, CUTS)], CUTS * 100).alias("cuts"))
    inside = values.join(cuts, list(group)).withColumn("range", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts")
    ranges = inside.groupBy(*group, "rank", "range").agg(F.sum("n").alias("rows"))
    holds, before = _holds_rank("range", "rows", group)
    ranges = ranges.withColumns({"holds": holds, "before": before}).where("holds").select(*group, "range", "before")
    return inside.join(ranges, [*group, "range"]).select(*group, "value", "n", (F.col("rank") - F.col("before")).alias("rank"))


def exact_median(rows: DataFrame, keys: Sequence[str], value: str, name: str, most_values: int = MOST_VALUES) -> DataFrame:
    """The median of `value` per group, as a double: the middle value, or the mean of the two middle ones.

    Keys must not be null.  Null values are left out; a group with no other value has no row.
    """
    counted = _written(rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("value")).agg(F.count("*").alias("n")))
    middles = F.expr("explode(array(struct(0 AS half, (sum(n) + 1) div 2 AS rank), struct(1 AS half, sum(n) div 2 + 1 AS rank)))")
    ranks = counted.groupBy(*keys).agg(middles.alias("middle")).select(*keys, "middle.*")
    group, found = [*keys, "half"], None
    left = counted.join(ranks, list(keys))
    while True:
        left = _written(left)
        large = _written(left.groupBy(*group).agg(F.count("*").alias("values")).where(F.col("values") > most_values).select(*group))
        small = left.join(large, group, "left_anti").withColumn("holds", _holds_rank("value", "n", group)[0])
        picked = small.where("holds").select(*group, "value")
        found = picked if found is None else found.unionByName(picked)
        if large.isEmpty():
            return found.groupBy(*keys).agg(((F.min("value") + F.max("value")) / 2).cast("double").alias(name))
        left = _narrowed(left.join(large, group, "left_semi"), group)
