"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.session import new_work_dir


def row_id() -> Column:
    """doc_id, or for rows without one an id of 2 ** 62 or more made from the text; equal texts share it."""
    made = F.shiftrightunsigned(F.xxhash64(F.lit("no id"), F.col("text")), 2).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(F.col("doc_id").cast("long"), made)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write the rows once as Parquet in the shared folder and read them from there.

    Later steps then neither repeat the work nor depend on an executor that may be lost.
    """
    path = new_work_dir(frame.sparkSession, name)
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
