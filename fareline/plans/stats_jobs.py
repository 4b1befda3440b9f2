"""Jobs over the statistics table's write log (table ``tip_stats_writes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.operators import stats_table as ST
from fareline.sources.tables import read_table


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.current(read_table(spark, tables_dir, "tip_stats_writes"))


def stats_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current statistics table: one row per window end, the newest write."""
    return _current(spark, tables_dir)


def encode_stats_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON document sent to the statistics store for each current window."""
    return ST.documents(_current(spark, tables_dir))


def tip_percent_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard: hourly average of the stored per-window tip percentages."""
    return ST.chart_series(_current(spark, tables_dir))
