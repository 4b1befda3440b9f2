"""The default stream job: copy every log record, unchanged, into the raw serving table.

``raw`` is the payload as text (invalid UTF-8 replaced), and the columns the dashboards
query are typed next to it.  A number written as JSON text counts as its value; a field that
is missing, null, of another type or out of range for its column is NULL, and so are all
typed columns when ``raw`` is not one JSON object.  The file sink and the checkpoint make
the copy exactly-once across restarts; the table is partitioned by event date so that
dashboard time ranges prune files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fareline.functions import jsonfields as J
from fareline.sources.event_log import decoded
from fareline.streaming.source import read_log_stream

RAW_SCHEMA = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("raw", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("remote_addr", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("original_timestamp", T.TimestampType()),
        T.StructField(
            "location", T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])
        ),
        T.StructField("passenger_count", T.ByteType()),
        T.StructField("total_amount", T.FloatType()),
        T.StructField("trip_distance", T.FloatType()),
        T.StructField("trip_duration_minutes", T.FloatType()),
        T.StructField("trip_fraction", T.FloatType()),
    ]
)
MOST_MILLIS = (2**63 - 1) // 1000
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]


def _float(doc: Column, name: str) -> Column:
    v = J.number_field(doc, f"$.{name}", "double")
    # Values beyond the float range do not fit the column.
    return F.when(F.abs(v) <= F.lit(3.4028234663852886e38), v.cast("float")).alias(name)


def _instant(doc: Column, name: str) -> Column:
    ms = J.number_field(doc, f"$.{name}", "bigint")
    # Timestamps are held in microseconds, so larger values do not fit the column.
    return F.when(ms.between(-MOST_MILLIS, MOST_MILLIS), F.timestamp_millis(ms)).alias(name)


def raw_rows(log: DataFrame) -> DataFrame:
    """Log records as raw serving rows (works on batch and streaming DataFrames)."""
    d = J.with_json_object(decoded(log), "text", "doc")
    doc = F.col("doc")
    loc = J.field(doc, "$.location")
    location = F.when(
        J.is_object(loc),
        F.struct(J.number_field(doc, "$.location.lat").alias("lat"), J.number_field(doc, "$.location.lon").alias("lon")),
    )
    return d.select(
        "log_offset",
        F.col("text").alias("raw"),
        J.text_field(doc, "$.event_type").alias("event_type"),
        J.text_field(doc, "$.trip_id").alias("trip_id"),
        J.text_field(doc, "$.remote_addr").alias("remote_addr"),
        _instant(doc, "timestamp"),
        _instant(doc, "original_timestamp"),
        location.alias("location"),
        J.number_field(doc, "$.passenger_count", "tinyint").alias("passenger_count"),
        _float(doc, "total_amount"),
        _float(doc, "trip_distance"),
        _float(doc, "trip_duration_minutes"),
        _float(doc, "trip_fraction"),
    )


def ensure_raw_table(spark: SparkSession, path: str) -> None:
    """Create the raw table with its declared columns if it does not exist yet."""
    try:
        spark.read.parquet(path).limit(0).collect()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        empty = spark.createDataFrame([], RAW_SCHEMA).withColumn("event_date", F.to_date("timestamp"))
        empty.write.mode("append").partitionBy("event_date").parquet(path)


def start_raw_archive(
    spark: SparkSession,
    log_path: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    rebalance: int | None = None,
) -> StreamingQuery:
    """Start copying the log at ``log_path`` into the raw table at ``table_path`` (append only)."""
    ensure_raw_table(spark, table_path)
    rows = raw_rows(read_log_stream(spark, log_path, rebalance=rebalance)).withColumn("event_date", F.to_date("timestamp"))
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("event_date")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(table_path)


def read_raw_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*RAW_COLUMNS)
