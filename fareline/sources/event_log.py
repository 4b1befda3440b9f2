"""The keyed event log: decoding payload bytes and reading them as typed trip events.

Every record carries ``log_offset`` (unique, rising in append order) and a UTF-8 JSON
``payload``.  A record is *readable* when its bytes are valid UTF-8 and the text is exactly
one JSON object.  Fields are read by exact name; unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions import jsonfields as J

EVENT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_offset", T.LongType(), False),
        T.StructField("segment", T.IntegerType(), False),
        T.StructField("routing_key", T.StringType(), False),
        T.StructField("appended_at", T.TimestampType(), False),
        T.StructField("payload", T.BinaryType(), False),
    ]
)

# Numeric fields of a typed trip event and their Spark types.
AMOUNT_FIELDS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
)
CODE_FIELDS = ("VendorID", "passenger_count", "RateCodeID", "payment_type")


def decoded(log: DataFrame) -> DataFrame:
    """Adds ``text`` (payload as UTF-8, invalid bytes replaced) and ``valid`` (no replacement needed)."""
    return log.withColumn("valid", J.is_utf8(F.col("payload"))).withColumn("text", J.decode_utf8(F.col("payload")))


def with_document(log: DataFrame) -> DataFrame:
    """Adds ``doc``: the payload as a VARIANT object, NULL unless the record is readable."""
    return J.with_json_object(decoded(log), "text", "doc", when=F.col("valid"))


def readable(log: DataFrame) -> DataFrame:
    """Only the readable records, with their ``doc``."""
    return J.keep_present(with_document(log), "doc")


def rejects(log: DataFrame) -> DataFrame:
    """Records that cannot be read as one JSON event: reason ``encoding`` or ``syntax``."""
    d = with_document(log)
    reason = F.when(~F.col("valid"), F.lit("encoding")).when(F.col("doc").isNull(), F.lit("syntax"))
    return d.select("log_offset", reason.alias("reason")).where(F.col("reason").isNotNull())


def event_time(doc: Column) -> Column:
    """``timestamp`` in epoch ms; missing or null reads 0, a number written as text counts."""
    return F.coalesce(J.number_field(doc, "$.timestamp", "bigint"), F.lit(0).cast("long"))


def location_point(doc: Column) -> tuple[Column, Column]:
    """``location.lat`` and ``location.lon`` when they are JSON numbers, else NULL."""
    return J.strict_number_field(doc, "$.location.lat"), J.strict_number_field(doc, "$.location.lon")


def typed_events(readable_log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Readable records as typed trip events (numbers missing or null read 0).

    ``keep`` names extra input columns to carry through, such as ``doc``.
    """
    doc = F.col("doc")

    def num(name: str, sql_type: str = "double") -> Column:
        return F.coalesce(J.number_field(doc, f"$.{name}", sql_type), F.lit(0).cast(sql_type)).alias(name)

    loc = J.field(doc, "$.location")
    location = F.when(
        loc.isNotNull() & ~F.is_variant_null(loc),
        F.struct(
            F.coalesce(J.number_field(doc, "$.location.lat"), F.lit(0.0)).alias("lat"),
            F.coalesce(J.number_field(doc, "$.location.lon"), F.lit(0.0)).alias("lon"),
        ),
    )
    return readable_log.select(
        "log_offset",
        J.text_field(doc, "$.event_type").alias("event_type"),
        J.text_field(doc, "$.trip_id").alias("trip_id"),
        num("trip_fraction"),
        num("trip_duration_minutes"),
        num("VendorID", "int"),
        num("timestamp", "bigint"),
        num("passenger_count", "int"),
        num("trip_distance"),
        location.alias("location"),
        num("RateCodeID", "int"),
        J.text_field(doc, "$.store_and_fwd_flag").alias("store_and_fwd_flag"),
        num("payment_type", "int"),
        *[num(a) for a in AMOUNT_FIELDS],
        *keep,
    )


# Whole millionths.  Differences and sums of amounts are exact in this type and cannot wrap.
MICROS = "decimal(38,0)"
# Sums of many amounts up to this one still fit.
LARGEST_AMOUNT = 1e24


def micros(value: Column) -> Column:
    """An amount rounded to the nearest millionth, as a whole number of millionths.

    Amounts beyond ``LARGEST_AMOUNT`` count as that amount.
    """
    bounded = F.greatest(F.least(value, F.lit(LARGEST_AMOUNT)), F.lit(-LARGEST_AMOUNT))
    return F.when(value.isNotNull(), F.round(bounded * F.lit(1_000_000)).cast(MICROS))


# Running totals that the tip statistics need: column of whole millionths, event field.
TIP_TOTALS = {"tip_micros": "tip_amount", "total_micros": "total_amount"}


def metered_records(log: DataFrame, event_filter: Column | None = None, totals: dict[str, str] = TIP_TOTALS, more: tuple[Column, ...] = ()) -> DataFrame:
    """Readable records with a string ``trip_id``, reduced to what the delta jobs need.

    Columns: ``log_offset, trip_id, timestamp`` and those of ``totals``, by default ``tip_micros,
    total_micros``, as whole millionths (missing or null reads 0).  ``event_filter`` is a
    predicate over the typed event columns, applied before any delta is taken.  ``more`` are further
    columns, as expressions over ``doc``.
    """
    doc = F.col("doc")
    r = readable(log)
    if event_filter is not None:
        r = typed_events(r, keep=("doc",)).where(event_filter)
    out = r.select(
        "log_offset",
        J.text_field(doc, "$.trip_id").alias("trip_id"),
        event_time(doc).alias("timestamp"),
        *[F.coalesce(micros(J.number_field(doc, f"$.{name}")), F.lit(0).cast(MICROS)).alias(column) for column, name in totals.items()],
        *more,
    )
    return out.where(F.col("trip_id").isNotNull())
