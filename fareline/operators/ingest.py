"""Gateway ingest: request bodies split into messages, stamped, keyed, or rejected whole.

A body that is one JSON object gives one message at position 0; a JSON array gives one
message per element, in order (an empty array gives none).  Anything else -- text that does
not parse, another JSON value, an array with a non-object element -- is rejected whole, and
none of its elements become messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions import jsonfields as J

# Field the gateway keys messages on unless told otherwise.
DEFAULT_ROUTING_FIELD = "remote_addr"


def with_body_elements(posts: DataFrame) -> DataFrame:
    """Adds ``elements`` (array of VARIANT messages) and ``accepted`` (whether the body is ingestible)."""
    value = F.col("__value")
    as_array = F.try_variant_get(value, "$", "array<variant>")
    is_object = F.try_variant_get(value, "$", "map<string,variant>").isNotNull()
    elements = F.when(is_object, F.array(value)).when(as_array.isNotNull(), as_array)
    all_objects = F.forall(elements, lambda e: F.try_variant_get(e, "$", "map<string,variant>").isNotNull())
    accepted = elements.isNotNull() & all_objects
    d = posts.withColumn("__value", J.exactly_one_json(F.col("body")))
    d = d.withColumn("elements", F.when(accepted, elements))
    return d.withColumn("accepted", F.col("elements").isNotNull()).drop("__value")


def explode_payloads(posts: DataFrame) -> DataFrame:
    """``post_id, position, element`` (VARIANT) for every message of an accepted body."""
    d = with_body_elements(posts).where(F.col("accepted"))
    return d.select("post_id", "remote_addr", F.posexplode("elements").alias("position", "element"))


def _numbers_as_written(body: Column, field: str) -> Column:
    """For each message of a body, the number in ``field`` as it is written there, such as ``1.0`` or ``1e2``.

    A parsed number has lost its form, so the body is parsed with these numbers in quotes.  NULL for
    bodies that hold none.
    """
    number = rf'("\Q{field}\E"[ \t\n\r]*:[ \t\n\r]*)(-?[0-9][0-9.eE+-]*)'
    quoted = F.when(body.rlike(number), F.try_parse_json(F.regexp_replace(body, number, '$1"$2"')))
    messages = F.coalesce(F.try_variant_get(quoted, "$", "array<variant>"), F.array(quoted))
    return F.transform(messages, lambda m: F.try_variant_get(m, f"$.{field}", "string"))


def explode_keyed_payloads(posts: DataFrame, field: str) -> DataFrame:
    """Like ``explode_payloads``, with ``routing_key``: the JSON text of the message's routing field.

    Strings keep their quotes, numbers their form; a missing field gives ``null``.
    """
    d = with_body_elements(posts).where(F.col("accepted")).withColumn("__numbers", _numbers_as_written(F.col("body"), field))
    e = d.select("post_id", "remote_addr", "__numbers", F.posexplode("elements").alias("position", "element"))
    value = J.field(F.col("element"), f"$.{field}")
    written = F.when(J.is_number_kind(J.kind(value)), F.get("__numbers", F.col("position")))
    return e.withColumn("routing_key", F.coalesce(written, J.json_text(value))).drop("__numbers")


def payload_rejects(posts: DataFrame) -> DataFrame:
    """Posts whose body is rejected, all columns unchanged."""
    cols = posts.columns
    return with_body_elements(posts).where(~F.col("accepted")).select(*cols)


def stamp_sender(element: Column, sender: Column) -> Column:
    """The message with ``remote_addr`` set to ``sender``, replacing any value; other fields unchanged."""
    fields = F.try_variant_get(element, "$", "map<string,variant>")
    kept = F.map_filter(fields, lambda k, v: k != F.lit("remote_addr"))
    return F.map_concat(kept, F.create_map(F.lit("remote_addr"), sender.cast("variant")))


def ingest(posts: DataFrame, routing_field: str = DEFAULT_ROUTING_FIELD) -> DataFrame:
    """``post_id, position, routing_key, message`` for every message of every accepted post."""
    if routing_field == "remote_addr":  # the stamped address, not what the message said
        e = explode_payloads(posts).withColumn("routing_key", J.json_text(F.col("remote_addr").cast("variant")))
    else:
        e = explode_keyed_payloads(posts, routing_field)
    message = F.to_json(stamp_sender(F.col("element"), F.col("remote_addr")))
    return e.select("post_id", F.col("position").cast("int").alias("position"), "routing_key", message.alias("message"))
