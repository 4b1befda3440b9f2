"""JSON and UTF-8 column helpers built on Spark's VARIANT type.

``parse_json`` stops after the first JSON value and ignores whatever follows it, so
``exactly_one_json`` wraps the text as ``[text, h]`` where ``h`` is a hash of the text
itself.  The wrapper only parses back to ``h`` at index 1 when the text holds exactly one
JSON value: trailing content either breaks the parse, closes the array early or shifts
``h`` to a later index, and text cannot contain its own hash.

``parse_json`` refuses objects that repeat a name, which JSON allows.  ``repeated_names`` reads these:
the last value of a name counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space JSON allows around a value.
JSON_SPACE = "[ \\t\\n\\r]*"

NUMBER_KINDS = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


def decode_utf8(binary: Column) -> Column:
    """Bytes decoded as UTF-8, each maximal invalid subsequence replaced by U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def is_utf8(binary: Column) -> Column:
    """True when the bytes are valid UTF-8."""
    return F.is_valid_utf8(binary.cast("string"))


# Without these, from_json takes text that is no JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _last_values(names: Column) -> Column:
    """A map that may repeat keys as a VARIANT object with the last value of each key."""
    last = lambda k: F.element_at(F.filter(F.map_entries(names), lambda e: e["key"] == k), -1)["value"]
    return F.to_variant_object(F.map_from_entries(F.transform(F.array_distinct(F.map_keys(names)), lambda k: F.struct(k.alias("key"), last(k).alias("value")))))


def _repeats(names: Column) -> Column:
    return F.size(names) > F.size(F.array_distinct(F.map_keys(names)))


def repeated_names(text: Column) -> Column:
    """An object that repeats some of its own names as a VARIANT, the last value counting; NULL for any other text.

    Names repeated inside a nested object make the whole text unreadable.
    """
    tag = F.xxhash64(text)
    both = F.from_json(F.concat(F.lit("["), text, F.lit(',{"":'), tag.cast("string"), F.lit("}]")), "array<map<string,variant>>", STRICT_JSON)
    whole = (F.size(both) == 2) & (F.try_variant_get(F.get(both, 1)[""], "$", "bigint") == tag)
    return F.when(whole & _repeats(F.get(both, 0)), _last_values(F.get(both, 0)))


def _repeated_names_in_array(text: Column) -> Column:
    """Like ``repeated_names`` for an array of objects of which some repeat names."""
    tag = F.xxhash64(text)
    both = F.from_json(F.concat(F.lit("["), text, F.lit(',[{"":'), tag.cast("string"), F.lit("}]]")), "array<array<map<string,variant>>>", STRICT_JSON)
    whole = (F.size(both) == 2) & (F.try_variant_get(F.get(F.get(both, 1), 0)[""], "$", "bigint") == tag)
    return F.when(whole & F.exists(F.get(both, 0), _repeats), F.to_variant_object(F.transform(F.get(both, 0), _last_values)))


def exactly_one_json(text: Column) -> Column:
    """The text's single JSON value as VARIANT, or NULL when the text is not exactly one value."""
    tag = F.xxhash64(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), tag.cast("string"), F.lit("]")))
    whole = F.try_variant_get(wrapped, "$[1]", "bigint") == tag
    return F.when(whole, F.variant_get(wrapped, "$[0]", "variant")).when(wrapped.isNull(), F.coalesce(repeated_names(text), _repeated_names_in_array(text)))


def json_object(text: Column) -> Column:
    """The text as a VARIANT when it is exactly one JSON object (white space around it allowed), else NULL."""
    starts_object = F.regexp_like(text, F.lit("^" + JSON_SPACE + "\\{"))
    return F.when(starts_object, exactly_one_json(text))


def with_json_object(df: DataFrame, text: str, out: str, when: Column | None = None) -> DataFrame:
    """Adds ``out``: ``text`` as a VARIANT when it is exactly one JSON object, else NULL.

    Same result as ``json_object`` but the hash and the parse are separate projections, which
    Catalyst keeps apart because each is used twice, so every record is parsed once.
    ``when`` restricts parsing to rows where it holds (``out`` is NULL elsewhere).
    """
    starts_object = F.regexp_like(F.col(text), F.lit("^" + JSON_SPACE + "\\{"))
    guard = starts_object if when is None else (when & starts_object)
    d = df.withColumn("__json_tag", F.when(guard, F.xxhash64(F.col(text))))
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(","), F.col("__json_tag").cast("string"), F.lit("]")))
    d = d.withColumn("__json_wrapped", F.when(F.col("__json_tag").isNotNull(), wrapped))
    whole = F.try_variant_get(F.col("__json_wrapped"), "$[1]", "bigint") == F.col("__json_tag")
    refused = F.col("__json_tag").isNotNull() & F.col("__json_wrapped").isNull()
    d = d.withColumn(out, F.when(whole, F.variant_get(F.col("__json_wrapped"), "$[0]", "variant")).when(refused, repeated_names(F.col(text))))
    return d.drop("__json_tag", "__json_wrapped")


def keep_present(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is not NULL.

    The filter is expressed as a generator (one row out for a value, none for NULL): a plain
    ``where`` would be pushed below the projection that computes ``col`` and repeat that
    (expensive) computation inside the filter.
    """
    tmp = "__present_" + col
    d = df.withColumnRenamed(col, tmp)
    others = [c for c in d.columns if c != tmp]
    one = F.when(F.col(tmp).isNotNull(), F.array(F.col(tmp))).otherwise(F.array())
    return d.select(*others, F.explode(one).alias(col))


def kind(value: Column) -> Column:
    """Type name of a VARIANT value (``BIGINT``, ``DECIMAL(p,s)``, ``STRING``, ``OBJECT<...>``, ``VOID``...)."""
    return F.schema_of_variant(value)


def field(doc: Column, path: str) -> Column:
    """A field of a VARIANT document as VARIANT (NULL when missing)."""
    return F.try_variant_get(doc, path, "variant")


def is_number_kind(k: Column) -> Column:
    return k.isin(*NUMBER_KINDS) | k.startswith("DECIMAL")


def text_field(doc: Column, path: str) -> Column:
    """A JSON string field, NULL when missing or not a string."""
    value = field(doc, path)
    return F.when(kind(value) == "STRING", F.variant_get(value, "$", "string"))


def number_field(doc: Column, path: str, sql_type: str = "double") -> Column:
    """A numeric field read leniently: JSON numbers, and numbers written as JSON text.

    NULL when missing, null, of another JSON type or out of range for ``sql_type``.  Text that names
    no finite number is no number; text such as ``"1500.0"`` is one for integer types too.
    """
    value = field(doc, path)
    k = kind(value)
    text = F.try_variant_get(value, "$", "string")
    if sql_type == "double":
        number = text.try_cast("double")
        from_text = F.when(F.abs(number) < F.lit(float("inf")), number)
    else:
        from_text = text.try_cast("decimal(38,9)").try_cast(sql_type)
    return F.when(is_number_kind(k), F.try_variant_get(value, "$", sql_type)).when(k == "STRING", from_text)


def is_object(value: Column) -> Column:
    """True when a VARIANT value is a JSON object."""
    return kind(value).startswith("OBJECT")


def strict_integer_field(doc: Column, path: str) -> Column:
    """A field that must be a JSON integer fitting a bigint; anything else is NULL."""
    value = field(doc, path)
    return F.when(kind(value) == "BIGINT", F.variant_get(value, "$", "bigint"))


def strict_number_field(doc: Column, path: str) -> Column:
    """A field that must be a JSON number (integer or not); read as double; anything else is NULL."""
    value = field(doc, path)
    return F.when(is_number_kind(kind(value)), F.try_variant_get(value, "$", "double"))


def json_text(value: Column) -> Column:
    """JSON text of a VARIANT value; a missing value gives the text ``null``."""
    return F.coalesce(F.to_json(value), F.lit("null"))
