"""Find personal data: patterns propose spans, checksums confirm them, nearby words move the score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.spans import in_order, matches

BASE = ("email", "ip", "card", "phone")

_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
    "local_phone": r"(?<![0-9])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
}

# For each kind: the score of a confirmed pattern, and the words before it that add CONTEXT.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.4}
WORDS = {
    "email": "mail|contact|write",
    "ip": "address|host|server|client",
    "card": "card|visa|credit|carte|karte|tarjeta",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|account|konto|compte|cuenta",
    "local_phone": "phone|call|tel|mobile|fax",
}
CONTEXT = 0.2
LEAST_SCORE = 0.6

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod_97(value: Column) -> Column:
    """The remainder that is 1 for a valid account number: letters count from 10, the first four characters go last."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    worth = lambda c: F.conv(c, 36, 10).cast("int")
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise((rest * F.when(worth(c) > 9, 100).otherwise(10) + worth(c)) % 97))


CONFIRMED = {
    "email": lambda s: F.lit(True),
    "ip": lambda s: s["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": lambda s: F.length(_digits(s["value"])).between(14, 19) & F.call_function("luhn_check", _digits(s["value"])),
    "phone": lambda s: F.length(_digits(s["value"])).between(10, 15),
    "iban": lambda s: _mod_97(s["value"]) == 1,
    "local_phone": lambda s: ~s["before"].rlike(r"\+[0-9(). -]*$"),
}
HINTS = {"email": "@", "phone": "+"}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: doc_id and spans, an array of kind, start, end and score, in order of start.

    Positions are code points, the end is exclusive.  Null and empty texts have no spans; rows that
    repeat an id are searched apart.  Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text"))
    kinds = {}
    for kind, pattern in PATTERNS.items():
        source = F.when(F.col("text").contains(HINTS[kind]), F.col("text")).otherwise("") if kind in HINTS else F.col("text")
        found = found.withColumn(kind, F.filter(matches(source, pattern), CONFIRMED[kind]))
        kinds[kind] = F.col(kind)

    def scored(s: Column) -> Column:
        near = F.coalesce(*(F.when((s["kind"] == kind) & s["before"].rlike(words), CONTEXT) for kind, words in WORDS.items()), F.lit(0.0))
        base = F.coalesce(*(F.when(s["kind"] == kind, score) for kind, score in SCORES.items()))
        return F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.round(base + near, 2).alias("score"))

    spans = F.filter(F.transform(in_order(kinds), scored), lambda s: s["kind"].isin(*BASE) | (s["score"] >= LEAST_SCORE))
    return found.select(F.col("doc_id").cast("long"), spans.alias("spans"))
