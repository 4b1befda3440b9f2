"""Find credentials, and tell live ones from examples by how many owners and repositories hold the same value.

Patterns propose candidates in every text.  Each candidate's value is counted over the whole corpus: a
value found with many owners, or in many repositories of one, is a copied example; one that stays with a
few looks live.  Copies of a text are one find, however many there are.  Strings that only look random
are reported when they are that specific.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.spans import in_order, matches
from fareline.llm.tables import row_id, stored

BASE = ("assign", "access", "hex")
FEW_OWNERS = 2
FEW_REPOSITORIES = 20
MASK = "[secret]"

PATTERNS = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]+",
    "hex": "[0-9a-f]{32,}+",
    "opaque": "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}+",
}


def _value(kind: Column, found: Column) -> Column:
    """The credential itself, without the name it is assigned to."""
    return F.when(kind == "assign", F.regexp_extract(found, PATTERNS["assign"], 2)).otherwise(found)


LONG_ENOUGH = {
    "assign": lambda s: F.length(_value(F.lit("assign"), s["value"])) >= 8,
    "access": lambda s: F.length(s["value"]) >= 16,
    "hex": lambda s: F.lit(True),
    "opaque": lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Z]") & s["value"].rlike("[a-z]"),
}


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Per document: doc_id and spans, an array of kind, start, end, value and live, in order of start.

    A value is live if at most FEW_OWNERS owners hold it, in at most FEW_REPOSITORIES repositories.  Equal texts
    count once, for the smallest owner and repository; a null owner counts as one owner.  Spans of
    the kind opaque are kept only if live.  Positions are code points, the end is exclusive.  Null and
    empty texts have no spans; rows that repeat an id are searched apart.  Other columns are not read.
    """
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), F.col(repository).cast("string").alias("repository"), F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern in PATTERNS.items():
        found = found.withColumn(kind, F.filter(matches(F.col("text"), pattern), LONG_ENOUGH[kind]))
    spans = F.transform(in_order({k: F.col(k) for k in PATTERNS}), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), _value(s["kind"], s["value"]).alias("value")))
    found = stored(found.select("doc_id", "owner", "repository", F.sha2("text", 256).alias("content"), spans.alias("spans")), "secret-candidates")

    held = found.select("doc_id", "owner", "repository", "content", F.explode("spans.value").alias("value")).withColumn("digest", F.sha2("value", 256))
    place = F.min(F.struct("owner", "repository")).alias("place")
    by_text = held.groupBy("digest", "content").agg(place).select("digest", "place.*")
    by_owner = by_text.groupBy("digest", "owner", "repository").agg(F.lit(1)).groupBy("digest", "owner").count()
    spread = by_owner.groupBy("digest").agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    specific = held.join(spread.where((F.col("owners") <= FEW_OWNERS) & (F.col("repositories") <= FEW_REPOSITORIES)), "digest").groupBy(F.col("doc_id").alias("in_doc")).agg(F.collect_set("value").alias("specific"))
    live = lambda s: F.coalesce(F.array_contains("specific", s["value"]), F.lit(False))
    judged = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), live(s).alias("live")))
    known = found.join(specific, F.col("doc_id").eqNullSafe(F.col("in_doc")), "left").select("doc_id", judged.alias("spans"))
    return known.select("doc_id", F.filter("spans", lambda s: s["kind"].isin(*BASE) | s["live"]).alias("spans"))


def mask_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """The same rows and columns, with every live credential in `text` replaced by MASK, also in rows without an id."""
    values = F.array_distinct(F.transform(F.filter("spans", lambda s: s["live"]), lambda s: s["value"]))
    live = find_secrets(docs.withColumn("doc_id", row_id()), owner).select(F.col("doc_id").alias("in_doc"), F.explode(values).alias("value")).groupBy("in_doc").agg(F.collect_set("value").alias("live_values"))
    longest_first = F.transform(F.array_sort(F.transform("live_values", lambda v: F.struct((-F.length(v)).alias("n"), v.alias("v")))), lambda s: s["v"])
    masked = F.aggregate(F.coalesce(longest_first, F.array().cast("array<string>")), F.col("text"), lambda text, v: F.replace(text, v, F.lit(MASK)))
    return docs.join(live, row_id() == live["in_doc"], "left").withColumn("text", masked).select(docs.columns)
