"""Where regular expressions match in a text, with column functions only.

Patterns use possessive repeats and look-behinds, so that no text, however long or odd, makes
them backtrack; a run of characters is tried once, from its start.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEARBY = 40
BLOCK = 256

_NONE = "array<struct<start:bigint,end:bigint,value:string,before:string>>"


def matches(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches: start, end (exclusive, in code points), value, and the
    lower-cased characters before, back to the previous match at most.

    The text between matches comes from splitting at the pattern; running sums of lengths give the
    positions.  They are folded in blocks, so the work stays in proportion to a text with very many matches.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(
        found,
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)),
        lambda value, gap: F.struct(F.length(gap).cast("long").alias("gap"), F.length(value).cast("long").alias("size"), value.alias("value"), F.lower(F.right(gap, F.lit(NEARBY))).alias("before")),
    )
    return F.when(text.rlike(pattern), _placed(steps)).otherwise(F.array().cast(_NONE))


def _placed(steps: Column) -> Column:
    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        here = F.struct(start.alias("start"), (start + step["size"]).alias("end"), step["value"].alias("value"), step["before"].alias("before"))
        return F.struct((start + step["size"]).alias("at"), F.concat(done["spans"], F.array(here)).alias("spans"))

    def add_block(done: Column, number: Column) -> Column:
        block = F.slice(steps, number * BLOCK + 1, F.lit(BLOCK))
        here = F.aggregate(block, F.struct(done["at"].alias("at"), F.array().cast(_NONE).alias("spans")), add)
        return F.transform(F.array(here), lambda h: F.struct(h["at"].alias("at"), F.concat(done["spans"], F.array(h["spans"])).alias("spans")))[0]

    numbers = F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / BLOCK).cast("int"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{_NONE}>").alias("spans"))
    return F.flatten(F.aggregate(numbers, start, add_block)["spans"])


def _marked(spans: Column, place: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value"), s["before"].alias("before")))


def in_order(kinds: dict[str, Column]) -> Column:
    """The spans of several kinds as one array, by start, then by the order of the kinds."""
    marked = [_marked(spans, place, kind) for place, (kind, spans) in enumerate(kinds.items())]
    return F.array_sort(F.concat(*marked))


def written(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
