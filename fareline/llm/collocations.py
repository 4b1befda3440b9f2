"""Find phrases whose words stand together more often than chance, per language.

Sequences of one to five words are counted by hash: first all words and pairs, then the triples whose pairs
all occur often enough, then the longer sequences whose triples do.  A hash has 96 bits, so that different
sequences do not share a count.

Every count comes with a mark of one text that holds the sequence.  The words of a frequent sequence are then
read from that text alone: otherwise every task would hand in every frequent phrase, and the rows would grow
with the tasks times the phrases.

Which pairs and triples are frequent, and which texts name a phrase, is told by bitmaps of fixed size.  They
never miss one; with very many phrases they let others through, which costs time and changes no count.
"""

from __future__ import annotations

from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.tables import stored
from fareline.llm.words import mix, slices, split_words, text_bytes

LONGEST = 5
LEVELS = ((1, 2), (3, 3), (4, LONGEST))  # sequences of so many words are counted together
LEAST = 100
SHARE = 100  # per cent of a phrase's occurrences that a longer phrase must hold to replace it
TOP = 2000
SALTS = 64
BITMAP_BITS = 1 << 26

COUNTED = "hash long, check int, count long, mark int"
NAMED = "lang string, phrase string, words int, hash long, check int, total long"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(b".,;:!?\n\v\f\r")] = True
_INSIDE = ~_BREAK
_INSIDE[list(b" \t")] = False


class Slice:
    """The words of some texts: word i is distinct[ids[i]]; joined[i]: it and the next share a piece."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        data, bounds = text_bytes(texts)
        data = _LOWER[data]
        inside = _INSIDE[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[bounds] = True
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1] | edge[1:-1]
        closes[:-1] &= ~inside[1:] | edge[1:-1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        piece = np.cumsum(_BREAK[data] | edge[:-1], dtype=np.int32)[starts]
        offsets = np.concatenate(([0], np.cumsum(ends - starts)))
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside]))
        words = words.dictionary_encode()
        self.ids, self.distinct = words.indices.to_numpy(), words.dictionary
        self.joined = np.append(piece[1:] == piece[:-1], False)[: len(starts)]
        langs = langs.cast(pa.large_string()).dictionary_encode()
        self.langs = langs.dictionary
        text = np.searchsorted(bounds, starts, side="right") - 1
        self.lang = langs.indices.to_numpy()[text]
        seeds = np.array([int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()) for lang in self.langs.to_pylist()], dtype=np.uint64)
        self.hashes = mix(split_words(self.distinct).hashes[self.ids] + seeds[self.lang])
        sums = np.append(np.uint64(0), np.cumsum(self.hashes, dtype=np.uint64))[np.searchsorted(starts, bounds)]
        self.marks = (mix(np.diff(sums)) >> np.uint64(48))[text]  # equal texts of a language share a mark

    def sequences(self, longest: int):
        """For one to `longest` words: two hashes of those that start at each word, and whether a piece holds them."""
        run = check = self.hashes
        whole = np.ones(len(run), dtype=bool)
        yield run, check, whole
        for size in range(2, longest + 1):
            last = _ahead(self.hashes, size - 1)
            run, check = mix(run * np.uint64(3) + last), mix(check * np.uint64(5) + last)
            whole = whole & _ahead(self.joined, size - 2)
            yield run, check, whole


def _ahead(values: np.ndarray, steps: int) -> np.ndarray:
    """The value that lies some steps further on, 0 beyond the end."""
    return np.append(values[steps:], np.zeros(min(steps, len(values)), values.dtype))


def _parts(batches):
    for batch in slices(batches):
        yield Slice(batch.column("lang"), batch.column("text"))
        pa.default_memory_pool().release_unused()  # a task's memory comes on top of the executor's heap


def _counts(run: np.ndarray, check: np.ndarray, marks: np.ndarray) -> list[pa.RecordBatch]:
    """How often each sequence occurs, and the smallest mark of a text that holds it."""
    columns = [run.view(np.int64), _upper(check), marks.astype(np.int32)]
    counted = pa.table(columns, names=["hash", "check", "mark"]).group_by(["hash", "check"], use_threads=False).aggregate([([], "count_all"), ("mark", "min")])
    return counted.select(["hash", "check", "count_all", "mark_min"]).rename_columns(["hash", "check", "count", "mark"]).to_batches()


def _upper(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)


def bitmap(slots: DataFrame) -> np.ndarray:
    """BITMAP_BITS bits, of which those of the column `slot` are set."""
    place = F.pmod("slot", F.lit(BITMAP_BITS))
    blocks = slots.groupBy((place / 64).cast("int").alias("block")).agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(slot, 64) AS int))")).alias("bits"))
    rows = blocks.toArrow()
    found = np.zeros(BITMAP_BITS // 64, dtype=np.uint64)
    found[rows["block"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return found


def _is_set(found: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (found[(slot % np.uint64(BITMAP_BITS)) >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def frequent_sequences(texts: DataFrame, least: int) -> DataFrame:
    """hash, check, count, mark: sequences of one to LONGEST words that occur `least` times or more."""
    levels = []
    for first, longest in LEVELS:
        held = texts.sparkSession.sparkContext.broadcast(bitmap(levels[-1].select(F.col("hash").alias("slot")))) if levels else None

        def counts(batches, first=first, longest=longest, held=held):
            for part in _parts(batches):
                for size, (run, check, chosen) in enumerate(part.sequences(longest), 1):
                    if size == first - 1:
                        often = alive = chosen & _is_set(held.value, run)
                    if size < first:
                        continue
                    if held is not None:
                        chosen = alive = alive & _ahead(often, size - first + 1)
                    yield from _counts(run[chosen], check[chosen], part.marks[chosen])

        counted = texts.mapInArrow(counts, COUNTED).groupBy("hash", "check")
        frequent = counted.agg(F.sum("count").alias("count"), F.min("mark").alias("mark")).where(F.col("count") >= least)
        levels.append(stored(frequent, f"sequences_of_{longest}"))
    return reduce(DataFrame.unionByName, levels)


def named_phrases(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """lang, phrase, words, hash, check: the words of each frequent sequence, from few of the texts that hold it.

    Rows with words = 0 have in `total` how many words of the language some texts hold.
    """
    # Two bits for each sequence and its text: by chance both are set for very few others.
    slots = F.explode(F.array(*(F.col(c).cast("long").bitwiseXOR(F.col("mark") * F.lit(1025)) for c in ("hash", "check"))))
    held = texts.sparkSession.sparkContext.broadcast(bitmap(frequent.select(slots.alias("slot"))))

    def names(batches):
        for part in _parts(batches):
            totals = np.bincount(part.lang, minlength=len(part.langs))
            none = lambda kind: pa.nulls(len(totals), kind)
            yield _named(part.langs, pa.array([""] * len(totals)), 0, none(pa.int64()), none(pa.int32()), pa.array(totals))
            salt = part.marks * np.uint64(1025)
            for size, (run, check, whole) in enumerate(part.sequences(LONGEST), 1):
                check = _upper(check)
                at = np.flatnonzero(whole & _is_set(held.value, run ^ salt))
                at = at[_is_set(held.value, check[at].astype(np.int64).view(np.uint64) ^ salt[at])]
                at = at[np.unique(run[at], return_index=True)[1]]
                phrase = pc.binary_join_element_wise(*(part.distinct.take(pa.array(part.ids[at + i])) for i in range(size)), pa.scalar(" ", pa.large_string()))
                yield _named(part.langs.take(pa.array(part.lang[at])), phrase, size, pa.array(run[at].view(np.int64)), pa.array(check[at]), pa.nulls(len(at), pa.int64()))

    return texts.mapInArrow(names, NAMED)


def _named(langs: pa.Array, phrases: pa.Array, words: int, *rest: pa.Array) -> pa.RecordBatch:
    columns = [langs.cast(pa.string()), phrases.cast(pa.string()), pa.array(np.full(len(langs), words, dtype=np.int32)), *rest]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "hash", "check", "total"])


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """lang, phrase, words, count: phrases of one to five words that occur `least` times or more.

    The row with words = 0 counts all words of the language.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text.alias("text"))
    frequent = frequent_sequences(texts, least)
    names = named_phrases(texts, frequent).groupBy("lang", "phrase", "words", "hash", "check").agg(F.sum("total").alias("total"))
    counted = names.join(frequent.drop("mark"), ["hash", "check"], "left").withColumn("count", F.coalesce("count", "total"))
    return counted.where("count > 0").select("lang", "phrase", "words", "count")


def _part(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def mine_collocations(docs: DataFrame, least: int = LEAST, share: int = SHARE, top: int = TOP) -> DataFrame:
    """The `top` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are split into pieces at . , ; : ! ? and line ends, and pieces at spaces and tabs; A-Z count as
    a-z.  a, l and r count the phrase, its first part and its rest; n counts all words.  The score is
    floor(1000 * a * n / (l * r)) for the cut that scores lowest, the earliest of equal ones.  A phrase
    goes if a longer phrase holds it and occurs `share` per cent as often.  Equal scores are ordered by
    a, then by phrase.  A null text is empty, a null lang is `und`, repeated rows count as often as they
    occur, and an empty table gives an empty result.  Other columns are ignored.
    """
    counts = stored(phrase_counts(docs, least), "phrases")
    phrases = counts.where("words > 0")
    found = phrases.where("words > 1").withColumnRenamed("count", "a")

    cuts = found.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"first": _part(1, F.col("cut")), "rest": _part(F.col("cut") + 1, F.col("words"))})
    one = lambda part, name: phrases.select("lang", F.col("phrase").alias(part), F.col("count").alias(name))
    cuts = cuts.join(one("first", "l"), ["lang", "first"]).join(one("rest", "r"), ["lang", "rest"])
    # A language may hold most phrases, so its row is copied for as many places as may look it up.
    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    cuts = cuts.withColumn("salt", F.pmod(F.hash("phrase"), F.lit(SALTS))).join(totals, ["lang", "salt"])
    whole = lambda c: f"cast({c} AS decimal(19,0))"
    cuts = cuts.withColumn("score", F.expr(f"1000 * {whole('a')} * {whole('n')} div ({whole('l')} * {whole('r')})"))
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))

    spans = F.expr("flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), start -> struct(start, size))))")
    inner = found.where("words > 2").select("lang", "phrase", "a", F.explode(spans).alias("span"))
    inner = inner.groupBy("lang", _part(F.col("span.start"), F.col("span.size")).alias("phrase")).agg(F.max("a").alias("longer"))
    left = scored.join(inner, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {share} * a")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = left.select("lang", "phrase", "a", "lowest.*", "n").withColumn("rank", F.row_number().over(order)).where(f"rank <= {top}")
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
