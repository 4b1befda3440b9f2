"""Find benchmark items in documents, whole or nearly so, with column functions only.

Every window of a document that is as long as an item could be that item.  Windows and items get 64-bit
SimHash fingerprints.  A fingerprint is cut into RADIUS + 1 blocks: two fingerprints that differ in at
most RADIUS bits agree in one block at least, so a join on blocks misses none of them.  Candidates are
then verified by the exact similarity of their shingles, weighted by how often each occurs.

Only windows that can reach the threshold are fingerprinted.  At 80 percent similarity at most one
window shingle in nine is not in the item, so of every fourth shingle of the document at least one must
be.  Documents with such a shingle are looked up with all of theirs.  Where a shared shingle stands in the
item tells where the window would start if nothing before it was edited.  The best window starts at one of these
places or between two of them: beyond the outermost, a step towards them loses no shared shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.tables import row_id, stored

WORDS = 5
PERCENT = 80
STRIDE = 4
RADIUS = 20
BROADCAST_ROWS = 2_000_000


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), "[ \\t-\\r]+", -1), "")


def _shingles(words: Column, width: Column | int, stride: int = 1) -> Column:
    """Hash of every stride-th run of `width` words."""
    width = F.lit(width)
    starts = F.sequence(F.lit(0), F.size(words) - width, F.lit(stride))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(words, i + 1, width), " ")))
    return F.when(F.size(words) >= width, hashes).otherwise(F.array().cast("array<bigint>"))


def _blocks(bits: Column) -> Column:
    """The RADIUS + 1 blocks of a fingerprint, each with its number."""
    cuts = [i * 64 // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*(F.concat_ws(":", F.lit(i), F.array_join(F.slice(bits, a + 1, b - a), "")) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))))


def _sample(words: Column, width: int, stride: int) -> Column:
    """Every stride-th shingle, with its width and place."""
    return F.transform(_shingles(words, width, stride), lambda h, i: F.struct(F.lit(width).alias("of"), (i * stride).alias("place"), h.alias("shingle")))


def _bits(shingles: Column) -> Column:
    """SimHash as an array of 64 bits: each is what most shingles have in its place."""
    ones = lambda bit: F.aggregate(shingles, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
    return F.transform(F.sequence(F.lit(0), F.lit(63)), lambda bit: (2 * ones(bit) > F.size(shingles)).cast("int"))


def _common(a: Column, b: Column) -> Column:
    """How many shingles two texts share, counted as often as they occur in both."""
    times = lambda held, x: F.size(F.filter(held, lambda y: y == x))
    return F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per document and item found in it: doc_id, item_id, start (word, from 0) and similarity of the best window.

    Letter case and white space do not matter.  An item of fewer than five words is one shingle and
    must occur exactly.  Null and empty texts and items match nothing; rows that repeat an id count as
    one document or item.  Documents without an id are named by `tables.row_id`.  Other columns are not read.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).where("size(words) > 0").distinct()
    items = items.withColumn("width", F.least(F.size("words"), F.lit(WORDS)))
    items = items.select("item_id", F.size("words").alias("size"), "width", _shingles(F.col("words"), F.col("width")).alias("item"))
    items = stored(items.withColumn("item_bits", _bits(F.col("item"))), "benchmark-items")
    seeds = items.select("size", "width", F.posexplode("item").alias("at", "shingle")).groupBy("shingle").agg(F.collect_set(F.struct("size", "width", "at")).alias("places"))
    seeds = stored(seeds, "benchmark-shingles")
    if seeds.count() <= BROADCAST_ROWS:
        seeds = F.broadcast(seeds)

    steps = {r["width"]: min(STRIDE, r["least"]) for r in items.groupBy("width").agg(F.min(F.size("item")).alias("least")).collect()}
    texts = docs.select(row_id().alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    if not steps:
        return texts.where("false").selectExpr("doc_id", "cast(null AS long) item_id", "0 start", "0.0D similarity")
    split = texts.select("doc_id", _words(F.col("text")).alias("words"))

    def shared(docs: DataFrame, steps: dict[int, int]) -> DataFrame:
        """The shingles of the documents, each step-th of each width, that items hold too."""
        sampled = [_sample(F.col("words"), width, step) for width, step in sorted(steps.items())]
        return docs.select("doc_id", F.size("words").alias("n"), F.explode(F.concat(*sampled)).alias("s")).select("doc_id", "n", "s.*").join(seeds, "shingle")

    suspects = stored(shared(split, steps).select("doc_id").distinct(), "suspects")
    hits = shared(split.join(suspects, "doc_id", "left_semi"), dict.fromkeys(steps, 1))
    windows = hits.select("doc_id", "n", "of", "place", F.explode("places").alias("p")).where("p.width = of")
    windows = windows.selectExpr("doc_id", "greatest(0, least(place - p.at, n - p.size)) start", "p.size size", "of width").distinct()
    following = F.lead("start").over(Window.partitionBy("doc_id", "size", "width").orderBy("start"))
    windows = windows.withColumn("following", following).withColumn("last", F.expr("if(following - start < 2 * size, following - 1, start)"))
    windows = windows.select("doc_id", F.explode(F.sequence("start", "last")).alias("start"), "size", "width")
    windows = stored(windows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "width")).alias("windows")), "windows")

    inside = split.join(windows, "doc_id").select("doc_id", "words", F.explode("windows").alias("w")).select("doc_id", "w.*", F.slice("words", F.col("w.start") + 1, F.col("w.size")).alias("words"))
    inside = inside.select("doc_id", "start", "size", _shingles(F.col("words"), F.col("width")).alias("window")).withColumn("bits", _bits(F.col("window")))
    inside = stored(inside.distinct(), "window-fingerprints")
    left = inside.select("*", F.explode(_blocks(F.col("bits"))).alias("block"))
    right = items.select("item_id", "size", "item", "item_bits", F.explode(_blocks(F.col("item_bits"))).alias("block"))
    apart = F.aggregate(F.zip_with("bits", "item_bits", lambda a, b: (a != b).cast("int")), F.lit(0), lambda n, x: n + x)
    near = left.join(right, ["size", "block"]).where(apart <= RADIUS).dropDuplicates(["doc_id", "start", "size", "item_id"])
    common = _common(F.col("window"), F.col("item"))
    scored = near.withColumn("similarity", common / (F.size("window") + F.size("item") - common)).where(F.col("similarity") * 100 >= percent)
    best = F.min_by(F.struct("start", "similarity"), F.struct(-F.col("similarity"), "start"))
    return scored.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.start", "best.similarity")
