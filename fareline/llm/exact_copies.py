"""Find exact copies of documents with an extendible-hash index kept in shared files.

The index has one entry per distinct text: its key (a 64-bit hash), a digest, the id that stays and the
number of copies.  Entries lie in buckets by the leading bits of their keys.  Where a bucket would hold
too many entries, the directory doubles and the bucket is split by one more bit.  One task owns a
bucket, which is a range of keys, and writes its file.  Texts whose keys collide are chained: they lie
in the same bucket as entries of their own, since whole texts are compared, not keys.

Copies are combined before they are shuffled, so a text that a third of all rows repeat costs one row
per task.  Rows that look up such a text are spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import stored
from fareline.session import new_work_dir

BUCKET_ENTRIES = 1_000_000
MOST_BUCKETS = 1 << 14  # expected number; bounds the broadcast directory
MOST_DOUBLINGS = 6
HOT_GROUPS = 10_000  # at most so many groups hold a ten-thousandth of all rows or more
HOT_ROWS = 1000
SALTS = 64

# What `find_copies` returns, for tables whose ids are filled and differ.
EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def text_key(text: Column) -> Column:
    return F.xxhash64(text)


def _leading(bits: int) -> Column:
    return F.shiftrightunsigned("key", 64 - bits)


def bucket_directory(entries: DataFrame, most: int = BUCKET_ENTRIES) -> tuple[DataFrame, int]:
    """slot, bucket: which bucket holds the keys that begin with the bits of a slot; and the number of bits.

    A bucket of more than `most` entries is split while its keys differ and doublings are left.
    """
    total = entries.count()
    most = max(most, total // MOST_BUCKETS)
    bits = start = max(1, math.ceil(math.log2(max(total, 1) / most)))
    settled, inside = None, entries
    while True:
        load = inside.groupBy(_leading(bits).alias("prefix")).agg(F.count("*").alias("entries"), (F.min("key") < F.max("key")).alias("differ"))
        load = stored(load, "directory")
        full = (F.col("entries") > most) & F.col("differ") & F.lit(bits < start + MOST_DOUBLINGS)
        fits = load.where(~full).select("prefix", F.lit(bits).alias("bits"))
        settled = fits if settled is None else settled.union(fits)
        split = load.where(full).select("prefix")
        if split.isEmpty():
            break
        inside = entries.join(F.broadcast(split), _leading(bits) == split["prefix"], "left_semi")
        bits += 1
    width = F.expr(f"shiftleft(1L, {bits} - bits)")
    first = F.col("prefix") * width
    return stored(settled.select(F.explode(F.sequence(first, first + width - 1)).alias("slot"), first.alias("bucket")), "directory"), bits


def index_texts(docs: DataFrame, folder: str, most: int = BUCKET_ENTRIES, key=text_key) -> tuple[DataFrame, DataFrame, int]:
    """Write the index of all distinct texts to `folder`, one subfolder per bucket.

    Returns the index (key, digest, keep_id, group_size, bucket), its directory and the directory's bits.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text")).groupBy(key(F.col("text")).alias("key"), "text")
    entries = texts.agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = stored(entries.select("key", F.sha2("text", 256).alias("digest"), "keep_id", "group_size"), "entries")
    directory, bits = bucket_directory(entries, most)
    index = entries.join(F.broadcast(directory), _leading(bits) == directory["slot"]).drop("slot")
    index.repartition("bucket").sortWithinPartitions("bucket", "key").write.partitionBy("bucket").parquet(folder)
    return docs.sparkSession.read.schema(index.schema).parquet(folder), directory, bits


def find_copies(docs: DataFrame, most: int = BUCKET_ENTRIES, key=text_key) -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when all their bytes are; a null text equals an empty one.  Of equal texts the row
    with the largest doc_id stays.  Rows that repeat both id and text count as one document and share its
    fate.  A row without an id stays only if no row with its text has one.  Other columns are ignored,
    and an empty table gives an empty result.
    """
    index, directory, bits = index_texts(docs, f"{new_work_dir(docs.sparkSession, 'text-index')}/index", most, key)
    rows = index.agg(F.sum("group_size")).first()[0] or 0
    hot = F.col("group_size") >= max(HOT_ROWS, rows // HOT_GROUPS)
    salts = F.when(hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    groups = index.withColumn("salt", F.explode(salts))

    text = F.coalesce("text", F.lit(""))
    asked = docs.select("doc_id", key(text).alias("key"), F.sha2(text, 256).alias("digest"), (F.monotonically_increasing_id() % SALTS).cast("int").alias("place"))
    asked = asked.join(F.broadcast(directory), _leading(bits) == directory["slot"]).drop("slot")
    spread = index.where(hot).select(F.col("digest").alias("hot_digest"))
    asked = asked.join(F.broadcast(spread), F.col("digest") == F.col("hot_digest"), "left")
    asked = asked.withColumn("salt", F.when(F.col("hot_digest").isNotNull(), F.col("place")).otherwise(0))
    found = asked.join(groups, ["bucket", "key", "digest", "salt"])
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))
