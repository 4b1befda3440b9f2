"""Write a table as shuffled shards of equal row counts, by an external shuffle in two passes.

The first pass scatters the rows by a seeded hash into buckets that fit in memory.  The second shuffles
each bucket (Spark's `shuffle` is a Fisher-Yates shuffle) and writes it.  Buckets follow one another in
one long order, which is cut into shards of equal length, so any number of buckets gives shards whose row
counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 40
BUCKET_BYTES = 16 << 20


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, seed: int = 1, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all rows to `folder`, one subfolder per shard, and return them as read from there.

    Added columns: shard (0 to shards - 1) and slot, the place in the shard, gapless from 0; columns of
    these names are replaced.  The same seed gives the same buckets.  Null and empty texts are rows
    like any others.  Rows without an id are scattered by their text; rows that repeat an id share a bucket.
    """
    held = docs.drop("shard", "slot")
    total = held.agg(F.count("*").alias("rows"), F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16).alias("bytes")).first()
    buckets = (total["bytes"] or 0) // bucket_bytes + 1
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("-"), F.col("text")), F.lit("-"))
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(buckets))

    sizes = held.groupBy(bucket.alias("bucket")).count()
    before = sizes.select("bucket", (F.sum("count").over(Window.orderBy("bucket")) - F.col("count")).alias("before"))
    rows = held.select(bucket.alias("bucket"), F.col("doc_id").alias("id"), F.struct(*(F.col(f"`{c}`") for c in held.columns)).alias("row"))
    scattered = rows.repartition(int(buckets), "bucket").sortWithinPartitions("bucket", "id")
    shuffled = scattered.groupBy("bucket").agg(F.shuffle(F.collect_list("row"), seed).alias("rows"))
    placed = shuffled.join(before, "bucket").select("before", F.posexplode("rows").alias("place", "row"))
    at = F.col("before") + F.col("place")
    placed = placed.withColumns({"at": at, "shard": F.expr(f"cast((before + place) * {shards} div {max(total['rows'], 1)} AS int)")})
    first = F.expr(f"(shard * {total['rows']} + {shards - 1}) div {shards}")
    placed = placed.select("row.*", "shard", (F.col("at") - first).alias("slot"))
    placed.write.mode("errorifexists").partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(placed.schema).parquet(folder)
