"""Pack tokenized documents into sequences of equal length with little padding.

A document is cut into full sequences and a rest.  The rests are packed by cutting stock: their
lengths form a histogram of bounded size, a linear program picks how often to use which combination of
lengths, and each rest takes a place in a combination by its rank among the rests of its length.  Only
the histogram reaches the driver; ranks are counted in blocks, so that a very common length is
dealt over many tasks.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.cutting_stock import fill_patterns
from fareline.llm.tables import stored
from fareline.llm.tokens import default_tokenizer, encoder

LENGTH = 1024
GRAIN = 8
ROWS_PER_BLOCK = 20_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH, end_id: int = 0) -> DataFrame:
    """Encode every whole text, end it with end_id, and cut it into pieces of `length` ids and a rest."""
    path = tokenizer or default_tokenizer()

    def cut(batches):
        coder = encoder(path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(coder.ids(text.as_py()), np.uint32(end_id)).astype("<u4")
                rows += [(doc_id, a, min(length, len(ids) - a), zlib.crc32(ids[a : a + length].tobytes()), len(ids)) for a in range(0, len(ids), length)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, PIECES)


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH, grain: int = GRAIN) -> DataFrame:
    """Per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset in the sequence.

    Null and empty texts are one piece that holds only the end id.  Rows that repeat an id are packed
    apart.  Lengths are planned in steps of `grain` ids, which costs less than that much
    padding for each piece.  Other columns are not read.
    """
    pieces = stored(token_pieces(docs, tokenizer, length), "token-pieces")
    size = F.ceil(F.col("length") / grain)
    counts = pieces.groupBy(size.alias("size")).count().orderBy("size").toPandas()
    sizes, demand = counts["size"].to_numpy(dtype=np.int64), counts["count"].to_numpy(dtype=np.int64)
    blocks = int(demand.max(initial=0)) // ROWS_PER_BLOCK + 1

    places, taken, sequence = [], np.zeros(len(sizes), dtype=np.int64), 0
    for times, pattern in fill_patterns(sizes, demand, length // grain):
        for i in np.flatnonzero(pattern):
            held = int(times * pattern[i])
            places.append((int(sizes[i]), int(taken[i]), int(taken[i]) + held, int(pattern[i]), sequence))
            taken[i] += held
        sequence += times
    spark = docs.sparkSession
    planned = spark.createDataFrame(places, "size long, first long, past long, each long, sequence long")

    dealt = pieces.withColumn("size", size).withColumn("block", F.pmod(F.xxhash64("doc_id", "start"), F.lit(blocks)))
    before = dealt.groupBy("size", "block").count().withColumn("before", F.sum("count").over(Window.partitionBy("size").orderBy("block")) - F.col("count"))
    within = F.row_number().over(Window.partitionBy("size", "block").orderBy("doc_id", "start", "ids_crc32")) - 1
    ranked = dealt.withColumn("within", within).join(before.drop("count"), ["size", "block"]).withColumn("rank", F.col("within") + F.col("before"))
    slot = (ranked["size"] == planned["size"]) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("past"))
    placed = ranked.join(F.broadcast(planned), slot).withColumn("sequence_id", F.expr("sequence + (rank - first) div each"))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "rank")
    offset = F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", F.coalesce(offset, F.lit(0)).alias("offset"))
