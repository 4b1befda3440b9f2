"""Clean a corpus of documents for training: each stage works on what the one before it kept.

Toxic documents go, one document of each group of near copies stays, documents that hold benchmark
items go, live credentials are masked, and the rest is packed into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.decontamination import find_benchmark_items
from fareline.llm.jaccard_join import link_similar
from fareline.llm.packing import pack
from fareline.llm.queries import fitted_toxicity, read
from fareline.llm.secrets import mask_secrets
from fareline.llm.tables import row_id
from fareline.llm.toxicity import toxic_rows_removed
from fareline.session import new_work_dir


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score 0.5 or more."""
    return toxic_rows_removed(docs, fitted_toxicity(spark, docs, sf_dir))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that similar word shingles link, keep the one with the smallest id.

    Documents without an id come after all others, and of equal texts among them one stays.
    """
    others = link_similar(docs.withColumn("doc_id", row_id())).where("doc_id != component_id").select(F.col("doc_id").alias("other")).distinct()
    kept = docs.join(others, row_id() == others["other"], "left_anti").select(docs.columns)
    single = F.col("doc_id").isNotNull() | ~F.coalesce(F.col("text").rlike("[^ \\t-\\r]"), F.lit(False))
    return kept.where(single).union(kept.where(~single).dropDuplicates(["text"]))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_benchmark_items(docs, read(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, row_id() == leaks["leak"], "left_anti").select(docs.columns)


def with_masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask live credentials; n_chars follows the new text."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of each document in sequences of 1024 tokens."""
    return pack(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", one_of_each_group),
    ("benchmark_decontamination", without_benchmark_items),
    ("secrets", with_masked_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written as Parquet and read by the next."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
