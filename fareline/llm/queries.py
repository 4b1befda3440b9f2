"""Each operator applied to its whole table; `<tables_dir>/<table>.parquet` holds the input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import personal_data, secrets, toxicity
from fareline.llm.clustering import cluster_vectors, with_inertia
from fareline.llm.collocations import mine_collocations
from fareline.llm.decontamination import find_benchmark_items
from fareline.llm.exact_copies import EXACT_COPIES_SQL, find_copies
from fareline.llm.jaccard_join import link_similar
from fareline.llm.nearest import nearest
from fareline.llm.packing import pack
from fareline.llm.repeated_passages import remove_repeated_passages
from fareline.llm.sharding import write_shards
from fareline.llm.spans import written
from fareline.llm.token_counts import count_section_tokens
from fareline.session import new_work_dir

HELD_OUT = "crc32(cast(cast(doc_id AS string) AS binary)) % 5 = 0"


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def _span_digest(found: DataFrame, base: tuple[str, ...]) -> DataFrame:
    """Per document the number of spans of each base kind, a digest of these spans, and all spans as text."""
    counts = [F.size(F.filter("spans", _is(kind))).cast("long").alias(f"n_{kind}") for kind in base]
    digest = F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(*base))), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), written(F.col("spans")).alias("spans"))


def _is(kind: str):
    def test(span: Column) -> Column:
        return span["kind"] == kind

    return test


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds e-mail and network addresses, card, phone and account numbers."""
    return _span_digest(personal_data.find_personal_data(read(spark, tables_dir, "documents")), personal_data.BASE)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return link_similar(read(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, whole or nearly so."""
    return find_benchmark_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies after all were shuffled into 40 shards of equal row counts."""
    shards = write_shards(read(spark, tables_dir, "documents"), f"{new_work_dir(spark, 'shards')}/documents")
    text = F.coalesce("text", F.lit(""))
    return shards.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def section_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each line of every document, with the document encoded as a whole."""
    return count_section_tokens(read(spark, tables_dir, "documents"))


def fitted_toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.Model:
    """The classifier, fitted on labelled documents outside the held-out fifth."""
    labels = read(spark, tables_dir, "labels").where(f"NOT ({HELD_OUT})")
    return toxicity.fit(toxicity.labelled_sample(docs, labels))


def toxicity_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic; a fifth of all labels is held out for evaluation."""
    docs = read(spark, tables_dir, "documents")
    scores = toxicity.toxicity_scores(docs, fitted_toxicity(spark, docs, tables_dir))
    return scores.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds credentials."""
    return _span_digest(secrets.find_secrets(read(spark, tables_dir, "documents")), secrets.BASE)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every tokenized document in sequences of 1024 tokens."""
    return pack(read(spark, tables_dir, "documents"))


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text of 20 words or more, and a digest of the rest."""
    kept = remove_repeated_passages(read(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector, with its distance and the centroid's digest."""
    return with_inertia(*cluster_vectors(read(spark, tables_dir, "embeddings")))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most unlike chance."""
    return mine_collocations(read(spark, tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return find_copies(read(spark, tables_dir, "documents"))
