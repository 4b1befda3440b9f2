import hashlib
import random
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from fareline.llm.exact_copies import EXACT_COPIES_SQL, bucket_directory, find_copies, index_texts

SCHEMA = "doc_id long, text string, key string, bucket int"


def brute_force(rows):
    ids = defaultdict(list)
    for doc_id, text in rows:
        ids[text or ""].append(doc_id)
    want = []
    for doc_id, text in rows:
        group = ids[text or ""]
        keep = max((i for i in group if i is not None), default=None)
        want.append((doc_id, keep, len(group), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(want, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    texts = [None, "", " ", "a", "A", "a ", "é", "é", "long " * 200_000] + [f"text {i}" for i in range(400)]
    rows = [(i, rng.choice(texts)) for i in range(1500)] + [(5000 + i, "copied everywhere") for i in range(1500)]
    return rows + [(None, "a"), (None, "without id"), (None, "without id"), (3, "again"), (3, "again")]


@pytest.mark.parametrize("key", [F.xxhash64, lambda text: F.xxhash64(F.length(text) % 5)])
def test_equals_brute_force_even_when_keys_collide(spark, rows, key):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = sorted((tuple(r) for r in find_copies(docs, 50, key).collect()), key=str)
    assert got == brute_force(rows)


def test_empty_table(spark):
    assert find_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_overfull_buckets_are_split(spark, scratch):
    docs = spark.createDataFrame([(i, f"text {i}", "", 0) for i in range(3000)], SCHEMA)
    index, directory, bits = index_texts(docs, f"{scratch}/index", 100)
    assert bits > 5 and directory.count() == 2**bits
    loads = [r["count"] for r in index.groupBy("bucket").count().collect()]
    assert sum(loads) == 3000 and max(loads) <= 100
    ranges = sorted(tuple(r) for r in index.groupBy("bucket").agg(F.min(F.shiftrightunsigned("key", 1)), F.max(F.shiftrightunsigned("key", 1))).collect())
    assert all(a[2] < b[1] for a, b in zip(ranges, ranges[1:]))


def test_keys_that_cannot_be_told_apart_are_not_split(spark):
    entries = spark.range(500).select(F.lit(7).cast("long").alias("key"))
    directory, bits = bucket_directory(entries, 10)
    assert bits == 6 and directory.count() == 1


def test_agrees_with_sql(spark, data_dir):
    path = f"{data_dir}/sf0.001/documents.parquet"
    with duckdb.connect() as db:
        want = db.sql(EXACT_COPIES_SQL.replace("FROM documents", f"FROM '{path}'")).fetchall()
    assert sorted(tuple(r) for r in find_copies(spark.read.parquet(path)).collect()) == sorted(want)
