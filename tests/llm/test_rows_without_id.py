import corpus_pipeline
from fareline.llm.secrets import mask_secrets

ITEM = " ".join(f"item{i}" for i in range(30))
COPY = " ".join(f"copy{i}" for i in range(30))


def test_stages_treat_rows_without_an_id_like_others(spark, scratch):
    # The texts and the credential are invented for the test.
    texts = [(1, COPY), (None, COPY), (None, ITEM), (None, "alone"), (None, "twice here"), (None, "twice here"), (None, "password=hunter2hunter2"), (None, None), (None, None), (None, ""), (2, "")]
    docs = spark.createDataFrame([(*t, "a") for t in texts], "doc_id long, text string, source string")
    spark.createDataFrame([(7, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = lambda frame: sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)

    assert rows(mask_secrets(docs)) == sorted(((i, t and t.replace("hunter2hunter2", "[secret]")) for i, t in texts), key=str)
    assert rows(corpus_pipeline.without_benchmark_items(spark, docs, scratch)) == sorted((t for t in texts if t[1] != ITEM), key=str)
    want = [t for t in texts if t != (None, COPY)]
    want.remove((None, "twice here"))
    assert rows(corpus_pipeline.one_of_each_group(spark, docs, scratch)) == sorted(want, key=str)
