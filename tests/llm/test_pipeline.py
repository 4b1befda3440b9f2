import random

import corpus_pipeline


def test_each_stage_drops_what_it_should(spark, scratch):
    """A corpus of nonsense made up for the test, with two toxic texts, near copies, a leak and a credential."""
    rng = random.Random(11)
    words = [f"lorem{i}" for i in range(3000)]
    some = lambda n: [rng.choice(words) for _ in range(n)]
    docs = {i: some(rng.randint(30, 80)) for i in range(400)}
    insulted = [i for i in docs if i % 4 == 0]
    for i in insulted:
        docs[i][5] = docs[i][15] = "moronic"
    docs[1000] = some(60)
    docs[1001] = [*docs[1000][:-1], "other"]
    item = some(40)
    docs[1002] = some(10) + item + some(10)
    docs[1003] = some(30) + ["password:", "Xk49vbQ2zLpW81", *some(5)]
    rows = [(i, " ".join(t), "en", f"s{i % 7}", 0) for i, t in docs.items()] + [(1004, None, None, None, None), (1005, "", "en", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i in insulted)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    frame, gone, secret = spark.read.parquet(f"{scratch}/documents.parquet"), {}, {}
    for name, stage in corpus_pipeline.STAGES:
        before = {r.doc_id for r in frame.select("doc_id").collect()}
        stage(spark, frame, scratch).write.parquet(f"{scratch}/{name}")
        frame = spark.read.parquet(f"{scratch}/{name}")
        gone[name] = before - {r.doc_id for r in frame.select("doc_id").collect()}
        if "text" in frame.columns:
            secret[name] = "Xk49vbQ2zLpW81" in frame.where("doc_id = 1003").first().text
    assert gone.pop("toxicity") == set(insulted)
    assert gone == {"near_duplicates": {1001}, "benchmark_decontamination": {1002}, "secrets": set(), "packing": set()}
    assert secret["benchmark_decontamination"] and not secret["secrets"]
