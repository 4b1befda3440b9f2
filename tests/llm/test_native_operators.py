import random
from collections import Counter

from fareline.llm.decontamination import find_benchmark_items
from fareline.llm.sharding import write_shards


def test_shards_hold_every_row_once(spark, scratch):
    rows = [(i, "text é" * (i % 7), i) for i in range(1003)] + [(None, None, 1), (None, "", 2), (None, "a", 3), (7, "again", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    once = write_shards(docs, f"{scratch}/a", 40, 1, 4000).collect()
    assert Counter((r.doc_id, r.text) for r in once) == Counter((a, b) for a, b, _ in rows)
    sizes = Counter(r.shard for r in once)
    assert set(sizes) == set(range(40)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in once) == [(s, i) for s in range(40) for i in range(sizes[s])]
    again = write_shards(docs, f"{scratch}/b", 40, 1, 4000).collect()
    place = lambda found: sorted((str(r.doc_id), str(r.text), r.shard, r.slot) for r in found)
    assert place(once) == place(again) != place(write_shards(docs, f"{scratch}/c", 40, 2, 4000).collect())
    ordered = [r.doc_id for r in sorted(once, key=lambda r: (r.shard, r.slot)) if r.doc_id is not None]
    assert 300 < sum(a < b for a, b in zip(ordered, ordered[1:])) < 700
    assert write_shards(docs.limit(0), f"{scratch}/d").count() == 0


def similarity(a, b):
    grams = lambda words: Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
    return (grams(a) & grams(b)).total() / (grams(a) | grams(b)).total()


def test_finds_whole_and_nearly_whole_items(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    some = lambda n: [rng.choice(words) for _ in range(n)]
    items = [(i, some(n)) for i, n in enumerate([3, 4, 6, 9, 15, 38, 59, 60, 60])]
    items.append((20, ["la"] * 30))
    docs, want = [], set()
    for i in range(300):
        number, item = rng.choice(items)
        text = list(item)
        if len(text) > 20:
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = rng.choice(words)
        before = some(rng.randint(0, 50))
        docs.append((i, "\n ".join([*before, *text, *some(rng.randint(0, 50))]).upper()))
        if similarity(text, item) >= 0.8:
            want.add((i, number))
    docs += [(900, None), (901, ""), (902, " ".join(some(400))), (0, docs[0][1])]
    benchmark = spark.createDataFrame([*((i, " ".join(w)) for i, w in items), (50, None), (51, " ")], "item_id long, text string")
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, start int")
    got = {(r.doc_id, r.item_id) for r in find_benchmark_items(table, benchmark).collect()}
    assert want and got == want
    assert find_benchmark_items(table.limit(0), benchmark).count() == find_benchmark_items(table, benchmark.limit(0)).count() == 0


def test_finds_the_best_window_between_two_alignments(spark):
    item = [f"w{i}" for i in range(59)]
    text = ["first", *item[1:30], "two", "more", *item[30:58], "last"]
    scores = {start: similarity(text[start : start + 59], item) for start in range(3)}
    assert scores[1] >= 0.8 > max(scores[0], scores[2])
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    docs = spark.createDataFrame([(5, " ".join(text))], "doc_id long, text string")
    assert [(r.doc_id, r.item_id, r.start, r.similarity) for r in find_benchmark_items(docs, benchmark).collect()] == [(5, 1, 1, scores[1])]
