import random

from fareline.llm.jaccard_join import link_similar


def brute(rows, k, percent):
    """Links between all pairs of rows, followed to the smallest id."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets.setdefault(doc_id, []).append({tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set())
    label = {i: i for i in sets}
    changed = True
    pairs = [(i, j) for i in sets for j in sets if i < j and any(a and b and 100 * len(a & b) >= percent * len(a | b) for a in sets[i] for b in sets[j])]
    while changed:
        changed = False
        for i, j in pairs:
            if label[i] != label[j]:
                label[i] = label[j] = min(label[i], label[j])
                changed = True
    return sorted((i, len(s), label[i]) for i, held in sets.items() for s in held)


def made_up_rows():
    """Random words with exact copies, chains of near copies and a common passage, made up for the test."""
    rng = random.Random(5)
    words = [f"W{i}" for i in range(300)]
    common = [rng.choice(words) for _ in range(25)]
    rows, i = [], 1000
    for _ in range(25):
        text = [rng.choice(words) for _ in range(rng.choice([3, 8, 30, 80]))]
        for _ in range(rng.randint(1, 8)):
            i -= 1
            rows.append((i, " ".join(text)))
            if rng.random() < 0.7 and len(text) > 5:
                text = list(text)
                text[rng.randrange(len(text))] = rng.choice(words)
        if rng.random() < 0.6:
            i -= 1
            rows.append((i, " ".join([*common, *text]).lower()))
    return rows + [(2000, None), (2001, ""), (2002, "\n"), (2003, "one"), (2004, "ONE"), (2005, "é É")]


def linked(spark, rows, batch_bytes):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string")
    return sorted(tuple(r) for r in link_similar(docs, 5, 80, batch_bytes).collect())


def test_equals_all_pairs_in_one_and_in_many_batches(spark):
    rows = made_up_rows()
    want = brute(rows, 5, 80)
    assert len({c for _, _, c in want}) < len(want) - 40
    assert linked(spark, rows, 1 << 20) == want
    assert linked(spark, rows, 3000) == want


def test_repeated_ids_and_no_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "A B C D E F"), (3, "q r s")]
    assert linked(spark, rows, 10) == brute(rows, 5, 80)
    assert linked(spark, [], 10) == []
    assert linked(spark, [(4, "x y")], 10) == [(4, 1, 4)]
