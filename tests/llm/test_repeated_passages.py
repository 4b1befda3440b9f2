import random

from fareline.llm.repeated_passages import remove_repeated_passages


def brute(rows, width):
    """Words kept per row, by comparing every phrase with every earlier one."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is not None, r[1] or "")):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - width + 1):
            phrase = tuple(words[i : i + width])
            if phrase in seen:
                gone.update(range(i, i + width))
            seen.add(phrase)
        out.setdefault(doc_id, []).append((len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return {k: sorted(v) for k, v in out.items()}


def made_up_rows():
    """Random words with shared passages, loops, copies, nulls and odd white space, made up for the test."""
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(400)]
    passages = [[rng.choice(words) for _ in range(n)] for n in (5, 6, 7, 12, 40, 300)]
    rows = []
    for i in range(120):
        parts = []
        for _ in range(rng.randint(0, 5)):
            p = rng.choice(passages)
            cut = rng.randint(0, len(p) // 2)
            parts += rng.choice([p, p[cut:], p[: len(p) - cut], [rng.choice(words) for _ in range(rng.randint(1, 30))]])
        rows.append((i * 7 % 121, rng.choice([" ", "\n", "\t ", "  "]).join(parts)))
    rows += [(500, None), (501, ""), (502, " \n "), (503, "a b " * 40), (504, "a b " * 41), (505, rows[3][1]), (506, rows[3][1])]
    return rows


def removed(spark, rows, width, batch_bytes):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, batch int")
    out = {}
    for r in remove_repeated_passages(docs, width, batch_bytes).collect():
        out.setdefault(r.doc_id, []).append((r.n_words, r.n_removed, r.text))
    return {k: sorted(v) for k, v in out.items()}


def test_equals_brute_force_in_one_and_in_many_batches(spark):
    rows = made_up_rows()
    want = brute(rows, 6)
    assert sum(n for v in want.values() for _, n, _ in v) > 1000
    assert removed(spark, rows, 6, 1 << 20) == want
    assert removed(spark, rows, 6, 4000) == want


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, "a b c d e f g"), (1, "a b c d e f g"), (None, "x y z x y z x y z")]
    assert removed(spark, rows, 6, 10) == brute(rows, 6)
    assert removed(spark, [], 6, 10) == {}
