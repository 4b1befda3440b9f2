import random
import re
from collections import Counter, defaultdict

from fareline.llm.collocations import frequent_sequences, mine_collocations, named_phrases

SCHEMA = "doc_id long, text string, lang string, rank int, phrase string"


def brute_force(rows, least, share, top):
    """Every phrase of every piece, counted one by one."""
    totals, counts = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    want = []
    for lang, f in counts.items():
        n, found = totals[lang], []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    covered[p[i : i + size]] = max(covered[p[i : i + size]], a)
        for p, a in candidates.items():
            if 100 * covered[p] >= share * a:
                continue
            score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            want.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(want)


def made_up_texts():
    rng = random.Random(5)
    words = ["new", "york", "City", "the", "a", "é", "ÉCOLE", "a b", "x\x1cy", "long" * 50]
    rare = [f"rare{i}" for i in range(300)]
    rows = []
    for i in range(600):
        text = "".join(rng.choice([*words, "New York City Hall", rng.choice(rare)]) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "\v"]) for _ in range(rng.randrange(40)))
        rows.append((text, rng.choice(["en", "en", "fr", None, "und"])))
    return rows + [(None, "en"), ("", "en"), (" .,", "xx"), ("same line again and again " * 300, "fr")] + [("Copied text, the same each time", "en")] * 200


def test_equals_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, l, 1, "p") for i, (t, l) in enumerate(rows)], SCHEMA)
    for least, share, top in [(20, 100, 2000), (5, 80, 15)]:
        got = sorted(tuple(r) for r in mine_collocations(docs, least, share, top).collect())
        want = brute_force(rows, least, share, top)
        assert want and got == want


def test_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_more_tasks_do_not_hand_in_more_rows(spark):
    """The words of a frequent phrase come from few texts, not from every task that reads it."""
    rng = random.Random(7)
    rows = [(" ".join(rng.choices(["new", "york", "city", "hall", "the", "a"], k=40)) + f" {i}", "en") for i in range(400)]
    texts = spark.createDataFrame(rows, "text string, lang string").repartition(40).select("lang", "text")
    frequent = frequent_sequences(texts, 20).localCheckpoint()
    named = named_phrases(texts, frequent).where("words > 0").localCheckpoint()
    assert named.select("phrase").distinct().count() == frequent.count() > 200
    assert named.count() < 2 * frequent.count()
