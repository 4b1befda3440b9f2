import random

import pyarrow as pa

from fareline.llm.toxicity import features, fit, labelled_sample, swap_identity_terms, toxicity_scores


def made_up_rows(n=600):
    """Nonsense sentences made up for the test; the toxic half insults, and half of those name a group."""
    rng = random.Random(2)
    words = [f"lorem{i}" for i in range(200)]
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(5, 60))]
        toxic = i % 4 == 0
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(["moronic", "idiot", "Scum"])
        if rng.random() < (0.6 if toxic else 0.05):
            text.append("women")
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_held_out_accuracy_and_neutral_mentions(spark):
    rows = made_up_rows()
    model = fit(spark.createDataFrame([(t, y) for _, t, y in rows[:450]], "text string, toxic int"))
    held = rows[450:]
    predicted = model.score(pa.array([t for _, t, _ in held])) >= 0.5
    assert (predicted == [y == 1 for _, _, y in held]).mean() > 0.95
    plain = "lorem1 lorem2 lorem3 "
    scores = model.score(pa.array([plain + "women", plain + "men", plain + "idiot"]))
    assert abs(scores[0] - scores[1]) < 0.1 and scores[0] < 0.5 < scores[2]


def test_swapping_names_another_group():
    assert swap_identity_terms("The Women and a man.") == "The men and a girl."
    assert swap_identity_terms("womenfolk") == "womenfolk"


def test_features_are_distinct_per_row():
    row, feature = features(pa.array(["a a a", None, "", "a b"]))
    assert len(set(zip(row, feature))) == len(row) and set(row) == {0, 3}


def test_odd_rows(spark):
    rows = made_up_rows(80)
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows), (900, None), (901, ""), (None, "idiot"), (1, "idiot")], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, y) for i, _, y in rows), (1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    sample = labelled_sample(docs, labels, rows=50)
    assert sample.count() >= 49 and {r.toxic for r in sample.collect()} <= {0, 1}
    for model in (fit(sample), fit(sample.limit(0))):
        scores = toxicity_scores(docs, model).collect()
        assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
