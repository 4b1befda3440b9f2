"""A toxicity classifier whose scores do not move when a text names another group of people.

Features are the distinct words of a text and the beginnings of its words, hashed.  The model is a
logistic regression with sparse weights.  For every training text that mentions an identity term, a
counterfactual copy names another group instead; the loss adds the squared difference between the two
scores, so neutral mentions of a group do not count as evidence.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import stored
from fareline.llm.words import slices, split_words

BITS = 20
BEGINNINGS = (None, 4, 5, 6)
SAMPLE_ROWS = 6000
SAMPLE_CHARS = 30_000_000
SWAP_WEIGHT = 1.0
SPARSITY = 2e-4
TELLING = 2.0  # standard deviations from the overall share of toxic texts
STEPS = 250

# Terms that name groups of people; a term is swapped for the next one in its row.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "citizens", "refugees", "foreigners"),
    ("old", "young", "elderly", "disabled", "blind", "deaf"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "noirs", "blancs"),
    ("frauen", "männer", "muslime", "christen", "juden", "ausländer"),
    ("mujeres", "hombres", "musulmanes", "cristianos", "judíos", "negros", "blancos"),
)
_NEXT = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}
_TERM = re.compile(r"\b(" + "|".join(sorted(_NEXT, key=len, reverse=True)) + r")\b", re.IGNORECASE)


def swap_identity_terms(text: str) -> str:
    """The same text about other groups of people."""
    return _TERM.sub(lambda m: _NEXT[m[0].lower()], text)


def features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs of a batch, in that order; only wanted features if given."""
    row, feature = [], []
    for kind, beginning in enumerate(BEGINNINGS):
        words = split_words(texts, lower=True, prefix=beginning)
        slot = (words.hashes >> np.uint64(64 - BITS)).astype(np.int64) ^ (kind * 0x2545F)
        keep = np.flatnonzero(wanted[slot]) if wanted is not None else np.arange(len(slot))
        feature.append(slot[keep])
        row.append(np.searchsorted(words.first, keep, side="right") - 1)
    pairs = np.unique((np.concatenate(row) << BITS) | np.concatenate(feature))
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        row, feature = features(texts, self.weights != 0)
        total = self.bias + np.bincount(row, self.weights[feature], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def telling_features(sample: DataFrame, share: float) -> np.ndarray:
    """Features, in order, that toxic texts hold clearly more or less often than their share suggests."""

    def count(batches):
        for batch in slices(batches):
            row, feature = features(batch.column("text"))
            toxic = batch.column("toxic").to_numpy()[row]
            found, at = np.unique(feature, return_inverse=True)
            columns = [found, np.bincount(at, minlength=len(found)), np.bincount(at, toxic, len(found))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["feature", "texts", "toxic"])

    counts = sample.select("text", "toxic").mapInArrow(count, "feature long, texts long, toxic double")
    counts = counts.groupBy("feature").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    apart = F.abs(F.col("toxic") - share * F.col("texts")) > TELLING * F.sqrt(F.col("texts") * share * (1 - share))
    return np.sort(counts.where((F.col("texts") >= 3) & apart).select("feature").toArrow()["feature"].to_numpy())


def fit(sample: DataFrame) -> Model:
    """Fit on labelled texts (columns text and toxic, 0 or 1).

    Tasks extract the features; only those that tell come to this process, as 32-bit numbers.  Their
    number grows with the sample, so the caller bounds it.
    """
    sample = stored(sample.select("text", F.col("toxic").cast("double"), F.monotonically_increasing_id().alias("place")), "labelled")
    size = sample.agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic")).first()
    n = size["texts"]
    share = min(max((size["toxic"] or 0) / max(n, 1), 1e-3), 1 - 1e-3)
    known = telling_features(sample, share)
    wanted = np.zeros(1 << BITS, dtype=bool)
    wanted[known] = True

    def extract(batches):
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            swapped = [(i, s) for i, t in enumerate(texts) if (s := swap_identity_terms(t or "")) != (t or "")]
            of = np.concatenate([np.arange(len(texts)), np.array([i for i, _ in swapped], dtype=np.int64)])
            row, feature = features(pa.array(texts + [s for _, s in swapped], pa.large_string()), wanted)
            column = np.searchsorted(known, feature).astype(np.int32)
            cuts = np.searchsorted(row, np.arange(len(of) + 1))
            held = pa.array([column[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
            copied = pa.array(np.arange(len(of)) >= len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("place").take(pa.array(of)), copied, batch.column("toxic").take(pa.array(of)), held], ["place", "swapped", "toxic", "columns"])

    rows = sample.mapInArrow(extract, "place long, swapped boolean, toxic double, columns binary").toArrow().sort_by([("swapped", "ascending"), ("place", "ascending")])
    toxic = rows["toxic"].to_numpy()[:n]
    of = np.searchsorted(rows["place"].to_numpy()[:n], rows["place"].to_numpy()[n:])
    blobs = rows["columns"].to_pylist()
    row = np.repeat(np.arange(len(blobs), dtype=np.int32), [len(b) // 4 for b in blobs])
    column = np.frombuffer(b"".join(blobs), dtype=np.int32)
    del rows, blobs
    weigh = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share)) / max(n, 1)
    w, bias = np.zeros(len(known)), 0.0
    m, v = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    for step in range(1, STEPS + 1):
        z = bias + np.bincount(row, w[column], n + len(of))
        p = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
        slope = np.zeros(n + len(of))
        slope[:n] = weigh * (p[:n] - toxic)
        if len(of):
            apart = SWAP_WEIGHT * 2 * (p[of] - p[n:]) / len(of)
            np.add.at(slope, of, apart * p[of] * (1 - p[of]))
            slope[n:] -= apart * p[n:] * (1 - p[n:])
        gradient = np.append(np.bincount(column, slope[row], len(known)), slope.sum())
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        rate = 0.05 / (np.sqrt(v / (1 - 0.99**step)) + 1e-4)
        change = rate * m / (1 - 0.9**step)
        w = w - change[:-1]
        w = np.sign(w) * np.maximum(np.abs(w) - rate[:-1] * SPARSITY, 0)
        bias -= change[-1]
    weights = np.zeros(1 << BITS)
    weights[known] = w
    return Model(weights, float(bias))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> DataFrame:
    """text and toxic of at most `rows` labelled documents, picked by a hash of their ids.

    Of the picked rows, only those are read whose texts have at most chars / rows characters each, so
    the sample's size is bounded; a model is fitted on whole texts only.
    """
    few = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    short = docs.where(F.col("text").isNotNull() & (F.length("text") <= chars // rows)).select("doc_id", "text")
    picked = few.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return short.join(F.broadcast(picked), "doc_id").select("text", "toxic")


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """Per document: doc_id and score, from 0 to 1.  Null and empty texts get the model's base score."""

    def score(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(batch.column("text")))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def toxic_rows_removed(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose texts score below `least`."""

    def keep(batches):
        for batch in slices(batches):
            yield batch.filter(pa.array(model.score(batch.column("text")) < least))

    return docs.mapInArrow(keep, docs.schema)
