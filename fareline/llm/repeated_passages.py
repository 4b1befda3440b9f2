"""Remove passages that repeat across documents, keeping the first occurrence of each.

A phrase is ``width`` consecutive words.  Every word covered by a phrase that also starts earlier
(in a document with a smaller id, or earlier in the same one) is removed.

Recurring phrases are confirmed in two rounds over batches of documents.  First each phrase is
represented by the smallest hash among its runs of ``PIECE`` words: equal phrases have equal ones,
and neighbouring phrases mostly share theirs, so few keys travel.  Then the phrases themselves are
compared where that key is shared.  A confirmed phrase that a batch holds once is thereby located.  Those
that it holds several times are compiled into Aho-Corasick automata of bounded size, and all documents
of the batch are streamed through them to locate every occurrence.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm import recurrence
from fareline.llm.words import Words, sequence_hashes, split_words

WIDTH = 20
PIECE = 6
PHRASES_PER_AUTOMATON = 40_000
NO_ID = np.iinfo(np.int64).max


def _phrases(words: Words, width: int) -> np.ndarray:
    """The word positions at which a phrase starts and stays within its text."""
    counts = np.maximum(np.diff(words.first) - width + 1, 0)
    before = np.concatenate(([0], np.cumsum(counts)[:-1]))
    return np.repeat(words.first[:-1] - before, counts) + np.arange(counts.sum())


def _least(pieces: np.ndarray, span: int) -> np.ndarray:
    """Minimum of each run of span entries."""
    width = 1
    while width * 2 <= span:
        pieces = np.minimum(pieces[:-width], pieces[width:])
        width *= 2
    return np.minimum(pieces[: len(pieces) - (span - width)], pieces[span - width :])


def _read(table: pa.Table, width: int) -> tuple[pa.Table, np.ndarray, Words, np.ndarray, np.ndarray]:
    """A batch in document order: the table, ids, words, phrase starts and phrase hashes."""
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    ids = table["doc_id"].fill_null(NO_ID).to_numpy()
    words = split_words(table["text"].combine_chunks())
    starts = _phrases(words, width)
    hashes = sequence_hashes(words.hashes, width)[starts] if len(starts) else np.empty(0, np.uint64)
    return table, ids, words, starts, hashes


def _keys(words: Words, starts: np.ndarray, width: int) -> np.ndarray:
    piece = min(PIECE, width)
    return _least(sequence_hashes(words.hashes, piece), width - piece + 1)[starts] if len(starts) else np.empty(0, np.uint64)


def _spelled(words: Words) -> tuple[str, int]:
    """All words of a batch as one string, each word as the same few characters.

    Nodes of an automaton search their branches one by one, so a small alphabet matters.  Each place
    in a word has characters of its own, so a match cannot start inside a word.
    """
    known, number = np.unique(words.hashes, return_inverse=True)
    places = next(n for n in range(3, 9) if (255 // n) ** n >= len(known))
    base = 255 // places
    letters = np.empty((len(number), places), dtype=np.uint8)
    for place in range(places):
        letters[:, place] = number % base + place * base
        number = number // base
    return letters.tobytes().decode("latin-1"), places


def _locate(words: Words, patterns: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence in the batch of the phrases that start at the given words: its start and phrase number."""
    text, places = _spelled(words)
    found = [np.empty((0, 2), np.int64)]
    for a in range(0, len(patterns), PHRASES_PER_AUTOMATON):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, start in enumerate(patterns[a : a + PHRASES_PER_AUTOMATON].tolist(), a):
            automaton.add_word(text[start * places : (start + width) * places], number)
        automaton.make_automaton()
        for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if end - begin >= width:
                hits = np.array(list(automaton.iter(text[begin * places : end * places])), dtype=np.int64).reshape(-1, 2)
                found.append(np.column_stack((begin + (hits[:, 0] + 1) // places - width, hits[:, 1])))
    located = np.concatenate(found)
    return located[:, 0], located[:, 1]


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH, batch_bytes: int = recurrence.BATCH_BYTES) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and text, the kept words joined by one space.

    Null or empty texts give no words and an empty text.  Rows that repeat an id count in the order
    of their texts, so the later of two equal rows loses its passages.  Documents without an id come
    after all others; between two of them in different batches, both keep a shared passage.
    Other columns are not read.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("-"), F.xxhash64("text")))
    batches, n = recurrence.with_batches(docs.select(F.col("doc_id").cast("long"), "text"), key, batch_bytes=batch_bytes)
    buckets = n // 2 + 1

    def hand_in_keys(key: tuple, table: pa.Table) -> pa.Table:
        _, _, words, starts, _ = _read(table, width)
        keys = np.unique(_keys(words, starts, width))
        return recurrence.packed(key[0].as_py(), keys, np.empty(0, np.int64), buckets)

    def hand_in_phrases(key: tuple, table: pa.Table, answer: pa.Table) -> pa.Table:
        _, ids, words, starts, hashes = _read(table, width)
        shared, _ = recurrence.member(_keys(words, starts, width), recurrence.unpacked(answer, np.int64)[0])
        phrases, first = np.unique(hashes[shared], return_index=True)
        owner = np.searchsorted(words.first, starts[shared][first], side="right") - 1
        return recurrence.packed(key[0].as_py(), phrases, ids[owner], buckets)

    def remove(key: tuple, table: pa.Table, answer: pa.Table) -> pa.Table:
        table, ids, words, starts, hashes = _read(table, width)
        elsewhere, earliest = recurrence.unpacked(answer, np.int64)
        phrases, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        shared, at = recurrence.member(phrases, elsewhere)
        owner = ids[np.searchsorted(words.first, starts[first], side="right") - 1]
        later = shared.copy()
        later[shared] = earliest[at[shared]] < owner[shared]
        again = [starts[first[later & (counts == 1)]]]
        several = counts > 1
        if several.any():
            patterns, later = starts[first[several]], later[several]
            found_at, number = _locate(words, patterns, width)
            again.append(found_at[later[number] | (found_at != patterns[number])])
        again, n = np.concatenate(again), len(words.hashes) + 1
        cover = np.bincount(again, minlength=n) - np.bincount(again + width, minlength=n)
        gone = np.cumsum(cover)[:-1] > 0
        before = np.concatenate(([0], np.cumsum(gone)))
        removed = before[words.first[1:]] - before[words.first[:-1]]
        texts = []
        for begin, end in zip(words.first[:-1], words.first[1:]):
            kept = begin + np.flatnonzero(~gone[begin:end])
            texts.append(b" ".join([words.data[s:e].tobytes() for s, e in zip(words.starts[kept].tolist(), words.ends[kept].tolist())]))
        return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(np.diff(words.first), pa.int64()), "n_removed": pa.array(removed, pa.int64()), "text": pa.array(texts, pa.binary()).cast(pa.string())})

    grouped = batches.groupBy("batch")
    keys = recurrence.shared_keys(grouped.applyInArrow(hand_in_keys, recurrence.PACKED))
    phrases = recurrence.shared_keys(grouped.cogroup(keys.groupBy("batch")).applyInArrow(hand_in_phrases, recurrence.PACKED), np.minimum)
    return grouped.cogroup(phrases.groupBy("batch")).applyInArrow(remove, "doc_id long, n_words long, n_removed long, text string")
