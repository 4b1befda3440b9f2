"""Hashes of the words and word sequences of many texts at once, for use inside Spark tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return.  Every step is a numpy operation over a whole Arrow batch, so no Python loop runs per word.
Memory is bounded by the batch: the byte-level work is done in blocks of ``BLOCK`` bytes, cut
between words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(lower: bool) -> np.ndarray:
    letters = np.arange(256)
    if lower:
        letters[ord("A") : ord("Z") + 1] += 32
    return mix((letters.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))


_CODES = {lower: _byte_codes(lower) for lower in (False, True)}
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** n modulo 2**64."""
    known = _POWERS.get(base)
    if known is None or len(known) <= n:
        steps = np.full(max(n, BLOCK) + 1, base, dtype=np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= 2 * BLOCK:
            _POWERS[base] = known
    return known


@dataclass
class Words:
    """The words of a batch of texts: text i owns entries first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def text(self, a: int, b: int) -> bytes:
        """The words a to b (exclusive), joined by one space."""
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.starts[a:b], self.ends[a:b]))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (and the end)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None and held.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches, most_bytes: int = SLICE_BYTES):
    """Cut record batches so that the texts of each have about most_bytes, or are one text."""
    for batch in batches:
        upto = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(upto):
            before = upto[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(upto, before + most_bytes, side="right")))
            yield batch.slice(at, end - at)
            at = end


def split_words(texts: pa.Array, lower: bool = False, prefix: int | None = None) -> Words:
    """Find and hash the words of every text; null counts as an empty text.

    lower: hash A-Z as a-z.  prefix: hash only that many leading bytes of each word.
    """
    data, bounds = text_bytes(texts)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = _hash_spans(data, starts, ends if prefix is None else np.minimum(ends, starts + prefix), _CODES[lower])
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends, data)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), dtype=np.uint64)
    inverse = pow(_BASE, -1, 1 << 64)
    i = 0
    while i < len(starts):
        a = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, a + BLOCK, side="right")))
        n = int(ends[j - 1] - a)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(codes[data[a : a + n]] * _powers(_BASE, n)[:n], out=sums[1:])
        s, e = starts[i:j] - a, ends[i:j] - a
        out[i:j] = (sums[e] - sums[s]) * _powers(inverse, n)[s]
        i = j
    return mix(out)


def sequence_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of k consecutive entries; entry i covers words i to i + k."""
    if len(words) < k:
        return np.empty(0, dtype=np.uint64)
    done, total, run, width = 0, None, words, 1
    while True:
        if k & width:
            part = run[done : done + len(words) - k + 1]
            total = part.copy() if total is None else total + part * _powers(int(_STEP), k)[done]
            done += width
        if done == k:
            return mix(total + np.uint64(k))
        run = run[:-width] + run[width:] * _powers(int(_STEP), k)[width]
        width *= 2


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k-word shingle hashes of all texts and where each text's begin (and the end).

    A text with fewer than k words has its whole word sequence as its one shingle; a text without
    words has none.
    """
    counts = np.diff(words.first)
    sizes = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(sizes)))
    out = np.empty(first[-1], dtype=np.uint64)
    runs = sequence_hashes(words.hashes, k)
    long = np.flatnonzero(counts >= k)
    if len(long):
        at = np.repeat(words.first[long] - first[long], sizes[long])
        into = np.repeat(counts >= k, sizes)
        out[into] = runs[np.flatnonzero(into) + at]
    for i in np.flatnonzero((counts > 0) & (counts < k)):
        out[first[i]] = sequence_hashes(words.hashes[words.first[i] : words.first[i + 1]], int(counts[i]))[0]
    return out, first
