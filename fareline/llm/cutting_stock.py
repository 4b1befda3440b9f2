"""Cutting stock by column generation: which combinations of lengths fill containers with least waste."""

from __future__ import annotations

import numpy as np


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product without BLAS threads, which can hang in a process that has started a JVM."""
    return np.einsum("ij,j...->i...", a, b)


def _inverse(a: np.ndarray) -> np.ndarray:
    """Inverse by elimination with row exchanges, without BLAS threads."""
    n = len(a)
    rows = np.hstack((a, np.eye(n)))
    for i in range(n):
        top = i + int(np.argmax(np.abs(rows[i:, i])))
        rows[[i, top]] = rows[[top, i]]
        rows[i] /= rows[i, i]
        factor = rows[:, i].copy()
        factor[i] = 0
        rows -= np.outer(factor, rows[i])
    return rows[:, n:]


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack by dynamic programming: the most valuable content of one container."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    upto = np.searchsorted(sizes, np.arange(capacity + 1), side="right").tolist()
    for room in range(1, capacity + 1):
        fits = upto[room]
        best[room], last[room] = best[room - 1], -1
        if fits:
            worth = best[room - sizes[:fits]] + values[:fits]
            i = int(np.argmax(worth))
            if worth[i] > best[room]:
                best[room], last[room] = worth[i], i
    pattern, room = np.zeros(len(sizes)), capacity
    while room:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return float(best[capacity]), pattern


def fill_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 1e-3) -> list[tuple[int, np.ndarray]]:
    """Patterns and how often to use each, so that together they hold exactly `demand` pieces of each size.

    The linear program over all patterns is solved by the simplex method with priced columns, until no
    pattern can improve it by more than `gap`.  Its solution is rounded down; what is left, at most
    a few pieces for each pattern, is placed first-fit from the largest.
    """
    if not len(sizes):
        return []
    columns = np.diag(capacity // sizes).astype(float)
    target = demand + np.linspace(0.1, 0.2, len(sizes))  # unequal additions keep the simplex steps from stalling
    inverse, amounts = np.diag(1 / np.diag(columns)), target / np.diag(columns)
    for step in range(1, 40 * len(sizes)):
        value, pattern = best_pattern(inverse.sum(axis=0), sizes, capacity)
        if value <= 1 + gap:
            break
        change = _times(inverse, pattern)
        ratio = np.where(change > 1e-7, amounts / np.maximum(change, 1e-7), np.inf)
        out = int(np.argmin(ratio))
        columns[:, out] = pattern
        if step % 50:
            amounts = np.maximum(amounts - ratio[out] * change, 0)
            amounts[out] = ratio[out]
            pivot = inverse[out] / change[out]
            inverse -= np.outer(change, pivot)
            inverse[out] = pivot
        else:
            inverse = _inverse(columns)  # takes off the rounding errors that the updates gathered
            amounts = np.maximum(_times(inverse, target), 0)
    used, left = [], demand.astype(np.int64).copy()
    for i in np.argsort(-amounts, kind="stable"):
        pattern = columns[:, i].astype(np.int64)
        times = min(int(amounts[i] + 1e-6), int((left[pattern > 0] // pattern[pattern > 0]).min()))
        if times > 0:
            used.append((times, pattern))
            left -= times * pattern
    while left.any():
        pattern, room = np.zeros(len(sizes), dtype=np.int64), capacity
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        used.append((times, pattern))
        left -= times * pattern
    return used
