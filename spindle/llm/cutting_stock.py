"""Cutting-stock patterns from a length histogram by column generation."""

from __future__ import annotations

import numpy as np

#: Stop when the linear program is proven to be within this share of its optimum.
GAP = 0.003


def best_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill ``capacity``, any number of each size: unbounded knapsack by dynamic programming."""
    by_size = np.full(capacity + 1, -np.inf)
    by_size[sizes] = worth
    value, last = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        options = by_size[1:room + 1] + value[room - 1::-1]
        size = int(options.argmax()) + 1
        value[room], last[room] = (options[size - 1], size) if options[size - 1] > value[room - 1] else (value[room - 1], 0)
    pattern, room = np.zeros(len(sizes), dtype=np.int64), capacity
    while room > 0:
        if last[room]:
            pattern[np.searchsorted(sizes, last[room])] += 1
        room -= last[room] or 1
    return float(value[capacity]), pattern


def fractional_patterns(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and how often each is used (not whole numbers) so that few bins hold all pieces.

    A linear program whose columns are patterns. It starts with one size per
    pattern; each step adds the pattern that the current prices value most and
    takes out the one that runs to zero first.
    """
    fit = capacity // sizes
    patterns, inverse, used = np.diag(fit), np.diag(1.0 / fit), counts / fit
    volume = counts @ sizes / capacity  # no packing needs fewer bins
    while True:
        value, pattern = best_pattern(sizes, inverse.sum(axis=0), capacity)
        if used.sum() <= (1 + GAP) * max(volume, used.sum() / value):
            return patterns, used
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        used = np.maximum(used - step * change, 0)
        used[out] = step
        patterns[out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row


def cut_plan(counts: np.ndarray, full_enough: float) -> list[tuple[int, dict[int, int]]]:
    """Whole-numbered patterns ``(bins, {size: pieces per bin})`` for ``counts[size]`` pieces.

    The capacity is the largest size, ``len(counts) - 1``. Patterns filled below
    ``full_enough`` are left out, and shares of a bin are rounded down; the
    pieces that no pattern takes are the caller's to place.
    """
    capacity = len(counts) - 1
    sizes = np.flatnonzero(counts)
    if not len(sizes):
        return []
    patterns, used = fractional_patterns(sizes, counts[sizes], capacity)
    return [(int(n), {int(sizes[i]): int(row[i]) for i in np.flatnonzero(row)})
            for row, n in zip(patterns, np.floor(used + 1e-6)) if n >= 1 and row @ sizes >= full_enough * capacity]
