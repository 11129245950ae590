"""Sorting suffixes by prefix hashes, to find windows of text that occur more than once."""

from __future__ import annotations

import numpy as np

#: An odd base has an inverse modulo 2**64, so a window's hash does not depend on its place.
BASE = 0x9E3779B97F4A7C15
#: Bytes after the text that wide reads may touch.
PAD = 8


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(value: np.ndarray) -> np.ndarray:
    """Spread every bit over all others; the low bits of a polynomial hash depend on few bits of the text."""
    value = value ^ (value >> np.uint64(32))
    value = value * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values, from minima over 1, 2, 4 ... of them."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


class Suffixes:
    """Texts laid end to end, with the polynomial hash of every prefix.

    ``start`` and ``row`` give the place and the text of each window of ``length``
    bytes that lies within one text, in order; ``length`` is at least 8.
    """

    def __init__(self, texts: list[bytes], length: int, base: int = BASE):
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        self.length, self.begin = length, np.cumsum(sizes) - sizes
        self.text = np.frombuffer(b"".join(texts) + bytes(PAD), dtype=np.uint8)
        size = len(self.text) - PAD
        self.sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum((self.text[:size].astype(np.uint64) + np.uint64(1)) * powers(base, size), out=self.sums[1:])
        self.back = powers(pow(base, -1, 2**64), size + 1)
        self.eight = np.ndarray(size + 1, dtype=">u8", buffer=self.text, strides=(1,))  # the next eight bytes at every place
        windows = np.maximum(sizes - length + 1, 0)
        self.row = np.repeat(np.arange(len(texts)), windows)
        self.start = np.arange(len(self.row)) + np.repeat(self.begin - np.cumsum(windows) + windows, windows)

    def hashes(self, at: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        return (self.sums[at + size] - self.sums[at]) * self.back[at]

    def anchors(self) -> np.ndarray:
        """One value per window: the smallest hash among its pieces of half its length. Equal windows have equal values,
        and neighbouring windows mostly share one."""
        piece = self.length // 2
        if not len(self.start):
            return np.zeros(0, dtype=np.uint64)
        pieces = (self.sums[piece:] - self.sums[:-piece]) * self.back[:-piece]
        return sliding_minimum(mixed(pieces), self.length - piece + 1)[self.start]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of two suffixes, up to ``length``, by binary search over their hashes."""
        equal = self.hashes(a, self.length) == self.hashes(b, self.length)
        out = np.full(len(a), self.length)
        differ = np.flatnonzero(~equal)
        a, b = a[differ], b[differ]
        low, high = np.zeros(len(a), dtype=np.int64), np.full(len(a), self.length - 1)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.hashes(a, middle) == self.hashes(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        out[differ] = low
        return out

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Negative where suffix ``a`` comes first, positive where ``b`` does, 0 where ``length`` bytes agree."""
        at = self.common(a, b)
        last = np.minimum(at, self.length - 1)
        return np.where(at < self.length, self.text[a + last].astype(np.int64) - self.text[b + last], 0)

    def merge_sort(self, windows: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Sort windows within their groups; ``first`` and ``size`` give the group at each place.

        All pairs of sorted runs are merged at once: every window searches its place
        in the neighbouring run.
        """
        windows, run = windows.copy(), 1
        while len(live := np.flatnonzero(size > run)):
            inside = live - first[live]
            other = first[live] + (inside // run ^ 1) * run  # where the neighbouring run starts
            low, high = other.copy(), np.maximum(np.minimum(other + run, first[live] + size[live]), other)
            ties = inside // run % 2  # the left run goes first
            while len(busy := np.flatnonzero(low < high)):
                middle = (low[busy] + high[busy]) // 2
                passed = self.compare(self.start[windows[middle]], self.start[windows[live[busy]]]) < ties[busy]
                low[busy] = np.where(passed, middle + 1, low[busy])
                high[busy] = np.where(passed, high[busy], middle)
            moved = windows[live]
            windows[np.minimum(other, live - inside % run) + inside % run + low - other] = moved
            run *= 2
        return windows

    def byte_order(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The same as ``compare``, from the bytes themselves."""
        places = [*range(0, self.length - 7, 8), self.length - 8]
        plain = self.eight.view("=u8")  # equality doesn't depend on the order of bytes
        same = np.ones(len(a), dtype=bool)
        for place in places:
            same &= plain[a + place] == plain[b + place]
        out = np.zeros(len(a), dtype=np.int64)
        differ = np.flatnonzero(~same)
        for place in reversed(places):  # the first difference is written last
            left, right = self.eight[a[differ] + place], self.eight[b[differ] + place]
            out[differ] = np.where(left == right, out[differ], np.where(left > right, 1, -1))
        return out

    def classes(self, windows: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The windows in an order that puts equal ones side by side, and the places where a class of equal ones starts.

        Windows are grouped by anchor, first and last bytes, then sorted within their
        group. The order found is checked byte by byte. Should colliding hashes
        have spoilt it, all windows are sorted by their bytes instead.
        """
        plain, at = self.eight.view("=u8"), self.start[windows]
        key = mixed(mixed(anchor ^ plain[at] * np.uint64(BASE)) ^ plain[at + self.length - 8])
        order = np.argsort(key)
        windows, key = windows[order], key[order]
        new = np.r_[True, key[1:] != key[:-1]]
        first = np.flatnonzero(new)
        size = np.diff(np.r_[first, len(windows)])
        whole = self.hashes(self.start[windows], self.length)
        mixed_up = np.r_[False, (whole[1:] != whole[:-1]) & ~new[1:]]  # a group whose windows all agree is in order
        unsorted = np.where(np.logical_or.reduceat(mixed_up, first), size, 1)
        found = self.merge_sort(windows, np.repeat(first, size), np.repeat(unsorted, size))
        at, near = self.start[found], np.flatnonzero(~new)
        step = self.byte_order(at[near - 1], at[near])
        present = np.zeros(len(self.start), dtype=bool)
        present[found] = True
        if present[windows].all() and (step <= 0).all():
            new[near[step < 0]] = True
            return found, np.flatnonzero(new)
        _, label = np.unique(self.text[self.start[windows][:, None] + np.arange(self.length)], axis=0, return_inverse=True)
        order = np.argsort(label.ravel())
        return windows[order], np.flatnonzero(np.diff(label.ravel()[order], prepend=-1))

    def occur_earlier(self, windows: np.ndarray, anchor: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """For each of the ``windows``, whether an equal one lies in a text of lower ``rank`` (one rank per text)."""
        if not len(windows):
            return np.zeros(0, dtype=bool)
        ordered, first = self.classes(windows, anchor)
        ranks = rank[self.row[ordered]]
        lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.r_[first, len(ordered)]))
        out = np.zeros(len(self.start), dtype=bool)
        out[ordered] = ranks > lowest
        return out[windows]
