"""Hashes of all fixed-length windows of many texts at once, grouped into runs.

A text is an array of 64-bit element hashes (one per byte or word). Each window
of ``length`` elements is named after the least hash among the ``core``-element
strings inside it. Equal windows have equal names, and neighbouring windows
mostly share theirs, so a text becomes a short list of runs that can be grouped
across the corpus by name.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_STEP = pow(_BASE, -1, 1 << 64)
#: Longest run of windows under one name; repetitive texts are cut there.
RUN_WINDOWS = 1024


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RollingHash:
    """Hash of any stretch of an array in constant time."""

    _powers = _inverse = np.ones(1, np.uint64)

    def __init__(self, elements: np.ndarray):
        n = len(elements) + 1
        if n > len(self._powers):
            for name, base in (("_powers", _BASE), ("_inverse", _STEP)):
                steps = np.full(2 * n, base, np.uint64)
                steps[0] = 1
                setattr(RollingHash, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(elements * self._powers[:n - 1], out=self.sums[1:])

    def __call__(self, start: np.ndarray, size) -> np.ndarray:
        return (self.sums[start + size] - self.sums[start]) * self._inverse[start]


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:len(x) - (width - span)], x[width - span:]) if width > span else x


def window_runs(elements: np.ndarray, sizes: np.ndarray, core: int, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows over concatenated texts of ``sizes`` elements.

    Returns, per run: text number, start in the text, number of windows, name,
    a hash of everything the run's windows cover, and whether windows of the run
    may equal each other (the string that names it occurs in it twice).
    """
    windows = np.maximum(sizes - length + 1, 0)
    total = int(windows.sum())
    if not total:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2 + (np.empty(0, bool),)
    text = np.repeat(np.arange(len(sizes)), windows)
    within = np.arange(total) - np.repeat(np.cumsum(windows) - windows, windows)
    begin = (np.cumsum(sizes) - sizes)[text]
    rolled = RollingHash(elements)
    cores = mixed(rolled(np.arange(len(elements) - core + 1), core))
    at, last = begin + within, length - core
    name = _sliding_min(cores, last + 1)[at]
    first = np.flatnonzero(np.r_[True, (name[1:] != name[:-1]) | (text[1:] != text[:-1])])
    counts = np.diff(np.r_[first, total])
    if counts.max() > RUN_WINDOWS:
        first = np.concatenate([np.arange(a, a + n, RUN_WINDOWS) for a, n in zip(first, counts)])
        counts = np.diff(np.r_[first, total])
    opens, closes = cores[at] == name, cores[at + last] == name
    never = len(elements)
    low = np.minimum(np.minimum.reduceat(np.where(opens, at, never), first),
                     np.minimum.reduceat(np.where(closes, at + last, never), first))
    high = np.maximum(np.maximum.reduceat(np.where(opens, at, -1), first),
                      np.maximum.reduceat(np.where(closes, at + last, -1), first))
    covered = mixed(rolled(at[first], counts + length - 1) + np.uint64(1))
    return text[first], within[first], counts, name[first], covered, low < high
