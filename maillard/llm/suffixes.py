"""Sorting all suffixes of a byte string by a difference cover, and finding equal prefixes."""

from __future__ import annotations

import numpy as np


def _names(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows of numbers, and each row's rank among the different ones, from 1."""
    width = max(int(c.max(initial=0)) for c in columns) + 1
    if width ** len(columns) < 2**62:
        packed = columns[0]
        for c in columns[1:]:
            packed = packed * width + c
        columns = (packed,)
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    for c in columns:
        new[1:] |= np.diff(c[order]) != 0
    names = np.empty(len(order), np.int64)
    names[order] = np.cumsum(new) + 1
    return order, names


def suffix_order(s: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``s`` (numbers from 1) in their order.

    Suffixes that start at two of every three places are named by their first three symbols. If
    names repeat, the string of names is sorted in the same way. A remaining suffix is one symbol
    before a named one, which orders it, and its place among the others follows from the same names.
    """
    n = len(s)
    if n < 3:
        return np.array(sorted(range(n), key=lambda k: s[k:].tolist()), np.int64)
    s = np.concatenate([s, np.zeros(3, np.int64)])
    # One place more keeps the two halves of the names apart if the first would end without a zero.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    order, names = _names(s[sample], s[sample + 1], s[sample + 2])
    if names.max() < len(sample):
        order = suffix_order(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    zeros = np.arange(0, n, 3)
    zeros = zeros[np.lexsort((rank[zeros + 1], s[zeros]))]
    sample = sample[order]
    sample = sample[sample < n]
    first, second = sample[sample % 3 == 1], sample[sample % 3 == 2]
    # Each remaining suffix is counted into the named ones, by one symbol and a rank or by two and a rank.
    width = n + 3
    before = np.searchsorted(s[first] * width + rank[first + 1], s[zeros] * width + rank[zeros + 1])
    _, pairs = _names(np.concatenate([s[second], s[zeros]]), np.concatenate([s[second + 1], s[zeros + 1]]))
    before += np.searchsorted(pairs[: len(second)] * width + rank[second + 2], pairs[len(second) :] * width + rank[zeros + 2])
    merged = np.full(n, -1, np.int64)
    merged[before + np.arange(len(zeros))] = zeros
    merged[merged < 0] = sample
    return merged


def equal_prefixes(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each of ``starts`` a number that is the same where the next ``length`` bytes are.

    Equal prefixes are neighbours in the order of suffixes, so only neighbours are compared.
    """
    wanted = np.full(len(text), -1, np.int64)
    wanted[starts] = np.arange(len(starts))
    order = suffix_order(text.astype(np.int64) + 1)
    order = order[wanted[order] >= 0]
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    new = np.ones(len(order), bool)
    for k in range(1, len(order), 20_000):
        new[k : k + 20_000] = (windows[order[k : k + 20_000]] != windows[order[k - 1 : k - 1 + len(order[k : k + 20_000])]]).any(axis=1)
    groups = np.empty(len(starts), np.int64)
    groups[wanted[order]] = np.cumsum(new)
    return groups
