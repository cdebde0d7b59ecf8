"""Strings that repeat in a text, by threshold-bounded interval expansion on its Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

_PACKED = 7


def suffix_order(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of the text and the place of each; only suffixes still tied are sorted again at twice the length."""
    n = len(text)
    wide = np.concatenate([text.astype(np.int64) + 1, np.zeros(_PACKED, dtype=np.int64)])
    key = np.zeros(n, dtype=np.int64)
    for i in range(_PACKED):
        key = key * 260 + wide[i:i + n]
    order = np.argsort(key, kind="stable")
    place = np.empty(n, dtype=np.int64)
    ties, of, length = order, key[order], _PACKED
    base = np.arange(n)
    while True:
        new = np.r_[True, of[1:] != of[:-1]]
        first = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        place[ties] = base[first][group]
        order[base] = ties
        tied = np.diff(first, append=len(ties))[group] > 1
        ties, base = ties[tied], base[tied]
        if not len(ties):
            return order, place
        after = np.where(ties + length < n, place[np.minimum(ties + length, n - 1)] + 1, 0)
        of = place[ties] * (n + 1) + after
        sort = np.argsort(of, kind="stable")
        ties, of, length = ties[sort], of[sort], 2 * length


def repeats(text: np.ndarray, least: int) -> np.ndarray:
    """For each position of a text of symbols up to 256, whether the ``least`` symbols from there also start at another position.

    Intervals of the suffix order stand for strings. Putting each possible
    symbol in front of all strings of one length gives those of the next, and
    every interval that ends where no common prefix is known yet fixes it: at
    the length now reached. Lengths rise by one, so the search stops at
    ``least``; neighbours without a known value share at least that much.
    """
    text = np.append(text.astype(np.int64) + 1, 0)
    n = len(text)
    order, place = suffix_order(text)
    before = text[order - 1]
    extended = place[order - 1]
    same = np.argsort(before, kind="stable")
    equal = before[same[1:]] == before[same[:-1]]
    earlier, later = np.full(n, -1), np.full(n, n)
    earlier[same[1:][equal]] = same[:-1][equal]
    later[same[:-1][equal]] = same[1:][equal]
    shared = np.ones(n + 1, dtype=bool)
    shared[[0, n]] = False
    low, high = np.array([0]), np.array([n - 1])
    for _ in range(least):
        if not len(low):
            break
        sizes = high - low + 1
        at = np.arange(sizes.sum()) + np.repeat(low - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
        first = np.sort(extended[at[earlier[at] < np.repeat(low, sizes)]])
        last = np.sort(extended[at[later[at] > np.repeat(high, sizes)]])
        fresh = shared[last + 1]
        low, high = first[fresh], last[fresh]
        shared[high + 1] = False
    found = np.empty(n, dtype=bool)
    found[order] = shared[:-1] | shared[1:]
    return found[:-1]
