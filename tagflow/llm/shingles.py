"""Hashes of words and of word shingles, computed on the UTF-8 bytes of a text with NumPy.

A word is a run of bytes other than space and \\t..\\r; A-Z count as a-z.
Equal words have equal 64-bit hashes, so sets of shingle hashes stand for
sets of shingles.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LOWER += 1
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_BASE = 0x9E3779B97F4A7C15
_STEP = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                  0x589965CC75374CC3], dtype=np.uint64)
_powers = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power_table(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(1024, 2 * n), _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


def word_hashes(text: str | None) -> np.ndarray:
    """The hash of each word of the text, in order."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    at = np.flatnonzero(_IS_WORD[data])
    if not len(at):
        return np.zeros(0, dtype=np.uint64)
    first = np.empty(len(at), dtype=bool)
    first[0] = True
    np.not_equal(at[1:], at[:-1] + 1, out=first[1:])
    starts = np.flatnonzero(first)
    lengths = np.diff(starts, append=len(at))
    inside = np.arange(len(at)) - np.repeat(starts, lengths)
    powers = _power_table(int(lengths.max()))
    return mix(np.add.reduceat(_LOWER[data[at]] * powers[inside], starts))


def shingle_hashes(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The hash of each run of ``size`` words; a shorter text is one shingle, an empty one has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        total += words[i:i + n] * _STEP[i % len(_STEP)]
        if size > len(_STEP):
            total = mix(total)
    return mix(total)


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingle hashes of a text, ascending."""
    return np.unique(shingle_hashes(text, size))
