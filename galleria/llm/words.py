"""Words and word runs of whole texts as 64-bit hashes, computed for all words of a text at once.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, with A-Z in lower case.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SEED = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, count: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(count - 1, base, np.uint64))), dtype=np.uint64)


_forward, _backward = _powers(_BASE, 1 << 16), _powers(_BASE_INVERSE, 1 << 16)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads differences in any bit over all bits."""
    values = (values ^ values >> np.uint64(32)) * _SEED
    return values ^ values >> np.uint64(29)


def word_hashes(text: str) -> np.ndarray:
    """A hash for every word of ``text``, in order.

    The hash is the word's polynomial over its UTF-8 bytes, taken as the
    difference of two running sums over the text.
    """
    global _forward, _backward
    data = np.frombuffer(text.encode(), np.uint8)
    if len(data) >= len(_forward):
        _forward, _backward = _powers(_BASE, 2 * len(data)), _powers(_BASE_INVERSE, 2 * len(data))
    inside = np.concatenate(([False], (data != 32) & ((data < 9) | (data > 13)), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    folded = data + ((data >= 65) & (data <= 90)) * np.uint8(32) + np.uint64(1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(folded * _forward[: len(data)], dtype=np.uint64)))
    return mixed((sums[ends] - sums[starts]) * _backward[starts])


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` words; of a shorter text, one for all its words; none without words."""
    length = min(length, len(words))
    if not length:
        return words
    count = len(words) - length + 1
    total = np.full(count, length, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mixed(total)
