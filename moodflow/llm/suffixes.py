"""Suffix arrays by difference covers, and equal prefixes of neighbouring suffixes."""

from __future__ import annotations

import numpy as np

# Symbols, names and ranks take this many bits, so that three of them fit in one sort key.
_BITS = 21
MAX_TEXT = (1 << _BITS) - 8


def _packed(*columns: np.ndarray) -> np.ndarray:
    key = columns[0].astype(np.int64)
    for column in columns[1:]:
        key = (key << _BITS) | column
    return key


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order, for an array of positive numbers.

    The positions not divisible by three are a difference cover: any two
    suffixes reach sampled positions within two steps.  The triples at these
    positions are sorted and named.  If names repeat, the suffixes of the
    string of names, found the same way, give their order.  The other
    suffixes are sorted by one symbol and the rank behind it, and merged in.
    """
    n = len(text)
    if n > MAX_TEXT:
        raise ValueError(f"a text of {n} symbols does not fit; the limit is {MAX_TEXT}")
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: tuple(text[i:])), np.int64)
    s = np.zeros(n + 3, np.int64)
    s[:n] = text
    # One more sample past the end keeps the two runs of names apart.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    keys = _packed(s[sample], s[sample + 1], s[sample + 2])
    order = np.argsort(keys)
    fresh = np.ones(len(order), np.int64)
    fresh[1:] = keys[order][1:] != keys[order][:-1]
    names = np.empty(len(order), np.int64)
    names[order] = np.cumsum(fresh)
    if fresh.sum() < len(order):
        order = suffix_array(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(order) + 1)
    sampled = sample[order]
    sampled = sampled[sampled < n]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(_packed(s[rest], rank[rest + 1]))]
    by_one, by_two = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    before = np.searchsorted(_packed(s[by_one], rank[by_one + 1]), _packed(s[rest], rank[rest + 1]))
    before += np.searchsorted(
        _packed(s[by_two], s[by_two + 1], rank[by_two + 2]), _packed(s[rest], s[rest + 1], rank[rest + 2])
    )
    out = np.empty(n, np.int64)
    place = before + np.arange(len(rest))
    out[place] = rest
    free = np.ones(n, bool)
    free[place] = False
    out[free] = sampled
    return out


def repeated_prefixes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the positions marked in ``starts`` begin ``length`` bytes that another marked one begins too."""
    order = suffix_array(data.astype(np.int64) + 1)
    order = order[starts[order]]
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, "<u8", padded.tobytes(), strides=(1,))
    left = np.arange(len(order) - 1)  # neighbours that are equal so far
    for at in [*range(0, length - 7, 8), length - 8]:
        left = left[words[order[left] + at] == words[order[left + 1] + at]]
    found = np.zeros(len(data), bool)
    found[order[left]] = True
    found[order[left + 1]] = True
    return found
