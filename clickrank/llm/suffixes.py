"""Sorting suffixes by the difference-cover method, as deep as needed.

The positions 1 and 2 modulo 3 are the sample: any two suffixes reach it at a common distance
of at most two. Sampled triples are sorted and named, the string of names is sorted in the
same way, and the remaining suffixes are merged in by their first symbols and the rank of the
sampled suffix after them. Each level triples the depth compared, so the recursion can stop
once names stand for prefixes as long as wanted.
"""

from __future__ import annotations

import numpy as np

#: Up to so many symbols, three of them fit into 63 bits; beyond, pairs are named first, and 31 bits hold each name.
FEW_SYMBOLS = (1 << 21) - 4


def _names(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Rank of each key from 1, equal for equal keys, and the number of ranks."""
    order = np.argsort(keys)
    ordered = keys[order]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return rank, int(rank[order[-1]])


def sorted_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Start positions ordered by the suffixes' first ``depth`` symbols or more.

    ``symbols`` are positive integers below 2**21, or not above their number if that is larger.
    """
    n = len(symbols)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    s = np.concatenate([symbols.astype(np.int64), np.zeros(3, np.int64)])
    bits = 21 if n <= FEW_SYMBOLS else 31
    pair = s[:-1] << bits | s[1:]
    if bits > 21:
        pair, _ = _names(pair)
    first, second, rest = np.arange(1, n, 3), np.arange(2, n, 3), np.arange(0, n, 3)
    sample = np.concatenate([first, second])
    names, distinct = _names(pair[sample] << bits | s[sample + 2])
    if distinct < len(sample) and depth > 3:
        # The zero ends the first half, so that its suffixes don't run on into the second.
        halves = np.concatenate([names[: len(first)] + 1, [1], names[len(first) :] + 1])
        order = sorted_suffixes(halves, -(-depth // 3))
        order = order[order != len(first)]
        order = sample[order - (order > len(first))]
    else:
        order = sample[np.argsort(names, kind="stable")]
    rank = np.zeros(n + 3, np.int64)
    rank[order] = np.arange(1, len(order) + 1)

    one = s[rest] << bits | rank[rest + 1]
    by_key = np.argsort(one)
    rest, one = rest[by_key], one[by_key]
    two = pair[rest] << bits | rank[rest + 2]
    is_first = order % 3 == 1
    ones, twos = order[is_first], order[~is_first]
    before = np.searchsorted(s[ones] << bits | rank[ones + 1], one)
    before += np.searchsorted(pair[twos] << bits | rank[twos + 2], two)
    merged = np.empty(n, np.int64)
    place = np.maximum.accumulate(before) + np.arange(len(rest))
    left = np.ones(n, bool)
    left[place] = False
    merged[place], merged[left] = rest, order
    return merged


def equal_prefixes(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Group the strings of ``size`` bytes (8 or more) at ``starts``: their order, and where in it a new string begins."""
    wanted = np.zeros(len(data), bool)
    wanted[starts] = True
    order = sorted_suffixes(data.astype(np.int64) + 1, size)
    order = order[wanted[order]]
    words = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    same = np.arange(1, len(order))
    for at in [*range(0, size - 8, 8), size - 8]:
        same = same[words[order[same] + at] == words[order[same - 1] + at]]
    new = np.ones(len(order), bool)
    new[same] = False
    return order, new
