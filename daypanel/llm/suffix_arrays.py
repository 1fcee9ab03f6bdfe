"""Suffix arrays of byte strings by repeated refinement of ranks, and common prefixes of neighbours."""

from __future__ import annotations

import numpy as np

FIRST_BYTES = 7


def suffix_array(data: bytes) -> np.ndarray:
    """Starts of all suffixes in sorted order (Larsson and Sadakane).

    Suffixes sorted by their first h bytes are sorted by 2h with the ranks that begin h bytes
    further on; only groups of suffixes that are still equal are sorted again.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    padded = np.concatenate([np.frombuffer(data, np.uint8).astype(np.int64) + 1, np.zeros(FIRST_BYTES, np.int64)])
    key = np.zeros(n, np.int64)
    for k in range(FIRST_BYTES):
        key = key * 257 + padded[k : k + n]
    order = np.argsort(key, kind="stable")
    at, key = np.arange(n), key[order]
    rank, reach = np.zeros(n + 1, np.int64), FIRST_BYTES
    while True:
        new = np.diff(key, prepend=key[0] - 1) != 0
        first = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        rank[order[at]] = first + 1  # 0 stands for the end of the text
        alone = new & np.append(new[1:], True)
        at = at[~alone]
        if not len(at):
            return order
        suffix = order[at]
        key = rank[suffix] * (n + 1) + rank[np.minimum(suffix + reach, n)]
        by = np.argsort(key, kind="stable")
        order[at], key = suffix[by], key[by]
        reach *= 2


def common_prefixes(data: bytes, order: np.ndarray) -> np.ndarray:
    """For each suffix in sorted order, how many bytes it shares with the one before it (Kasai)."""
    n = len(data)
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    previous = np.where(rank > 0, order[np.maximum(rank - 1, 0)], -1).tolist()
    shared, h = [0] * n, 0
    for i, j in enumerate(previous):
        if j < 0:
            h = 0
            continue
        most = n - max(i, j)
        while h < most and data[i + h] == data[j + h]:
            h += 1
        shared[i] = h
        if h:
            h -= 1
    return np.array(shared, np.int64)[order]
