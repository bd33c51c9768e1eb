"""Packed trees over count vectors, which bound how much two token sets can share.

Tokens are hashed into groups; a set's point holds its number of tokens per group.  Two sets
share at most the sum over all groups of the smaller count.  A tree node keeps the largest
count per group of the points below it, so the same sum bounds whole subtrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GROUPS = 64
FANOUT = 16
PAIRS_AT_ONCE = 1 << 15


def count_vectors(values: np.ndarray, first: np.ndarray) -> list[bytes]:
    """One point per row: how many of its tokens fall into each group, a byte per group.

    ``first`` bounds each row's tokens. Larger sets get more groups, so that a group holds at
    most four hashed tokens on average and a byte always suffices. Groups are split by the leading
    bits of the hash: neighbours add up to the groups of a smaller set.
    """
    sizes = np.diff(first)
    bits = np.maximum(int(np.log2(GROUPS)), np.ceil(np.log2(np.maximum(sizes, 1) / 4))).astype(np.int64)
    starts = np.append(0, np.cumsum(1 << bits))
    group = (values >> np.repeat(64 - bits, sizes).astype(np.uint64)).astype(np.int64)
    counts = np.bincount(np.repeat(starts[:-1], sizes) + group, minlength=starts[-1]).astype(np.uint8).tobytes()
    return [counts[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]


def read_vectors(vectors: list[bytes], groups: int = GROUPS) -> np.ndarray:
    """Points as rows of ``groups`` counts; finer ones are added up."""
    out = np.empty((len(vectors), groups), np.int32)
    lengths = np.array([len(v) for v in vectors])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        counts = np.frombuffer(b"".join(vectors[i] for i in at), np.uint8)
        out[at] = counts.reshape(len(at), groups, -1).sum(axis=2, dtype=np.int32)
    return out


def pairs_may_link(a_size, b_size, a_vectors: list[bytes], b_vectors: list[bytes], percent: int) -> np.ndarray:
    """Whether each pair of sets can be similar enough, at the finest groups both have."""
    groups = np.array([min(len(a), len(b)) for a, b in zip(a_vectors, b_vectors, strict=True)])
    fits = np.zeros(len(groups), bool)
    for n in np.unique(groups):
        alike = np.flatnonzero(groups == n)
        for at in np.array_split(alike, len(alike) * n // PAIRS_AT_ONCE // GROUPS + 1):
            a, b = (read_vectors([v[i] for i in at], n) for v in (a_vectors, b_vectors))
            fits[at] = may_link(a_size[at], b_size[at], a, b, percent)
    return fits


def may_link(a_size, b_size, a_counts, b_counts, percent: int) -> np.ndarray:
    """Whether sets (or subtrees, by their smallest sizes) can reach ``percent`` Jaccard similarity."""
    most = np.minimum(a_counts, b_counts).sum(axis=1, dtype=np.int64)
    return most * (100 + percent) >= percent * (a_size + b_size)


class CountTree:
    """Trees over points sorted by key, one root for each key.

    Pairs of points, or of whole subtrees, that lie in one ``component`` are left out.
    """

    def __init__(self, key: np.ndarray, size: np.ndarray, counts: np.ndarray, component: np.ndarray | None = None):
        component = np.arange(len(key)) if component is None else component
        # Per level: smallest and largest size, largest counts, first child of each node.
        self.levels = [(size, size, counts, None)]
        self.components = [(component, component)]  # smallest and largest below each node
        while True:
            n = len(key)
            heads = np.ones(n, bool)
            heads[1:] = key[1:] != key[:-1]
            place = np.arange(n) - np.maximum.accumulate(np.where(heads, np.arange(n), 0))
            first = np.flatnonzero(place % FANOUT == 0)
            low, high, top, _ = self.levels[-1]
            self.levels.append((
                np.minimum.reduceat(low, first), np.maximum.reduceat(high, first),
                np.maximum.reduceat(top, first, axis=0), np.append(first, n),
            ))
            least, most = self.components[-1]
            self.components.append((np.minimum.reduceat(least, first), np.maximum.reduceat(most, first)))
            key = key[first]
            if len(np.unique(key)) == len(key):
                return

    def pairs(self, percent: int, a: np.ndarray | None = None, b: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of point pairs whose sets may be similar enough.

        The points of a pair have one key, or lie below the roots ``a[i] <= b[i]``.
        """
        roots = np.arange(len(self.levels[-1][0]))
        yield from self._below(len(self.levels) - 1, roots if a is None else a, roots if b is None else b, percent)

    def _below(self, level: int, a: np.ndarray, b: np.ndarray, percent: int):
        low, high, top, first = self.levels[level]
        near = (low[b] * percent <= high[a] * 100) & (low[a] * percent <= high[b] * 100)
        least, most = self.components[level]
        near &= np.minimum(least[a], least[b]) < np.maximum(most[a], most[b])
        a, b = a[near], b[near]
        for at in range(0, len(a), PAIRS_AT_ONCE // FANOUT):
            x, y = a[at : at + PAIRS_AT_ONCE // FANOUT], b[at : at + PAIRS_AT_ONCE // FANOUT]
            fits = may_link(low[x], low[y], top[x], top[y], percent)
            x, y = x[fits], y[fits]
            if not level:
                yield x, y
                continue
            wide, tall = first[x + 1] - first[x], first[y + 1] - first[y]
            each = wide * tall
            pair = np.repeat(np.arange(len(x)), each)
            inner = np.arange(len(pair)) - np.repeat(np.cumsum(each) - each, each)
            left, right = first[x][pair] + inner // tall[pair], first[y][pair] + inner % tall[pair]
            # A node is compared with itself to reach the pairs below it; a point is not.
            ordered = left < right if level == 1 else left <= right
            yield from self._below(level - 1, left[ordered], right[ordered], percent)
