"""Sets of word shingles for many documents at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from matchday.llm.text_arrays import LOWER, NOT_SPACE, SpanHasher, mix, powers, split_words, utf8


@dataclass
class ShingleSets:
    """Distinct shingle hashes of each row, ascending; row ``r`` owns [first[r], first[r + 1])."""

    values: np.ndarray
    row: np.ndarray
    first: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.first)


def shingle_sets(texts: pa.Array, words: int) -> ShingleSets:
    """Runs of ``words`` lower-cased words; a shorter text is one shingle, one without words has none."""
    data, bounds = utf8(texts)
    data = LOWER[data]
    found = split_words(data, bounds, NOT_SPACE)
    hashes = SpanHasher(data)(found.start, found.end)
    long = found.counts >= words
    sums = np.zeros(len(found), np.uint64)
    factors = powers(np.uint64(0xD6E8FEB86659FD93), words)
    for ahead in range(words):
        # Past its row's end a shingle takes nothing more, which leaves short texts as they are.
        source = np.arange(len(found)) + ahead
        inside = source < found.first[found.row + 1]
        sums[inside] += hashes[source[inside]] * factors[ahead]
    at = np.arange(len(found)) - found.first[found.row]
    whole = np.where(long[found.row], at + words <= found.counts[found.row], at == 0)
    values, row = mix(sums[whole]), found.row[whole]
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    values, row = values[fresh], row[fresh]
    return ShingleSets(values, row, np.searchsorted(row, np.arange(len(texts) + 1)))


class SharedCounts:
    """Exact comparisons of sets held by one task; row ``r`` owns values[first[r] : first[r + 1]]."""

    def __init__(self, values: np.ndarray, first: np.ndarray):
        distinct, self.number = np.unique(values, return_inverse=True)
        self.first = first
        self.marked = np.zeros(len(distinct), bool)
        self.row = 0
        self._mark(True)

    def similar(self, a: int, b: int, percent: int) -> bool:
        """Whether the Jaccard similarity of rows ``a`` and ``b`` reaches ``percent`` / 100."""
        if a != self.row:
            self._mark(False)
            self.row = a
            self._mark(True)
        other = self.number[self.first[b] : self.first[b + 1]]
        shared = int(np.count_nonzero(self.marked[other]))
        return 100 * shared >= percent * (int(self.first[a + 1] - self.first[a]) + len(other) - shared)

    def _mark(self, held: bool) -> None:
        self.marked[self.number[self.first[self.row] : self.first[self.row + 1]]] = held
