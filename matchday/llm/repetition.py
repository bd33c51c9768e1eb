"""Quality rules on repetition inside a document, from a suffix array over its words.

Neighbours in suffix order share the longest repeats, so their common prefixes give every
maximal repeated passage.  The passages' spans are united; a document is kept when they
cover a limited part of it and none is too long.  Simple counts that quality filters also
use (symbols, repeated lines, word lengths) come from the same scan.

Each document is judged alone, inside the task that reads it: nothing is shuffled.

Defined results: a null or empty text has no words and is rejected for being too short;
repeated rows are judged separately and alike; an empty table gives an empty result; other
columns are ignored by ``repetition_report`` and passed through by ``keep_unrepetitive``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from matchday.llm.text_arrays import NOT_SPACE, SpanHasher, covered, per_row, slices, split_words, utf8

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class RepetitionLimits:
    """What a kept document may hold at most; repeats count from ``repeat_words`` words on."""

    least_words: int = 50
    repeat_words: int = 3
    base_covered: float = 0.5
    long_repeat_words: int = 6
    covered: float = 0.4
    longest_words: int = 100


def longest_repeats(words: np.ndarray, row: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage starting there that its row repeats.

    ``words`` are word hashes and ``row`` their rows, ascending.  The suffix array is built by
    prefix doubling over all rows together: suffixes are ranked by their first word, then by
    two, four and more words, and only suffixes that still share a rank are sorted again.
    """
    n = len(words)
    longest = np.zeros(n + 1, np.int64)
    if n < 2:
        return longest[:n]
    order = np.lexsort((words, row))
    fresh = np.ones(n, bool)
    fresh[1:] = (words[order[1:]] != words[order[:-1]]) | (row[order[1:]] != row[order[:-1]])
    rank = np.empty(n, np.int32)  # a copy is kept for every doubling
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    levels = []
    size = 1
    slots = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
    while len(slots):
        levels.append(rank.copy())
        tied = order[slots]
        ahead = tied + size
        inside = ahead < n
        ahead[~inside] = 0
        inside &= row[ahead] == row[tied]
        follow = np.where(inside, rank[ahead] + 1, 0)
        sort = np.lexsort((follow, rank[tied]))
        tied, follow = tied[sort], follow[sort]
        order[slots] = tied
        old = rank[tied]
        fresh = np.ones(len(tied), bool)
        fresh[1:] = (old[1:] != old[:-1]) | (follow[1:] != follow[:-1])
        rank[tied] = np.maximum.accumulate(np.where(fresh, slots, 0))
        slots = slots[~(fresh & np.append(fresh[1:], True))]
        size *= 2
    # Length of the common prefix of neighbours, longest ranked blocks first.
    left, right = order[:-1], order[1:]
    if levels:
        near = levels[0][left] == levels[0][right]
        left, right = left[near], right[near]
    else:
        left = right = left[:0]
    shared = np.zeros(len(left), np.int64)
    for level, block in zip(reversed(levels), [1 << k for k in reversed(range(len(levels)))], strict=True):
        a, b = left + shared, right + shared
        inside = np.maximum(a, b) < n
        a[~inside] = b[~inside] = 0
        same = inside & (level[a] == level[b]) & (row[a] == row[left])
        shared += block * same
    np.maximum.at(longest, left, shared)
    np.maximum.at(longest, right, shared)
    return longest[:n]


def measure(texts: pa.Array, limits: RepetitionLimits) -> dict[str, np.ndarray]:
    """The counts and the verdict for every text of a slice."""
    data, bounds = utf8(texts)
    words = split_words(data, bounds, NOT_SPACE)
    hasher = SpanHasher(data)
    repeats = longest_repeats(hasher(words.start, words.end), words.row)

    def repeated(least: int) -> np.ndarray:
        at = np.flatnonzero(repeats >= least)
        return per_row(covered(at, at + repeats[at], len(words)), words.first)

    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, words.row, repeats)

    breaks = np.union1d(np.flatnonzero(data == 0x0A) + 1, bounds)
    starts, ends = breaks[:-1], breaks[1:].copy()
    ends -= data[ends - 1] == 0x0A
    worded = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends = starts[worded], ends[worded]
    line_row = np.searchsorted(bounds, starts, "right") - 1
    lines = hasher(starts, ends)
    order = np.lexsort((lines, line_row))
    again = np.zeros(len(lines), bool)
    again[1:] = (lines[order[1:]] == lines[order[:-1]]) & (line_row[order[1:]] == line_row[order[:-1]])

    n_words, n_repeat = words.counts, repeated(limits.repeat_words)
    n_long = repeated(limits.long_repeat_words)
    failed = (n_words < limits.least_words) | (n_repeat > limits.base_covered * n_words)
    return {
        "n_words": n_words,
        "word_chars": per_row(NOT_SPACE[data] & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": per_row(SYMBOLS[data], bounds),
        "n_dup_lines": np.bincount(line_row[order[again]], minlength=len(texts)),
        "n_repeat_words": n_repeat,
        "n_long_repeat_words": n_long,
        "longest_repeat": longest,
        "base_failed": failed,
        "kept": ~failed & (n_long <= limits.covered * n_words) & (longest <= limits.longest_words),
    }


REPORT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_long_repeat_words long, longest_repeat long, base_failed boolean, kept boolean"
)


def repetition_report(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """One row per document: ``doc_id``, the counts, ``base_failed`` and ``kept``."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            columns = measure(part.column("text"), limits)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, columns.values())], names=["doc_id", *columns]
            )

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(report, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {REPORT}")


def keep_unrepetitive(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """The documents that pass, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield part.filter(pa.array(measure(part.column("text"), limits)["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every stored document."""
    return repetition_report(spark.read.parquet(f"{folder}/documents.parquet"))
