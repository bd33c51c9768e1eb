"""Remove passages that an earlier document already holds, by fingerprints of their halves.

Every stretch of ``LENGTH`` bytes is named by the pair of its halves' fingerprints, and documents
that hold an equal name are found.  Naming all byte positions would shuffle many times the corpus,
so positions leave as early as possible:

1.  Half passages are compared first, only at anchors: the half with the smallest fingerprint
    within each passage.  Equal passages have equal anchors.  Unique ones leave.
2.  All passages that share an anchor are named together by the longer stretch they cover.  Where
    an earlier document holds the same stretch, all of them are removed.
3.  In the first document of each different stretch, the half and the bytes to one side of it are
    compared.  Unique ones leave.
4.  The passages that are left are named one by one.

Documents are dealt into chunks of a few megabytes.  In each step a chunk sends every different name
once, packed with others, to the part of the cluster that compares this range of names, and gets one
bit back for each.  So what is shuffled at once grows as the texts do, and no task gets a very
frequent passage more than once from each chunk.

Names that decide what is removed have 128 bits, the others 64.  The code calls fingerprints ranks,
as only their order and equality are used.

Defined results: a null text is empty; texts shorter than a passage stay whole; rows without
``doc_id`` stay whole and take nothing from others; rows that repeat a ``doc_id`` are taken as
copies of one document; an empty table gives an empty result; other columns are ignored.  The
documents are read once for every step and must be the same each time.
"""

from __future__ import annotations

from collections.abc import Callable, Generator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.text_arrays import SpanHasher, covered, mix, per_row, slices, utf8
from matchday.llm.thinning import freed_shuffles
from matchday.sources.storage import shared_dir

LENGTH = 50
HALF = LENGTH // 2
REACH = (HALF + 1) // 2
# Slices of this many bytes keep the arrays of a scan within a core's cache.
SCANNED_AT_ONCE = 1 << 18
# Bytes of text whose names are held at once: by a task that asks, and by one that answers.
BYTES_A_CHUNK = 1 << 22
BYTES_A_RANGE = 1 << 24
# For each step, whether its names come with their first document.
STEPS = (False, True, False, True)


@dataclass
class Anchors:
    """Runs of passage starts [low, high] that share the half passage at ``at``, and their names."""

    low: np.ndarray
    high: np.ndarray
    at: np.ndarray
    row: np.ndarray
    ranks: np.ndarray
    hasher: SpanHasher

    @property
    def half(self) -> np.ndarray:
        return self.ranks[self.at]

    @property
    def around(self) -> tuple[np.ndarray, np.ndarray]:
        """Names of the stretch up to the half's end and of the one from its start."""
        return self.hasher(self.low, self.at + HALF), self.hasher(self.at, self.high + LENGTH)

    def take(self, chosen: np.ndarray) -> Anchors:
        return Anchors(self.low[chosen], self.high[chosen], self.at[chosen], self.row[chosen], self.ranks, self.hasher)

    def sides(self) -> tuple[Anchors, np.ndarray]:
        """Each run as up to two: passages reaching ``REACH`` bytes before the half, and the others.

        All passages of a side hold the half and ``REACH`` bytes beside it, which name the side.
        """
        last, first = np.minimum(self.high, self.at - REACH), np.maximum(self.low, self.at - REACH + 1)
        left, right = self.take(last >= self.low), self.take(first <= self.high)
        left.high, right.low = last[last >= self.low], first[first <= self.high]
        names = [self.hasher(left.at - REACH, left.at + HALF), ~self.hasher(right.at, right.at + HALF + REACH)]
        low, high, at, row = (
            np.concatenate([getattr(side, name) for side in (left, right)]) for name in ("low", "high", "at", "row")
        )
        return Anchors(low, high, at, row, self.ranks, self.hasher), np.concatenate(names)

    def passages(self) -> Anchors:
        """Every single passage as a run of its own, held by its first half."""
        sizes = self.high - self.low + 1
        start = np.repeat(self.low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return Anchors(start, start, start, np.repeat(self.row, sizes), self.ranks, self.hasher)

    @property
    def halves(self) -> tuple[np.ndarray, np.ndarray]:
        return self.ranks[self.low], self.ranks[self.low + HALF]


def find_anchors(data: np.ndarray, bounds: np.ndarray) -> Anchors:
    """Anchors of all passages that lie within one row."""
    hasher = SpanHasher(data)
    if len(data) < LENGTH:
        none = np.zeros(0, np.int64)
        return Anchors(none, none, none, none, none.view(np.uint64), hasher)
    ranks = hasher.windows(HALF)
    # The leading half of a rank and then the place decide, so the leftmost of equal halves wins.
    least = ranks & np.uint64(0xFFFFFFFF00000000) | np.arange(len(ranks), dtype=np.uint64)
    reach = 1
    while reach < HALF + 1:
        step = min(reach, HALF + 1 - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    room = np.repeat(bounds[1:] - LENGTH, np.diff(bounds))[: len(anchor)]
    anchor[np.arange(len(anchor)) > room] = -1
    first = np.flatnonzero(np.diff(anchor, prepend=-2))
    high = np.append(first[1:], len(anchor)) - 1
    inside = anchor[first] >= 0
    low, high = first[inside], high[inside]
    return Anchors(low, high, anchor[low], np.searchsorted(bounds, low, "right") - 1, ranks, hasher)


@dataclass
class Slice:
    """Some documents of a chunk, and those of their passages that are still compared."""

    ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray
    found: Anchors

    @property
    def owners(self) -> np.ndarray:
        return self.ids[self.found.row]


def equal_runs(names: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal names together, and where in it each different one starts."""
    order = np.argsort(names[0])
    same = [np.diff(column[order]) == 0 for column in names]
    if (same[0] & ~same[-1]).any():
        order = np.lexsort(names[::-1])
        same = [np.diff(column[order]) == 0 for column in names]
    return order, np.flatnonzero(np.append(True, ~np.logical_and.reduce(same)))[: len(order)]


def firsts(owners: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(owners, starts) if len(starts) else owners[:0]


class Names:
    """The different names of a chunk, in order.

    Without ``owners`` the question is which names occur more than once, with them which ones
    an earlier document has.
    """

    def __init__(self, names: list[np.ndarray], owners: np.ndarray | None = None):
        order, starts = equal_runs(names)
        sizes = np.diff(starts, append=len(order))
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.repeat(np.arange(len(starts)), sizes)
        self.columns = [column[order[starts]] for column in names]
        if owners is None:
            self.known = (sizes > 1)[self.place]
        else:
            first = firsts(owners[order], starts)
            self.known = owners > first[self.place]
            self.columns.append(first.view(np.uint64))

    def ranges(self, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of ``count`` ranges the names lie in, where each of these starts and its size."""
        lies_in = ((self.columns[0] >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(lies_in, prepend=-1))
        return lies_in[first], first, np.diff(first, append=len(lies_in))

    def packed(self, chunk: int, count: int) -> pa.Table:
        """The names of each range as one row."""
        lies_in, first, sizes = self.ranges(count)
        data, width = np.stack(self.columns, 1).tobytes(), 8 * len(self.columns)
        rows = [data[a:b] for a, b in zip(first * width, (first + sizes) * width, strict=True)]
        return pa.table({"chunk": np.full(len(rows), chunk), "range": lies_in, "names": pa.array(rows, pa.binary())})

    def found(self, bits: bytes, count: int) -> np.ndarray:
        """The answer for every name that was given, from the bits of all ranges in order."""
        _, first, sizes = self.ranges(count)
        whole = (sizes + 7) // 8 * 8
        at = np.arange(len(self.columns[0])) + np.repeat(np.cumsum(whole) - whole - first, sizes)
        return self.known | np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)[at][self.place]


def compared(table: pa.Table) -> pa.Table:
    """One bit for each name of a range: whether another chunk has it, or has it in an earlier document."""
    rows = table.column("names").to_pylist()
    width = 3 if STEPS[table.column("step")[0].as_py()] else 1
    names = np.frombuffer(b"".join(rows), np.uint64).reshape(-1, width)
    order, starts = equal_runs([names[:, i] for i in range(min(width, 2))])
    sizes = np.diff(starts, append=len(order))
    found = np.empty(len(order), bool)
    if width == 1:
        found[order] = np.repeat(sizes > 1, sizes)
    else:
        owners = names[order, 2].view(np.int64)
        found[order] = owners > np.repeat(firsts(owners, starts), sizes)
    ends = np.cumsum([len(row) // (8 * width) for row in rows])
    bits = [np.packbits(part).tobytes() for part in np.split(found, ends[:-1])]
    return table.select(["chunk", "step", "range"]).append_column("found", pa.array(bits, pa.binary()))


def steps(parts: list[Slice]) -> Generator[Names | list[np.ndarray], np.ndarray, None]:
    """Yields the names of each step and is sent which of them were found; at last, the removed bytes of each slice."""
    gone = [([], []) for _ in parts]

    def dealt(found: np.ndarray, each: list[np.ndarray]) -> list[np.ndarray]:
        return np.split(found, np.cumsum([len(x) for x in each])[:-1])

    def pairs(halves: list[tuple[np.ndarray, np.ndarray]]) -> Names:
        one, other = map(np.concatenate, zip(*halves, strict=True))
        return Names([mix(one * np.uint64(3) + mix(other)), one], np.concatenate([part.owners for part in parts]))

    def settle(found: np.ndarray) -> None:
        """Remove the passages that an earlier document has; the others are looked at further."""
        for part, (start, end), earlier in zip(parts, gone, dealt(found, [p.found.low for p in parts]), strict=True):
            start.append(part.found.low[earlier])
            end.append(part.found.high[earlier] + LENGTH)
            part.found = part.found.take(~earlier)

    # Anchors have small ranks, so these are scrambled to fill all ranges alike.
    halves = [mix(part.found.half) for part in parts]
    found = yield Names([np.concatenate(halves)])
    for part, repeated in zip(parts, dealt(found, halves), strict=True):
        part.found = part.found.take(repeated)

    settle((yield pairs([part.found.around for part in parts])))

    names = []
    for part in parts:
        part.found, name = part.found.sides()
        names.append(name)
    found = yield Names([np.concatenate(names)])
    for part, repeated in zip(parts, dealt(found, names), strict=True):
        part.found = part.found.take(repeated).passages()

    settle((yield pairs([part.found.halves for part in parts])))
    yield [covered(np.concatenate(a), np.concatenate(b), len(p.data)) for p, (a, b) in zip(parts, gone, strict=True)]


def resumed(texts: pa.Table, answers: pa.Table, step: int, ranges: int) -> tuple[list[Slice], Names | list[np.ndarray]]:
    """A chunk's slices and what ``steps`` yields after the answers to the first ``step`` questions."""
    parts = []
    for part in slices(texts.to_batches(), "text", SCANNED_AT_ONCE):
        data, bounds = utf8(part.column("text"))
        parts.append(Slice(part.column("doc_id").to_numpy(), data, bounds, find_anchors(data, bounds)))
    answers = answers.sort_by("range")
    bits: list[list[bytes]] = [[] for _ in range(step)]
    for at, found in zip(answers.column("step").to_pylist(), answers.column("found").to_pylist(), strict=True):
        bits[at].append(found)
    asking = steps(parts)
    asked = next(asking)
    for found in bits:
        asked = asking.send(asked.found(b"".join(found), ranges))
    return parts, asked


def what_is_left(part: Slice, gone: np.ndarray) -> pa.RecordBatch:
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    heads = part.bounds[:-1][np.diff(part.bounds) > 0]
    opens[heads] = gone[heads]
    removed = per_row(gone, part.bounds)
    ends = np.append(0, np.cumsum(np.diff(part.bounds) - removed))
    kept = pa.Array.from_buffers(pa.large_binary(), len(removed), [None, pa.py_buffer(ends), pa.py_buffer(part.data[~gone])])
    columns = [pa.array(part.ids), kept.cast(pa.binary()), pa.array(removed), pa.array(per_row(opens, part.bounds))]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "kept", "n_removed", "n_spans"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, the bytes ``kept`` and how many were removed in how many runs."""
    spark = docs.sparkSession
    shared_dir(spark)
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // BYTES_A_RANGE + 1
    chunk = F.pmod(F.xxhash64("doc_id"), F.lit(size // BYTES_A_CHUNK + 1))
    texts = rows.where("doc_id is not null").withColumn("chunk", chunk)
    answers = spark.createDataFrame([], "chunk long, step int, range long, found binary")

    def by_chunk(work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        return texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(work, schema)

    def asking(step: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def ask(texts: pa.Table, answers: pa.Table) -> pa.Table:
            _, names = resumed(texts, answers, step, ranges)
            return names.packed(texts.column("chunk")[0].as_py(), ranges)

        return ask

    for step in range(len(STEPS)):
        with freed_shuffles(spark):
            asked = by_chunk(asking(step), "chunk long, range long, names binary").withColumn("step", F.lit(step))
            found = asked.groupBy("range").applyInArrow(compared, answers.schema)
            answers = answers.union(found.checkpoint())

    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        parts, gone = resumed(texts, answers, len(STEPS), ranges)
        return pa.Table.from_batches(map(what_is_left, parts, gone))

    left = by_chunk(cut, "doc_id long, kept binary, n_removed long, n_spans long")
    whole = F.coalesce("text", F.lit("")).cast("binary").alias("kept")
    nothing = F.lit(0).cast("long")
    return left.union(rows.where("doc_id is null").select("doc_id", whole, nothing.alias("n_removed"), nothing.alias("n_spans")))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each stored document, as sizes and a digest."""
    left = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    size = (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes")
    return left.select("doc_id", size, "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
