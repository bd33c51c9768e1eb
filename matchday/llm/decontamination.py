"""Find passages of benchmark questions and answers in documents.

The benchmark's words are cut into windows, and one Aho-Corasick automaton over all windows
reads every normalised document once.  Matches are mapped back to the document's own words
and bytes.  A benchmark larger than one automaton should hold is read in several blocks.

Defined results: null texts have no words; items that repeat count once for each ``item_id``;
items without id still mark words but are not listed; repeated documents are judged alike;
an empty benchmark or table finds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.text_arrays import ALPHANUMERIC, LOWER, split_words
from matchday.sources.storage import shared_dir

# Lower-cases A-Z and turns all that is neither letter nor digit into blanks.
NORMAL = bytes(int(b) if ALPHANUMERIC[b] else 0x20 for b in LOWER)
# An automaton takes about 45 times the bytes of its windows.
BLOCK_BYTES = 1 << 23
PASSAGES = "array<struct<item_id: long, first_word: int, last_word: int, start: int, end: int>>"


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


def benchmark_windows(benchmark: DataFrame, words: int) -> DataFrame:
    """``item_id, window``: every run of ``words`` words, or the whole of a shorter item."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (item, b" ".join(found[i : i + words]))
                for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
                if (found := normal_words(text))
                for i in range(max(1, len(found) - words + 1))
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())],
                names=["item_id", "window"],
            )

    items = benchmark.select(F.col("item_id").cast("long"), "text")
    return items.mapInArrow(cut, "item_id long, window binary").distinct()


def _scanner(windows: dict[bytes, list[int | None]]):
    """A task that appends ``found`` to each document: where the windows occur in it."""

    def passages(text: str | None, found: list[bytes], automaton: ahocorasick.Automaton) -> list[dict]:
        hits = list(automaton.iter(f" {b' '.join(found).decode('latin-1')} ")) if found else []
        if not hits:
            return []
        data = LOWER[np.frombuffer(text.encode(), np.uint8)]
        words = split_words(data, np.array([0, len(data)]), ALPHANUMERIC)
        ends = np.cumsum([len(w) + 1 for w in found])
        return [
            {"item_id": item, "first_word": last - length + 1, "last_word": last,
             "start": int(words.start[last - length + 1]), "end": int(words.end[last])}
            for end, (length, items) in hits
            for last in [int(np.searchsorted(ends, end))]
            for item in items
        ]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for window, items in windows.items():
            automaton.add_word(f" {window.decode('latin-1')} ", (window.count(b" ") + 1, items))
        automaton.make_automaton()
        place = pa.struct([("item_id", pa.int64()), *((c, pa.int32()) for c in ("first_word", "last_word", "start", "end"))])
        for batch in batches:
            counts, found = [], []
            for text in batch.column("row").field("text"):
                text = text.as_py()
                words = normal_words(text)
                counts.append(len(words))
                found.append(passages(text, words, automaton) if windows else [])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(counts, pa.int64()), pa.array(found, pa.list_(place))],
                names=[*batch.schema.names, "words", "found"],
            )

    return scan


def search_documents(docs: DataFrame, benchmark: DataFrame, words: int = 10) -> DataFrame:
    """``row`` (all columns of a document), ``n_words`` and ``passages``: each benchmark window in it, by words and UTF-8 bytes."""
    windows = benchmark_windows(benchmark, words)
    size = windows.agg(F.sum(F.octet_length("window"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    # The caller's columns travel as one, so none clashes with those added here.
    out = docs.select(F.struct(*docs.columns).alias("row"), F.lit(0).cast("long").alias("n_words"), F.expr(f"cast(array() as {PASSAGES})").alias("passages"))
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        rows = part.groupBy("window").agg(F.collect_list(F.struct("item_id")).alias("items")).collect()
        scan = _scanner({bytes(r.window): [i.item_id for i in r.items] for r in rows})
        found = out.mapInArrow(scan, f"{_ddl(out)}, words long, found {PASSAGES}")
        out = found.select("row", F.col("words").alias("n_words"), F.concat("passages", "found").alias("passages"))
        if blocks > 1:  # one automaton in memory at a time
            shared_dir(docs.sparkSession)
            out = out.checkpoint()
    return out


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def contamination_report(docs: DataFrame, benchmark: DataFrame, words: int = 10) -> DataFrame:
    """Per document: its words, those inside benchmark passages, the items found and a digest of them."""
    found = search_documents(docs.select("doc_id", "text"), benchmark, words)
    inside = F.flatten(F.transform("passages", lambda p: F.sequence(p.first_word, p.last_word)))
    items = F.array_compact(F.array_distinct(F.transform("passages", lambda p: p.item_id.cast("string"))))
    return found.select(
        "row.doc_id",
        "n_words",
        F.size(F.array_distinct(inside)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(items)), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
        "passages",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, words: int = 10) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    return search_documents(docs, benchmark, words).where(F.size("passages") == 0).select("row.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Search every stored document for the stored benchmark."""
    tables = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return contamination_report(*tables)
