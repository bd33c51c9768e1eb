"""Count byte-pair tokens of whole texts without making the tokens.

A text's pieces start as single bytes.  The adjacent pair of lowest merge rank is merged again
and again, with a heap of pairs over a linked list of symbols; the piece then has as many
tokens as it had bytes, less the merges.  No token is looked up or emitted.

The merges and special strings come from a ``tokenizer.json`` of byte-level BPE.  A special
string inside a text is one token, as it is for the library that reads such files.

Defined results: a null or empty text has no tokens; repeated rows are counted alike; an empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How byte-level vocabularies cut text before merging: contractions, words, numbers, signs, blanks.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Piece counts that a worker remembers before it starts afresh.
REMEMBERED = 400_000


@cache
def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: printable ones for themselves, others from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PieceCounts(dict):
    """Token counts by piece, worked out when first asked for."""

    def __init__(self, tokenizer: str):
        model = json.loads(tokenizer)
        letters = byte_letters()
        number = {letter: byte for letter, byte in letters.items()}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            whole = number.setdefault(left + right, len(number))
            self.merges[number[left], number[right]] = (rank, whole)
        special = [t["content"] for t in model["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = count = self.merged(piece.encode())
        return count

    def merged(self, data: bytes) -> int:
        """Symbols left after all merges of one piece."""
        merges, size = self.merges, len(data)
        symbols = list(data)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(found[0], i, found[1]) for i, pair in enumerate(zip(data, data[1:])) if (found := merges.get(pair))]
        heapq.heapify(heap)
        left = size
        while heap:
            rank, at, whole = heapq.heappop(heap)
            right = after[at]
            # Skip pairs of which a neighbour's merge has taken a part.
            if right >= size or merges.get((symbols[at], symbols[right])) != (rank, whole):
                continue
            symbols[at], symbols[right] = whole, -1
            left -= 1
            after[at] = far = after[right]
            if far < size:
                before[far] = at
                if found := merges.get((whole, symbols[far])):
                    heapq.heappush(heap, (found[0], at, found[1]))
            if (near := before[at]) >= 0 and (found := merges.get((symbols[near], whole))):
                heapq.heappush(heap, (found[0], near, found[1]))
        return left

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, PIECES.findall(part))) for part in parts)


@cache
def piece_counts(tokenizer: str) -> PieceCounts:
    """One set of counts for each worker, kept between its tasks."""
    return PieceCounts(tokenizer)


def require_byte_level(tokenizer: str) -> None:
    """Raise an error for files whose texts are changed or cut in another way before merging."""
    told = json.loads(tokenizer)
    cut = told.get("pre_tokenizer") or {}
    plain = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
    if told["model"].get("type") != "BPE" or told.get("normalizer") or not plain:
        raise ValueError("only byte-level BPE without a normalizer or prefix space can be counted")


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each document."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    require_byte_level(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = piece_counts(tokenizer)
        for batch in batches:
            tokens = [counts.count(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    found = rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return found.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all stored documents with the 50k byte-level vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path)
