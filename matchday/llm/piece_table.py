"""Encode whole texts as SentencePiece ids, and ids as texts, through tables of distinct words.

No piece of a supported model crosses from a word to the blank after it.  A text can therefore be
cut before each run of blanks, and each such marked word has the same ids wherever it stands.
Within a batch every distinct marked word is segmented once; the ids then take the places of the
words.  A worker keeps the words it has segmented, up to a fixed number, for its next batches.

Ids are stored as little-endian 32-bit integers in one binary value for each text, which
``numpy.frombuffer(ids, "<u4")`` reads.

Supported are byte-pair models with byte fallback that leave texts as they are, apart from one
blank put before them; other models raise an error.

Defined results: a null text is encoded like an empty one, as the begin and end ids alone; null
ids decode to an empty text; repeated rows get equal results; an empty table stays empty.  The
caller's columns pass through, except one that has the name of the new column, which is replaced.
"""

from __future__ import annotations

import codecs
import heapq
import math
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from matchday.llm.text_arrays import slices, utf8

MARK = "▁"
# Marked words that a worker remembers before it starts afresh, and the longest it remembers.
REMEMBERED = 500_000
REMEMBERED_LENGTH = 64

# Bytes that form no character are replaced one by one.
codecs.register_error("each byte", lambda error: ("�" * (error.end - error.start), error.end))


class PieceTable(dict):
    """Packed ids by marked word (in UTF-8, with blanks as marks), worked out when first asked for."""

    def __init__(self, model: bytes):
        read = model_format.ModelProto.FromString(model)
        kinds = read.SentencePiece
        trained, normal = read.trainer_spec, read.normalizer_spec
        by_kind = {kind: [i for i, p in enumerate(read.pieces) if p.type == kind] for kind in kinds.Type.values()}
        pieces = {read.pieces[i].piece: i for i in by_kind[kinds.NORMAL]}
        supported = (
            trained.model_type == trained.BPE and trained.byte_fallback and not trained.treat_whitespace_as_suffix
            and normal.add_dummy_prefix and not normal.remove_extra_whitespaces and not normal.precompiled_charsmap
            and not by_kind[kinds.USER_DEFINED] and not by_kind[kinds.UNUSED]
            and not any(MARK in piece.lstrip(MARK) for piece in pieces)
        )
        if not supported:
            raise ValueError("only byte-pair models with byte fallback, unchanged texts and no piece across words are supported")
        packed = [i.to_bytes(4, "little") for i in range(len(read.pieces))]
        self.order = {piece: -read.pieces[i].score for piece, i in pieces.items()}
        self.packed = {piece: packed[i] for piece, i in pieces.items()}
        self.bytes = [packed[i] for i in by_kind[kinds.BYTE]]
        self.begin, self.end = packed[trained.bos_id], packed[trained.eos_id]
        self.surfaces = [p.piece.replace(MARK, " ").encode() for p in read.pieces]
        for i in by_kind[kinds.UNKNOWN]:
            self.surfaces[i] = trained.unk_surface.encode()
        for byte, i in enumerate(by_kind[kinds.BYTE]):
            self.surfaces[i] = bytes([byte])
        self.silent = by_kind[kinds.CONTROL]
        self.leading = set(pieces.values())

    def __missing__(self, word: bytes) -> bytes:
        ids = self.segment(word.decode().replace(" ", MARK))
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def segment(self, word: str) -> bytes:
        """Packed ids of one marked word: bytes stand for characters that are no piece."""
        parts = self.merge_short(word) if len(word) <= REMEMBERED_LENGTH else self.merge_long(word)
        packed = self.packed
        return b"".join([packed.get(part) or b"".join([self.bytes[b] for b in part.encode()]) for part in parts])

    def merge_short(self, word: str) -> list[str]:
        """Merge the best-scored neighbours, the leftmost first among equals, until none form a piece."""
        get, none = self.order.get, math.inf
        parts = list(word)
        scores = [get(a + b, none) for a, b in zip(parts, parts[1:])]
        while scores and (best := min(scores)) < none:
            at = scores.index(best)
            parts[at] = whole = parts[at] + parts.pop(at + 1)
            del scores[at]
            if at:
                scores[at - 1] = get(parts[at - 1] + whole, none)
            if at < len(scores):
                scores[at] = get(whole + parts[at + 1], none)
        return parts

    def merge_long(self, word: str) -> list[str]:
        """The same, with a heap of pairs and links between parts, in nearly linear time."""
        get, size = self.order.get, len(word)
        parts = list(word)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(found, i, pair) for i in range(size - 1) if (found := get(pair := word[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, at, whole = heapq.heappop(heap)
            right = after[at]
            # Skip pairs of which a neighbour's merge has taken a part.
            if right >= size or not parts[at] or parts[at] + parts[right] != whole:
                continue
            parts[at], parts[right] = whole, ""
            after[at] = far = after[right]
            if far < size:
                before[far] = at
                if (found := get(pair := whole + parts[far])) is not None:
                    heapq.heappush(heap, (found, at, pair))
            if (near := before[at]) >= 0 and (found := get(pair := parts[near] + whole)) is not None:
                heapq.heappush(heap, (found, near, pair))
        return [part for part in parts if part]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Packed ids of each text, between the begin and end ids."""
        marked = pc.binary_join_element_wise(" ", pc.replace_substring(texts, MARK, " "), "")
        data, bounds = utf8(pc.if_else(pc.equal(pc.binary_length(texts), 0), "", marked))
        blank = data == 0x20
        starts = blank.copy()
        starts[1:] &= ~blank[:-1]
        starts[bounds[:-1][np.diff(bounds) > 0]] = True
        cuts = np.append(np.flatnonzero(starts), len(data))
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        table = words.dictionary_encode()
        ids = [self[word] for word in table.dictionary.to_pylist()]
        places = np.searchsorted(cuts, bounds)
        rows = table.indices.to_numpy()
        packed = [
            b"".join([self.begin, *map(ids.__getitem__, rows[a:b].tolist()), self.end])
            for a, b in zip(places[:-1], places[1:], strict=True)
        ]
        return pa.array(packed, pa.binary())

    def decode(self, packed: pa.Array) -> pa.Array:
        """The text that each row's ids spell, without the blank put before it."""
        texts = []
        for value in packed.to_pylist():
            ids = np.frombuffer(value or b"", "<u4")
            # A begin or end id spells nothing, but bytes on its two sides form no character together.
            cuts = np.flatnonzero(np.isin(ids, self.silent))
            runs = [run for a, b in zip([-1, *cuts], [*cuts, len(ids)], strict=True) if (run := ids[a + 1 : b].tolist())]
            parts = [b"".join(map(self.surfaces.__getitem__, run)) for run in runs]
            if runs and runs[0][0] in self.leading:
                parts[0] = parts[0].removeprefix(b" ")
            texts.append("".join(part.decode("utf-8", "each byte") for part in parts))
        return pa.array(texts, pa.string())


@cache
def piece_table(model: bytes) -> PieceTable:
    """One table for each worker, kept between its tasks."""
    return PieceTable(model)


def _replaced(rows: DataFrame, given: str, made: str, kind: str, change: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``rows`` with column ``made``, worked out from column ``given`` a slice at a time."""
    kept = [c for c in rows.columns if c != made]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "given"):
            yield pa.RecordBatch.from_arrays([part.column("row"), change(part.column("given"))], names=["row", "made"])

    row = F.struct(*kept) if kept else F.struct(F.lit(0).alias("none"))
    inner = rows.select(row.alias("row"), F.col(given).alias("given"))
    found = inner.mapInArrow(convert, f"row {inner.schema['row'].dataType.simpleString()}, made {kind}")
    return found.select(*(F.col("row").getField(c).alias(c) for c in kept), F.col("made").alias(made))


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the packed ids of each ``text`` in column ``ids``."""
    model = _read(model_path)
    PieceTable(model)  # an unsupported model fails here, before any task runs
    return _replaced(docs, text, ids, "binary", lambda column: piece_table(model).encode(pc.fill_null(column, "")))


def decode_pieces(docs: DataFrame, model_path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``docs`` with the text that the packed ``ids`` spell in column ``text``."""
    model = _read(model_path)
    return _replaced(docs, ids, text, "string", lambda column: piece_table(model).decode(column))


def digest(value: Column | str) -> Column:
    return F.sha2(value, 256)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each stored document's ids, and the digest of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    decoded = decode_pieces(encode_pieces(docs, path), path)
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        digest("ids").alias("ids_sha256"),
        digest(F.encode("text", "UTF-8")).alias("decoded_sha256"),
    )
