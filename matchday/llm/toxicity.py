"""Score documents for toxicity after undoing disguised spellings.

A disguised word is read as the noisy form of a plain one.  Its characters span a lattice:
signs may stand for letters, long runs for one or two letters, and separators for nothing or a
gap.  A Viterbi search takes the path that a character trigram model, counted over the whole
corpus, finds likeliest.  The restored words are then weighed by how much more often they, or
their beginnings, occur in labelled toxic documents than in others.

Labels are learned from a hashed sample of at most about ``FIT_ROWS`` labelled documents.

Defined results: a null or empty text has the score of a text without toxic words; repeated
rows get equal scores; without labels of both kinds every score is 0; an empty table gives an
empty result; other columns are never looked at.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.shingles import shingle_sets
from matchday.llm.text_arrays import mix, slices
from matchday.llm.thinning import possible_members
from matchday.sources.storage import shared_dir

FIT_ROWS = 40_000
# Log-likelihood ratio from which a word's link to a label is no chance find, even among millions of words.
SIGNIFICANT = 30.0
# A mark's texts are toxic in at least this share, so that a few chance words never add up.
PURE = 0.8
BEGINNINGS = (5,)
PREDICTED = 0.7
# Near copies agree in all hashes of a band: of texts that share 95% of their shingles over 99% do so
# in some band, of those that share half of them fewer than 1%.
COPIED_WORDS = 5
BAND_HASHES = 10
BANDS = [f"band{i}" for i in range(6)]

# Letters that a sign or digit may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou", "#": "aeiou",
}
SEPARATORS = " .-_~"
SPACED = regex.compile(r"(?<!\S)[\w@$!*](?:[ .\-_~][\w@$!*]){2,}(?!\S)")
DISGUISED = regex.compile(r"(?=.*\p{L})(?=.*[^\p{L}]|.*(\p{L})\1\1)[\p{L}\p{M}0-9@$!|+*#.\-_~ ]+")
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in "@$*") + "«»„“”’…"
REMEMBERED = 400_000

SYMBOLS = 28  # a gap, a to z, any other letter


def _symbol(letter: str) -> int:
    plain = unicodedata.normalize("NFD", letter.lower())[:1]
    return ord(plain) - 96 if "a" <= plain <= "z" else (27 if letter.isalpha() else 0)


def trigram_counts(docs: DataFrame) -> np.ndarray:
    """How often each letter follows two others, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = np.array([_symbol(chr(c)) for c in range(0x250)] + [27])
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                points = np.frombuffer(f" {text.as_py() or ''} ".encode("utf-32-le"), np.uint32)
                s = symbols[np.minimum(points, 0x250)]
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=len(total)) if len(s) > 2 else 0
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["gram", "n"])

    grams = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    out = np.zeros(SYMBOLS**3)
    for gram, n in grams.collect():  # at most SYMBOLS ** 3 rows
        out[gram] = n
    return out.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


class Restorer:
    """Plain spellings of disguised words under a trigram model."""

    # Log costs of reading a sign as a letter, and of keeping or dropping a separator.
    SIGN, GAP, JOIN = -1.0, -2.0, -0.5

    def __init__(self, counts: np.ndarray):
        smoothed = counts + 0.05
        self.likely = np.log(smoothed / smoothed.sum(axis=2, keepdims=True)).tolist()

    def readings(self, text: str, at: int) -> tuple[int, list[tuple[str, float]]]:
        """Where the next character starts, and what the one at ``at`` may stand for."""
        letter, end = text[at], at + 1
        while end < len(text) and text[end] == letter:
            end += 1
        if letter in SEPARATORS:
            return end, [("", self.JOIN), (" ", self.GAP)]
        choices = STANDS_FOR.get(letter, letter if letter.isalpha() else " ")
        cost = 0.0 if letter.isalpha() else self.SIGN
        if end - at > 2:
            return end, [(c * n, cost) for c in choices for n in (1, 2)]
        return at + 1, [(c, cost) for c in choices]

    def __call__(self, text: str) -> str:
        paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        at = 0
        text += " "
        while at < len(text):
            at, choices = self.readings(text, at) if at < len(text) - 1 else (len(text), [(" ", 0.0)])
            reached: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (score, path) in paths.items():
                for letters, cost in choices:
                    x, y, total, longer = a, b, score + cost, path
                    for letter in letters:
                        z = _symbol(letter)
                        total += self.likely[x][y][z]
                        x, y, longer = y, z, (longer, letter)
                    if (x, y) not in reached or reached[x, y][0] < total:
                        reached[x, y] = (total, longer)
            paths = reached
        _, path = max(paths.values(), key=lambda found: found[0])
        letters = []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters)).strip()


class Vocabulary(dict):
    """Plain words of each written word, restored when first met."""

    def __init__(self, counts: np.ndarray):
        self.restore = Restorer(counts)

    def __missing__(self, written: str) -> tuple[str, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        plain = written.strip(EDGES)
        if not plain.isalpha() or DISGUISED.fullmatch(plain):
            plain = self.restore(plain) if DISGUISED.fullmatch(plain) else regex.sub(r"\P{L}+", " ", plain)
        self[written] = words = tuple(plain.split())
        return words

    def words(self, text: str | None) -> set[str]:
        """All distinct plain words of a text."""
        text = (text or "").lower()
        written = {*text.split(), *SPACED.findall(text)}
        return {word for each in written for word in self[each]}


def features(word: str) -> list[str]:
    """The word itself and its marked beginnings."""
    return [word, *(f"{word[:n]}~" for n in BEGINNINGS if len(word) > n)]


def learn_weights(texts: DataFrame, counts: np.ndarray) -> tuple[float, dict[str, float]]:
    """Prior log odds and the log ratio of each feature that marks toxic texts.

    ``texts`` has ``text`` and ``toxic`` (0 or 1).
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(counts)
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic"), strict=True):
                found = sorted({f for word in vocabulary.words(text.as_py()) for f in features(word)} | {""})
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.repeat(toxic, len(found))], names=["feature", "toxic"])

    rows = texts.select("text", F.col("toxic").cast("long")).mapInArrow(spread, "feature string, toxic long")
    seen = rows.groupBy("feature").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n")).checkpoint()
    total = seen.where("feature = ''").first()  # every text has the empty feature
    if not total or total.bad in (0, total.n):
        return -math.inf, {}
    good, bad = F.col("n") - F.col("bad"), F.col("bad")
    share = total.bad / total.n

    def surprise(count, expected):
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    ratio = 2 * (surprise(bad, F.col("n") * share) + surprise(good, F.col("n") * (1 - share)))
    marks = seen.where("feature <> ''").where((ratio > SIGNIFICANT) & (bad > F.col("n") * PURE))
    weight = F.log((bad + 0.5) / (total.bad + 1)) - F.log((good + 0.5) / (total.n - total.bad + 1))
    # Each mark needs many of the sampled texts, so the sample bounds their number.
    return math.log(share / (1 - share)), {r.feature: r.weight for r in marks.select("feature", weight.alias("weight")).collect()}


def sketches(texts: DataFrame) -> DataFrame:
    """``doc_id, toxic, print`` and a hash per band, equal where all smallest shingle hashes of the band are."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = np.random.default_rng(7).integers(1, 1 << 63, (len(BANDS), BAND_HASHES), dtype=np.uint64)
        for part in slices(batches, "text"):
            sets = shingle_sets(part.column("text"), COPIED_WORDS)
            filled = np.flatnonzero(sets.sizes)
            bands = np.zeros((len(BANDS), part.num_rows), np.uint64)
            for band, factors in zip(bands, seeds, strict=True):
                for factor in factors if len(filled) else ():
                    least = np.minimum.reduceat(sets.values * (factor | np.uint64(1)), sets.first[filled])
                    band[filled] = mix(band[filled] + least)
            columns = [part.column(c) for c in ("doc_id", "toxic", "print")] + [pa.array(b.view(np.int64)) for b in bands]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "toxic", "print", *BANDS])

    kinds = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in ("doc_id", "toxic", "print"))
    rows = texts.select("doc_id", "toxic", "print", "text")
    return rows.mapInArrow(sketch, f"{kinds}, {', '.join(f'{b} long' for b in BANDS)}")


def labelled_sample(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Texts and labels of about ``fit_rows`` labelled documents at most, chosen by hash.

    Near copies would make chance words look like marks, so of those with one label a single text
    stays: the one with the smallest id.  Every other text is kept.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    share = min(1.0, fit_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    texts = possible_members(docs.select("doc_id", "text"), chosen, "doc_id").join(chosen, "doc_id")
    texts = texts.withColumn("print", F.xxhash64(F.coalesce("text", F.lit(""))))
    # Only ids and hashes are compared; the texts follow once it is known which stay.
    kept = sketches(texts)
    for band in BANDS:
        row = F.min(F.struct("doc_id", "print", *BANDS)).alias("row")
        kept = kept.groupBy(F.col(band).alias("_band"), "toxic").agg(row).select("toxic", "row.*")
    kept = kept.select("doc_id", "print", "toxic")
    return texts.join(kept, ["doc_id", "print", "toxic"], "left_semi").dropDuplicates(["print", "toxic"]).select("text", "toxic")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, predicted`` for each document, learned from ``labels(doc_id, toxic)``."""
    shared_dir(docs.sparkSession)
    counts = trigram_counts(docs)
    prior, weights = learn_weights(labelled_sample(docs, labels), counts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(counts)
        marks: dict[str, float] = {}

        def weight(word: str) -> float:
            if word not in marks:
                if len(marks) >= REMEMBERED:
                    marks.clear()
                marks[word] = max(weights.get(f, 0.0) for f in features(word))
            return marks[word]

        for batch in batches:
            odds = [prior + sum(map(weight, sorted(vocabulary.words(t.as_py())))) for t in batch.column("text")]
            scores = 1 / (1 + np.exp(-np.clip(odds, -700, 700))) if prior > -math.inf else np.zeros(len(odds))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    scored = rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= PREDICTED).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all stored documents; a third of the labels is held out to judge them."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score_toxicity(docs, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
