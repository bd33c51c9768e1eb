"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

Vectors become whole numbers, so scores are exact.  The candidates' components are cut into bit
planes, and eight neighbouring components of a plane form a byte.  For each eight components of
an anchor a table holds the sums of all their subsets; a candidate's byte picks one, and the picks
of all planes, shifted to their place, add up to the inner product without a multiplication.

Anchors are taken in blocks of a fixed number.  Every task scores its candidates against a block
and keeps the best few for each search, and the tasks' best are ranked together.  Each finished
block is a written table, so a lost executor repeats at most a part of one.

Defined results: rows with a null label or id, a null vector, or a null or non-finite component take
no part; a shorter vector counts as filled up with zeros; of rows that repeat an id the one of
smallest label and vector stays; ties go to the smaller id; an empty table gives an empty result;
other columns are ignored.  Vectors too large for exact 64-bit scores raise an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.sources.storage import new_run_dir, write_once

ANCHORS_AT_ONCE = 4096
# Anchors and candidates whose scores a task works out together.
ANCHOR_STEP, ROW_STEP = 128, 512
ROWS_IN_A_FILE = 1 << 20
FOUND = "search long, score long, id long"
# Stands for no row; its negative is a number too.
NONE = -np.iinfo(np.int64).max


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Rows of whole numbers as ``rows x bits x components / 8`` bytes, the sign's plane last."""
    places = np.arange(bits, dtype=np.int64)[:, None]
    return np.packbits((values[:, None, :] >> places) & 1 == 1, axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Per eight components: the sum of each of their 256 subsets, for every anchor."""
    count, dims = anchors.shape
    eights = anchors.reshape(count, dims // 8, 8).transpose(1, 2, 0)
    sums = np.zeros((dims // 8, 256, count), np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + eights[:, bit, None]
    return sums


def exact_scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of all candidates with all anchors, from looked-up sums alone."""
    total = np.zeros((len(planes), sums.shape[2]), np.int64)
    last = planes.shape[1] - 1
    for plane in range(last, -1, -1):
        total <<= 1
        for table, byte in zip(sums, planes[:, plane].T, strict=True):
            if plane == last:
                total -= table[byte]
            else:
                total += table[byte]
    return total


def best_rows(score: np.ndarray, ids: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Per column the ``keep`` highest scores with their ids, the smaller id first among equals."""
    order = np.lexsort((ids, -score), axis=0)[:keep]
    return np.take_along_axis(score, order, 0), np.take_along_axis(ids, order, 0)


def search_best(rows: DataFrame, anchors: list, ceilings: np.ndarray, same_label: bool, bits: int, keep: int) -> DataFrame:
    """``search, score, id``: the best rows of each search.

    Searches are numbered along ``ceilings``, a row of highest allowed scores for each anchor.  They take
    rows of the anchor's own label, itself left out, or of any other label.
    """
    anchor_ids, labels = (np.array([anchor[i] for anchor in anchors], np.int64) for i in range(2))
    vectors = np.stack([np.frombuffer(anchor[2], np.int64) for anchor in anchors])
    each = ceilings.shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = [slice(at, at + ANCHOR_STEP) for at in range(0, len(vectors), ANCHOR_STEP)]
        tables = [subset_sums(vectors[step]) for step in steps]
        best = np.full((keep, len(vectors) * each), NONE)
        best_ids = np.zeros_like(best)
        for batch in batches:
            for at in range(0, batch.num_rows, ROW_STEP):
                part = batch.slice(at, ROW_STEP)
                ids, label = (part.column(c).to_numpy().astype(np.int64) for c in ("id", "label"))
                planes = np.frombuffer(b"".join(part.column("planes").to_pylist()), np.uint8).reshape(len(ids), bits, -1)
                order = np.argsort(-ids)
                ids, label, planes = ids[order], label[order], planes[order]
                for step, table in zip(steps, tables, strict=True):
                    score = exact_scores(planes, table)
                    fits = (label[:, None] == labels[step]) == same_label
                    fits &= ids[:, None] != anchor_ids[step]
                    # Equal scores are told apart by the place in the order of falling ids.
                    unique = np.where(fits, score * ROW_STEP + np.arange(len(ids))[:, None], NONE)
                    unique = np.repeat(unique, each, axis=1)
                    highest = ceilings[step].reshape(-1)
                    unique[unique > highest * ROW_STEP + (ROW_STEP - 1)] = NONE
                    if len(ids) > keep:
                        unique = np.partition(unique, len(ids) - keep, axis=0)[-keep:]
                    found = np.where(unique == NONE, NONE, unique // ROW_STEP)
                    mine = slice(step.start * each, step.start * each + len(highest))
                    best[:, mine], best_ids[:, mine] = best_rows(
                        np.concatenate([best[:, mine], found]), np.concatenate([best_ids[:, mine], ids[unique % ROW_STEP % len(ids)]]), keep
                    )
        searches = np.broadcast_to(np.arange(best.shape[1]), best.shape)
        real = best != NONE
        yield pa.RecordBatch.from_arrays([pa.array(c[real]) for c in (searches, best, best_ids)], names=["search", "score", "id"])

    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    found = rows.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= keep)


def packed_rows(rows: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """``id, label, planes`` of all rows that take part, with the number of planes."""
    real = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & real)
    largest = F.max(F.array_max(F.transform("vector", F.abs)))
    widest, largest, count = rows.agg(F.max(F.size("vector")), largest, F.count(F.lit(1))).first()
    dims = -(-max(widest or 0, 1) // 8) * 8
    bits = int(scale * (largest or 0) + 1).bit_length() + 1
    if 2 * (bits - 1) + dims.bit_length() + ROW_STEP.bit_length() > 63:
        raise ValueError("vectors are too large for exact 64-bit scores")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            sizes = vectors.value_lengths().to_numpy()
            values = np.zeros((len(sizes), dims), np.int64)
            at = np.arange(dims) < sizes[:, None]
            values[at] = np.floor(scale * vectors.flatten().to_numpy())
            planes = bit_planes(values, bits).reshape(len(sizes), -1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([row.tobytes() for row in planes], pa.binary())],
                names=["id", "label", "planes"],
            )

    packed = rows.select("id", "label", "vector").mapInArrow(pack, "id long, label long, planes binary")
    # Scoring takes far longer than reading, so even small tables are spread over all tasks.
    files = max(2 * rows.sparkSession.sparkContext.defaultParallelism, count // ROWS_IN_A_FILE)
    single = packed.repartition(files, "id").groupBy("id").agg(F.min(F.struct("label", "planes")).alias("first"))
    return write_once(single.select("id", "first.*"), "bit-planes"), bits


def whole_numbers(planes: bytes, bits: int) -> bytes:
    """A row's components back from its bit planes."""
    ones = np.unpackbits(np.frombuffer(planes, np.uint8).reshape(bits, -1), axis=1, bitorder="little").astype(np.int64)
    weights = np.int64(1) << np.arange(bits, dtype=np.int64)
    weights[-1] *= -1
    return (weights @ ones).tobytes()


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """Up to ``negatives`` rows of other labels for each anchor and each of its ``positives``.

    ``rows`` has ``id``, ``label`` and ``vector``, and ``is_anchor`` chooses anchors by id.  An anchor's
    positives are the best-scoring other rows of its label.  A negative scores at most as high as the
    positive, and at least ``least_percent`` / 100 of that.  Components are multiplied by ``scale`` and
    rounded down before scoring.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))
    packed, bits = packed_rows(rows, scale)
    folder = new_run_dir(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/none")
    anchors = packed.where(is_anchor).toLocalIterator()
    for number, block in enumerate(batched(anchors, ANCHORS_AT_ONCE)):
        block = [(a.id, a.label, whole_numbers(a.planes, bits)) for a in block]
        top = np.full((len(block), 1), -NONE // ROW_STEP - 1)
        # At most ANCHORS_AT_ONCE * positives rows, which the second search is built from.
        found = search_best(packed, block, top, True, bits, positives).collect()
        ceilings = np.full((len(block), positives), NONE // ROW_STEP)
        for row in found:
            ceilings[row.search, row["rank"] - 1] = row.score
        known = [(r.search * positives + r["rank"] - 1, block[r.search][0], r.id, r.score) for r in found]
        pairs = spark.createDataFrame(known, "search long, anchor_id long, positive_id long, positive_score long")
        others = search_best(packed, block, ceilings, False, bits, negatives).join(pairs, "search")
        near = others.where(F.col("score") * 100 >= F.col("positive_score") * least_percent)
        near.select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.parquet(f"{folder}/{number}")
    return spark.read.schema(schema).parquet(f"{folder}/*")
