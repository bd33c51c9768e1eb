"""Ordering helpers that keep work spread over many tasks.

* ``newest_per_key``: the newest message per key as a grouped ``max`` of a
  struct led by the order columns.  It aggregates partially on the map
  side, so a key holding a large share of the log is reduced inside each
  task before the shuffle instead of landing whole in one task.
* ``with_global_position``: a 1-based position over a total order without
  a single-partition window: range-partition and sort, number rows inside
  each partition, then add the row counts of the earlier partitions (one
  small row per partition).
* ``chunked_previous`` / ``chunked_running_max``: per-key "previous row" and
  "running maximum" over an offset order, computed per fixed-size offset
  chunk and stitched together with a small per-chunk table, so a hot key is
  split over many window groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.sources.storage import shared_dir

# Offsets per chunk for the chunked window helpers.
DEFAULT_OFFSET_CHUNK = 1 << 16


def newest_per_key(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Per key, the row with the greatest ``order`` columns (compared left to right)."""
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in values])
    newest = df.groupBy(*keys).agg(F.max(packed).alias("_newest"))
    return newest.select(
        *keys,
        *[F.col(f"_newest._o{i}").alias(c) for i, c in enumerate(order)],
        *[F.col(f"_newest.{c}").alias(c) for c in values],
    )


def with_global_position(df: DataFrame, order: list[Column], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column following ``order`` across the whole frame."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    indexed = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the rows held by earlier partitions.
    before = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        indexed.join(F.broadcast(before), "_pid")
        .withColumn(name, (F.coalesce(F.col("_before"), F.lit(0)) + local_index + 1).cast("int"))
        .drop("_pid", "_mid", "_before")
    )


def chunked_previous(df: DataFrame, key: str, order: list[str], values: list[str],
                     chunk: int = DEFAULT_OFFSET_CHUNK, prefix: str = "prev_") -> DataFrame:
    """Add the previous row's ``values`` per ``key`` in ``order`` (offset first).

    Adds ``has_prev`` and ``prefix + value`` columns.  ``order[0]`` must be
    the offset, so chunks of ``chunk`` offsets follow the same order.
    """
    offset = order[0]
    c = df.withColumn("_chunk", F.floor(F.col(offset) / F.lit(chunk)))
    inside = Window.partitionBy(key, "_chunk").orderBy(*order)
    c = c.withColumn("_rn", F.row_number().over(inside))
    for v in values:
        c = c.withColumn(f"_in_{v}", F.lag(v).over(inside))
    last = newest_per_key(c, [key, "_chunk"], order, values)
    chunks = Window.partitionBy(key).orderBy("_chunk")
    prev_chunk = last.select(
        key,
        "_chunk",
        F.lag(F.lit(True)).over(chunks).alias("_chunk_has_prev"),
        *[F.lag(v).over(chunks).alias(f"_pc_{v}") for v in values],
    )
    joined = c.join(prev_chunk, [key, "_chunk"], "left")
    first = F.col("_rn") == 1
    out = joined.withColumn(
        "has_prev", F.when(first, F.coalesce(F.col("_chunk_has_prev"), F.lit(False))).otherwise(F.lit(True))
    )
    for v in values:
        out = out.withColumn(prefix + v, F.when(first, F.col(f"_pc_{v}")).otherwise(F.col(f"_in_{v}")))
    return out.drop("_chunk", "_rn", "_chunk_has_prev",
                    *[f"_in_{v}" for v in values], *[f"_pc_{v}" for v in values])


def chunked_running_max(df: DataFrame, keys: list[str], offset: str, value: str, out: str,
                        chunk: int = DEFAULT_OFFSET_CHUNK, ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows of the same ``keys`` with a smaller ``offset``.

    Rows of one offset follow each other by ``ties``.
    """
    c = df.withColumn("_chunk", F.floor(F.col(offset) / F.lit(chunk)))
    inside = Window.partitionBy(*keys, "_chunk").orderBy(offset, *ties).rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("_in_max", F.max(value).over(inside))
    chunk_max = c.groupBy(*keys, "_chunk").agg(F.max(value).alias("_chunk_max"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = chunk_max.select(*keys, "_chunk", F.max("_chunk_max").over(earlier).alias("_before_max"))
    joined = c.join(before, [*keys, "_chunk"], "left")
    return joined.withColumn(out, F.greatest("_in_max", "_before_max")).drop("_chunk", "_in_max", "_before_max")
