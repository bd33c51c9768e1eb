"""Thin a large table before an exact join with a small share of its keys."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The bitmap has this many bits (8 MB), whatever the number of keys.
BITS = 1 << 26
BITS_A_ROW = 32768
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def key_bitmap(keys: DataFrame, spot: Column) -> DataFrame:
    """The bits set by ``spot``, a hash of a key, in rows of 4 KB."""
    place = F.pmod(spot, F.lit(BITS))
    blocks = keys.select(place.alias("_spot")).groupBy(F.floor(F.col("_spot") / BITS_A_ROW).alias("_block"))
    return blocks.agg(F.bitmap_construct_agg(F.pmod("_spot", F.lit(BITS_A_ROW))).alias("_bits"))


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Steps that are planned and run inside free their shuffle files as they end.

    Only for steps whose results are checkpointed or collected, as nothing can be read again.
    """
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.unset(FREE_SHUFFLES) if before is None else spark.conf.set(FREE_SHUFFLES, before)


def possible_members(rows: DataFrame, keys: DataFrame, key: str, always: Column | None = None) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``keys``; where ``always`` holds, all stay.

    Keys are hashed into one bitmap of fixed size, which is broadcast, so rows that the exact
    join would drop are never shuffled.  With very many keys the bitmap fills up and lets more
    rows through; none that has a partner is ever dropped.
    """
    # Four bytes of the bitmap make one number, the first byte being its highest.
    numbers = F.transform(F.sequence(F.lit(0), F.lit(BITS_A_ROW // 32 - 1)), _number_at)
    bits = key_bitmap(keys, F.xxhash64(key)).select("_block", numbers.alias("_numbers"))
    spot = F.pmod(F.xxhash64(key), F.lit(BITS))
    at = F.pmod(spot, F.lit(BITS_A_ROW)).cast("int")
    shift = (3 - F.shiftright(at, 3).bitwiseAND(3)) * 8 + at.bitwiseAND(7)
    marked_key = F.getbit(F.get("_numbers", F.shiftright(at, 5)), shift) == 1
    found = rows.withColumn("_block", F.floor(spot / BITS_A_ROW))
    if always is None:
        return found.join(F.broadcast(bits), "_block").where(marked_key).select(rows.columns)
    return found.join(F.broadcast(bits), "_block", "left").where(always | F.coalesce(marked_key, F.lit(False))).select(rows.columns)


def _number_at(i: Column) -> Column:
    return F.conv(F.hex(F.substring("_bits", i * 4 + 1, F.lit(4))), 16, 10).cast("long")
