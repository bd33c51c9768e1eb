"""Stable shards by jump consistent hashing, without a table of ring positions.

A key's hashes give it a growing series of shard numbers; its shard is the last one below the
number of shards.  Appending a shard therefore moves rows only into the new one.

Defined results: rows without ``doc_id`` share one shard; repeated rows share a shard and get
slots of their own; a null text has size 1 and the checksum of an empty text; an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Longest series of jumps followed. With N shards about ln N are needed; the chance that a key
# needs more than this is below 1e-50 even for a million shards.
JUMPS = 128
# Slots are counted in this many blocks of each shard, so no task holds a whole shard.
BLOCKS = 4096


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a key of any type."""

    def jump(at: Column, step: Column) -> Column:
        share = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(float(1 << 31))
        after = F.floor((at.shard + 1) / share)
        moves = (after < shards) & ~at.done
        return F.struct(F.when(moves, after).otherwise(at.shard).alias("shard"), (~moves).alias("done"))

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(False).alias("done"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, JUMPS))), start, jump).shard.cast("int")


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Per document: size, checksum, shard, slot within the shard, and the shard if one more is added."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    block = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("slot")), 52)
    placed = docs.select("doc_id", jump_shard(F.col("doc_id"), shards).alias("shard"), block.alias("block"))
    order = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(order), F.lit(0)).alias("before")
    )
    rows = docs.select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
        block.alias("block"),
    )
    inside = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32"))
    return rows.withColumn("inside", inside).join(before, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", (F.col("before") + F.col("inside") - 1).alias("slot"), "grown_shard"
    )


def with_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with each row's ``shard`` (an existing column of that name is replaced)."""
    return docs.withColumn("shard", jump_shard(F.col("doc_id"), shards))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents in eight shards."""
    return assign_shards(spark.read.parquet(f"{folder}/documents.parquet"), 8)
