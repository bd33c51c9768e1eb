"""Mix sources to target weights by repeating each document a Poisson number of times.

A source's mean repetition rate is its target share of the mix over its present share.  Each
document's count is the inverted Poisson distribution at a number hashed from the seed and
the document, so a rerun gives the same mix.  Copies are then dealt out in hashed order.

Defined results: a null source is a source of its own; repeated rows get equal counts; a null
text weighs one byte; sources with no or no positive target weight are left out; an empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.sources.storage import shared_dir

# With more sources than this, their rates are joined by a shuffle.
BROADCAST_SOURCES = 10_000
# A high rate is drawn as a sum of rates up to this one, whose distribution ends before LAST.
RATE = 32.0
LAST = 160


def hashed_share(*parts: Column) -> Column:
    """A number from 0 up to 1, fixed by ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def smoothed_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """``source, weight``: present sizes to a power below 1, which lifts small sources."""
    return source_sizes(docs).select("source", F.pow("size", F.lit(power)).alias("weight"))


def source_sizes(docs: DataFrame) -> DataFrame:
    return docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1.0)).alias("size"))


def repetition_rates(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """``source, rate``: the mean repetitions that bring each source to its weight at the same total size."""
    sizes = source_sizes(docs)
    wanted = weights.where("weight > 0").select(F.col("source").alias("_source"), "weight")
    both = sizes.join(wanted, F.col("source").eqNullSafe(F.col("_source")), "left")
    both = both.select("source", "size", "weight").checkpoint()
    total = both.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    scale = (total["size"] or 0.0) / (total["weight"] or 1.0)
    return both.where("weight is not null").select("source", (F.col("weight") * scale / F.col("size")).alias("rate"))


def poisson_table(rates: DataFrame) -> DataFrame:
    """Adds ``draws``, the Poisson numbers to add up for a document, and ``sums``, their distribution."""
    mean = F.col("rate") / F.col("draws")

    def extend(at: Column, k: Column) -> Column:
        term = at.term * mean / k
        return F.struct(term.alias("term"), F.array_append(at.sums, F.element_at(at.sums, -1) + term).alias("sums"))

    start = F.struct(F.exp(-mean).alias("term"), F.array(F.exp(-mean)).alias("sums"))
    rates = rates.withColumn("draws", F.ceil(F.col("rate") / RATE).cast("int"))
    return rates.withColumn("sums", F.aggregate(F.sequence(F.lit(1), F.lit(LAST)), start, extend).sums)


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = 0) -> DataFrame:
    """The mix: the columns of ``docs`` and ``_copy``, from 1, dealt out in an order hashed from ``seed``.

    ``weights`` has ``source`` and ``weight`` in any unit.  A column ``_copy`` of ``docs`` is replaced.
    """
    shared_dir(docs.sparkSession)
    table = poisson_table(repetition_rates(docs, weights)).select(F.col("source").alias("_source"), "draws", "sums")
    table = table.checkpoint()
    if table.count() <= BROADCAST_SOURCES:
        table = F.broadcast(table)
    # The caller's columns travel as one, so none clashes with those added here.
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("_key"))

    def draw(count: Column, turn: Column) -> Column:
        number = hashed_share(F.col("_key"), turn)
        return count + F.size(F.filter("sums", lambda below: below <= number))

    counts = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), draw)
    found = rows.join(table, F.col("_row.source").eqNullSafe(F.col("_source")))
    copies = found.withColumn("_count", counts).where("_count > 0").select(
        "_row", "_key", F.explode(F.sequence(F.lit(1), F.col("_count"))).alias("_copy")
    )
    place = [F.xxhash64(F.col("_key"), F.col("_copy"), F.lit(part)) for part in ("task", "row")]
    dealt = copies.repartition(place[0]).sortWithinPartitions(place[1])
    return dealt.select(*(F.col("_row").getField(c).alias(c) for c in docs.columns if c != "_copy"), "_copy")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents, mixed so that small sources weigh more."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_sources(docs, smoothed_weights(docs)).withColumnRenamed("_copy", "copy")
