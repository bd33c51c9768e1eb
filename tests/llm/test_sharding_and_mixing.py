"""Shards move only into an added one; mixes meet their target weights."""

import math
import zlib
from collections import Counter

from pyspark.sql import functions as F

from matchday.llm.mixing import LAST, RATE, mix_sources, poisson_table, smoothed_weights
from matchday.llm.sharding import assign_shards, jump_shard, with_shards


def test_shards_are_even_gapless_and_stable(documents):
    texts = {i: f"text {i} é" for i in range(3000)} | {5000: None, 5001: ""}
    rows = assign_shards(documents(*texts.items(), (5, "again"), (None, "x"), (None, "x")), 8).collect()
    assert len(rows) == len(texts) + 3
    for shard in range(8):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    assert 250 < sum(r.grown_shard == 8 for r in rows) < 420
    assert all(300 < n < 450 for n in Counter(r.shard for r in rows).values())
    for r in rows:
        if r.doc_id in texts and r.doc_id != 5:
            data = (texts[r.doc_id] or "").encode()
            assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))


def test_any_number_of_shards_can_grow(spark):
    keys = spark.range(2000)
    shards = [r[0] for r in keys.select(F.array(*[jump_shard(F.col("id"), n) for n in range(1, 40)])).collect()]
    for row in shards:
        assert row[0] == 0
        assert all(b in (a, n) for n, (a, b) in enumerate(zip(row, row[1:], strict=False), 1))


def test_empty_tables_and_clashing_names(documents):
    docs = documents((1, "a"), (1, "a")).withColumnRenamed("lang", "shard").withColumnRenamed("n_chars", "weight")
    assert assign_shards(docs.limit(0), 8).count() == 0
    assert with_shards(docs, 8).columns == docs.columns
    docs = docs.withColumnRenamed("shard", "sums").withColumn("draws", F.lit(1)).withColumn("_count", F.lit(1))
    mixed = mix_sources(docs, smoothed_weights(docs))
    assert mixed.columns == [*docs.columns, "_copy"] and mixed.count() >= 0
    assert mix_sources(docs.limit(0), smoothed_weights(docs)).count() == 0


def test_mix_meets_target_weights(spark, documents):
    rows = [(i, f"{i:09d}", "big" if i % 10 else None) for i in range(6000)]
    docs = documents(*rows, (9999, "rare text", "dropped"))
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0), ("dropped", 0.0), ("absent", 1.0)], "source string, weight double")
    mixed = mix_sources(docs, weights, seed=4).collect()
    sources = Counter(r.source for r in mixed)
    assert set(sources) == {"big", None}
    assert abs(sources[None] / len(mixed) - 0.75) < 0.03 and abs(len(mixed) / 6000 - 1) < 0.05
    counts = Counter(Counter(r.doc_id for r in mixed if r.source is None).values())
    assert abs(counts[7] / 600 - math.exp(-7.5) * 7.5**7 / math.factorial(7)) < 0.05
    assert [r.doc_id for r in mixed] != sorted(r.doc_id for r in mixed)
    assert sorted(map(str, mix_sources(docs, weights, seed=4).collect())) == sorted(map(str, mixed))


def test_distribution_is_complete_for_any_rate(spark):
    rates = spark.createDataFrame([(0.001,), (1.0,), (RATE,), (5000.0,)], "rate double")
    for row in poisson_table(rates).collect():
        assert len(row.sums) == LAST + 1 and abs(row.sums[-1] - 1) < 1e-12
        assert row.draws == math.ceil(row.rate / RATE)
