"""Hard negatives against a plain search over all rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from matchday.llm import hard_negatives
from matchday.llm.hard_negatives import mine_hard_negatives

SCHEMA = "id long, label int, vector array<float>, search string"


def expected(rows, every, positives=5, negatives=5):
    real = {}
    for id_, label, vector, _ in rows:
        if None not in (id_, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            real[id_] = (label, [math.floor(256 * x) for x in vector])
    found = set()
    for anchor, (label, vector) in real.items():
        if anchor % every:
            continue
        scored = [(-sum(x * y for x, y in zip(vector, v)), i, l) for i, (l, v) in real.items() if i != anchor]
        scored.sort()
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [(i, -s) for s, i, l in scored if l != label and 80 * -score <= 100 * -s <= 100 * -score]
            found |= {(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(near[:negatives], 1)}
    return found


def compare(spark, rows, every=5):
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % every == 0).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == expected(rows, every)
    return got


def made(rng, dims, count, spread=1.0):
    # Quarters are exact in every float type and give many ties.
    return [(i, rng.randrange(3), [rng.randrange(-4, 5) * spread / 4 for _ in range(dims)], None) for i in range(count)]


@pytest.mark.parametrize(("dims", "spread"), [(8, 1.0), (13, 0.25), (3, 300.0)])
def test_matches_a_plain_search(spark, dims, spread):
    assert compare(spark, made(random.Random(dims), dims, 300, spread))


def test_small_blocks_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 17)
    rows = made(random.Random(3), 5, 60)
    compare(spark, rows, every=2)


def test_odd_rows(spark):
    """Null labels, vectors and components, short and empty vectors, equal vectors, repeated rows."""
    rows = made(random.Random(4), 4, 40) + [(100 + i, i % 2, [1.0, 1.0, 1.0, 1.0], None) for i in range(40)]
    rows += [(200, None, [1.0], None), (205, 1, None, None), (210, 1, [None], None), (215, 1, [math.nan], None), (220, 0, [math.inf], None)]
    rows += [(300, 1, [2.0], None), (305, 2, [], None), (None, 1, [1.0], None), rows[5], rows[50]]
    compare(spark, rows)


def test_nothing_to_find(spark):
    assert compare(spark, [(0, 1, [1.0], None)]) == []
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 5 == 0).count() == 0


def test_vectors_too_large(spark):
    with pytest.raises(ValueError, match="too large"):
        mine_hard_negatives(spark.createDataFrame([(0, 1, [1e30], None)], SCHEMA), F.col("id") == 0)
