"""Near-duplicate groups against a comparison of all pairs of sets."""

import random

import numpy as np

from matchday.llm.components import Joins, connected_components
from matchday.llm.count_tree import GROUPS, CountTree, count_vectors
from matchday.llm.near_duplicates import (
    drop_near_duplicates,
    joining_links,
    mixed_nodes,
    near_duplicate_groups,
    search_groups,
)


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    sets = {k: shingles(v) for k, v in texts.items()}
    group = {k: k for k in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in texts}


def varied_texts():
    rng = random.Random(5)
    passage = " ".join(f"common{i}" for i in range(30))
    texts = {}
    for base in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(20, 200))]
        for _ in range(rng.randrange(1, 12)):
            copy = list(words)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(99)}"
            texts[len(texts) * 3 + 1] = " ".join(copy) + (f" {passage}" if base % 2 else "")
    odd = [None, "", " \n", "Short text", "short  TEXT", "a b c d", "a b c d e", texts[1].upper(), texts[1]]
    return texts | {1000 + i: t for i, t in enumerate(odd)}


def test_groups_match_all_pairs(documents):
    texts = varied_texts()
    got = near_duplicate_groups(documents(*texts.items())).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(texts)
    assert len(got) == len(texts)


def test_one_of_each_group_stays(documents):
    text = " ".join(f"w{i}" for i in range(60))
    docs = documents((4, text), (2, text + " more"), (2, text + " more"), (9, "other"), (None, text), (8, None))
    docs = docs.withColumnRenamed("lang", "component_id")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "8", "9", "None"]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_tree_finds_every_pair_within_bound():
    rng = np.random.default_rng(1)
    key = np.sort(rng.integers(0, 4, 300))
    counts = rng.integers(0, 3, (300, GROUPS)).astype(np.int32)
    counts[::3] = counts[0]
    size = counts.sum(axis=1).astype(np.int64)
    order = np.lexsort((size, key))
    key, size, counts = key[order], size[order], counts[order]
    found = {(int(a), int(b)) for x, y in CountTree(key, size, counts).pairs(80) for a, b in zip(x, y, strict=True)}
    most = np.minimum(counts[:, None], counts[None]).sum(axis=2)
    fits = (most * 180 >= 80 * (size[:, None] + size)) & (key[:, None] == key) & np.triu(np.ones((300, 300), bool), 1)
    assert found == set(zip(*map(np.ndarray.tolist, np.nonzero(fits)), strict=True))


def test_long_chains_become_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 1) for i in range(1, 41)} | {(50, 50), (60, 50)}


def joined(pairs):
    """The components that pairs of numbers below 400 leave."""
    joins = Joins(400)
    for a, b in pairs:
        joins.join(joins.top(a), joins.top(b))
    return [joins.top(i) for i in range(400)]


def test_crowded_nodes_are_searched_in_parts(spark):
    rng = np.random.default_rng(3)
    sizes = rng.integers(20, 60, 400)
    tokens = [np.sort(np.arange(1, n + 1, dtype=np.uint64) << np.uint64(57)) for n in sizes]
    vectors = count_vectors(np.concatenate(tokens), np.append(0, np.cumsum(sizes)))
    # Most sets of the first node are settled copies in one component; the second node is small.
    rows = [(5 if i < 380 else 6, i, int(n), 0 if i < 300 else i, 380 if i < 380 else 20, 1) for i, n in enumerate(sizes)]
    members = spark.createDataFrame(rows, "node long, id long, size long, component long, n long, load long")
    groups = search_groups(members, 80, part_load=40)
    assert max(r["count"] for r in groups.groupBy("group").count().collect()) < 160
    links = {
        (a[3], b[3]) for a in rows for b in rows
        if a[1] < b[1] and a[0] == b[0] and a[3] != b[3] and 100 * min(a[2], b[2]) >= 80 * max(a[2], b[2])
    }
    for whole, points in ((False, vectors), (True, [t.tobytes() for t in tokens])):
        points = spark.createDataFrame([(i, bytearray(v)) for i, v in enumerate(points)], "id long, points binary")
        got = {tuple(r) for r in joining_links(groups.join(points, "id"), 80, whole).collect()}
        assert {tuple(sorted(pair)) for pair in got} <= links
        assert joined(got) == joined(links)


def test_copies_of_one_group_yield_few_links(spark):
    tokens = np.arange(1, 101, dtype=np.uint64) << np.uint64(56)
    rows = [(7, 0, i, 99, i, np.delete(tokens, i % 100).tobytes()) for i in range(300)]
    members = spark.createDataFrame(rows, "group long, side int, id long, size long, component long, points binary")
    assert joining_links(members, 80, whole=True).count() == 299
    assert joining_links(members, 99, whole=True).count() == 200


def test_nodes_with_the_same_sets_are_searched_once(spark):
    rows = [(node, i, 9, i, 1) for node in (1, 2, 3) for i in range(3)] + [(4, 0, 9, 0, 1), (4, 1, 9, 1, 1), (5, 0, 9, 0, 1)]
    placed = spark.createDataFrame(rows, "node long, id long, size long, component long, load long")
    assert sorted((r.node, r.id, r.n) for r in mixed_nodes(placed).collect()) == [
        (1, 0, 3), (1, 1, 3), (1, 2, 3), (4, 0, 2), (4, 1, 2)
    ]


def test_different_texts_under_one_id_stay(documents):
    kept = drop_near_duplicates(documents((1, "one text of its own"), (1, "quite another text"), (1, "one text of its own")))
    assert sorted(r.text for r in kept.collect()) == ["one text of its own", "quite another text"]
