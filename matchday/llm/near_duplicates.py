"""Groups of documents whose word shingles overlap, by a join over trees of count vectors.

1.  Shingles found in many documents are put last in a common order of all shingles.
2.  Documents with equal sets become one.  Each set is sent to a node for every shingle among
    its first few in that order: sets that are similar enough always meet in one of them.
3.  Linked documents form components.  A large group of near copies would yield all its pairs,
    so sets are first compared with one set of each node, twice; after that only pairs of
    different components are looked for.  No link between components is lost.
4.  In each node a tree over count vectors (``count_tree``) finds the pairs whose overlap can
    reach the threshold, and joins their components into clusters.  Every set then goes once to
    its cluster, where the same search compares the shingles themselves.  Both searches hand on
    only what joins two components, so their results grow with the sets and not with the pairs.

Defined results: a document without text or words has no shingles and is linked with nothing;
rows that repeat an id or a text get the same component; a row without ``doc_id`` takes the
component of its equals, else null; an empty table gives an empty result.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.llm.components import Joins, connected_components
from matchday.llm.count_tree import CountTree, count_vectors, pairs_may_link, read_vectors
from matchday.llm.shingles import SharedCounts, shingle_sets
from matchday.llm.text_arrays import slices
from matchday.llm.thinning import freed_shuffles, possible_members
from matchday.sources.storage import shared_dir, write_once

# At most this many shingles count as frequent, whatever the size of the corpus.
FREQUENT = 1 << 16
COUNTED_AT_ONCE = 1 << 20
# Nodes whose sets hold more shingles than this are searched in parts of about as many.
PART_LOAD = 1 << 21
# What a set weighs in a search besides its shingles.
SET_LOAD = 64


def frequent_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Shingles that hold more than 1 / FREQUENT of all repeats seen by single tasks, ascending.

    They only set an order, so a shingle missed here costs time and never a link.
    """

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = (shingle_sets(part.column("text"), words).values for part in slices(batches, "text"))
        held: list[np.ndarray] = []
        for values in itertools.chain(sets, [None]):
            if values is not None:
                held.append(values)
            if held and (values is None or sum(map(len, held)) >= COUNTED_AT_ONCE):
                shingles, counts = np.unique(np.concatenate(held), return_counts=True)
                again = counts > 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingles[again].view(np.int64)), pa.array(counts[again])], names=["shingle", "n"]
                )
                held = []

    counts = docs.select("text").mapInArrow(repeats, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counts = write_once(counts, "shingle-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = counts.where(F.col("n") > total / FREQUENT).select("shingle").toArrow()
    return np.sort(common.column("shingle").to_numpy().view(np.uint64))


def describe_sets(docs: DataFrame, words: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Per document: set size, fingerprint, count vector and the shingles that name its nodes."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = shingle_sets(part.column("text"), words)
            size = sets.sizes
            sums = np.zeros((2, len(sets.values) + 1), np.uint64)
            np.cumsum(sets.values, out=sums[0, 1:])
            np.cumsum(sets.values * (sets.values >> np.uint64(7) | np.uint64(1)), out=sums[1, 1:])
            prints = (sums[:, sets.first[1:]] - sums[:, sets.first[:-1]]).view(np.int64)
            late = np.zeros(len(sets.values), bool)
            if len(frequent):
                spot = np.minimum(np.searchsorted(frequent, sets.values), len(frequent) - 1)
                late = frequent[spot] == sets.values
            order = np.lexsort((sets.values, late, sets.row))
            need = np.where(size > 0, size - (percent * size + 99) // 100 + 1, 0)
            leading = np.arange(len(order)) - sets.first[sets.row] < need[sets.row]
            nodes = sets.values[order[leading]].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), pa.array(size), pa.array(prints[0]), pa.array(prints[1]),
                    pa.array(count_vectors(sets.values, sets.first), pa.binary()),
                    pa.ListArray.from_arrays(np.append(0, np.cumsum(need)).astype(np.int32), nodes),
                ],
                names=["doc_id", "n_shingles", "print1", "print2", "counts", "nodes"],
            )

    schema = "doc_id long, n_shingles long, print1 long, print2 long, counts binary, nodes array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, schema)


def bounded_pairs(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The given pairs whose count vectors allow the similarity."""

    def fitting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [batch.column(c).to_numpy() for c in ("a_size", "b_size")]
            vectors = [batch.column(c).to_pylist() for c in ("a_counts", "b_counts")]
            fits = pairs_may_link(*sizes, *vectors, percent)
            yield batch.select(["a", "b"]).filter(pa.array(fits))

    a = points.select(F.col("id").alias("a"), F.col("size").alias("a_size"), F.col("counts").alias("a_counts"))
    b = points.select(F.col("id").alias("b"), F.col("size").alias("b_size"), F.col("counts").alias("b_counts"))
    return pairs.join(a, "a").join(b, "b").mapInArrow(fitting, "a long, b long")


def centre_pairs(placed: DataFrame, order: Column) -> DataFrame:
    """Each set with the set that comes first by ``order`` in a node, unless one component holds both."""
    centre = F.min_by(F.struct("id", "component"), order).over(Window.partitionBy("node"))
    apart = placed.withColumn("centre", centre).where("component <> centre.component")
    return apart.select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct()


def nearest_centres(links: DataFrame) -> DataFrame:
    """``node, component``: the linked set that comes first by hash, which may be the node itself.

    One step settles almost all copies of a text, as they share a centre; what it leaves apart is
    only compared once more.
    """
    ends = [F.struct(F.col(x).alias("node"), F.col(y).alias("other")) for x in "ab" for y in "ab"]
    near = links.select(F.inline(F.array(*ends)))
    return near.groupBy("node").agg(F.min_by("other", F.xxhash64("other")).alias("component"))


def mixed_nodes(placed: DataFrame) -> DataFrame:
    """The sets of nodes that hold several components, with ``n``, the load of the node.

    Long texts that share a passage meet in many nodes; of nodes with the same sets one is enough.
    """
    nodes = placed.groupBy("node").agg(
        F.sum("load").alias("n"), F.min("component").alias("least"), F.max("component").alias("most"),
        F.bit_xor(F.xxhash64("id", "size")).alias("print1"), F.bit_xor(F.xxhash64("size", "id")).alias("print2"),
    )
    nodes = nodes.where("least < most").groupBy("n", "print1", "print2").agg(F.min("node").alias("node"))
    return placed.join(nodes.select("node", "n"), "node")


def search_groups(members: DataFrame, percent: int, part_load: int = PART_LOAD) -> DataFrame:
    """``members`` with ``group`` and ``side``: what one tree search has to hold.

    A node with a load of up to ``part_load`` is one group.  A larger one is cut into parts of similar
    sizes, where a large component has parts of its own.  Each two parts that can hold a pair of
    different components form a group with two sides; a part with several components also is one.
    """
    columns = ["id", "size", "component"]
    usual = members.where(F.col("n") <= part_load).select(F.col("node").alias("group"), F.lit(0).alias("side"), *columns)
    # Similar sets lie in one band of sizes or in neighbouring ones; the margin covers rounding.
    width = math.log(100 / min(percent, 99) * 1.001)
    crowded = members.where(F.col("n") > part_load).withColumn("band", F.floor(F.log("size") / width))
    crowded = write_once(crowded, "crowded-nodes")
    held = crowded.groupBy("node", "band", "component").agg(F.sum("load").alias("load"))
    held = held.withColumn("alone", F.when(F.col("load") > part_load // 2, F.col("component")))
    pools = held.groupBy("node", "band", "alone").agg(F.ceil(F.sum("load") / part_load).alias("parts"))
    alone = held.where("alone is not null").select("node", "band", "component", "alone")
    placed = crowded.join(alone, ["node", "band", "component"], "left").withColumn("pool", F.xxhash64("node", "band", "alone"))
    pools = pools.withColumn("pool", F.xxhash64("node", "band", "alone"))
    placed = placed.join(pools.select("pool", "parts"), "pool")
    placed = placed.withColumn("part", F.xxhash64("pool", F.pmod(F.xxhash64("id"), "parts"))).select("part", *columns)

    parts = pools.select("node", "band", "alone", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("i"), "pool")
    parts = parts.select("node", "band", "alone", F.xxhash64("pool", "i").alias("part"))
    a, b = parts.alias("a"), parts.alias("b")
    meet = (F.col("a.node") == F.col("b.node")) & (F.col("a.part") <= F.col("b.part"))
    meet &= (F.abs(F.col("a.band") - F.col("b.band")) <= 1) & ~F.coalesce(F.col("a.alone") == F.col("b.alone"), F.lit(False))
    group = F.xxhash64("a.part", "b.part").alias("group")
    sides = F.array_distinct(F.array(F.col("a.part"), F.col("b.part")))
    pairs = a.join(b, meet).select(group, F.posexplode(sides).alias("side", "part"))
    return usual.unionByName(placed.join(pairs, "part").select("group", "side", *columns))


def joining_links(members: DataFrame, percent: int, whole: bool = False) -> DataFrame:
    """Pairs ``a, b`` of components that hold similar sets in one group; a chain of pairs stands for the rest.

    ``members`` has group, side, id, size, component and ``points``.  These are count vectors, which
    only tell that sets may be similar enough, or with ``whole`` the shingles, which settle it.
    Components that are joined already are not compared again, so a group yields fewer pairs than
    it has components.  A task reads its groups in order and builds the trees of all complete
    groups at hand together.
    """

    def joined(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        group, side, size, component = (table.column(c).to_numpy() for c in ("group", "side", "size", "component"))
        vectors = table.column("points").to_pylist()
        if whole:
            shingles = np.frombuffer(b"".join(vectors), np.uint64)
            first = np.append(0, np.cumsum(size))
            vectors = count_vectors(shingles, first)
            sets = SharedCounts(shingles, first)
        fresh = np.ones(len(group), bool)
        fresh[1:] = (group[1:] != group[:-1]) | (side[1:] != side[:-1])
        roots = group[fresh]
        # The first side is searched against the second, or against itself if it is the only one.
        a = np.flatnonzero(np.append(True, roots[1:] != roots[:-1]))
        b = np.append(a[1:], len(roots)) - 1
        names, own = np.unique(component, return_inverse=True)
        joins = Joins(len(names))
        out: list[tuple[int, int]] = []
        for x, y in CountTree(np.cumsum(fresh), size, read_vectors(vectors), component).pairs(percent, a, b):
            apart = joins.apart(own[x], own[y])
            x, y = x[apart], y[apart]
            fits = pairs_may_link(size[x], size[y], [vectors[i] for i in x], [vectors[i] for i in y], percent)
            for i, j in zip(x[fits].tolist(), y[fits].tolist(), strict=True):
                ends = joins.top(own[i]), joins.top(own[j])
                if ends[0] != ends[1] and (not whole or sets.similar(i, j, percent)):
                    joins.join(*ends)
                    out.append((own[i], own[j]))
        pairs = names[np.array(out, np.int64).reshape(-1, 2)]
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            group = batch.column("group").to_numpy()
            begins = int(np.searchsorted(group, group[-1]))
            if held and (begins or held[-1].column("group")[-1].as_py() != group[0]):
                yield joined(pa.Table.from_batches([*held, batch.slice(0, begins)]))
                held = []
            elif begins:
                yield joined(pa.Table.from_batches([batch.slice(0, begins)]))
            held.append(batch.slice(begins))
        if held:
            yield joined(pa.Table.from_batches(held))

    columns = ["group", "side", "id", "size", "component", "points"]
    ordered = members.select(columns).repartition("group").sortWithinPartitions("group", "side", "size")
    return ordered.mapInArrow(search, "a long, b long").distinct()


def whole_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``id, size, points``: all shingles of the documents in ``ids``, eight bytes each."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = shingle_sets(part.column("text"), words)
            points = [sets.values[a:b].tobytes() for a, b in itertools.pairwise(sets.first)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sets.sizes), pa.array(points, pa.binary())], names=["id", "size", "points"]
            )

    texts = possible_members(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), ids, "id")
    return texts.join(ids, "id", "left_semi").mapInArrow(gather, "id long, size long, points binary")


def similar_pairs(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose shingle sets really are similar enough, compared by their texts."""

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "a_text"):
            a, b = shingle_sets(part.column("a_text"), words), shingle_sets(part.column("b_text"), words)
            values, row = np.concatenate([a.values, b.values]), np.concatenate([a.row, b.row])
            order = np.lexsort((values, row))
            values, row = values[order], row[order]
            twice = (values[1:] == values[:-1]) & (row[1:] == row[:-1])
            shared = np.bincount(row[1:][twice], minlength=part.num_rows)
            linked = 100 * shared >= percent * (a.sizes + b.sizes - shared)
            yield part.select(["a", "b"]).filter(pa.array(linked))

    pairs = write_once(pairs, "near-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    texts = possible_members(docs.select(F.col("doc_id").cast("long"), "text"), ids, "doc_id")
    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text"))
    return pairs.join(a, "a").join(b, "b").mapInArrow(alike, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    Two documents link when their sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more; a component's id is the smallest ``doc_id`` in it.
    """
    shared_dir(docs.sparkSession)
    with freed_shuffles(docs.sparkSession):
        described = write_once(describe_sets(docs, words, percent, frequent_shingles(docs, words)), "shingle-sets")
        equal = ["n_shingles", "print1", "print2"]
        groups, merged = _components(docs, described, equal, words, percent)

    firsts = described.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("id"))
    reps = _placed(firsts, groups).select(*equal, F.col("component").alias("id"))
    reps = _placed(reps, merged).select(*equal, F.col("component").alias("component_id"))
    return described.select("doc_id", *equal).join(reps, equal, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _components(docs: DataFrame, described: DataFrame, equal: list[str], words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Components of the distinct sets, and components of these components."""
    firsts = described.where("n_shingles > 0").groupBy(*equal).agg(F.min_by(F.struct("doc_id", "nodes"), "doc_id").alias("first"))
    sets = firsts.select(F.col("first.doc_id").alias("id"), F.col("n_shingles").alias("size"), "first.nodes")
    members = sets.where("id is not null").select("id", "size", F.explode("nodes").alias("node"))
    members = members.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("node"))).where("n > 1").drop("n")
    members = write_once(members.withColumn("load", F.col("size") + SET_LOAD), "set-nodes")
    points = described.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "counts")
    points = write_once(points.join(members.select("id").distinct(), "id", "left_semi"), "set-points")

    # First one set is the centre of all nodes it is in; then each node has a centre of its own.
    pairs = centre_pairs(members.withColumn("component", F.col("id")), F.xxhash64("id"))
    links = write_once(similar_pairs(bounded_pairs(pairs, points, percent), docs, words, percent), "near-links")
    pairs = centre_pairs(_placed(members, nearest_centres(links)), F.xxhash64("id", "node"))
    links = links.union(similar_pairs(bounded_pairs(pairs, points, percent), docs, words, percent))
    groups = connected_components(links)

    split = write_once(mixed_nodes(_placed(members, groups)), "mixed-nodes")
    points = points.withColumnRenamed("counts", "points")
    clusters = connected_components(joining_links(search_groups(split, percent).join(points, ["id", "size"]), percent))
    # Each set goes once to the cluster of its component.
    sets = split.select("id", "size", "load", "component").distinct()
    sets = sets.join(clusters.toDF("component", "cluster"), "component").withColumnRenamed("cluster", "node")
    sets = write_once(mixed_nodes(sets), "near-clusters")
    whole = whole_sets(docs, sets.select("id").distinct(), words)
    links = joining_links(search_groups(sets, percent).join(whole, ["id", "size"]), percent, whole=True)
    return groups, connected_components(links)


def _placed(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` with the component of each set; a set without links is its own."""
    groups = groups.withColumnRenamed("node", "id")
    return members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest id; rows without an id all stay.

    Different texts that share the kept id all stay, as nothing tells which of them the group holds.
    """
    groups = near_duplicate_groups(docs, words, percent)
    keep = groups.where("doc_id = component_id").select("doc_id").distinct()
    ordered = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(0))
    place = "_place"
    while place in docs.columns:
        place += "_"
    kept = docs.join(keep, "doc_id", "left_semi").withColumn(place, F.row_number().over(ordered))
    return kept.where(F.col(place) == 1).select(docs.columns).unionByName(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
