"""Connected components of a graph whose edges may exceed any one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.sources.storage import shared_dir, write_once


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links(a, b)``: the smallest node it can reach.

    Labels spread to neighbours, then jump to their own label's label, so long chains close in
    logarithmically many rounds.  Each round is checkpointed and survives lost executors.
    """
    shared_dir(links.sparkSession)
    ends = [F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in ("ab", "ba")]
    edges = write_once(links.select(F.inline(F.array(*ends))), "links")
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component"))
    labels = write_once(labels, "components")
    while True:
        near = (
            edges.join(labels, edges.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("lower"))
        target = labels.select(F.col("node").alias("lower"), F.col("component").alias("jump"))
        moved = lower.join(target, "lower").select("node", F.col("component").alias("before"), F.least("lower", "jump").alias("component"))
        moved = write_once(moved, "components")
        labels = moved.select("node", "component")
        if moved.where("component <> before").isEmpty():
            return labels


class Joins:
    """Which of a task's numbered components have been joined."""

    def __init__(self, count: int):
        self.above = np.arange(count)

    def top(self, one: int) -> int:
        while self.above[one] != one:
            one = self.above[one]
        return one

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the components of each pair are still apart."""
        while (self.above != (higher := self.above[self.above])).any():
            self.above = higher
        return self.above[a] != self.above[b]

    def join(self, a: int, b: int) -> None:
        """Join two components, each given by its ``top``."""
        self.above[max(a, b)] = min(a, b)
