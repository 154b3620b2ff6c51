"""Connected components of link tables too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievekit.session import materialize


class Forest:
    """Union-find over any keys; the root of a tree is its smallest key."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, key: int) -> int:
        parent = self.parent
        top = key
        while (up := parent.get(top, top)) != top:
            top = up
        while (up := parent.get(key, key)) != top:
            parent[key], key = top, up
        return top

    def link(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)

    def edges(self) -> tuple[list[int], list[int]]:
        """Each linked key with its root."""
        members = [key for key in self.parent if self.root(key) != key]
        return members, [self.root(key) for key in members]


def _thinned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of one task by a forest with the same components."""
    forest = Forest()
    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            forest.link(a, b)
    a, b = forest.edges()
    for at in range(0, len(a), 50_000):
        yield pa.RecordBatch.from_pydict({"a": pa.array(a[at:at + 50_000], pa.int64()),
                                          "b": pa.array(b[at:at + 50_000], pa.int64())})


def connected_components(links: DataFrame) -> DataFrame:
    """Label the ends of links ``a``-``b`` (longs): ``id`` and ``component``, its smallest id.

    Each round points every node's neighbours at the smallest of them, first the larger
    neighbours, then the smaller ones, until only stars are left; the number of
    rounds grows with the logarithm of a component's size. Links with a null end or from a
    node to itself are ignored; nodes without links are not in the result. Every round
    is written to the shared folder, so lost executors cost at most one round.
    """
    stars = materialize(links.where("a is not null and b is not null and a != b").select("a", "b")
                        .mapInArrow(_thinned, "a long, b long").dropDuplicates())
    seen = None
    while (state := stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()) != seen:
        seen = state
        if not state[0]:
            break
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.dropDuplicates()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        stars = materialize(larger.join(least, "a").where("b != low").select("b", "low")
                            .union(least.select("a", "low")).toDF("a", "b").dropDuplicates())
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
