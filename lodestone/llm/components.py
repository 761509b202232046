"""Connected components of a large graph by repeated joins, never gathered in one place."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.session import cut_lineage

#: Edges that a task links among themselves at a time, which bounds its memory.
EDGES_AT_ONCE = 500_000


def link_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace edges ``(a, b)`` by stars round the smallest node that they reach among those read with them."""
    root: dict[int, int] = {}
    held = 0

    def find(node: int) -> int:
        while (above := root.setdefault(node, node)) != node:
            root[node] = node = root[above]
        return node

    def stars() -> pa.RecordBatch:
        leaves = [(node, top) for node in list(root) if (top := find(node)) != node]
        root.clear()
        return pa.RecordBatch.from_arrays([pa.array([e[i] for e in leaves], pa.int64()) for i in (0, 1)], names=["a", "b"])

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        held += batch.num_rows
        if held >= EDGES_AT_ONCE:
            yield stars()
            held = 0
    yield stars()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges (a, b)`` reaches, as ``(node, root)``.

    Tasks first link the edges they hold among themselves, which settles a small graph at once. While a node still
    has two roots, or a root hangs on another one, a turn hangs every node's larger neighbours, then all its
    neighbours, on the smallest one, and tasks link what they hold again. Nodes are longs; the number of turns grows
    at most with the logarithm of the longest path. Both sides of a turn are aggregated before they are joined, so a
    hub costs no more than its edges. The joins are merges also where a side is small, as a broadcast in each of the
    turns would go through the memory of the driver.
    """
    def star(pairs: DataFrame, small: bool) -> DataFrame:
        """Link the neighbours of each node to the least of them and the node itself."""
        if small:
            pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        else:
            pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = pairs.join(least.hint("merge"), "a").where(F.lit(small) | (F.col("b") > F.col("a")))
        links = links.select(F.col("b").alias("a"), F.col("low").alias("b"))
        if small:
            links = links.unionByName(least.select("a", F.col("low").alias("b")))
        return links.where("a != b").distinct()

    def linked(pairs: DataFrame) -> DataFrame:
        return cut_lineage(pairs.mapInArrow(link_locally, "a long, b long"))

    def settled(pairs: DataFrame) -> bool:
        """Whether the distinct edges are stars that share no node."""
        nodes = pairs.select("a").unionByName(pairs.select(F.col("b").alias("a")).distinct())
        return nodes.groupBy("a").count().where("count > 1").isEmpty()

    stars = linked(edges.where("a != b").select("a", "b"))
    while not settled(stars):
        stars = linked(star(star(stars, small=False), small=True))
    roots = stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
