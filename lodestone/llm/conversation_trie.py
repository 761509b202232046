"""Prefix trie over conversations: what they share from their first turn on, and what sharing it saves.

A conversation is a path of turn ids. The trie is built like a burst trie: conversations lie in containers under a
common head, and a container that grows too large bursts, its conversations going to new containers by their next
turn. What a whole container shares is skipped at once. A container that is left is small enough for one task, which
sorts its paths and sweeps over them, closing a node when the paths leave it. The heads above the containers are few
and are summed up from the containers below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.llm.numbering import join_in_order, number_rows, turn_order
from lodestone.session import cut_lineage

#: A turn in a path: 24 hexadecimal digits of the hash of role and text, then 8 of its number of words.
ID_CHARS, TURN_CHARS = 24, 32
WORDS = r"[^\x20\x09-\x0D]+"

SWEPT = ("node_id string, parent_id string, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, head string")


class Trie(NamedTuple):
    """``nodes`` of the trie, and ``members``, which tells the node where each conversation ends."""

    nodes: DataFrame
    members: DataFrame


class _Node:
    """A node whose paths are still being read."""

    def __init__(self, digest, words: int, parent_id: str | None):
        self.digest, self.words, self.parent_id, self.node_id = digest, words, parent_id, digest.hexdigest()
        self.conv_id, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0

    def add(self, conv_id: int, convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(conv_id, self.conv_id)
        self.convs += convs


def sweep(paths: Iterator[tuple[str, int, int, int]]) -> Iterator[tuple]:
    """The nodes of all containers from ``(path, top, conv_id, convs)`` sorted by path.

    ``top`` is the depth of the container's topmost node. A node is closed, and added to the one above, when the next
    path does not pass through it. The topmost one also tells its whole path.
    """
    last, top, nodes = "", None, []

    def close(keep: int) -> Iterator[tuple]:
        while len(nodes) > keep:
            node = nodes.pop()
            node.leaves += not node.children
            node.saved += (node.convs - 1) * node.words
            depth = top + len(nodes)
            yield (node.node_id, node.parent_id, depth, node.conv_id, node.convs, node.children, node.leaves, node.saved,
                   None if nodes else last[:depth * TURN_CHARS])
            if nodes:
                above = nodes[-1]
                above.add(node.conv_id, node.convs)
                above.children += 1
                above.leaves += node.leaves
                above.saved += node.saved

    for path, start, conv_id, convs in paths:
        shared = len(commonprefix([last, path])) // TURN_CHARS
        yield from close(shared - top + 1 if start == top and shared >= top else 0)
        last, top = path, start
        for depth in range(start + len(nodes), len(path) // TURN_CHARS + 1):
            cut = depth * TURN_CHARS
            digest = nodes[-1].digest.copy() if nodes else hashlib.md5(path[:max(cut - TURN_CHARS, 0)].encode())
            parent = digest.hexdigest() if depth else None
            if depth:
                digest.update(path[cut - TURN_CHARS:cut].encode())
            nodes.append(_Node(digest, int(path[cut - TURN_CHARS + ID_CHARS:cut], 16) if depth else 0, parent))
        nodes[-1].add(conv_id, convs)
    yield from close(0)


def _sweep_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text, number = pa.string(), pa.int64()
    types = [text, text, *[number] * 6, text]
    rows = (row for b in batches for row in zip(*(b[c].to_pylist() for c in ("path", "top", "conv_id", "n_convs"))))
    held = []

    def batch() -> pa.RecordBatch:
        columns = zip(*held) if held else [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          names=[c.split()[0] for c in SWEPT.split(", ")])

    for node in sweep(rows):
        held.append(node)
        if len(held) == 10_000:
            yield batch()
            held = []
    yield batch()


def _prefix(path: str, depth: str) -> Column:
    return F.expr(f"left({path}, int({depth} * {TURN_CHARS}))")


def _shared_turns(low: Column, high: Column) -> Column:
    """How many turns two paths share from their start."""

    @F.arrow_udf("long")
    def count(lows: pa.Array, highs: pa.Array) -> pa.Array:
        return pa.array([len(commonprefix(pair)) // TURN_CHARS for pair in zip(lows.to_pylist(), highs.to_pylist())], pa.int64())

    return count(low, high)


def burst(paths: DataFrame, most_paths: int) -> DataFrame:
    """Distinct ``paths (path, ...)`` with ``top``, the depth of the topmost node of each one's container.

    Containers of more than ``most_paths`` paths burst until none is left. A path that ends where its container
    bursts belongs to the heads alone; its ``top`` lies below its end.
    """
    held = paths.withColumn("top", F.lit(0).cast("long"))
    while True:
        head = F.struct("top", F.md5(_prefix("path", "top"))).alias("head")
        large = cut_lineage(held.groupBy(head).agg(F.count("*").alias("n"), F.min("path").alias("low"), F.max("path").alias("high"))
                            .where(F.col("n") > most_paths).select("head", (_shared_turns(F.col("low"), F.col("high")) + 1).alias("next")))
        if large.isEmpty():
            return held
        held = cut_lineage(held.withColumn("head", head).join(large, "head", "left")
                           .withColumn("top", F.coalesce("next", "top")).drop("head", "next"))


def _heads(swept: DataFrame, paths: DataFrame) -> DataFrame:
    """Nodes above the containers, from the topmost nodes of these and the paths that end among the heads."""
    ended = paths.where(F.length("path") < F.col("top") * TURN_CHARS)
    below = swept.where("head IS NOT NULL AND depth > 0").select(
        "head", (F.col("depth") - 1).alias("last"), "conv_id", "n_convs", "n_leaves", "saved_tokens").unionByName(
        ended.select(F.col("path").alias("head"), F.expr(f"length(path) div {TURN_CHARS}").alias("last"), "conv_id", "n_convs",
                     F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens")))
    heads = cut_lineage(
        below.withColumn("depth", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
        .groupBy("depth", _prefix("head", "depth").alias("head")).agg(
            F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_leaves", "saved_tokens")])
        .withColumn("node_id", F.md5("head"))
        .withColumn("parent_id", F.when(F.col("depth") > 0, F.md5(_prefix("head", "(depth - 1)")))))
    words = F.when(F.col("depth") > 0, F.conv(F.right("head", F.lit(TURN_CHARS - ID_CHARS)), 16, 10).cast("long")).otherwise(0)
    own = (heads.select("head", ((F.col("n_convs") - 1) * words).alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), "depth")).alias("up"))
           .groupBy(F.md5(_prefix("head", "up")).alias("node_id")).agg(F.sum("own").alias("own")))
    children = (heads.select("parent_id").unionByName(swept.where("head IS NOT NULL").select("parent_id"))
                .groupBy(F.col("parent_id").alias("node_id")).agg(F.count("*").alias("n_children")))
    return heads.join(own, "node_id").join(children, "node_id").select(
        "node_id", "parent_id", "depth", "conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("saved_tokens") + F.col("own")).alias("saved_tokens"))


def build_trie(conversations: DataFrame, conv_ids: DataFrame | None = None, most_paths: int = 4096) -> Trie:
    """The trie of all conversations by the role and text of their turns.

    ``conversations`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken
    by number, null first, and of one number by role and text. Null roles and texts count as empty; rows without a
    ``conv_id`` are left out. ``conv_ids (conv_id)`` may name conversations without turns, which end at the root.

    ``nodes``: ``node_id``, ``parent_id`` (null for the root), ``depth`` in turns, ``conv_id`` (the smallest member),
    ``parent_conv_id``, ``n_convs`` that pass through or end, ``n_children``, ``n_leaves`` below or itself, and
    ``saved_tokens``: the words that storing each turn of the subtree once saves. ``members``: ``conv_id``,
    ``node_id``. Without any conversation both are empty.
    """
    rows = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    turn_id = F.left(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")), F.lit(ID_CHARS))
    words = F.lpad(F.hex(F.regexp_count("text", F.lit(WORDS))), TURN_CHARS - ID_CHARS, "0")
    turns = number_rows(rows, turn_order(), "place").select("conv_id", "place", F.concat(turn_id, words).alias("path"))
    paths = join_in_order(turns, ["path"]).select("conv_id", "path")
    if conv_ids is not None:
        known = conv_ids.where("conv_id IS NOT NULL").select("conv_id").distinct()
        paths = known.join(paths, "conv_id", "full").select("conv_id", F.coalesce("path", F.lit("")).alias("path"))
    paths = cut_lineage(paths)
    distinct = cut_lineage(paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")))

    contained = burst(distinct, most_paths)
    swept = cut_lineage(
        contained.where(F.length("path") >= F.col("top") * TURN_CHARS).select("path", "top", "conv_id", "n_convs")
        .repartition(F.md5(_prefix("path", "top"))).sortWithinPartitions("path").mapInArrow(_sweep_batches, SWEPT))
    nodes = cut_lineage(swept.drop("head").unionByName(_heads(swept, contained)))
    parents = nodes.select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"))
    return Trie(nodes.join(parents, "parent_id", "left"), paths.select("conv_id", F.md5("path").alias("node_id")))
