"""A reproducible shuffle of a table into equal shards, computed from row numbers alone.

A Feistel network permutes the row numbers: whoever knows the row count and the seed can compute the shard and
slot of any row, or invert it, without reading the table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.llm.numbering import number_rows

ROUNDS = 6


def _feistel(number: Column, left: int, right: int, seed: int) -> Column:
    """One pass of a Feistel network over 0 .. left * right - 1, whose halves are a quotient and a remainder."""
    b = F.pmod(number, F.lit(right))
    a = ((number - b) / F.lit(right)).cast("long")
    for turn in range(ROUNDS):
        if turn % 2:
            b = F.pmod(b + F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), a), F.lit(right)), F.lit(right))
        else:
            a = F.pmod(a + F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), b), F.lit(left)), F.lit(left))
    return a * F.lit(right) + b


def permute(df: DataFrame, number: str, total: int, seed: int = 0, name: str = "position") -> DataFrame:
    """Add ``name``: a permutation of the row numbers ``number``, which are 0 .. ``total`` - 1.

    The network works on a domain slightly larger than ``total``; a value that falls outside walks on along its
    cycle until it is inside, as it must, since the cycle began inside. Row numbers alone are walked first, to
    learn how many steps the longest walk takes.
    """
    right = max(1, math.isqrt(max(total - 1, 0)) + 1)
    left = -(-total // right)

    def step(value: Column) -> Column:
        return _feistel(value, left, right, seed)

    outside = df.sparkSession.range(total).select(step(F.col("id")).alias("value")).where(F.col("value") >= total)
    walks = 0
    while outside.limit(1).count():
        walks += 1
        outside = outside.select(step(F.col("value")).alias("value")).where(F.col("value") >= total)
    out = df.withColumn(name, step(F.col(number)))
    for _ in range(walks):
        out = out.withColumn(name, F.when(F.col(name) < total, F.col(name)).otherwise(step(F.col(name))))
    return out


def shard_rows(df: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Shuffle the rows of ``df`` into ``shards`` shards whose row counts are at most one apart.

    Adds ``shard`` (int) and ``slot`` (long), the row's place in its shard, gapless from 0. The row numbers
    follow ``order``; when it tells all different rows apart, the result depends on the rows and the seed only.
    """
    numbered = number_rows(df, order, "_number")
    total = numbered.count()
    placed = permute(numbered, "_number", total, seed, "_position")
    shard = F.pmod("_position", F.lit(shards))
    slot = ((F.col("_position") - shard) / F.lit(shards)).cast("long")
    return placed.select(*df.columns, shard.cast("int").alias("shard"), slot.alias("slot"))
