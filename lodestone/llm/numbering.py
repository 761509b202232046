"""Gapless row numbers over a whole table in a stated order, and the turns of conversations put in order by them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from lodestone.session import cut_lineage

ROWS_PER_BLOCK = 4096


def number_rows(df: DataFrame, order: list[str | Column], name: str = "row_number") -> DataFrame:
    """``df`` with a long column ``name``: 0, 1, 2, ... in ``order``.

    The table is range-partitioned and sorted, so no task sees more than its range; rows that tie in ``order``
    may spread over several ranges and are numbered among themselves in no stated order. Only the row count of
    each partition is summed in one place.
    """
    tie = F.monotonically_increasing_id()
    ranged = df.withColumn("_tie", tie).repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie")
    placed = cut_lineage(ranged.drop("_tie").withColumn("_place", F.monotonically_increasing_id()))
    part, offset = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    counts = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    numbered = placed.withColumn("_part", part).join(F.broadcast(starts), "_part")  # a row per partition
    return numbered.select(*df.columns, (F.col("_start") + offset).alias(name))


def turn_order() -> list[str | Column]:
    """Turns of each conversation by number, null first; of one number by role and text.

    Texts that agree in their first hundred characters go by a hash, so that no long text is a sort key.
    """
    return ["conv_id", "turn", "role", F.substring("text", 1, 100), F.xxhash64("text")]


def join_in_order(turns: DataFrame, names: list[str]) -> DataFrame:
    """A row per conversation: ``conv_id``, its ``first`` place, sums of the ``n_`` columns, and ``names`` joined.

    ``turns`` holds ``conv_id``, ``place`` (as ``number_rows`` gives it) and the text columns ``names``. Blocks of
    rows are joined first, so that a long conversation is put together by many tasks.
    """
    sums = [c for c in turns.columns if c.startswith("n_")]

    def gather(rows: DataFrame, by: list[Column | str], order: str, first: str) -> DataFrame:
        grouped = rows.groupBy("conv_id", *by).agg(
            F.min(first).alias("first"), *[F.sum(c).alias(c) for c in sums],
            F.array_sort(F.collect_list(F.struct(order, *names))).alias("parts"))
        return grouped.select(*[c for c in grouped.columns if c != "parts"],
                              *[F.array_join(f"parts.{c}", "").alias(c) for c in names])

    blocks = gather(turns, [F.floor(F.col("place") / ROWS_PER_BLOCK).alias("block")], "place", "place")
    return gather(blocks, [], "block", "first")
