"""Model frames: the exact seeded train/test split and the two column scalings.

The split ranks rows by a seeded hash of their content, so the same seed and input give the same split
whatever the partitioning; identical rows are interchangeable and are told apart by their scan position.
Ranking is a distributed sort (range partitioning) followed by per-partition offsets: only one count per
partition reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.session import cut_lineage
from lodestone.sources.drillholes import q


def with_split(df: DataFrame, data_split: float = 0.8, seed: int = 10) -> DataFrame:
    """``df`` with ``is_train``: exactly ``floor(n * data_split)`` rows are true, chosen by a seeded shuffle."""
    if not 0 <= data_split <= 1:
        raise ValueError("data_split must lie between 0 and 1")
    cols = [q(c) for c in df.columns]
    keyed = df.withColumn("__h", F.xxhash64(F.lit(seed), *cols)).withColumn(
        "__t", F.xxhash64(F.lit(seed), F.monotonically_increasing_id()))
    ordered = cut_lineage(keyed.orderBy("__h", "__t").withColumn("__p", F.spark_partition_id())
                          .withColumn("__i", F.monotonically_increasing_id()))
    parts = ordered.groupBy("__p").agg(F.count(F.lit(1)).alias("n"), F.min("__i").alias("first")).collect()
    n = sum(r.n for r in parts)
    k = math.floor(n * data_split)
    offsets, running = [], 0
    for r in sorted(parts, key=lambda r: r["__p"]):
        offsets.append((r["__p"], running, r.first))
        running += r.n
    table = df.sparkSession.createDataFrame(offsets, "__p int, __offset long, __first long")
    rank = F.col("__offset") + F.col("__i") - F.col("__first")
    return (ordered.join(F.broadcast(table), "__p").withColumn("is_train", rank < F.lit(k))
            .drop("__h", "__t", "__p", "__i", "__offset", "__first"))


def minmax_bounds(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum of each column from one aggregate."""
    row = df.agg(*[F.min(q(c)).alias(f"lo{i}") for i, c in enumerate(columns)],
                 *[F.max(q(c)).alias(f"hi{i}") for i, c in enumerate(columns)]).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)}


def minmax_expr(c: str, lo: float | None, hi: float | None) -> F.Column:
    """``(x - min) / (max - min)``; a constant (or empty) column gives 0."""
    if lo is None or hi is None or hi == lo:
        return F.when(q(c).isNotNull(), F.lit(0.0)).alias(c)
    return ((q(c) - F.lit(lo)) / F.lit(hi - lo)).alias(c)


def minmax_scale(df: DataFrame, columns: list[str]) -> DataFrame:
    """Scale ``columns`` to [0, 1] by their minimum and maximum; other columns pass through."""
    bounds = minmax_bounds(df, columns)
    return df.select(*[minmax_expr(c, *bounds[c]) if c in bounds else q(c) for c in df.columns])


def standard_stats(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column from one aggregate."""
    row = df.agg(*[F.avg(q(c)).alias(f"m{i}") for i, c in enumerate(columns)],
                 *[F.stddev_pop(q(c)).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def standardise(df: DataFrame, columns: list[str], stats: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Z-scores with given statistics (usually the training rows'); a zero deviation gives 0."""
    def z(c: str) -> F.Column:
        mean, std = stats[c]
        if mean is None or not std:
            return F.when(q(c).isNotNull(), F.lit(0.0)).alias(c)
        return ((q(c) - F.lit(mean)) / F.lit(std)).alias(c)
    return df.select(*[z(c) if c in stats else q(c) for c in df.columns])
