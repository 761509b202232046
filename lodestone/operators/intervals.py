"""Drill-hole intervals along their depth: ore intercepts and composites of equal length.

One hole may hold a large share of all intervals, and it holds more of them with every delivery. Both operators
therefore add up what lies at one depth before anything is shuffled or put in order; how many depths a hole has does
not grow with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestone.functions.readings import reading_value
from lodestone.sources.drillholes import LABEL, drillhole_layout, q


def distinct_intervals(df: DataFrame) -> DataFrame:
    """Rows equal in every column but the sample label once, with the depths of reversed intervals put right."""
    reversed_ = F.col("from_m") > F.col("to_m")
    return df.drop(LABEL).distinct().withColumns({
        "from_m": F.when(reversed_, F.col("to_m")).otherwise(F.col("from_m")),
        "to_m": F.when(reversed_, F.col("from_m")).otherwise(F.col("to_m"))})


def gold_intercepts(df: DataFrame, cutoff: float = 100, max_gap: float = 1) -> DataFrame:
    """Unbroken runs of intervals with at least ``cutoff`` gold, at most ``max_gap`` metres apart.

    Returns per run: ``hole_id``, ``from_m`` and ``to_m``, ``n_intervals``, ``grade_ppb`` (mean gold weighted by
    length, null if all lengths are zero) and ``max_ppb``. Intervals without a depth or a gold reading belong to none.
    """
    gold = q(drillhole_layout(df.schema).gold)
    length = F.col("to_m") - F.col("from_m")
    rich = (distinct_intervals(df.where(reading_value(gold) >= cutoff)).withColumn("gold", reading_value(gold))
            .where("from_m <= to_m"))
    depths = rich.groupBy("hole_id", "from_m").agg(
        F.max("to_m").alias("to_m"), F.count("*").alias("n"), F.sum(length).alias("metres"),
        F.sum(F.col("gold") * length).alias("metal"), F.max("gold").alias("peak"))
    hole = Window.partitionBy("hole_id").orderBy("from_m")
    reached = F.max("to_m").over(hole.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("from_m") - reached > max_gap, F.lit(True)).cast("long")
    runs = depths.withColumn("opens", opens).withColumn("run", F.sum("opens").over(hole))
    return runs.groupBy("hole_id", "run").agg(
        F.min("from_m").alias("from_m"), F.max("to_m").alias("to_m"), F.sum("n").alias("n_intervals"),
        F.try_divide(F.sum("metal"), F.sum("metres")).alias("grade_ppb"), F.max("peak").alias("max_ppb")).drop("run")


def depth_composites(df: DataFrame, length: float = 10) -> DataFrame:
    """Mean readings of every ``length`` metres of each hole, weighted by how far intervals reach into them.

    Composites start at whole multiples of ``length``. Returns those that an interval overlaps: ``hole_id``,
    ``from_m``, ``to_m``, ``n_intervals``, ``sampled_m`` (the sum of overlaps) and the means of gold and of all numeric
    analytes. Null and NaN readings are left out, zero is a reading; a column without readings is null.
    """
    layout = drillhole_layout(df.schema)

    def reading(name: str) -> Column:
        value = reading_value(q(name)) if name == layout.gold else q(name).cast("double")
        return F.when(~F.isnan(value), value)

    names = [layout.gold, *layout.analytes]
    first, last = F.floor(F.col("from_m") / length), F.ceil(F.col("to_m") / length) - 1
    pieces = (distinct_intervals(df).where("from_m < to_m")
              .select("hole_id", "from_m", "to_m", *[reading(c).alias(c) for c in names], F.explode(F.sequence(first, last)).alias("k"))
              .withColumn("overlap", F.least("to_m", (F.col("k") + 1) * length) - F.greatest("from_m", F.col("k") * length))
              .where("overlap > 0"))

    def mean(name: str) -> Column:
        weight = F.when(q(name).isNotNull(), F.col("overlap"))
        return F.try_divide(F.sum(q(name) * weight), F.sum(weight)).alias(name)

    grouped = pieces.groupBy("hole_id", "k").agg(
        F.count("*").alias("n_intervals"), F.sum("overlap").alias("sampled_m"), *[mean(c) for c in names])
    return grouped.select("hole_id", (F.col("k") * F.lit(float(length))).alias("from_m"),
                          ((F.col("k") + 1) * F.lit(float(length))).alias("to_m"), "n_intervals", "sampled_m", *[q(c) for c in names])
