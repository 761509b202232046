"""Mix sources to target sizes by entropy balancing.

Every document gets a rate between 0 and ``most`` copies. The rates stay as close as they can, in entropy, to
one that is equal for all, while the sizes taken from a source sum up to its target. The solution tilts the
odds of a document exponentially with its size; one multiplier per source is found by Newton's method on the
convex dual. All sums run over counts of documents by source and size, so a turn costs no pass over the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestone.llm.numbering import number_rows
from lodestone.session import cut_lineage

OFFSETS = 64
TOLERANCE = 1e-9
MAX_TURNS = 100


def capped_targets(sizes: DataFrame, weights: list[float], share: float, most: float = 2.0) -> DataFrame:
    """Split ``share`` of all sizes among the sources by weight, none above ``most`` times its own size.

    ``sizes`` holds a row per source: ``source`` and ``source_size``. Sources take the ``weights`` in turn by code
    point, null last. What a cap cuts off is shared out again by weight; in the end every source has its cap or
    one common level times its weight. Adds ``target`` (double).
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(turn, F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.select("source", "source_size", weight.alias("weight"), (F.lit(most) * F.col("source_size")).alias("cap"))
    everyone = Window.partitionBy()  # a row per source
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.lit(share) * F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
             / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    rows = rows.withColumn("level", level)
    common = F.max("level").over(everyone)  # the level rises until the first source that stays below its cap
    return rows.select("source", "source_size", F.least("cap", common * F.col("weight")).alias("target"))


def _rate(tilt: Column, size: Column, most: float) -> Column:
    return F.lit(most) / (1 + F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), tilt * size))))


def tilts(counts: DataFrame, targets: DataFrame, most: float = 2.0) -> DataFrame:
    """The multiplier of each source: ``(source, unit, tilt, target)``.

    ``counts (source, size, docs)`` counts the documents of each size; a document's rate is
    ``most / (1 + exp(-tilt * size / unit))``. A Newton step that leaves the range known to hold the solution
    is replaced by the middle of that range. A source whose target is its cap has an infinite tilt.
    """
    units = counts.groupBy("source").agg(F.greatest(F.lit(1.0), F.sum(F.col("size") * F.col("docs")) / F.sum("docs")).alias("unit"))
    full = F.col("target") >= F.lit(most * (1 - 1e-12)) * F.col("source_size")
    start = F.when(full, F.lit(float("inf"))).otherwise(0.0)
    nothing = F.lit(None).cast("double")
    state = cut_lineage(targets.join(units, targets.source.eqNullSafe(units.source)).select(
        targets.source, "unit", "target", start.alias("tilt"), nothing.alias("low"), nothing.alias("high"),
        full.alias("done")))
    for _ in range(MAX_TURNS):
        if not state.where("NOT done").limit(1).count():
            break
        x = F.col("size") / F.col("unit")
        rate = _rate(F.col("tilt"), x, most)
        sums = (counts.join(state.where("NOT done").withColumnRenamed("source", "of"), F.expr("source <=> of"))
                .groupBy("source").agg(F.sum(rate * x * F.col("docs")).alias("taken"),
                                       F.sum(rate * (1 - rate / most) * x * x * F.col("docs")).alias("slope"))
                .withColumnRenamed("source", "of"))
        now = state.join(sums, F.expr("source <=> of"), "left").drop("of")
        miss = F.col("target") / F.col("unit") - F.col("taken")
        now = (now.withColumn("low", F.when(miss > 0, F.col("tilt")).otherwise(F.col("low")))
               .withColumn("high", F.when(miss < 0, F.col("tilt")).otherwise(F.col("high"))))
        reach = 1 + F.abs("tilt")
        newton = F.col("tilt") + F.greatest(-reach, F.least(reach, miss / F.greatest("slope", F.lit(1e-300))))
        inside = (F.coalesce(newton > F.col("low"), F.lit(True)) & F.coalesce(newton < F.col("high"), F.lit(True)))
        found = F.col("done") | (F.abs(miss) * F.col("unit") <= F.lit(TOLERANCE) * F.greatest("target", F.lit(1.0)))
        step = F.when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = cut_lineage(now.select("source", "unit", "target", F.when(found, F.col("tilt")).otherwise(step).alias("tilt"),
                                       "low", "high", found.alias("done")))
    return state.select("source", "unit", "tilt", "target")


def _rounding(counts: DataFrame, rates: DataFrame, most: float) -> DataFrame:
    """For each source and size: rate, running sum of rates before it, and the source's rounding offset.

    The running sum of rates, in order of size, is rounded down after adding an offset, and a document gets the
    whole numbers passed at its place. Of ``OFFSETS`` offsets each source takes the one that brings the sizes
    taken nearest its target.
    """
    rate = F.when(F.col("tilt") == float("inf"), F.lit(most)).otherwise(
        _rate(F.col("tilt"), F.col("size") / F.col("unit"), most))
    classes = counts.join(rates.withColumnRenamed("source", "of"), F.expr("source <=> of")).drop("of").withColumn("rate", rate)
    earlier = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    classes = cut_lineage(classes.select(
        "source", "size", "docs", "rate", "target",
        F.coalesce(F.sum(F.col("rate") * F.col("docs")).over(earlier), F.lit(0.0)).alias("before")))
    copies = [F.floor(F.col("before") + F.col("rate") * F.col("docs") + i / OFFSETS) - F.floor(F.col("before") + i / OFFSETS)
              for i in range(OFFSETS)]
    misses = [F.abs(F.sum(F.col("size") * c) - F.first("target")) for c in copies]
    best = classes.groupBy(F.col("source").alias("of")).agg(F.array(*misses).alias("misses")).select(
        "of", ((F.array_position("misses", F.array_min("misses")) - 1) / OFFSETS).alias("offset"))
    return classes.join(best, F.expr("source <=> of")).select("source", "size", "rate", "before", "offset")


def mix(df: DataFrame, targets: DataFrame, order: list[str], most: float = 2.0) -> DataFrame:
    """Give each row of ``df`` a number of ``copies`` so that every source's sizes near its target.

    ``df`` holds ``source`` and ``size`` (long, not null); ``targets`` holds ``source``, ``source_size`` and
    ``target``. ``order`` names columns that settle which of equally large documents get a further copy, so
    that reruns agree. No row gets more than ``most`` copies. All columns of ``df`` stay; ``copies`` (long) is added.
    """
    keyed = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64(*order), *map(F.col, order)]
    rows = number_rows(df, keyed, "_number")
    counts = cut_lineage(rows.groupBy("source", "size").agg(F.count("*").alias("docs"), F.min("_number").alias("first")))
    classes = _rounding(counts, tilts(counts, targets, most), most)
    first = counts.select(F.col("source").alias("of"), F.col("size").alias("long"), "first")
    classes = classes.join(first, F.expr("source <=> of AND size = long")).drop("source", "size")
    at = F.col("before") + F.col("offset") + (F.col("_number") - F.col("first")) * F.col("rate")
    copies = F.least(F.lit(int(most)), F.floor(at + F.col("rate")) - F.floor(at))
    return rows.join(classes, F.expr("source <=> of AND size = long")).select(*df.columns, copies.alias("copies"))
