"""Jobs along drill holes: gold intercepts and depth composites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestone.operators import intervals
from lodestone.sources.tables import read_table


def gold_intercepts(spark: SparkSession, root: str, cutoff: float = 100, max_gap: float = 1) -> DataFrame:
    """Every hole's runs of samples at or above ``cutoff`` ppb gold, with depths, weighted grade and peak."""
    return intervals.gold_intercepts(read_table(spark, root, "hole_assays"), cutoff, max_gap)


GOLD_SQL = r"""
CASE WHEN regexp_full_match(trim(Au_ppb), '<\s*([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 0.0
     WHEN regexp_full_match(trim(Au_ppb), '>?\s*([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(ltrim(trim(Au_ppb), '>')) AS DOUBLE) END
"""

GOLD_INTERCEPTS_SQL = f"""
WITH r AS (
  SELECT hole_id, least(from_m, to_m) AS a, greatest(from_m, to_m) AS b, gold
  FROM (SELECT DISTINCT * EXCLUDE (sample_id), {GOLD_SQL} AS gold FROM hole_assays) WHERE gold >= 100),
n AS (
  SELECT *, coalesce(a - max(b) OVER (PARTITION BY hole_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 1,
                     true) AS opens FROM r),
g AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY hole_id ORDER BY a, b
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM n)
SELECT hole_id, min(a) AS from_m, max(b) AS to_m, count(*) AS n_intervals,
  sum(gold * (b - a)) / nullif(sum(b - a), 0) AS grade_ppb, max(gold) AS max_ppb
FROM g GROUP BY hole_id, run
"""


def depth_composites(spark: SparkSession, root: str, length: float = 10) -> DataFrame:
    """Length-weighted mean of gold and every analyte over each ``length`` metres of every hole."""
    return intervals.depth_composites(read_table(spark, root, "hole_assays"), length)


# The readings of each interval in long form, then one mean per composite and column.
DEPTH_COMPOSITES_SQL = f"""
WITH h AS (
  SELECT row_number() OVER () AS id, hole_id, least(from_m, to_m) AS a, greatest(from_m, to_m) AS b, * EXCLUDE (hole_id, from_m, to_m, gold)
    REPLACE (gold AS Au_ppb)
  FROM (SELECT DISTINCT * EXCLUDE (sample_id), {GOLD_SQL} AS gold FROM hole_assays)),
p AS (
  SELECT *, least(b, 10 * (k + 1)) - greatest(a, 10 * k) AS overlap
  FROM (SELECT *, unnest(range(CAST(floor(a / 10) AS BIGINT), CAST(ceil(b / 10) AS BIGINT))) AS k FROM h)),
w AS (SELECT * FROM p WHERE overlap > 0)
SELECT hole_id, 10.0 * k AS from_m, 10.0 * (k + 1) AS to_m, count(*) AS n_intervals, sum(overlap) AS sampled_m, %s
FROM w GROUP BY hole_id, k
"""
