"""Jobs over delivered long-form readings: the current table, validation, unit conversion and QC removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.operators import readings as ops
from lodestone.session import output_dir, path_exists, write_and_read
from lodestone.sources.tables import read_table


def merge_into_current(spark: SparkSession, delivered: DataFrame, table_path: str) -> None:
    """Add the readings of a delivery that the table at ``table_path`` does not hold yet.

    The table keeps one row per distinct reading and only grows by new ones, so repeated deliveries and reruns
    after a failure add nothing.
    """
    new = ops.distinct_readings(delivered)
    if path_exists(spark, table_path):
        new = new.subtract(spark.read.schema(new.schema).parquet(table_path))
    new.write.mode("append").parquet(table_path)


def current_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest reading of every sample, element and method in the table at ``table_path``."""
    return ops.current_readings(spark.read.parquet(table_path))


def upsert_readings(spark: SparkSession, root: str) -> DataFrame:
    """Merge every delivered reading into a current table: the latest result per sample, element and method."""
    table = output_dir(spark, "upsert_readings")
    merge_into_current(spark, read_table(spark, root, "assay_readings"), table)
    return current_table(spark, table)


READING_VALUE_SQL = """
CASE WHEN raw IS NULL OR trim(raw) IN ('', 'SNR', 'NS', 'IS', 'MISSING', 'N/A', '-') THEN NULL
     WHEN NOT regexp_full_match(trim(raw), '([<>]?)\\s*([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN NULL
     WHEN starts_with(trim(raw), '<') THEN 0.0
     ELSE CAST(regexp_extract(trim(raw), '^([<>]?)\\s*([0-9]+\\.?[0-9]*|\\.[0-9]+)$', 2) AS DOUBLE) END
"""

UPSERT_READINGS_SQL = f"""
WITH r AS (SELECT DISTINCT * EXCLUDE (element), trim(element) AS element FROM assay_readings),
v AS (SELECT sample_id, element, method, count(DISTINCT reading_id) AS n_versions FROM r GROUP BY ALL),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY sample_id, element, method
                                                 ORDER BY analysed_at DESC, reading_id DESC) = 1),
p AS (SELECT l.*, v.n_versions,
        CASE WHEN raw IS NULL OR trim(raw) IN ('', 'SNR', 'NS', 'IS', 'MISSING', 'N/A', '-') THEN NULL
             WHEN NOT regexp_full_match(trim(raw), '([<>]?)\\s*([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN 'bad'
             WHEN starts_with(trim(raw), '<') THEN '<'
             WHEN starts_with(trim(raw), '>') THEN '>' END AS qualifier,
        {READING_VALUE_SQL} AS value
      FROM l JOIN v USING (sample_id, element, method))
SELECT sample_id, element, method, reading_id, hole_id, unit, raw, qualifier, value,
  CASE unit WHEN 'ppb' THEN value / 1000 WHEN 'ppm' THEN value WHEN 'g/t' THEN value
            WHEN '%' THEN value * 10000 WHEN 'pc' THEN value * 10000 END AS value_ppm,
  analysed_at, received_at, n_versions
FROM p
"""


def quarantine_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings that cannot be used, once per reading id, with the first reason they fail.

    Passing readings are written onward and the quarantine is written beside them.
    """
    checked = ops.quarantine_reasons(read_table(spark, root, "assay_readings"),
                                     read_table(spark, root, "crustal_abundance"),
                                     read_table(spark, root, "sample_register"))
    out = output_dir(spark, "quarantine_readings")
    write_and_read(checked.where(F.col("reason").isNull()).drop("reason"), f"{out}/passed")
    failed = (checked.where(F.col("reason").isNotNull()).dropDuplicates(["reading_id"])
              .select("reading_id", "sample_id", "raw", "reason"))
    return write_and_read(failed, f"{out}/quarantined")


QUARANTINE_READINGS_SQL = """
WITH r AS (SELECT DISTINCT * FROM assay_readings),
c AS (SELECT reading_id, sample_id, raw,
        CASE WHEN trim(element) NOT IN (SELECT symbol FROM crustal_abundance UNION ALL SELECT 'Wt') THEN 'bad_element'
             WHEN unit NOT IN ('ppb', 'ppm', '%', 'pc', 'g/t', 'kg') THEN 'bad_unit'
             WHEN NOT (raw IS NULL OR trim(raw) IN ('', 'SNR', 'NS', 'IS', 'MISSING', 'N/A', '-')
                       OR regexp_full_match(trim(raw), '([<>]?)\\s*([0-9]+\\.?[0-9]*|\\.[0-9]+)')) THEN 'bad_raw'
             WHEN sample_id NOT IN (SELECT sample_id FROM sample_register) THEN 'no_sample' END AS reason
      FROM r)
SELECT * FROM c WHERE reason IS NOT NULL
"""


def unit_conversion(spark: SparkSession, root: str, target: str = "ppm") -> DataFrame:
    """Every delivered reading expressed in one target unit (ppb, ppm or pc)."""
    return ops.convert_readings(read_table(spark, root, "assay_readings"), target)


UNIT_CONVERSION_SQL = f"""
SELECT reading_id, unit, value,
  CASE WHEN unit IN ('ppb', 'ppm', 'g/t', '%', 'pc') THEN 'ppm' ELSE unit END AS unit_out,
  CASE unit WHEN 'ppb' THEN value / 1000 WHEN 'ppm' THEN value WHEN 'g/t' THEN value
            WHEN '%' THEN value * 10000 WHEN 'pc' THEN value * 10000 ELSE value END AS value_out
FROM (SELECT reading_id, unit, {READING_VALUE_SQL} AS value FROM assay_readings)
"""


def remove_qc_samples(spark: SparkSession, root: str) -> DataFrame:
    """Readings without those of blanks, standards and field duplicates named in the register."""
    return ops.remove_qc_samples(read_table(spark, root, "assay_readings"), read_table(spark, root, "sample_register"))


REMOVE_QC_SAMPLES_SQL = """
SELECT * FROM assay_readings
WHERE sample_id NOT IN (SELECT sample_id FROM sample_register WHERE sample_type IN ('blank', 'standard', 'field_duplicate'))
"""


def attach_register(spark: SparkSession, root: str) -> DataFrame:
    """Every registered or assayed sample with its register entry and a summary of its readings."""
    return ops.attach_register(read_table(spark, root, "sample_register"), read_table(spark, root, "assay_readings"))


ATTACH_REGISTER_SQL = """
WITH s AS (SELECT sample_id, count(DISTINCT reading_id) AS n_readings, count(DISTINCT trim(element)) AS n_elements,
                  min(analysed_at) AS first_analysed, max(received_at) AS last_received
           FROM assay_readings GROUP BY sample_id)
SELECT coalesce(r.sample_id, s.sample_id) AS sample_id, r.sample_id IS NOT NULL AS registered, r.project,
       r.sample_type, r.hole_id, coalesce(s.n_readings, 0) AS n_readings, coalesce(s.n_elements, 0) AS n_elements,
       s.first_analysed, s.last_received
FROM sample_register r FULL OUTER JOIN s ON r.sample_id = s.sample_id
"""


def pivot_readings_wide(spark: SparkSession, root: str) -> DataFrame:
    """Current readings in ppm as one row per sample and one column per element and method."""
    return ops.pivot_wide(ops.current_readings(read_table(spark, root, "assay_readings")))


def anomalous_samples(spark: SparkSession, root: str, percent: float = 98) -> DataFrame:
    """Samples whose current reading of an element stands far above the background of their project."""
    return ops.anomalous_samples(read_table(spark, root, "assay_readings"), read_table(spark, root, "sample_register"), percent)


ANOMALOUS_SAMPLES_SQL = f"""
WITH b AS (
  SELECT c.sample_id, c.element, c.method, s.project, s.easting, s.northing, c.value_ppm
  FROM ({UPSERT_READINGS_SQL}) c JOIN sample_register s USING (sample_id)
  WHERE s.sample_type NOT IN ('blank', 'standard', 'field_duplicate') AND c.value_ppm IS NOT NULL),
t AS (SELECT project, element, method, quantile_disc(value_ppm, 0.98) AS threshold_ppm FROM b GROUP BY ALL)
SELECT sample_id, element, method, project, easting, northing, value_ppm, threshold_ppm
FROM b JOIN t USING (project, element, method) WHERE value_ppm > threshold_ppm
"""


def reassay_precision(spark: SparkSession, root: str) -> DataFrame:
    """How well each laboratory repeats itself: relative differences between successive assays."""
    return ops.reassay_precision(read_table(spark, root, "assay_readings"))


REASSAY_PRECISION_SQL = r"""
WITH r AS (
  SELECT DISTINCT ON (reading_id) reading_id, sample_id, trim(element) AS element, method, analysed_at, lab,
    CAST(trim(raw) AS DOUBLE) * CASE unit WHEN 'ppb' THEN 0.001 WHEN 'ppm' THEN 1 WHEN 'g/t' THEN 1 ELSE 10000 END AS ppm
  FROM assay_readings
  WHERE regexp_full_match(trim(raw), '[0-9]+(\.[0-9]+)?') AND unit IN ('ppb', 'ppm', 'g/t', '%', 'pc')),
p AS (SELECT *, lag(ppm) OVER (PARTITION BY sample_id, element, method ORDER BY analysed_at, reading_id) AS before
      FROM r WHERE ppm > 0),
d AS (SELECT *, (ppm - before) / ((ppm + before) / 2) AS diff FROM p WHERE before IS NOT NULL)
SELECT lab, element, method, count(*) AS n_pairs, avg(diff) AS bias, avg(abs(diff)) AS mean_abs_diff, max(abs(diff)) AS max_abs_diff
FROM d GROUP BY ALL
"""
