"""Jobs over the wide drill-hole export: ingest, cleaning, profiling and imputation.

Each job takes ``(spark, root)``, reads the tables it needs from the folder ``root`` and returns a
DataFrame. Jobs whose purpose is to write (ingests, exports, splits) write to a fresh folder under the
session's output folder and return what they wrote. The SQL constants state in DuckDB what a job returns;
the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.operators import clean, correlate_columns, impute, profile
from lodestone.session import output_dir, write_and_read
from lodestone.sources import drillholes
from lodestone.sources.csv import read_csv, write_csv
from lodestone.sources.drillholes import LABEL, drillhole_layout, q
from lodestone.sources.tables import read_table


def holes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hole_assays")


def analyte_columns(df: DataFrame) -> list[str]:
    return list(drillhole_layout(df.schema).analytes)


# --- ingest ------------------------------------------------------------------------------------------

def ingest_drill_holes(spark: SparkSession, root: str) -> DataFrame:
    """Typed drill-hole table: gold as a number, tokens as nulls; unreadable gold goes to a quarantine."""
    typed, quarantine = drillholes.ingest_drill_holes(holes(spark, root))
    out = output_dir(spark, "ingest_drill_holes")
    write_and_read(quarantine, f"{out}/quarantine")
    return write_and_read(typed, f"{out}/holes")


INGEST_DRILL_HOLES_SQL = """
SELECT * REPLACE (
  CASE WHEN regexp_full_match(trim(Au_ppb), '-?[0-9]+(\\.[0-9]+)?') AND Au_ppb NOT IN (' ', 'SNR', 'NS', '')
       THEN CAST(trim(Au_ppb) AS DOUBLE) END AS Au_ppb,
  CASE WHEN Hg_ppb IN (' ', 'SNR', 'NS', '') THEN NULL ELSE Hg_ppb END AS Hg_ppb,
  CASE WHEN Se_ppm IN (' ', 'SNR', 'NS', '') THEN NULL ELSE Se_ppm END AS Se_ppm,
  CASE WHEN Te_ppm IN (' ', 'SNR', 'NS', '') THEN NULL ELSE Te_ppm END AS Te_ppm,
  CASE WHEN Tl_ppm IN (' ', 'SNR', 'NS', '') THEN NULL ELSE Tl_ppm END AS Tl_ppm,
  CASE WHEN Pt_ppb IN (' ', 'SNR', 'NS', '') THEN NULL ELSE Pt_ppb END AS Pt_ppb,
  CASE WHEN Pd_ppb IN (' ', 'SNR', 'NS', '') THEN NULL ELSE Pd_ppb END AS Pd_ppb)
FROM hole_assays
"""


def multi_element(spark: SparkSession, root: str, unit: str = "ppm") -> tuple[DataFrame, DataFrame]:
    return drillholes.load_multi_element(holes(spark, root), unit)


def ingest_multi_element(spark: SparkSession, root: str) -> DataFrame:
    """Multi-element preset: tokens and censoring resolved, analytes zero-filled, in ppm and renamed."""
    loaded, quarantine = multi_element(spark, root)
    out = output_dir(spark, "ingest_multi_element")
    write_and_read(quarantine, f"{out}/quarantine")
    return write_and_read(loaded, f"{out}/holes")


def export_clean_csv(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the multi-element table as gzip CSV with a header, sample label first; return it as written."""
    loaded, _ = multi_element(spark, root)
    ordered = loaded.select(q(LABEL), *[q(c) for c in loaded.columns if c != LABEL])
    path = path or output_dir(spark, "export_clean_csv")
    write_csv(ordered, path)
    return read_csv(spark, path, ordered.schema)


def censored_values(spark: SparkSession, root: str, tolerance: bool = False) -> DataFrame:
    """Censored text readings of gold and the text analytes as numbers."""
    return drillholes.censored_values(holes(spark, root), tolerance=tolerance)


# The columns the SQL below addresses, as DuckDB column patterns.
TEXT_READINGS_RE = "'^(Au_ppb|Hg_ppb|Se_ppm|Te_ppm|Tl_ppm|Pt_ppb|Pd_ppb)$'"
TEXT_ANALYTES_RE = "'^(Hg_ppb|Se_ppm|Te_ppm|Tl_ppm|Pt_ppb|Pd_ppb)$'"
ANALYTES_RE = ("'^(Ag_ppm|Al_pc|As_ppm|Ba_ppm|Be_ppm|Bi_ppm|Ca_pc|Cd_ppm|Ce_ppm|Co_ppm|Cr_ppm|Cs_ppm|Cu_ppm|Fe_pc|"
               "Ga_ppm|Ge_ppm|Hf_ppm|In_ppm|K_pc|La_ppm|Li_ppm|Mg_pc|Mn_ppm|Mo_ppm|Na_pc|Nb_ppm|Ni_ppm|P_ppm|Pb_ppm|"
               "Rb_ppm|Re_ppm|S_pc|Sb_ppm|Sc_ppm|Sn_ppm|Sr_ppm|Ta_ppm|Th_ppm|Ti_pc|U_ppm|V_ppm|W_ppm|Y_ppm|Zn_ppm|"
               "Zr_ppm)$'")

CENSORED_VALUES_SQL = f"""
SELECT sample_id,
  CASE
    WHEN COLUMNS({TEXT_READINGS_RE}) IN (' ', 'SNR', 'NS', '') THEN NULL
    WHEN regexp_full_match(trim(COLUMNS({TEXT_READINGS_RE})), '<\\s*([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN 0.0
    WHEN regexp_full_match(trim(COLUMNS({TEXT_READINGS_RE})), '>?\\s*([0-9]+\\.?[0-9]*|\\.[0-9]+)')
      THEN CAST(regexp_extract(trim(COLUMNS({TEXT_READINGS_RE})), '([0-9]+\\.?[0-9]*|\\.[0-9]+)', 1) AS DOUBLE)
  END
FROM hole_assays
"""

def cast_columns(spark: SparkSession, root: str, mode: str = "lenient") -> DataFrame:
    """Text analyte columns cast to doubles, leniently (bad text to null) or strictly (bad text fails)."""
    return drillholes.cast_columns(holes(spark, root), mode=mode)


CAST_COLUMNS_SQL = f"""
SELECT sample_id,
  CASE WHEN regexp_full_match(trim(COLUMNS({TEXT_READINGS_RE})), '-?[0-9]+(\\.[0-9]+)?')
       THEN CAST(trim(COLUMNS({TEXT_READINGS_RE})) AS DOUBLE) END
FROM hole_assays
"""

def unit_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Element and unit of every analyte or weight column, read from the name suffix."""
    df = holes(spark, root)
    rows = []
    for name in df.columns:
        eu = drillholes.element_unit(name)
        if eu:
            rows.append((name, eu[0], eu[1]))
    return spark.createDataFrame(rows, "column_name string, element string, unit string")


# --- cleaning ----------------------------------------------------------------------------------------

def coverage_split(spark: SparkSession, root: str, min_mixed: int = 3) -> DataFrame:
    """Coverage class of every interval; full rows are written to one folder per class."""
    df = holes(spark, root)
    out = output_dir(spark, "coverage_split")
    clean.write_coverage_split(df, out, min_mixed)
    return clean.element_coverage(df, min_mixed).select("hole_id", "sample_id", "n_elements", "coverage")


COVERAGE_SPLIT_SQL = f"""
WITH flags AS (
  SELECT hole_id, sample_id,
    CAST(COLUMNS({ANALYTES_RE}) IS NOT NULL AS INTEGER),
    CAST(COLUMNS({TEXT_ANALYTES_RE}) IS NOT NULL AND COLUMNS({TEXT_ANALYTES_RE}) NOT IN (' ', 'SNR', 'NS', '') AS INTEGER)
  FROM hole_assays),
n AS (SELECT hole_id, sample_id, CAST(list_sum(list_value(*COLUMNS(* EXCLUDE (hole_id, sample_id)))) AS INTEGER) AS n_elements
      FROM flags)
SELECT hole_id, sample_id, n_elements,
  CASE WHEN n_elements = 0 THEN 'au_only' WHEN n_elements >= 3 THEN 'mixed' ELSE 'au_plus_some' END AS coverage
FROM n
"""

def head_sample(spark: SparkSession, root: str, k: int = 9000) -> DataFrame:
    """The first ``k`` rows by sample id, for a quick test run."""
    return clean.head_sample(holes(spark, root), k)


HEAD_SAMPLE_SQL = "SELECT * FROM hole_assays ORDER BY sample_id LIMIT 9000"


def dedupe_intervals(spark: SparkSession, root: str, keep: str = "first") -> DataFrame:
    """Rows repeating every value but the sample label collapse to one (first, last or none kept)."""
    return clean.dedupe_rows(holes(spark, root), LABEL, keep)


DEDUPE_INTERVALS_SQL = """
WITH g AS (SELECT COLUMNS(* EXCLUDE (sample_id)), min(sample_id) AS sample_id FROM hole_assays GROUP BY ALL)
SELECT hole_id, sample_id, COLUMNS(* EXCLUDE (hole_id, sample_id)) FROM g
"""


# --- profiling ---------------------------------------------------------------------------------------

def dataset_stats(spark: SparkSession, root: str) -> DataFrame:
    """Columns, rows, missing cells and logical size of the drill-hole table."""
    return profile.dataset_stats(holes(spark, root))


DATASET_STATS_SQL = f"""
SELECT 59 AS n_columns, count(*) AS n_rows,
  (SELECT sum(n) FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (sample_id))) FROM hole_assays)
                       ON COLUMNS(*) INTO NAME k VALUE n)) AS null_cells,
  (SELECT sum(n) FROM (UNPIVOT (
      SELECT 8 * count(COLUMNS({ANALYTES_RE})), 8 * count(from_m), 8 * count(to_m), 8 * count(Wt_kg),
             coalesce(sum(octet_length(encode(COLUMNS('^(hole_id|lith_code|batch_no|qc_flag|Au_ppb|Hg_ppb|Se_ppm|Te_ppm|Tl_ppm|Pt_ppb|Pd_ppb)$')))), 0)
      FROM hole_assays) ON COLUMNS(*) INTO NAME k VALUE n)) AS size_bytes
FROM hole_assays
"""

def nulls_per_column(spark: SparkSession, root: str) -> DataFrame:
    """Null count and missing percentage of every data column, in table order."""
    return profile.nulls_per_column(holes(spark, root))


NULLS_PER_COLUMN_SQL = """
WITH agg AS (SELECT count(*) - count(COLUMNS(* EXCLUDE (sample_id))) FROM hole_assays),
u AS (UNPIVOT agg ON COLUMNS(*) INTO NAME column_name VALUE null_count),
pos AS (SELECT column_name, CAST(row_number() OVER (ORDER BY column_index) - 1 AS INTEGER) AS position
        FROM duckdb_columns() WHERE table_name = 'hole_assays' AND column_name <> 'sample_id')
SELECT u.column_name, pos.position, u.null_count,
       u.null_count * 100.0 / (SELECT count(*) FROM hole_assays) AS missing_pct
FROM u JOIN pos USING (column_name)
"""


def nulls_per_row(spark: SparkSession, root: str) -> DataFrame:
    """Null count of the data cells of every row."""
    return profile.nulls_per_row(holes(spark, root))


NULLS_PER_ROW_SQL = """
SELECT sample_id, CAST(list_sum(list_value(*COLUMNS('^n_.*'))) AS INTEGER) AS null_count
FROM (SELECT sample_id, CAST(COLUMNS(* EXCLUDE (sample_id)) IS NULL AS INTEGER) AS "n_\\0" FROM hole_assays)
"""

def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, spread and quartiles of numbers; count, distinct and most frequent value of text."""
    return profile.describe_columns(holes(spark, root))


def constant_columns(spark: SparkSession, root: str) -> DataFrame:
    """Data columns holding one single value on every row."""
    return profile.constant_columns(holes(spark, root))


CONSTANT_COLUMNS_SQL = """
WITH n AS (SELECT count(*) AS rows FROM hole_assays),
s AS (UNPIVOT (SELECT {'n': count(COLUMNS(* EXCLUDE (sample_id))), 'd': count(DISTINCT COLUMNS(* EXCLUDE (sample_id))),
                       'v': CAST(min(COLUMNS(* EXCLUDE (sample_id))) AS VARCHAR)} FROM hole_assays)
      ON COLUMNS(*) INTO NAME column_name VALUE s)
SELECT column_name, s.v AS value FROM s, n WHERE s.n = n.rows AND s.d = 1 AND n.rows > 0
"""


def cleaning_advice(spark: SparkSession, root: str, missing_tol: float = 0.75) -> DataFrame:
    """Constant columns, sparse columns and sparse rows at a missing tolerance."""
    return profile.cleaning_advice(holes(spark, root), LABEL, missing_tol)


def recommend_and_clean(spark: SparkSession, root: str, missing_tol: float = 0.75) -> DataFrame:
    """Apply the cleaning advice to the drill-hole table, write the cleaned table and profile it."""
    cleaned = profile.apply_cleaning_advice(holes(spark, root), LABEL, missing_tol)
    out = output_dir(spark, "recommend_and_clean")
    return profile.data_profile(write_and_read(cleaned, f"{out}/cleaned"), LABEL)


def sparse_columns(spark: SparkSession, root: str, proportion: float | None = None,
                   num_missing: int | None = None, drop: bool = False) -> DataFrame:
    """Columns whose null count reaches ``floor(rows * proportion)``, by default 0.75, or ``num_missing``.

    With ``drop``, the drill-hole table without those columns.
    """
    find = profile.drop_sparse_columns if drop else profile.sparse_columns
    return find(holes(spark, root), LABEL, proportion, num_missing)


SPARSE_COLUMNS_SQL = """
WITH agg AS (SELECT count(*) - count(COLUMNS(* EXCLUDE (sample_id))) FROM hole_assays),
u AS (UNPIVOT agg ON COLUMNS(*) INTO NAME column_name VALUE null_count),
t AS (SELECT CAST(floor(count(*) * 0.75) AS BIGINT) AS threshold FROM hole_assays)
SELECT column_name, null_count, threshold FROM u, t WHERE null_count >= threshold
"""


def sparse_rows(spark: SparkSession, root: str, proportion: float | None = None,
                num_missing: int | None = None, drop: bool = False) -> DataFrame:
    """Rows whose count of null data cells reaches ``floor(59 * proportion)``, by default 0.75, or ``num_missing``.

    With ``drop``, the drill-hole table without those rows.
    """
    find = profile.drop_sparse_rows if drop else profile.sparse_rows
    return find(holes(spark, root), LABEL, proportion, num_missing)


SPARSE_ROWS_SQL = """
SELECT * FROM (
  SELECT sample_id, hole_id, CAST(list_sum(list_value(*COLUMNS('^n_.*'))) AS INTEGER) AS null_count
  FROM (SELECT sample_id, hole_id AS hole, CAST(COLUMNS(* EXCLUDE (sample_id)) IS NULL AS INTEGER) AS "n_\\0",
               hole AS hole_id FROM hole_assays))
WHERE null_count >= 44
"""

def drop_null_rows(spark: SparkSession, root: str, how: str = "any") -> DataFrame:
    """Rows kept unchanged after dropping those with any (or all) data cells missing."""
    return profile.drop_null_rows(holes(spark, root), LABEL, how)


DROP_NULL_ROWS_SQL = """
SELECT * FROM hole_assays WHERE NOT (COLUMNS(* EXCLUDE (sample_id)) IS NULL)
"""

def drop_null_columns(spark: SparkSession, root: str, how: str = "any", drop: bool = False) -> DataFrame:
    """Which data columns are dropped because any (or all) of their cells are missing.

    With ``drop``, the drill-hole table without those columns.
    """
    find = profile.without_null_columns if drop else profile.drop_null_columns
    return find(holes(spark, root), LABEL, how)


DROP_NULL_COLUMNS_SQL = """
WITH agg AS (SELECT count(*) - count(COLUMNS(* EXCLUDE (sample_id))) FROM hole_assays),
u AS (UNPIVOT agg ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT column_name, null_count, null_count > 0 AS dropped FROM u
"""


def upload_preview(spark: SparkSession, root: str, cutoff: float = 100) -> DataFrame:
    """Missing percentage of every column, flagged above the cut-off."""
    return profile.upload_preview(holes(spark, root), cutoff)


UPLOAD_PREVIEW_SQL = """
WITH agg AS (SELECT count(*) - count(COLUMNS(*)) FROM hole_assays),
u AS (UNPIVOT agg ON COLUMNS(*) INTO NAME column_name VALUE null_count),
pos AS (SELECT column_name, CAST(column_index - 1 AS INTEGER) AS position
        FROM duckdb_columns() WHERE table_name = 'hole_assays'),
p AS (SELECT u.column_name, pos.position, u.null_count,
             u.null_count * 100.0 / (SELECT count(*) FROM hole_assays) AS missing_pct
      FROM u JOIN pos USING (column_name))
SELECT *, trunc(round(missing_pct, 2)) > 100 AS flagged FROM p
"""


def data_profile(spark: SparkSession, root: str) -> DataFrame:
    """Report rows: dataset counts, nulls per column and the type of each column."""
    return profile.data_profile(holes(spark, root))


def model_ready_table(spark: SparkSession, root: str, drop: tuple[str, ...] = ("Wt_kg",),
                      missing_tol: float = 0.75) -> DataFrame:
    """The export as a table without gaps for models; it is written with one column per analyte left.

    Returns each row's ids with the column ``names`` and their values as ``features``.
    """
    ready = write_and_read(clean.model_ready(holes(spark, root), list(drop), missing_tol),
                           output_dir(spark, "model_ready_table"))
    names = [c for c in ready.columns if c not in ("hole_id", LABEL)]
    return ready.select("hole_id", LABEL, F.array(*[F.lit(c) for c in names]).cast("array<string>").alias("names"),
                        F.array(*[q(c) for c in names]).cast("array<double>").alias("features"))


# --- imputation --------------------------------------------------------------------------------------

def _analytes(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    df = holes(spark, root)
    cols = analyte_columns(df)
    return df.select(q(LABEL), *[q(c) for c in cols]), cols


def impute_constants(spark: SparkSession, root: str, values: dict[str, float] | None = None) -> DataFrame:
    """Fill missing analyte cells with per-column constants."""
    df, cols = _analytes(spark, root)
    return impute.impute_constants(df, values if values is not None else {"Re_ppm": 0.001, "Cu_ppm": 0.0}, cols)


IMPUTE_CONSTANTS_SQL = f"""
SELECT * REPLACE (coalesce(Re_ppm, 0.001) AS Re_ppm, coalesce(Cu_ppm, 0.0) AS Cu_ppm)
FROM (SELECT sample_id, COLUMNS({ANALYTES_RE}) FROM hole_assays)
"""

def impute_zero(spark: SparkSession, root: str, subset: list[str] | None = None) -> DataFrame:
    """Fill missing analyte cells with zero."""
    df, cols = _analytes(spark, root)
    return impute.impute_zero(df, subset or cols)


IMPUTE_ZERO_SQL = f"SELECT sample_id, coalesce(COLUMNS({ANALYTES_RE}), 0.0) FROM hole_assays"


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing analyte cells with each column's exact median."""
    df, cols = _analytes(spark, root)
    return impute.impute_median(df, cols)


IMPUTE_MEDIAN_SQL = f"""
SELECT sample_id, coalesce(COLUMNS({ANALYTES_RE}), median(COLUMNS({ANALYTES_RE})) OVER ())
FROM hole_assays
"""


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing analyte cells with each column's mean."""
    df, cols = _analytes(spark, root)
    return impute.impute_mean(df, cols)


IMPUTE_MEAN_SQL = f"""
SELECT sample_id, coalesce(COLUMNS({ANALYTES_RE}), avg(COLUMNS({ANALYTES_RE})) OVER ())
FROM hole_assays
"""


def impute_crustal(spark: SparkSession, root: str, source: str = "ppm_handbook") -> DataFrame:
    """Fill missing analyte cells with the element's crustal abundance in the column's unit."""
    df, cols = _analytes(spark, root)
    return impute.impute_crustal(df, read_table(spark, root, "crustal_abundance"), cols, source)


def approx_median_impute(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing analyte cells with an approximate median, in one bounded-memory pass."""
    df, cols = _analytes(spark, root)
    return impute.impute_approx_median(df, cols)


def approx_describe(spark: SparkSession, root: str) -> DataFrame:
    """Exact count and approximate quartiles of every analyte column."""
    df, cols = _analytes(spark, root)
    return impute.approx_quartiles(df, cols)


# --- correlation -------------------------------------------------------------------------------------

def drillhole_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson, Spearman and Kendall correlation of every pair of numeric drill-hole columns.

    The numeric columns are every double column and gold read as a number (``<x`` as 0). Each pair uses
    the rows where both are present, repeats included.
    """
    df = holes(spark, root)
    numeric = [f.name for f in df.schema.fields if f.dataType.typeName() == "double"]
    layout = drillhole_layout(df.schema)
    cols = [q(c) for c in numeric]
    names = list(numeric)
    if layout.gold:
        t = F.trim(q(layout.gold))
        gold = (F.when(t.rlike(r"^<\s*([0-9]+\.?[0-9]*|\.[0-9]+)$"), F.lit(0.0))
                .when(t.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), t.cast("double")))
        cols.append(gold.alias(layout.gold))
        names.append(layout.gold)
    return correlate_columns.column_correlations(df.select(*cols), names)
