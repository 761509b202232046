"""Long-form delivered readings: value resolution, unit conversion, latest versions and validation.

Deliveries repeat whole rows under the same ``reading_id`` and re-assays add new ids for the same sample,
element and method. Everything here is expressed with aggregates that ignore repeats (``max``,
``count_distinct``), so no separate deduplication shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestone.functions.readings import CENSORED_READING, READING_TOKENS, classify_reading, plain_number, reading_value
from lodestone.functions.units import KNOWN_UNITS, PPB_PER_UNIT, convert_column
from lodestone.operators.quantiles import percentile_by_group
from lodestone.session import cut_lineage

KEY = ("sample_id", "element", "method")
QC_SAMPLE_TYPES = ("blank", "standard", "field_duplicate")
CURRENT_COLUMNS = (*KEY, "reading_id", "hole_id", "unit", "raw", "qualifier", "value", "value_ppm", "analysed_at",
                   "received_at", "n_versions")


def delivered_value(raw: Column) -> Column:
    """Value of a delivered reading: tokens and empties null, ``<x`` 0, ``>x`` x, a number itself."""
    t = F.trim(raw)
    return F.when(raw.isNull() | t.isin(*READING_TOKENS), F.lit(None).cast("double")).otherwise(reading_value(raw))


def convert_readings(readings: DataFrame, target: str = "ppm") -> DataFrame:
    """``(reading_id, unit, value, unit_out, value_out)``: every reading in one target unit.

    Concentrations (ppb, ppm, g/t, %, pc) are converted; other units (kg) keep value and unit.
    """
    if target not in ("ppb", "ppm", "pc"):
        raise ValueError("target must be 'ppb', 'ppm' or 'pc'")
    value = delivered_value(F.col("raw"))
    concentration = F.col("unit").isin(*PPB_PER_UNIT)
    return readings.select(
        "reading_id", "unit", value.alias("value"),
        F.when(concentration, F.lit(target)).otherwise(F.col("unit")).alias("unit_out"),
        F.when(concentration, convert_column(value, F.col("unit"), target)).otherwise(value).alias("value_out"),
    )


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Readings with trimmed elements and without repeated deliveries: the rows a current table keeps."""
    return readings.withColumn("element", F.trim("element")).select(
        *KEY, "reading_id", "hole_id", "unit", "raw", "analysed_at", "received_at").distinct()


def current_readings(readings: DataFrame) -> DataFrame:
    """Current reading per (sample_id, trimmed element, method), resolved to a value and ppm.

    The current row has the greatest ``analysed_at``, ties to the greatest ``reading_id``; ``n_versions`` counts
    the distinct reading ids of the key, so repeated deliveries change nothing. Where ``hole_id`` or ``received_at`` is
    not needed, leave it out of ``readings``: it is then not shuffled and missing from the result.
    """
    row = F.struct("analysed_at", "reading_id", "unit", "raw",
                   *[c for c in ("hole_id", "received_at") if c in readings.columns])
    latest = readings.withColumn("element", F.trim("element")).groupBy(*KEY).agg(
        F.max(row).alias("latest"), F.count_distinct("reading_id").alias("n_versions"))
    parsed = classify_reading(F.col("latest.raw"))
    value = parsed["value"]
    resolved = latest.select(
        *KEY, "latest.*", parsed["qualifier"].alias("qualifier"), value.alias("value"),
        convert_column(value, F.col("latest.unit"), "ppm").alias("value_ppm"), "n_versions",
    )
    return resolved.select(*[c for c in CURRENT_COLUMNS if c in resolved.columns])


def quarantine_reasons(readings: DataFrame, symbols: DataFrame, register: DataFrame) -> DataFrame:
    """Every reading with ``reason``: the first failed check, or null when it passes.

    Checks in order: element (trimmed) neither an element symbol nor ``Wt``; unit not known; raw text not
    a reading or a token; sample not in the register. The symbol table is a fixed periodic table, so it is
    broadcast; the register join is left to adaptive execution.
    """
    known = symbols.select(F.col("symbol").alias("__symbol")).union(
        readings.sparkSession.createDataFrame([("Wt",)], "__symbol string")).distinct()
    registered = register.select(F.col("sample_id").alias("__sample"), F.lit(True).alias("__registered"))
    t = F.trim(F.col("raw"))
    raw_ok = F.col("raw").isNull() | t.isin(*READING_TOKENS) | t.rlike(CENSORED_READING)
    checked = (readings
               .join(F.broadcast(known), F.trim(F.col("element")) == F.col("__symbol"), "left")
               .join(registered, F.col("sample_id") == F.col("__sample"), "left"))
    reason = (F.when(F.col("__symbol").isNull(), F.lit("bad_element"))
              .when(~F.col("unit").isin(*KNOWN_UNITS), F.lit("bad_unit"))
              .when(~raw_ok, F.lit("bad_raw"))
              .when(F.col("__registered").isNull(), F.lit("no_sample")))
    return checked.withColumn("reason", reason).drop("__symbol", "__sample", "__registered")


def remove_qc_samples(readings: DataFrame, register: DataFrame, types=QC_SAMPLE_TYPES) -> DataFrame:
    """Readings whose sample is not a quality-control sample of the register (anti join)."""
    labels = register.where(F.col("sample_type").isin(*types)).select(F.col("sample_id").alias("__qc"))
    return readings.join(labels, F.col("sample_id") == F.col("__qc"), "left_anti")


def attach_register(register: DataFrame, readings: DataFrame) -> DataFrame:
    """Every sample in either table with its register entry and a summary of its readings (full outer)."""
    summary = readings.groupBy("sample_id").agg(
        F.count_distinct("reading_id").alias("n_readings"),
        F.count_distinct(F.trim("element")).alias("n_elements"),
        F.min("analysed_at").alias("first_analysed"),
        F.max("received_at").alias("last_received"),
    )
    reg = register.select("sample_id", "project", "sample_type", "hole_id", F.lit(True).alias("__reg"))
    joined = reg.join(summary, "sample_id", "full")
    return joined.select(
        "sample_id", F.coalesce(F.col("__reg"), F.lit(False)).alias("registered"), "project", "sample_type",
        "hole_id", F.coalesce("n_readings", F.lit(0)).cast("long").alias("n_readings"),
        F.coalesce("n_elements", F.lit(0)).cast("long").alias("n_elements"), "first_analysed", "last_received",
    )


def pivot_wide(current: DataFrame) -> DataFrame:
    """One row per sample, one column per ``{element}_{method}``; the column list is read first (bounded).

    Concentrations are in ppm, weights in the unit they came in.
    """
    value = F.coalesce("value_ppm", F.when(F.col("unit").isin("kg", "g"), F.col("value")))
    named = current.withColumn("__name", F.concat_ws("_", "element", "method"))
    names = sorted(r[0] for r in named.select("__name").distinct().collect())
    return named.groupBy("sample_id").pivot("__name", names).agg(F.first(value))


def anomalous_samples(readings: DataFrame, register: DataFrame, percent: float = 98) -> DataFrame:
    """Current readings above the ``percent`` percentile of their project, element and method.

    Readings without a value in ppm are left out, not replaced by older ones, and so are quality-control samples and
    samples that are not registered. Returns the reading's key, its sample's project and map position, ``value_ppm``
    and the ``threshold_ppm`` it exceeds.
    """
    samples = register.where(~F.col("sample_type").isin(*QC_SAMPLE_TYPES)).select("sample_id", "project", "easting", "northing")
    current = current_readings(readings.select(*KEY, "reading_id", "unit", "raw", "analysed_at"))
    background = cut_lineage(current.where("value_ppm IS NOT NULL").select(*KEY, "value_ppm").join(samples, "sample_id"))
    groups = ["project", "element", "method"]
    # Written first, so that the join knows how few rows it has and need not shuffle the background.
    limits = cut_lineage(percentile_by_group(background, groups, "value_ppm", percent)
                         .withColumnRenamed("threshold", "threshold_ppm"))
    return background.join(limits, groups).where("value_ppm > threshold_ppm").select(
        *KEY, "project", "easting", "northing", "value_ppm", "threshold_ppm")


def reassay_precision(readings: DataFrame) -> DataFrame:
    """How far successive assays of the same sample, element and method differ, per laboratory.

    Only plain positive numbers in a concentration unit count; each is compared with the one analysed just before it.
    A difference is the change divided by the mean of both. Returns ``lab`` (of the later assay), ``element``,
    ``method``, ``n_pairs``, ``bias``, ``mean_abs_diff`` and ``max_abs_diff``. Repeated deliveries count once.
    """
    ppm = convert_column(plain_number(F.col("raw")), F.col("unit"), "ppm")
    usable = readings.select("sample_id", F.trim("element").alias("element"), "method", "analysed_at", "reading_id", "lab",
                             ppm.alias("ppm")).where("ppm > 0").dropDuplicates(["reading_id"])
    before = F.lag("ppm").over(Window.partitionBy(*KEY).orderBy("analysed_at", "reading_id"))
    change = 2 * (F.col("ppm") - F.col("before")) / (F.col("ppm") + F.col("before"))
    pairs = usable.withColumn("before", before).where("before IS NOT NULL").withColumn("change", change)
    return pairs.groupBy("lab", "element", "method").agg(
        F.count("*").alias("n_pairs"), F.avg("change").alias("bias"), F.avg(F.abs("change")).alias("mean_abs_diff"),
        F.max(F.abs("change")).alias("max_abs_diff"))
