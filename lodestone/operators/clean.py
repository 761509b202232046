"""Cleaning steps on wide tables: drop, deduplicate, order, sample and split by element coverage."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.functions.readings import DRILLHOLE_TOKENS, null_tokens, reading_value
from lodestone.sources.drillholes import LABEL, drillhole_layout, q


def remove_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` without ``columns``; an unknown name is an error instead of a silent no-op."""
    if columns is None:
        raise ValueError("columns must be a list of names")
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    return df.drop(*columns)


def remove_entries(df: DataFrame, labels: DataFrame | list[str], label: str = LABEL,
                   strict: bool = False) -> DataFrame:
    """Rows whose label is not listed. ``labels`` is a list or a one-column table of labels.

    The removal is an anti join, so a large label table is shuffled rather than sent to the driver.
    With ``strict`` an unknown label is an error.
    """
    spark = df.sparkSession
    if isinstance(labels, list):
        labels = spark.createDataFrame([(x,) for x in labels], f"{label} string")
    keys = labels.select(F.col(labels.columns[0]).alias("__label")).distinct()
    if strict:
        unknown = keys.join(df.select(q(label).alias("__label")), "__label", "left_anti").limit(1).count()
        if unknown:
            raise ValueError("some labels are not in the table")
    return df.join(keys, q(label) == F.col("__label"), "left_anti")


def order_analyte_columns(df: DataFrame, ids: tuple[str, ...] = (LABEL,)) -> DataFrame:
    """Ids first, analyte columns sorted by name, the weight column kept last."""
    rest = [c for c in df.columns if c not in ids]
    weight = [c for c in rest if c.startswith("Wt")]
    analytes = sorted(c for c in rest if c not in weight)
    return df.select(*[q(c) for c in ids if c in df.columns], *[q(c) for c in analytes + weight])


def dedupe_rows(df: DataFrame, label: str = LABEL, keep: str = "first") -> DataFrame:
    """Rows that repeat every value but the label collapse to one.

    ``keep='first'`` keeps the smallest label of each group, ``'last'`` the greatest, ``'none'`` drops
    every group with more than one row. It is one aggregation on the other columns (nulls group together),
    so a hot group is combined on each task before the shuffle.
    """
    if keep not in ("first", "last", "none"):
        raise ValueError("keep must be 'first', 'last' or 'none'")
    others = [c for c in df.columns if c != label]
    grouped = df.groupBy(*[q(c) for c in others])
    if keep == "first":
        out = grouped.agg(F.min(q(label)).alias(label))
    elif keep == "last":
        out = grouped.agg(F.max(q(label)).alias(label))
    else:
        out = grouped.agg(F.min(q(label)).alias(label), F.count(F.lit(1)).alias("__n")).where("__n = 1")
    return out.select(*[q(c) for c in df.columns])


def numeric_cells(df: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` and every analyte and weight column as doubles; censored text resolved, all else and NaN null."""
    layout = drillhole_layout(df.schema)
    text = {layout.gold, *layout.text_analytes}
    cells = [c for c in layout.order if c in text or c in layout.analytes or c in layout.weights]

    def number(name: str) -> Column:
        value = reading_value(q(name)) if name in text else q(name).cast("double")
        return F.when(~F.isnan(value), value).alias(name)

    return df.select(*[q(c) for c in keep], *[number(c) for c in cells])


def model_ready(df: DataFrame, drop: list[str], missing_tol: float = 0.75,
                ids: tuple[str, ...] = ("hole_id", LABEL)) -> DataFrame:
    """A table without gaps: ``ids``, then the analytes left, by name, and a weight last.

    In this order go: the columns ``drop`` (an unknown one is an error), rows with at least ``missing_tol`` of the
    columns left missing, columns with at least ``missing_tol`` of the rows left missing, and rows with any gap.
    Repeated rows are kept. Every threshold depends on the step before, so the rows are counted once in between.
    """
    table = remove_columns(numeric_cells(df, ids), drop)

    def gaps(columns: list[str]) -> Column:
        return sum((q(c).isNull().cast("int") for c in columns), F.lit(0))

    columns = [c for c in table.columns if c not in ids]
    table = table.where(gaps(columns) < math.floor(missing_tol * len(columns)))
    counts = table.agg(F.count("*").alias("rows"), *[F.count_if(q(c).isNull()).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    sparse = [c for i, c in enumerate(columns) if counts[f"m{i}"] >= math.floor(missing_tol * counts["rows"])]
    dense = [c for c in columns if c not in sparse]
    return order_analyte_columns(table.drop(*sparse).where(gaps(dense) == 0), ids)


def head_sample(df: DataFrame, k: int = 9000, order_by: tuple[str, ...] = (LABEL,)) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order: a top-k per task, then one merge of ``k`` rows per task."""
    return df.orderBy(*[q(c) for c in order_by]).limit(k)


def element_coverage(df: DataFrame, min_mixed: int = 3, tokens=DRILLHOLE_TOKENS) -> DataFrame:
    """``df`` with ``n_elements`` (measured analytes besides gold) and ``coverage``.

    Numeric analytes count when not null; text analytes when neither null nor a token. A reading of 0
    counts. ``au_only`` means none, ``mixed`` at least ``min_mixed``, ``au_plus_some`` anything between.
    """
    layout = drillhole_layout(df.schema)
    present = [q(c).isNotNull().cast("int") for c in layout.analytes]
    present += [null_tokens(q(c), tokens).isNotNull().cast("int") for c in layout.text_analytes]
    n = sum(present, F.lit(0)).cast("int")
    coverage = (F.when(F.col("n_elements") == 0, F.lit("au_only"))
                .when(F.col("n_elements") >= min_mixed, F.lit("mixed"))
                .otherwise(F.lit("au_plus_some")))
    return df.withColumn("n_elements", n).withColumn("coverage", coverage)


def write_coverage_split(df: DataFrame, path: str, min_mixed: int = 3) -> None:
    """Write full rows to one folder per coverage class (``coverage=au_only`` and so on)."""
    (element_coverage(df, min_mixed).drop("n_elements")
     .write.mode("errorifexists").partitionBy("coverage").parquet(path))
