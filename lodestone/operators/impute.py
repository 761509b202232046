"""Filling missing analyte cells: constants, zero, median, mean, crustal abundance, approximate median.

Column statistics (one value per column) are the only thing
brought to the driver; the fill is then a projection with literals, so observed cells are never touched.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.functions.units import factor
from lodestone.operators.quantiles import exact_quantiles
from lodestone.sources.drillholes import element_unit, q


def _fill(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    cols = []
    for c in df.columns:
        v = values.get(c)
        if v is None or (isinstance(v, float) and math.isnan(v)):
            cols.append(q(c))
        else:
            cols.append(F.coalesce(q(c), F.lit(float(v))).alias(c))
    return df.select(*cols)


def impute_constants(df: DataFrame, values: dict[str, float], columns: list[str]) -> DataFrame:
    """Fill nulls of each listed column with its constant; a name outside ``columns`` is an error."""
    unknown = [c for c in values if c not in columns]
    if unknown:
        raise ValueError(f"not analyte columns: {unknown}")
    return _fill(df, dict(values))


def impute_zero(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill nulls of the numeric ``columns`` with 0; text columns are never touched."""
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float", "integer", "long")}
    return _fill(df, {c: 0.0 for c in columns if c in numeric})


def column_statistic(df: DataFrame, columns: list[str], how: str) -> dict[str, float | None]:
    """One statistic per column: 'median' (exact), 'mean' or 'approx_median'; None for a column without values."""
    if not columns:
        return {}
    if how == "median":
        found = {r.column_name: r.quantiles[0] for r in exact_quantiles(df, columns, [0.5]).collect()}
        return {c: found.get(c) for c in columns}
    if how == "mean":
        aggs = [F.avg(q(c)).alias(f"s{i}") for i, c in enumerate(columns)]
    elif how == "approx_median":
        aggs = [F.percentile_approx(q(c), 0.5, 1000).alias(f"s{i}") for i, c in enumerate(columns)]
    else:
        raise ValueError(how)
    row = df.agg(*aggs).first()
    return {c: row[f"s{i}"] for i, c in enumerate(columns)}


def impute_median(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill nulls with each column's exact median (the mean of the two middle values for an even count)."""
    return _fill(df, column_statistic(df, columns, "median"))


def impute_mean(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill nulls with each column's mean of non-null values."""
    return _fill(df, column_statistic(df, columns, "mean"))


def impute_approx_median(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill nulls with an observed value whose rank is within 0.1% of the middle rank (one pass, bounded memory)."""
    return _fill(df, column_statistic(df, columns, "approx_median"))


LEADING_NUMBER = r"^\s*([0-9]+(\.[0-9]+)?)"


def crustal_values(abundance: DataFrame, source: str = "ppm_handbook") -> dict[str, float | None]:
    """``{symbol: ppm}`` from the crustal abundance table; a text cell gives its leading number.

    The table has one row per element (under a hundred rows), so it is collected whole.
    """
    if source not in abundance.columns or source in ("symbol", "element", "atomic_number", "rank"):
        raise ValueError(f"unknown abundance source: {source}")
    value = q(source)
    dtype = dict(abundance.dtypes)[source]
    if dtype == "string":
        number = F.regexp_extract(value, LEADING_NUMBER, 1)
        value = F.when(number != "", number.cast("double"))
    rows = abundance.select("symbol", value.cast("double").alias("ppm")).collect()
    return {r.symbol: r.ppm for r in rows}


def impute_crustal(df: DataFrame, abundance: DataFrame, columns: list[str], source: str = "ppm_handbook") -> DataFrame:
    """Fill nulls of each ``{Symbol}_{unit}`` column with the element's crustal abundance in that unit.

    Weight columns are skipped; an unknown symbol is an error; a missing abundance leaves the nulls.
    """
    table = crustal_values(abundance, source)
    values: dict[str, float | None] = {}
    for c in columns:
        eu = element_unit(c)
        if eu is None:
            raise ValueError(f"not an analyte column: {c}")
        symbol, unit = eu
        if symbol == "Wt":
            continue
        if symbol not in table:
            raise ValueError(f"no crustal abundance for element {symbol}")
        ppm = table[symbol]
        values[c] = None if ppm is None else ppm
    scaled = {}
    for c, v in values.items():
        f = factor("ppm", element_unit(c)[1])
        if v is None or f is None:
            scaled[c] = v
        else:
            scaled[c] = v * f[0] if f[1] else v / f[0]
    return _fill(df, scaled)


def approx_quartiles(df: DataFrame, columns: list[str], accuracy: int = 1000) -> DataFrame:
    """Exact count and approximate quartiles (observed values, rank error at most count/accuracy) per column."""
    aggs = []
    for i, c in enumerate(columns):
        x = q(c)
        aggs.append(F.struct(F.lit(c).alias("column_name"), F.count(x).cast("long").alias("count"),
                             F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias("p")).alias(f"a{i}"))
    one = df.agg(*aggs)
    return one.select(F.inline(F.array(*[F.col(f"a{i}") for i in range(len(columns))]))).select(
        "column_name", "count", F.col("p")[0].alias("q25"), F.col("p")[1].alias("median"),
        F.col("p")[2].alias("q75"))
