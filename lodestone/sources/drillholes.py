"""Wide drill-hole exports: one row per sampled interval, one column per analyte.

Analyte columns are named ``{Symbol}_{unit}``. Gold arrives as text (``Au_ppb``), as do a few analytes
that carry censored readings; the rest are doubles. The layout is read from the schema, so a file with
another analyte set works the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestone.functions.readings import DRILLHOLE_TOKENS, CENSORED_READING, PLAIN_NUMBER, null_tokens
from lodestone.functions.units import ELEMENT_SYMBOLS, convert_literal, rename_unit, split_suffix

LABEL = "sample_id"
ID_COLUMNS = ("hole_id", "sample_id", "from_m", "to_m", "lith_code", "batch_no")
NOT_ANALYTES = frozenset(ID_COLUMNS + ("qc_flag",))
GOLD = "Au_ppb"
WEIGHT_BASE = "Wt"


def q(name: str) -> Column:
    """Column reference that is safe for names holding dots, colons or spaces."""
    return F.col(f"`{name}`")


def element_unit(name: str) -> tuple[str, str] | None:
    """``(element, unit)`` of an analyte or weight column name, or None for any other column."""
    if name in NOT_ANALYTES:
        return None
    parts = split_suffix(name)
    if not parts:
        return None
    base, unit = parts
    if base in ELEMENT_SYMBOLS or base == WEIGHT_BASE:
        return base, unit
    return None


@dataclass(frozen=True)
class DrillholeLayout:
    ids: tuple[str, ...]
    gold: str | None
    analytes: tuple[str, ...]
    text_analytes: tuple[str, ...]
    weights: tuple[str, ...]
    other: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def data_columns(self) -> tuple[str, ...]:
        """Every column but the sample label."""
        return tuple(c for c in self.order if c != LABEL)


def drillhole_layout(schema: T.StructType) -> DrillholeLayout:
    """Sort the columns of a drill-hole export into ids, gold, numeric and text analytes and weights."""
    ids, analytes, text, weights, other = [], [], [], [], []
    gold = None
    for field in schema.fields:
        name = field.name
        eu = element_unit(name)
        if name in ID_COLUMNS:
            ids.append(name)
        elif eu is None:
            other.append(name)
        elif eu[0] == WEIGHT_BASE:
            weights.append(name)
        elif name == GOLD:
            gold = name
        elif isinstance(field.dataType, T.StringType):
            text.append(name)
        else:
            analytes.append(name)
    return DrillholeLayout(tuple(ids), gold, tuple(analytes), tuple(text), tuple(weights), tuple(other),
                           tuple(schema.fieldNames()))


def ingest_drill_holes(df: DataFrame, tokens=DRILLHOLE_TOKENS) -> tuple[DataFrame, DataFrame]:
    """Typed drill-hole table and its quarantine.

    Gold becomes a double: tokens and null give null, a plain number itself; censored or other text gives
    null and a quarantine row ``(sample_id, column_name, raw)``. Text analytes keep their text with tokens
    turned into null. Every other column passes through in place.
    """
    layout = drillhole_layout(df.schema)
    cols = []
    for name in layout.order:
        if name == layout.gold:
            cleaned = null_tokens(q(name), tokens)
            cols.append(F.when(cleaned.rlike("^" + PLAIN_NUMBER + "$"), cleaned.cast("double"))
                        .cast("double").alias(name))
        elif name in layout.text_analytes:
            cols.append(null_tokens(q(name), tokens).alias(name))
        else:
            cols.append(q(name))
    typed = df.select(*cols)
    if layout.gold is None:
        quarantine = df.sparkSession.createDataFrame([], "sample_id string, column_name string, raw string")
    else:
        g = q(layout.gold)
        quarantine = (
            df.where(g.isNotNull() & ~g.isin(*tokens) & ~g.rlike("^" + PLAIN_NUMBER + "$"))
            .select(q(LABEL).alias("sample_id"), F.lit(layout.gold).alias("column_name"), g.alias("raw"))
        )
    return typed, quarantine


def _censored_to_zero(c: Column) -> Column:
    """A wide analyte cell: ``<x`` gives 0, a number itself, null stays null; ``>x`` gives ``x``."""
    t = F.trim(c)
    sign = F.regexp_extract(t, CENSORED_READING, 1)
    number = F.regexp_extract(t, CENSORED_READING, 2).cast("double")
    return F.when(~t.rlike(CENSORED_READING), F.lit(None).cast("double")).when(sign == "<", F.lit(0.0)).otherwise(number)


def load_multi_element(df: DataFrame, unit: str = "ppm", tokens=DRILLHOLE_TOKENS) -> tuple[DataFrame, DataFrame]:
    """Multi-element preset of a drill-hole export, and the quarantine of unreadable gold text.

    Gold and the numeric analytes: tokens become null, ``<x`` becomes 0, nulls become 0, then each is
    converted to ``unit`` and renamed (``Fe_pc`` becomes ``Fe_ppm``). Text analytes become doubles with
    ``<x`` as 0 and ``>x`` as ``x``; their names and units stay. Column order: ids, converted analytes in
    input order, text analytes, weights, the rest.
    """
    layout = drillhole_layout(df.schema)
    ids = [q(c) for c in layout.ids]
    converted = []
    names = set()
    for name in ((layout.gold,) if layout.gold else ()) + layout.analytes:
        src_unit = element_unit(name)[1]
        cell = q(name)
        if name == layout.gold:
            cleaned = null_tokens(cell, tokens)
            t = F.trim(cleaned)
            value = (F.when(cleaned.isNull(), F.lit(0.0))
                     .when(t.rlike(CENSORED_READING) & t.startswith("<"), F.lit(0.0))
                     .when(t.rlike("^" + PLAIN_NUMBER + "$"), t.cast("double")))
        else:
            value = F.coalesce(cell.cast("double"), F.lit(0.0))
        new_name = rename_unit(name, unit) if src_unit in ("ppb", "ppm", "pc", "%", "g/t") else name
        if new_name in names:
            raise ValueError(f"renaming {name} to {new_name} collides with another column")
        names.add(new_name)
        converted.append(convert_literal(value, src_unit, unit).alias(new_name))
    text = [_censored_to_zero(null_tokens(q(c), tokens)).alias(c) for c in layout.text_analytes]
    rest = [q(c) for c in layout.weights + layout.other]
    loaded = df.select(*ids, *converted, *text, *rest)
    if layout.gold is None:
        quarantine = df.sparkSession.createDataFrame([], "sample_id string, column_name string, raw string")
    else:
        g = null_tokens(q(layout.gold), tokens)
        t = F.trim(g)
        readable = t.rlike("^" + PLAIN_NUMBER + "$") | (t.startswith("<") & t.rlike(CENSORED_READING))
        quarantine = df.where(g.isNotNull() & ~readable).select(
            q(LABEL).alias("sample_id"), F.lit(layout.gold).alias("column_name"), q(layout.gold).alias("raw"))
    return loaded, quarantine


def model_frame(df: DataFrame, unit: str = "ppm") -> tuple[DataFrame, list[str], str]:
    """``(frame, features, target)`` for the gold models: sample_id, the target and the features.

    The frame is the multi-element load; the features are the converted numeric analytes in input order
    and the target is converted gold. Every input row gives one row, repeats kept.
    """
    layout = drillhole_layout(df.schema)
    loaded, _ = load_multi_element(df, unit)
    target = rename_unit(layout.gold, unit)
    features = [rename_unit(c, unit) for c in layout.analytes]
    return loaded.select(q(LABEL), q(target), *[q(c) for c in features]), features, target


def censored_values(df: DataFrame, columns: list[str] | None = None, tolerance: bool = False,
                    tokens=DRILLHOLE_TOKENS) -> DataFrame:
    """Resolve censored text readings of ``columns`` (default gold and the text analytes).

    ``<x`` gives 0, or ``x`` with ``tolerance``; ``>x`` gives ``x``; a plain number itself; tokens, null
    and other text give null. Returns sample_id and the resolved columns under their own names.
    """
    layout = drillhole_layout(df.schema)
    columns = columns or ([layout.gold] if layout.gold else []) + list(layout.text_analytes)
    out = []
    for name in columns:
        t = F.trim(null_tokens(q(name), tokens))
        sign = F.regexp_extract(t, CENSORED_READING, 1)
        number = F.regexp_extract(t, CENSORED_READING, 2).cast("double")
        below = number if tolerance else F.lit(0.0)
        value = (F.when(~t.rlike(CENSORED_READING), F.lit(None).cast("double"))
                 .when(sign == "<", below).otherwise(number))
        out.append(value.alias(name))
    return df.select(q(LABEL), *out)


def cast_columns(df: DataFrame, columns: list[str] | None = None, mode: str = "lenient") -> DataFrame:
    """Cast text columns (default gold and the text analytes) to doubles.

    A trimmed plain decimal number becomes that double. Other non-null text becomes null in ``lenient``
    mode and fails the job in ``strict`` mode.
    """
    if mode not in ("lenient", "strict"):
        raise ValueError("mode must be 'lenient' or 'strict'")
    layout = drillhole_layout(df.schema)
    columns = columns or ([layout.gold] if layout.gold else []) + list(layout.text_analytes)
    out = []
    for name in columns:
        c = q(name)
        t = F.trim(c)
        ok = t.rlike("^" + PLAIN_NUMBER + "$")
        if mode == "strict":
            value = (F.when(c.isNull(), F.lit(None).cast("double"))
                     .when(ok, t.cast("double"))
                     .otherwise(F.raise_error(F.concat(F.lit(f"cannot cast {name} value "), c)).cast("double")))
        else:
            value = F.when(ok, t.cast("double"))
        out.append(value.alias(name))
    return df.select(q(LABEL), *out)
