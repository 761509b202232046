"""CSV files of users, with columns nobody declared: many files with different headers are loaded in one job.

Files come as lines ``(source_file, line_no, line)``; ``folder_lines`` makes them from a folder. The cells of all files
are typed by one aggregation on file and position, which every task begins on its own lines, so neither the number of
files nor the size of one matters. Loaded rows keep one typed value per cell; ``as_table`` turns a file's rows into an
ordinary table.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.session import cut_lineage
from lodestone.sources.certificates import clean_lines, csv_fields

# Trimmed fields that stand for a missing value.
MISSING = ("", "NA", "N/A", "NaN", "NULL")
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TYPES = {"long": "bigint", "double": "double", "boolean": "boolean", "string": "string"}


class LoadedFiles(NamedTuple):
    """``columns`` of every file, its typed ``rows``, and the ``over_long`` lines set aside."""

    columns: DataFrame
    rows: DataFrame
    over_long: DataFrame


def folder_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every file in a folder, numbered from 0. A file is read by one task, as line numbers need its start."""
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("source_file"), "value")
    return files.select("source_file", F.posexplode(F.split("value", "\n")).alias("line_no", "line"))


def _value(text: Column) -> Column:
    trimmed = F.trim(text, F.lit(" \t"))
    return F.when(~trimmed.isin(*MISSING), trimmed)


def _as_type(value: Column, kind: str) -> Column:
    """``value`` as ``kind``, null where it does not fit."""
    if kind == "string":
        return value
    shape = {"long": value.rlike(WHOLE_NUMBER), "double": value.rlike(DECIMAL_NUMBER),
             "boolean": F.lower(value).isin("true", "false")}[kind]
    return F.when(shape, value.try_cast(TYPES[kind]))


def load(lines: DataFrame, header_line: int = 0, skip: tuple[int, ...] = (), types: dict[str, str] | None = None) -> LoadedFiles:
    """Load all files of ``lines``, whose column names stand in ``header_line``.

    Lines before it, the lines ``skip`` and blank lines are passed over. A line with more fields than the header is
    set aside; a shorter one lacks its last fields. A column is ``long``, ``double``, ``boolean`` or else ``string``,
    whichever comes first that fits all its values, and ``double`` without any. ``types`` fixes the type of columns by
    name; a value that does not fit it fails the job when the rows are written.

    ``columns``: ``source_file``, ``position``, ``column_name``, ``type``, ``n_rows``, ``n_missing``, ``missing_pct``
    (null without rows) and ``n_set_aside``. ``rows``: ``source_file``, ``line_no`` and ``cells``, a struct per column
    with its value under the name of its type. ``over_long``: ``source_file``, ``line_no``, ``line``.
    """
    types = types or {}
    if unknown := set(types.values()) - set(TYPES):
        raise ValueError(f"unknown types: {sorted(unknown)}")
    lines = clean_lines(lines)
    headers = lines.where(F.col("line_no") == header_line).groupBy("source_file").agg(csv_fields(F.min("line")).alias("header"))
    body = lines.where((F.col("line_no") > header_line) & ~F.col("line_no").isin(*skip) & F.col("line").rlike(r"[^ \t]"))
    split = body.select("*", csv_fields(F.col("line")).alias("fields")).join(
        headers.select("source_file", F.size("header").alias("width")), "source_file")
    over_long = split.where(F.size("fields") > F.col("width")).select("source_file", "line_no", "line")
    rows = cut_lineage(split.where(F.size("fields") <= F.col("width")).select(
        "source_file", "line_no", F.transform(F.sequence(F.lit(0), F.col("width") - 1), lambda i: _value(F.get("fields", i))).alias("fields")))

    cells = rows.select("source_file", F.posexplode("fields").alias("position", "value"))
    value = F.col("value")
    fits = {kind: F.coalesce(F.bool_and(F.when(value.isNotNull(), _as_type(value, kind).isNotNull())), F.lit(kind == "double"))
            for kind in ("long", "double", "boolean")}
    found = cells.groupBy("source_file", "position").agg(
        F.count("*").alias("n_rows"), F.count_if(value.isNull()).alias("n_missing"),
        F.when(fits["long"], "long").when(fits["double"], "double").when(fits["boolean"], "boolean").otherwise("string").alias("found"))
    aside = over_long.groupBy("source_file").agg(F.count("*").alias("n_set_aside"))
    fixed = F.lit(None).cast("string")
    for name, kind in types.items():
        fixed = F.when(F.col("column_name") == name, F.lit(kind)).otherwise(fixed)
    counts = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_rows", "n_missing", "n_set_aside")}
    columns = cut_lineage(
        headers.select("source_file", F.posexplode("header").alias("position", "column_name"))
        .join(found, ["source_file", "position"], "left").join(aside, "source_file", "left")
        .select("source_file", "position", "column_name", F.coalesce(fixed, "found", F.lit("double")).alias("type"),
                counts["n_rows"].alias("n_rows"), counts["n_missing"].alias("n_missing"),
                F.try_divide(100.0 * F.col("n_missing"), F.col("n_rows")).alias("missing_pct"), counts["n_set_aside"].alias("n_set_aside")))

    kinds = columns.groupBy("source_file").agg(F.array_sort(F.collect_list(F.struct("position", "type", "column_name"))).alias("kinds"))

    def typed(text: Column, i: Column) -> Column:
        column = F.get("kinds", i)
        wrong = F.raise_error(F.concat(F.lit("column "), column["column_name"], F.lit(" holds "), text))
        return F.struct(*[
            F.when(text.isNotNull() & (column["type"] == kind), F.coalesce(_as_type(text, kind), wrong.cast(TYPES[kind]))).alias(kind)
            for kind in TYPES])

    return LoadedFiles(columns, rows.join(kinds, "source_file").select("source_file", "line_no", F.transform("fields", typed).alias("cells")),
                       over_long)


def as_table(loaded: LoadedFiles, source_file: str) -> DataFrame:
    """The rows of one file with its own column names and types; a repeated name gets its position added."""
    columns = loaded.columns.where(F.col("source_file") == source_file).orderBy("position").collect()
    seen, out = set(), []
    for c in columns:
        name = f"{c.column_name}_{c.position}" if c.column_name in seen else c.column_name
        seen.add(name)
        out.append(F.col("cells")[c.position][c.type].alias(name))
    return loaded.rows.where(F.col("source_file") == source_file).select(*out)
