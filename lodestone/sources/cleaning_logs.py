"""Cleaning-session logs: one typed audit row per cleaning event, or per listed column for column events.

A log line reads ``yyyy-MM-dd HH:mm:ss,SSS - logger_USER - KIND:REST``. Every step is a built-in
expression on the line, so parsing is a narrow, codegen-compiled map over the log table with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The event kinds a cleaning session writes to its log.
EVENT_KINDS = ("REMOVE_COLUMNS", "IMPUTE_VALUES", "HANDLE_INEQUALITIES", "UNITS", "DUPLICATES",
               "REMOVE_ENTRIES", "WRITE_CSV")
# Kinds whose text is a comma-separated list of columns: one audit row per listed item.
LIST_KINDS = ("REMOVE_COLUMNS", "IMPUTE_VALUES", "HANDLE_INEQUALITIES")
# Between two names; a comma with a space after it belongs to a name, such as "Zn: ICP1, D.L.: 2.5".
NAME_SEPARATOR = ",(?! )"

LINE_PATTERN = (r"(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) - logger_(\S+) - ("
                + "|".join(EVENT_KINDS) + r"):(.*)$")
MODE_PATTERN = r"(?s)^MODE([^:]+):(.*)$"

AUDIT_COLUMNS = ["log_file", "line_no", "item_no", "logged_at", "user", "kind", "mode", "target"]


def parse_lines(log: DataFrame) -> DataFrame:
    """Every log line with its parsed fields and ``valid``; invalid lines keep null fields."""
    line = F.col("line")
    matched = F.coalesce(line.rlike(LINE_PATTERN), F.lit(False))
    stamp = F.regexp_extract(line, LINE_PATTERN, 1)
    kind = F.regexp_extract(line, LINE_PATTERN, 3)
    rest = F.regexp_extract(line, LINE_PATTERN, 4)
    is_impute = kind == "IMPUTE_VALUES"
    mode_ok = rest.rlike(MODE_PATTERN)
    parsed = log.select(
        "log_file",
        F.col("line_no").cast("int").alias("line_no"),
        F.when(matched, F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss,SSSX")))
        .alias("logged_at"),
        F.when(matched, F.regexp_extract(line, LINE_PATTERN, 2)).alias("user"),
        F.when(matched, kind).alias("kind"),
        F.when(matched & is_impute & mode_ok, F.regexp_extract(rest, MODE_PATTERN, 1)).alias("mode"),
        F.when(matched, F.when(is_impute, F.regexp_extract(rest, MODE_PATTERN, 2)).otherwise(rest)).alias("body"),
        (matched & (~is_impute | mode_ok)).alias("_shape_ok"),
    )
    return (parsed.withColumn("valid", F.col("_shape_ok") & F.col("logged_at").isNotNull())
            .drop("_shape_ok"))


def audit_events(parsed: DataFrame) -> DataFrame:
    """Valid lines as audit rows: list kinds give one row per named column, others one row."""
    items = F.when(F.col("kind").isin(*LIST_KINDS), F.split(F.col("body"), NAME_SEPARATOR, -1)).otherwise(
        F.array(F.col("body")))
    return (parsed.filter("valid")
            .select("log_file", "line_no", "logged_at", "user", "kind", "mode",
                    F.posexplode(items).alias("item_no", "item"))
            .select("log_file", "line_no", F.col("item_no").cast("int").alias("item_no"), "logged_at", "user",
                    "kind", "mode", F.trim("item").alias("target")))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Count of lines rejected by the parser, per log file (files with none are left out)."""
    return (parsed.filter(~F.col("valid"))
            .groupBy("log_file").agg(F.count(F.lit(1)).cast("long").alias("rejected_lines")))


def sessions(parsed: DataFrame) -> DataFrame:
    """One row per log file: who cleaned, from when to when, and the events in order and by kind.

    ``user`` is that of the first event by line number; stamps are the earliest and latest. A file without events
    keeps its row, with nulls, an empty ``kinds`` and zeros.
    """
    event = F.col("valid")
    in_order = F.array_sort(F.collect_list(F.when(event, F.struct("line_no", "kind"))))
    return parsed.groupBy("log_file").agg(
        F.min_by(F.when(event, F.col("user")), F.when(event, F.col("line_no"))).alias("user"),
        F.min(F.when(event, F.col("logged_at"))).alias("first_at"),
        F.max(F.when(event, F.col("logged_at"))).alias("last_at"),
        in_order["kind"].alias("kinds"),
        F.count_if(event).alias("n_events"),
        *[F.count_if(event & (F.col("kind") == k)).alias(f"n_{k.lower()}") for k in EVENT_KINDS],
        F.count_if(~event).alias("n_rejected"))
