"""Jobs over the cleaning-session logs: the typed audit table of cleaning events and a summary per session."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lodestone.session import output_dir, write_and_read
from lodestone.sources import cleaning_logs
from lodestone.sources.tables import read_table

log = logging.getLogger(__name__)


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """All cleaning logs as audit rows; writes the events and the rejected-line counts per log file.

    The rejected count is read back from its small written table (one row per log file with rejects)
    and logged, so a run reports how many lines it could not parse.
    """
    parsed = cleaning_logs.parse_lines(read_table(spark, root, "cleaning_log"))
    out = output_dir(spark, "cleaning_audit")
    rejected = write_and_read(cleaning_logs.rejected_lines(parsed), f"{out}/rejected")
    total = rejected.agg({"rejected_lines": "sum"}).first()[0] or 0
    log.info("cleaning_audit: %d log lines rejected", total)
    return write_and_read(cleaning_logs.audit_events(parsed), f"{out}/events")


CLEANING_AUDIT_SQL = r"""
WITH p AS (
  SELECT log_file, CAST(line_no AS INTEGER) AS line_no,
    regexp_extract(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) - logger_(\S+) - (REMOVE_COLUMNS|IMPUTE_VALUES|HANDLE_INEQUALITIES|UNITS|DUPLICATES|REMOVE_ENTRIES|WRITE_CSV):(.*)$', ['stamp', 'usr', 'kind', 'rest'], 's') AS m
  FROM cleaning_log
  WHERE regexp_matches(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) - logger_(\S+) - (REMOVE_COLUMNS|IMPUTE_VALUES|HANDLE_INEQUALITIES|UNITS|DUPLICATES|REMOVE_ENTRIES|WRITE_CSV):(.*)$', 's')),
t AS (
  SELECT log_file, line_no, try_strptime(m.stamp, '%Y-%m-%d %H:%M:%S,%g') AS logged_at, m.usr AS usr, m.kind AS kind,
    CASE WHEN m.kind = 'IMPUTE_VALUES' THEN regexp_extract(m.rest, '^MODE([^:]+):(.*)$', 1, 's') END AS mode,
    CASE WHEN m.kind = 'IMPUTE_VALUES' THEN regexp_extract(m.rest, '^MODE([^:]+):(.*)$', 2, 's') ELSE m.rest END AS body,
    m.kind <> 'IMPUTE_VALUES' OR regexp_matches(m.rest, '^MODE([^:]+):(.*)$', 's') AS shape_ok
  FROM p),
v AS (
  SELECT *, CASE WHEN kind IN ('REMOVE_COLUMNS', 'IMPUTE_VALUES', 'HANDLE_INEQUALITIES') THEN string_split(replace(body, ', ', chr(1)), ',')
                 ELSE [replace(body, ', ', chr(1))] END AS parts
  FROM t WHERE shape_ok AND logged_at IS NOT NULL)
SELECT log_file, line_no, CAST(i - 1 AS INTEGER) AS item_no, logged_at, usr AS "user", kind, mode,
  trim(replace(parts[i], chr(1), ', ')) AS target
FROM v, unnest(range(1, len(parts) + 1)) AS r(i)
"""


def cleaning_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaning session in one row: its user, first and last stamp, run of events and counts per kind."""
    return cleaning_logs.sessions(cleaning_logs.parse_lines(read_table(spark, root, "cleaning_log")))


CLEANING_SESSIONS_SQL = r"""
WITH m AS (
  SELECT log_file, line_no, regexp_extract(line,
      '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) - logger_(\S+) - (REMOVE_COLUMNS|IMPUTE_VALUES|HANDLE_INEQUALITIES|UNITS|DUPLICATES|REMOVE_ENTRIES|WRITE_CSV):(.*)$',
      ['stamp', 'usr', 'kind', 'rest'], 's') AS e
  FROM cleaning_log),
t AS (
  SELECT log_file, line_no, e.usr AS usr, e.kind AS kind, try_strptime(e.stamp, '%Y-%m-%d %H:%M:%S,%g') AS stamp,
    coalesce(e.kind <> '' AND stamp IS NOT NULL
             AND (e.kind <> 'IMPUTE_VALUES' OR regexp_matches(e.rest, '^MODE[^:]+:')), false) AS ok
  FROM m)
SELECT log_file, arg_min(usr, line_no) FILTER (ok) AS "user", min(stamp) FILTER (ok) AS first_at, max(stamp) FILTER (ok) AS last_at,
  coalesce(list(kind ORDER BY line_no) FILTER (ok), []) AS kinds, count(*) FILTER (ok) AS n_events,
  count(*) FILTER (ok AND kind = 'REMOVE_COLUMNS') AS n_remove_columns,
  count(*) FILTER (ok AND kind = 'IMPUTE_VALUES') AS n_impute_values,
  count(*) FILTER (ok AND kind = 'HANDLE_INEQUALITIES') AS n_handle_inequalities,
  count(*) FILTER (ok AND kind = 'UNITS') AS n_units, count(*) FILTER (ok AND kind = 'DUPLICATES') AS n_duplicates,
  count(*) FILTER (ok AND kind = 'REMOVE_ENTRIES') AS n_remove_entries,
  count(*) FILTER (ok AND kind = 'WRITE_CSV') AS n_write_csv, count(*) FILTER (NOT ok) AS n_rejected
FROM t GROUP BY log_file
"""
