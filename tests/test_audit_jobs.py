import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodestone.plans import audit
from lodestone.plans import drillhole as dh
from lodestone.sources import cleaning_logs
from tests.conftest import duck, rows_of

EPOCH = dt.datetime(1970, 1, 1)


def _as_millis(df):
    return df.withColumn("logged_at", F.unix_millis("logged_at"))


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_cleaning_audit_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    got = audit.cleaning_audit(spark, root)
    assert got.columns == cleaning_logs.AUDIT_COLUMNS
    want = duck(root).execute(audit.CLEANING_AUDIT_SQL).fetchall()
    want = sorted((tuple(int((v - EPOCH).total_seconds() * 1000) if isinstance(v, dt.datetime) else v
                         for v in r) for r in want), key=repr)
    assert rows_of(_as_millis(got)) == want
    assert got.select("log_file", "line_no", "item_no").distinct().count() == got.count()


def test_cleaning_audit_odd_lines(spark):
    # Made-up log lines covering every accepted and rejected shape.
    lines = [
        "2023-12-30 10:33:33,117 - logger_u1 - REMOVE_COLUMNS:Au: ME-MS61, Wt_kg ,Fe_pc",
        "2023-12-30 10:33:33,117 - logger_u1 - REMOVE_COLUMNS:Au: ME-MS61, Wt_kg ,Fe_pc",
        "2023-12-30 11:25:28,766 - logger_u2 - IMPUTE_VALUES:MODEmice:Fe_pc,Zn_ppm",
        "2023-12-30 11:25:28,766 - logger_u2 - IMPUTE_VALUES:MODE:Fe_pc",
        "2023-12-30 11:25:28,766 - logger_u2 - IMPUTE_VALUES:Fe_pc",
        "2023-12-30 10:22:46,681 - logger_u3 - UNITS:  ppm ",
        "2021-11-18 16:48:21,300 - logger_u3 - WRITE_CSV",
        "2021-11-18 16:48:21,300 - logger_u3 - WRITE_CSV:",
        "2023-02-30 10:00:00,000 - logger_u4 - UNITS: ppm",
        "2023-01-01 10:00:00,000 - logger_a b - UNITS: ppm",
        "2023-01-01 10:00:00,000 - logger_u5 - HANDLE_IN",
        "Traceback (most recent call last):",
        None,
    ]
    log = spark.createDataFrame([("a.log", i, s) for i, s in enumerate(lines)],
                                "log_file string, line_no int, line string")
    parsed = cleaning_logs.parse_lines(log)
    got = rows_of(_as_millis(cleaning_logs.audit_events(parsed)).drop("log_file"))
    ms = int((dt.datetime(2023, 12, 30, 10, 33, 33, 117000) - EPOCH).total_seconds() * 1000)
    assert [r for r in got if r[0] in (0, 1)] == sorted([
        (n, i, ms, "u1", "REMOVE_COLUMNS", None, t)
        for n in (0, 1) for i, t in enumerate(["Au: ME-MS61, Wt_kg", "Fe_pc"])], key=repr)
    assert {(r[0], r[1], r[5], r[6]) for r in got if r[0] >= 2} == {
        (2, 0, "mice", "Fe_pc"), (2, 1, "mice", "Zn_ppm"), (5, 0, None, "ppm"), (7, 0, None, "")}
    rejected = cleaning_logs.rejected_lines(parsed).first()
    assert rejected.rejected_lines == 8


def test_recommend_and_clean_drops_advised(spark, sf):
    holes = dh.holes(spark, sf)
    advice = dh.cleaning_advice(spark, sf).collect()
    dropped = {r.target for r in advice if r.kind != "sparse_row"}
    sparse_rows = {r.target for r in advice if r.kind == "sparse_row"}
    report = {(r.section, r.item): r.value for r in dh.recommend_and_clean(spark, sf).collect()}
    assert int(report[("dataset", "rows")]) == holes.count() - len(sparse_rows)
    assert int(report[("dataset", "columns")]) == len(holes.columns) - 1 - len(dropped)
    assert not dropped & {item for section, item in report if section == "nulls"}


def test_a_comma_before_a_space_is_part_of_a_name(spark):
    # Made-up log line naming columns as workbooks do.
    line = "2023-12-30 10:33:33,117 - logger_u1 - REMOVE_COLUMNS:Zn: ICP1, D.L.: 2.5,Fe_pc,, Cu ,"
    log = spark.createDataFrame([("a.log", 0, line)], "log_file string, line_no int, line string")
    events = cleaning_logs.audit_events(cleaning_logs.parse_lines(log)).orderBy("item_no").collect()
    assert [r.target for r in events] == ["Zn: ICP1, D.L.: 2.5", "Fe_pc", ", Cu", ""]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_cleaning_sessions_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    con = duck(root)
    con.execute("SET TimeZone = 'UTC'")
    got = audit.cleaning_sessions(spark, root).withColumns({c: F.unix_millis(c) for c in ("first_at", "last_at")})
    want = con.execute(f"SELECT * REPLACE (epoch_ms(first_at) AS first_at, epoch_ms(last_at) AS last_at) "
                       f"FROM ({audit.CLEANING_SESSIONS_SQL})").fetchall()
    assert rows_of(got) == sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in want), key=repr)


def test_session_without_events(spark):
    # Made-up log lines; the second file holds no event, and in the first a later line carries an earlier stamp.
    rows = [("a.log", 5, "2023-12-30 10:00:00,000 - logger_u1 - UNITS: ppm"),
            ("a.log", 9, "2023-12-29 10:00:00,000 - logger_u2 - WRITE_CSV:x.csv"),
            ("a.log", 7, "2023-12-30 11:00:00,000 - logger_u3 - IMPUTE_VALUES:Fe_pc"), ("b.log", 0, "Traceback"), ("b.log", 1, None)]
    log = spark.createDataFrame(rows, "log_file string, line_no int, line string")
    a, b = cleaning_logs.sessions(cleaning_logs.parse_lines(log)).orderBy("log_file").collect()
    assert (a.user, a.kinds, a.n_events, a.n_rejected, a.first_at.day, a.last_at.day) == ("u1", ["UNITS", "WRITE_CSV"], 2, 1, 29, 30)
    assert (b.user, b.first_at, b.kinds, b.n_events, b.n_units, b.n_rejected) == (None, None, [], 0, 0, 2)
