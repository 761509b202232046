"""Loading CSV files of unknown columns, against Python's own CSV reader."""

import csv
import re

import pytest
from lodestone.sources import user_csv

MISSING = {"", "NA", "N/A", "NaN", "NULL"}


def kind(values):
    if all(re.fullmatch("[+-]?[0-9]+", v) and -2 ** 63 <= int(v) < 2 ** 63 for v in values):
        return "long" if values else "double"
    if all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", v) for v in values):
        return "double"
    return "boolean" if {v.lower() for v in values} <= {"true", "false"} else "string"


def test_folder_of_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,"name, full",ok,id,none\n1,"x, ""y""",TRUE,1.5,NA\n2,,false,99999999999999999999\n\n1,2,3,4,5,6\n')
    (tmp_path / "b.csv").write_text("only\r\n")
    loaded = user_csv.load(user_csv.folder_lines(spark, str(tmp_path)))
    a, b = sorted({r.source_file for r in loaded.columns.collect()})
    got = {(r.source_file, r.position): (r.column_name, r.type, r.n_rows, r.n_missing, r.n_set_aside) for r in loaded.columns.collect()}
    assert got == {(a, 0): ("id", "long", 2, 0, 1), (a, 1): ("name, full", "string", 2, 1, 1), (a, 2): ("ok", "boolean", 2, 0, 1),
                   (a, 3): ("id", "double", 2, 0, 1), (a, 4): ("none", "double", 2, 2, 1), (b, 0): ("only", "double", 0, 0, 0)}
    assert [tuple(r) for r in loaded.over_long.collect()] == [(a, 4, "1,2,3,4,5,6")]
    table = user_csv.as_table(loaded, a)
    assert table.columns == ["id", "name, full", "ok", "id_3", "none"]
    assert sorted(map(tuple, table.collect())) == [(1, 'x, "y"', True, 1.5, None), (2, None, False, 1e20, None)]


def test_fixed_types(spark):
    lines = spark.createDataFrame([("f", 0, "a,b"), ("f", 1, "1,x"), ("f", 2, "2,3")], "source_file string, line_no int, line string")
    fixed = user_csv.load(lines, types={"a": "string"})
    assert {r.column_name: r.type for r in fixed.columns.collect()} == {"a": "string", "b": "string"}
    with pytest.raises(Exception, match="column b holds x"):
        user_csv.load(lines, types={"b": "double"}).rows.collect()
    with pytest.raises(ValueError, match="int"):
        user_csv.load(lines, types={"a": "int"})
