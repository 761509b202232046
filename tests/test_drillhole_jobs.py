import numpy as np
import pytest
from pyspark.sql import functions as F
from lodestone.plans import drillhole as d
from tests.conftest import close_rows, duck, duck_rows, rows_of

PAIRS = [
    (d.ingest_drill_holes, d.INGEST_DRILL_HOLES_SQL),
    (d.censored_values, d.CENSORED_VALUES_SQL),
    (d.cast_columns, d.CAST_COLUMNS_SQL),
    (d.coverage_split, d.COVERAGE_SPLIT_SQL),
    (d.head_sample, d.HEAD_SAMPLE_SQL),
    (d.dedupe_intervals, d.DEDUPE_INTERVALS_SQL),
    (d.dataset_stats, d.DATASET_STATS_SQL),
    (d.nulls_per_column, d.NULLS_PER_COLUMN_SQL),
    (d.nulls_per_row, d.NULLS_PER_ROW_SQL),
    (d.constant_columns, d.CONSTANT_COLUMNS_SQL),
    (d.sparse_columns, d.SPARSE_COLUMNS_SQL),
    (d.sparse_rows, d.SPARSE_ROWS_SQL),
    (d.drop_null_rows, d.DROP_NULL_ROWS_SQL),
    (d.drop_null_columns, d.DROP_NULL_COLUMNS_SQL),
    (d.upload_preview, d.UPLOAD_PREVIEW_SQL),
    (d.impute_constants, d.IMPUTE_CONSTANTS_SQL),
    (d.impute_zero, d.IMPUTE_ZERO_SQL),
    (d.impute_median, d.IMPUTE_MEDIAN_SQL),
    (d.impute_mean, d.IMPUTE_MEAN_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_job_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    got = job(spark, root)
    want = duck(root).execute(sql)
    assert [c[0] for c in want.description] == got.columns
    close_rows(rows_of(got), duck_rows(duck(root), sql))


def test_head_sample_keeps_order_and_count(spark, sf):
    out = d.head_sample(spark, sf, k=7).collect()
    ids = [r.sample_id for r in out]
    assert len(ids) == 7 and ids == sorted(ids)


def test_dedupe_keep_last_and_none(spark, odd):
    con = duck(odd)
    last = rows_of(d.dedupe_intervals(spark, odd, keep="last"))
    want_last = duck_rows(con, d.DEDUPE_INTERVALS_SQL.replace("min(sample_id)", "max(sample_id)"))
    close_rows(last, want_last)
    none = d.dedupe_intervals(spark, odd, keep="none")
    n_groups = con.execute(
        "SELECT count(*) FROM (SELECT COLUMNS(* EXCLUDE (sample_id)), count(*) AS n FROM hole_assays GROUP BY ALL) "
        "WHERE n = 1").fetchall()[0][0]
    assert none.count() == n_groups


def test_describe_columns_matches_numpy(spark, sf):
    out = {r.column_name: r for r in d.describe_columns(spark, sf).collect()}
    con = duck(sf)
    vals = np.array([r[0] for r in con.execute("SELECT Cu_ppm FROM hole_assays WHERE Cu_ppm IS NOT NULL").fetchall()])
    r = out["Cu_ppm"]
    assert r.kind == "numeric" and r["count"] == len(vals)
    assert r.mean == pytest.approx(vals.mean())
    assert r.std == pytest.approx(vals.std(ddof=1))
    assert r.q25 == pytest.approx(np.quantile(vals, 0.25))
    assert r.median == pytest.approx(np.median(vals))
    top = con.execute("SELECT qc_flag, count(*) AS n FROM hole_assays GROUP BY 1 ORDER BY n DESC, qc_flag LIMIT 1").fetchall()[0]
    t = out["qc_flag"]
    assert t.kind == "text" and (t.top, t.freq) == top
    assert len(out) == 59


def test_cleaning_advice_parts(spark, odd):
    advice = d.cleaning_advice(spark, odd)
    kinds = {r.kind for r in advice.collect()}
    assert kinds <= {"constant_column", "sparse_column", "sparse_row"}
    n_rows = advice.where("kind = 'sparse_row'").count()
    assert n_rows == d.sparse_rows(spark, odd).count()


def test_strict_cast_fails_on_text(spark, sf):
    with pytest.raises(Exception):
        d.cast_columns(spark, sf, mode="strict").collect()


def test_impute_crustal_units(spark, sf):
    out = d.impute_crustal(spark, sf)
    con = duck(sf)
    fe = con.execute("SELECT ppm_handbook FROM crustal_abundance WHERE symbol = 'Fe'").fetchall()[0][0]
    missing = con.execute("SELECT sample_id FROM hole_assays WHERE Fe_pc IS NULL LIMIT 1").fetchall()
    if missing:
        got = out.where(F.col("sample_id") == missing[0][0]).select("Fe_pc").first()[0]
        assert got == pytest.approx(fe / 10000)
    assert out.where(F.col("Re_ppm").isNull()).count() == 0


def test_approx_median_within_rank(spark, sf):
    out = d.approx_describe(spark, sf).collect()
    con = duck(sf)
    for r in out[:5]:
        vals = sorted(x[0] for x in con.execute(
            f"SELECT {r.column_name} FROM hole_assays WHERE {r.column_name} IS NOT NULL").fetchall())
        assert r["count"] == len(vals)
        if vals:
            assert r.q25 <= r.median <= r.q75
            ranks = [i + 1 for i, v in enumerate(vals) if v == r.median]
            assert min(abs(k - 0.5 * len(vals)) for k in ranks) <= 0.01 * len(vals) + 1


def test_export_round_trip(spark, sf):
    written = d.export_clean_csv(spark, sf)
    loaded, _ = d.multi_element(spark, sf)
    assert written.columns[0] == "sample_id"
    assert sorted(written.collect()) == sorted(loaded.select(*written.columns).collect())


def test_multi_element_columns(spark, sf):
    out = d.ingest_multi_element(spark, sf)
    assert out.columns[6] == "Au_ppm" and "Fe_ppm" in out.columns and "Hg_ppb" in out.columns
    assert out.where(F.col("Fe_ppm").isNull()).count() == 0


def test_drop_steps_leave_out_what_was_found(spark, odd):
    table = d.holes(spark, odd)
    sparse = {r.column_name for r in d.sparse_columns(spark, odd, proportion=0.1).collect()}
    assert sparse and d.sparse_columns(spark, odd, proportion=0.1, drop=True).columns == [
        c for c in table.columns if c not in sparse]
    nulls = {r.column_name for r in d.drop_null_columns(spark, odd).where("dropped").collect()}
    assert nulls and d.drop_null_columns(spark, odd, drop=True).columns == [c for c in table.columns if c not in nulls]
    found = d.sparse_rows(spark, odd, num_missing=5).count()
    assert found and d.sparse_rows(spark, odd, num_missing=5, drop=True).count() == table.count() - found


def readable(v):
    """The number a drill-hole cell holds, by the rules for censored text, or None."""
    if isinstance(v, str):
        sign, text = (v.strip()[:1], v.strip()[1:]) if v.strip()[:1] in ("<", ">") else ("", v)
        try:
            v = float(text)
        except ValueError:
            return None
        return 0.0 if sign == "<" else v
    return None if v is None or np.isnan(v) else v


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_model_ready_table_equals_stepwise_drops(spark, request, which):
    root = request.getfixturevalue(which)
    for drop, tol in ((("Wt_kg",), 0.75), (("Re_ppm", "Au_ppb"), 0.3), ((), 0.9)):
        table = duck(root).execute("SELECT * FROM hole_assays").df().astype(object)
        columns = [c for c in table.columns[table.columns.get_loc("Au_ppb"):] if c != "qc_flag" and c not in drop]
        cells = table[columns].map(readable).astype(float)
        cells = cells[cells.isna().sum(axis=1) < int(tol * len(columns))]
        cells = cells.loc[:, cells.isna().sum() < int(tol * len(cells))].dropna()
        names = sorted(cells.columns, key=lambda c: (c == "Wt_kg", c))
        got = d.model_ready_table(spark, root, drop, tol).collect()
        assert all(r.names == names for r in got)
        want = [(h, s, tuple(v)) for (h, s), v in zip(table.loc[cells.index, ["hole_id", "sample_id"]].values, cells[names].values)]
        assert sorted((r.hole_id, r.sample_id, tuple(r.features)) for r in got) == sorted(want)


def test_model_ready_table_rejects_unknown_columns(spark, sf):
    with pytest.raises(ValueError, match="wt_kg"):
        d.model_ready_table(spark, sf, ("wt_kg",))
