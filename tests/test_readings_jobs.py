import pytest
from pyspark.sql import functions as F

from lodestone.operators import readings as ops
from lodestone.plans import readings as r
from tests.conftest import close_rows, duck, duck_rows, rows_of

PAIRS = [
    (r.upsert_readings, r.UPSERT_READINGS_SQL),
    (r.quarantine_readings, r.QUARANTINE_READINGS_SQL),
    (r.unit_conversion, r.UNIT_CONVERSION_SQL),
    (r.remove_qc_samples, r.REMOVE_QC_SAMPLES_SQL),
    (r.attach_register, r.ATTACH_REGISTER_SQL),
    (r.anomalous_samples, r.ANOMALOUS_SAMPLES_SQL),
    (r.reassay_precision, r.REASSAY_PRECISION_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_job_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    got = job(spark, root)
    want = duck(root).execute(sql)
    assert [c[0] for c in want.description] == got.columns
    close_rows(rows_of(got), duck_rows(duck(root), sql))


def test_merge_is_idempotent_and_order_free(spark, odd, tmp_path):
    readings = spark.read.parquet(f"{odd}/assay_readings.parquet")
    early = readings.where(F.col("received_at") < F.lit("2023-01-01").cast("timestamp"))
    table = str(tmp_path / "current")
    r.merge_into_current(spark, early, table)
    r.merge_into_current(spark, readings, table)
    r.merge_into_current(spark, early, table)
    stepwise = rows_of(r.current_table(spark, table))
    once = rows_of(ops.current_readings(readings))
    assert stepwise == once


def test_repeated_delivery_adds_no_rows(spark, odd, tmp_path):
    table = str(tmp_path / "current")
    readings = spark.read.parquet(f"{odd}/assay_readings.parquet")
    r.merge_into_current(spark, readings, table)
    stored = spark.read.parquet(table).count()
    r.merge_into_current(spark, readings, table)
    assert spark.read.parquet(table).count() == stored > 0


def test_unit_conversion_round_trip(spark, sf):
    readings = spark.read.parquet(f"{sf}/assay_readings.parquet").where("unit = 'ppm'")
    ppb = ops.convert_readings(readings, "ppb").select("reading_id", "value", "value_out")
    back = ppb.select("reading_id", "value", (F.col("value_out") / 1000).alias("back"))
    bad = back.where(F.abs(F.col("back") - F.col("value")) > 1e-9 * F.abs(F.col("value"))).count()
    assert bad == 0


def test_pivot_has_one_row_per_sample(spark, sf):
    wide = r.pivot_readings_wide(spark, sf)
    con = duck(sf)
    n = con.execute("SELECT count(DISTINCT sample_id) FROM assay_readings").fetchall()[0][0]
    assert wide.count() == n


READING = "reading_id long, sample_id string, hole_id string, element string, method string, unit string, raw string, day int, lab string"


def made_up(spark, rows):
    table = spark.createDataFrame(rows, READING)
    day = F.timestamp_seconds(F.col("day") * 86400)
    return table.withColumns({"analysed_at": day, "received_at": day})


def test_readings_equal_to_the_threshold_are_no_anomalies(spark):
    """Made-up readings: ties at the percentile, a newer bad reading, a blank and a sample nobody registered."""
    values = [1.0] * 5 + [7.0] * 4 + [9.0]
    rows = [(i, f"S{i}", None, " Au", "m", "ppm", str(v), 1, "L") for i, v in enumerate(values)]
    odd = [(20, "S9", None, "Au", "m", "ppm", "1,250", 0, "L"), (21, "blank", None, "Au", "m", "ppm", "99", 1, "L"),
           (22, "nowhere", None, "Au", "m", "ppm", "99", 1, "L"), (23, "S10", None, "Au", "m", "ppm", "50", 1, "L"),
           (24, "S10", None, "Au", "m", "ppm", "SNR", 2, "L")]
    register = spark.createDataFrame(
        [(f"S{i}", "P", "core", 1.0, 2.0) for i in range(11)] + [("blank", "P", "blank", 1.0, 2.0)],
        "sample_id string, project string, sample_type string, easting double, northing double")
    readings = made_up(spark, rows + odd)
    for percent, limit, found in ((50, 1.0, 5), (51, 7.0, 1), (90, 7.0, 1), (91, 9.0, 0)):
        got = ops.anomalous_samples(readings.union(readings), register, percent).collect()
        assert len(got) == found and {r.threshold_ppm for r in got} <= {limit}


def test_current_readings_carry_only_the_columns_given(spark):
    """Made-up readings, delivered twice: ties in time, no time, no text and keys without a sample."""
    rows = [(1, "A", "H1", "Cu ", "m", "ppm", "5", 1, "L"), (2, "A", "H2", "Cu", "m", "ppb", "<7", 1, "L"),
            (3, "A", "H3", "Cu", "m", "ppm", "9", None, "L"), (4, None, "H4", "Cu", "m", "ppm", "8", 2, "L"),
            (5, None, None, "Cu", "m", "ppm", None, 3, "L"), (6, "B", None, None, "m", "kg", "2", None, "L")]
    readings = made_up(spark, rows)
    readings = readings.union(readings)
    whole = ops.current_readings(readings)
    assert rows_of(whole.select("reading_id", "hole_id", "raw", "value_ppm", "n_versions")) == [
        (2, "H2", "<7", 0.0, 3), (5, None, None, None, 2), (6, None, "2", None, 1)]
    narrow = ops.current_readings(readings.drop("hole_id", "received_at"))
    assert narrow.columns == [c for c in whole.columns if c not in ("hole_id", "received_at")]
    assert rows_of(narrow) == rows_of(whole.select(narrow.columns))


def test_anomalies_are_found_without_shuffling_the_background(spark):
    """Made-up readings, some of samples without a project or a name, which have no background to exceed."""
    rows = [(i, None if i == 9 else f"S{i}", None, "Au", "m", "ppm", str(i), 1, "L") for i in range(10)]
    register = spark.createDataFrame([(f"S{i}", "P" if i < 5 else None, "core", 1.0, 2.0) for i in range(9)] + [(None, "P", "core", 1.0, 2.0)],
                                     "sample_id string, project string, sample_type string, easting double, northing double")
    found = ops.anomalous_samples(made_up(spark, rows), register, 50)
    assert rows_of(found.select("sample_id", "value_ppm", "threshold_ppm")) == [("S3", 3.0, 2.0), ("S4", 4.0, 2.0)]
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_precision_of_successive_assays(spark):
    """Made-up assays: three of one sample in two units, delivered twice, with a censored one in between."""
    rows = [(1, "A", None, "Cu ", "m", "ppm", "100", 1, "L1"), (2, "A", None, "Cu", "m", "ppb", "300000", 3, "L2"),
            (3, "A", None, "Cu", "m", "ppm", "<5", 2, "L2"), (4, "A", None, "Cu", "m", "g/t", " 100 ", 3, "L2"),
            (5, "B", None, "Cu", "m", "ppm", "1", 1, "L1"), (6, "C", None, "Wt", "m", "kg", "1", 1, "L1"), (7, "C", None, "Wt", "m", "kg", "2", 2, "L1")]
    readings = made_up(spark, rows)
    assert rows_of(ops.reassay_precision(readings.union(readings))) == [("L2", "Cu", "m", 2, 0.0, 1.0, 1.0)]
