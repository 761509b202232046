"""Gold intercepts and depth composites against SQL over the same rows and against hand-made holes."""

import pytest

from lodestone.operators import intervals
from lodestone.plans import intervals as jobs
from lodestone.sources.drillholes import drillhole_layout
from lodestone.sources.tables import read_table
from tests.conftest import close_rows, duck, duck_rows, rows_of

SCHEMA = "hole_id string, sample_id string, from_m double, to_m double, Au_ppb string, Cu_ppm double"


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_intercepts_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    close_rows(rows_of(jobs.gold_intercepts(spark, root)), duck_rows(duck(root), jobs.GOLD_INTERCEPTS_SQL))


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_composites_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    got = jobs.depth_composites(spark, root)
    means = ", ".join(
        f"sum({c} * overlap) FILTER (NOT isnan({c})) / nullif(sum(overlap) FILTER ({c} IS NOT NULL AND NOT isnan({c})), 0) AS {c}"
        for c in ("Au_ppb", *drillhole_layout(read_table(spark, root, "hole_assays").schema).analytes))
    close_rows(rows_of(got), duck_rows(duck(root), jobs.DEPTH_COMPOSITES_SQL % means))


def test_runs_of_rich_intervals(spark):
    """Made-up holes: chains, overlaps, reversed depths, copies, a nested interval and one of no length."""
    rows = [("A", "1", 0.0, 2.0, "100", None), ("A", "2", 4.0, 3.0, "> 300", None), ("A", "3", 2.0, 3.0, "<500", None),
            ("A", "4", 5.5, 6.0, "100", None), ("A", "5", 10.0, 20.0, "200", None), ("A", "6", 11.0, 12.0, "900", None),
            ("A", "7", 20.5, 21.0, "200", None), ("A", "8", 20.5, 21.0, "200", None), ("B", "9", 7.0, 7.0, "150", None),
            ("B", "10", None, 8.0, "150", None), ("B", "11", 0.0, 1.0, "SNR", None), ("B", "12", 1.0, 2.0, None, None)]
    got = rows_of(intervals.gold_intercepts(spark.createDataFrame(rows, SCHEMA)))
    assert got == [("A", 0.0, 4.0, 2, round(500 / 3, 9), 300.0), ("A", 10.0, 21.0, 3, round(3000 / 11.5, 9), 900.0),
                   ("A", 5.5, 6.0, 1, 100.0, 100.0), ("B", 7.0, 7.0, 1, None, 150.0)]


def test_interval_spanning_several_composites(spark):
    """Made-up hole: one interval over three composites, a gap, and readings that do not count."""
    rows = [("A", "1", 5.0, 25.0, "10", 1.0), ("A", "2", 5.0, 0.0, "<5", 4.0), ("A", "3", 40.0, 42.0, "SNR", float("nan")),
            ("A", "4", 30.0, 30.0, "7", 1.0), ("A", "5", 40.0, 42.0, "SNR", float("nan"))]
    got = rows_of(intervals.depth_composites(spark.createDataFrame(rows, SCHEMA)))
    assert got == [("A", 0.0, 10.0, 2, 10.0, 5.0, 2.5), ("A", 10.0, 20.0, 1, 10.0, 10.0, 1.0),
                   ("A", 20.0, 30.0, 1, 5.0, 10.0, 1.0), ("A", 40.0, 50.0, 1, 2.0, None, None)]
