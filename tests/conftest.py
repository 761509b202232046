import math
import os
import tempfile

import duckdb
import pytest

from lodestone.session import build_session
from lodestone.sources.tables import ASSAY_TABLES


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="lodestone-test-ckpt-")
    session = build_session("local[4]", "lodestone-tests", 8, {"spark.checkpoint.dir": ckpt,
                                                                "spark.driver.memory": "6g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir):
    """The smallest scale: quick enough for every test."""
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir):
    """Small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_dir, "odd")


def duck(root):
    con = duckdb.connect()
    for name in ASSAY_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of(df, digits=9):
    return sorted((tuple(norm(v, digits) for v in r) for r in df.collect()), key=repr)


def duck_rows(con, sql, digits=9):
    return sorted((tuple(norm(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def close_rows(a, b, rel=1e-6):
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, rb)
            else:
                assert x == y, (ra, rb)
