"""Sharding, mixing and vector search against direct computation on small made-up tables."""

import numpy as np
import pytest

from lodestone.llm import mixing, permutation_index, sharding, va_file

SCHEMA = "vec_id long, embedding array<float>, score int"


@pytest.fixture(scope="module")
def vectors():
    """Made up for the test: repeated rows and ids, a zero vector and vectors that cannot take part."""
    rng = np.random.default_rng(4)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=8)], 0) for i in range(300)]
    odd = [(20, None, 0), (40, [1.0], 0), (60, [float("nan")] * 8, 0), (None, rows[0][1], 0), (80, [None] * 8, 0),
           (100, [float("inf")] * 8, 0)]
    return [*rows, rows[20], (500, rows[40][1], 0), (501, [0.0] * 8, 0), *odd]


def brute(rows, every, k, change):
    good = [(i, v) for i, v, _ in rows if i is not None and v and len(v) == 8 and all(x is not None and np.isfinite(x) for x in v)]
    ids, m = np.array([i for i, _ in good]), change(np.array([v for _, v in good], float))
    out = []
    for q in np.flatnonzero(ids % every == 0):
        score = (m * m[q]).sum(axis=1)
        order = [c for c in np.lexsort((ids, -score)) if c != q][:k]
        out += [(int(ids[q]), r + 1, int(ids[c]), float(score[c])) for r, c in enumerate(order)]
    return sorted(out)


def test_exact_search_equals_brute_force(spark, vectors):
    got = va_file.top_inner_products(spark.createDataFrame(vectors, SCHEMA), "vec_id % 10 = 0", k=7)
    assert sorted((r[0], r[1], r[2], float(r[3])) for r in got.collect()) == brute(vectors, 10, 7, lambda m: np.floor(1024 * m))


def test_approximate_search_recalls_most_neighbours(spark, vectors):
    nonzero = [v for v in vectors if v[0] != 501]
    table = spark.createDataFrame(vectors, SCHEMA)
    want = brute(nonzero, 10, 5, lambda m: m)
    exact = permutation_index.nearest_neighbours(table, "vec_id % 10 = 0", k=5, pivots=32, prefix=16).collect()
    assert [(a, b, c) for a, b, c, _ in want] == sorted((r[0], r[1], r[2]) for r in exact)
    some = permutation_index.nearest_neighbours(table, "vec_id % 10 = 0", k=5, pivots=32, prefix=16, rerank_share=0.4, rerank_least=10)
    found = {(r.query_id, r.vec_id) for r in some.collect()} & {(a, c) for a, _, c, _ in want}
    assert len(found) >= 0.9 * len({(a, c) for a, _, c, _ in want})


def test_searches_of_few_or_no_rows(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0], 1), (1, [2.0, 1.0], 1)], SCHEMA)
    for search in (va_file.top_inner_products, permutation_index.nearest_neighbours):
        assert [(r.query_id, r.vec_id) for r in search(one, "vec_id = 0").collect()] == [(0, 1)]
        assert not search(one.where("false"), "vec_id = 0").count()


@pytest.mark.parametrize("rows", [0, 1, 7, 1000])
def test_shards_are_equal_gapless_and_repeatable(spark, rows):
    df = spark.range(rows).selectExpr("if(id % 3 = 0, null, id % 50) AS k", "'s' AS slot_name").repartition(5)
    got = sorted((r.shard, r.slot, r.k or -1) for r in sharding.shard_rows(df, ["k"], shards=6).collect())
    again = sorted((r.shard, r.slot, r.k or -1) for r in sharding.shard_rows(df.repartition(2), ["k"], shards=6).collect())
    assert got == again and len(got) == rows
    assert [g[:2] for g in got] == sorted((n % 6, n // 6) for n in range(rows))
    if rows == 1000:
        assert got != sorted((n % 6, n // 6, g[2]) for n, g in enumerate(sorted(got, key=lambda g: g[2])))


def test_mixing_meets_targets(spark):
    """The sizes are made up for the test: one source is far too small for its share, one has no name."""
    rng = np.random.default_rng(7)
    docs = [(i, [None, "a", "b", "c"][i % 4] if i > 20 else "tiny", int(rng.integers(0, 300))) for i in range(2000)]
    df = spark.createDataFrame(docs, "doc_id long, source string, size long")
    sizes = df.groupBy("source").agg({"size": "sum"}).toDF("source", "source_size")
    targets = mixing.capped_targets(sizes, [3, 1, 2], share=1.5)
    total = sum(d[2] for d in docs)
    rows = {r.source: r for r in targets.collect()}
    assert sum(r.target for r in rows.values()) == pytest.approx(1.5 * total)
    assert all(r.target <= 2 * r.source_size + 1e-6 for r in rows.values()) and rows["tiny"].target == 2 * rows["tiny"].source_size
    mixed = mixing.mix(df, targets, ["doc_id"]).collect()
    assert len(mixed) == len(docs) and {r.copies for r in mixed} <= {0, 1, 2}
    for source, row in rows.items():
        taken = sum(r.copies * r.size for r in mixed if r.source == source)
        assert taken == pytest.approx(row.target, abs=300)
    again = mixing.mix(df.repartition(7), targets, ["doc_id"]).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in mixed}
