import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestone.models import  frame
from lodestone.plans import models as m


@pytest.fixture(scope="module")
def data(spark, sf):
    df, features, target = m.model_data(spark, sf)
    pdf = df.toPandas()
    return pdf, features, target


def test_split_exact_and_partition_free(spark, sf, data):
    pdf, _, _ = data
    n = len(pdf)
    df, _, _ = m.model_data(spark, sf)
    a = frame.with_split(df).select("sample_id", "is_train")
    b = frame.with_split(df.repartition(5)).select("sample_id", "is_train")
    assert a.where("is_train").count() == math.floor(0.8 * n)
    assert sorted(a.collect()) == sorted(b.collect())


def test_minmax_and_standardise(spark, sf, data):
    _, features, _ = data
    mm = m.minmax_scale(spark, sf).toPandas()
    for c in features + ["Au_ppm"]:
        assert mm[c].min() >= 0 and mm[c].max() <= 1
    st = m.standardise(spark, sf).toPandas()
    for c in features:
        assert abs(st[c].mean()) < 1e-9
        assert st[c].std(ddof=0) == pytest.approx(1.0) or st[c].std(ddof=0) == 0


def test_kmeans_laws(spark, sf, data):
    pdf, features, _ = data
    fit = m.kmeans_fit(spark, sf, k=4).collect()
    assert sum(r["size"] for r in fit) == len(pdf)
    x = pdf[features].to_numpy()
    centres = np.array([r.centre for r in sorted(fit, key=lambda r: r.cluster)])
    assigned = m.kmeans_assign(spark, sf, k=4).toPandas()
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert (np.argmin(d, axis=1) == assigned["cluster"].to_numpy()).all()


@pytest.mark.parametrize("job", [m.forest_fit, m.adaboost_fit, m.boosting_fit])
def test_regressor_laws(spark, sf, data, job):
    pdf, _, target = data
    n = len(pdf)
    out = job(spark, sf).toPandas()
    assert len(out) == n - math.floor(0.8 * n)
    split = m.train_test_split(spark, sf).toPandas()
    assert set(out["sample_id"]) <= set(split.loc[~split["is_train"], "sample_id"])
    mae = (out["prediction"] - out["actual"]).abs().mean()
    train_ids = set(split.loc[split["is_train"], "sample_id"])
    train_mean = pdf.loc[pdf["sample_id"].isin(train_ids), target].mean()
    assert mae < (out["actual"] - train_mean).abs().mean()


def test_importance_and_consensus(spark, sf):
    rank = m.importance_ranking(spark, sf).toPandas()
    for _, g in rank.groupby("model"):
        assert g["importance"].sum() == pytest.approx(1.0)
        assert sorted(g["rank"]) == list(range(1, len(g) + 1))
    assert m.consensus_from(spark.createDataFrame(rank)).count() <= 10


def test_histogram_counts(spark, sf, data):
    pdf, _, _ = data
    hist = m.residual_histogram(spark, sf).toPandas()
    assert len(hist) == 10 and hist["count"].sum() == len(pdf) - math.floor(0.8 * len(pdf))


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,), (10.0,)], "r double")
    h = m.histogram(df, "r", 10).orderBy("bin").collect()
    # bins are half-open [lower, upper), so 1.0 falls in the second bin; the last bin keeps its upper edge
    assert [r["count"] for r in h] == [1, 1, 0, 0, 0, 0, 0, 0, 0, 2]
    values = np.random.default_rng(3).normal(size=500).round(3)
    got = m.histogram(spark.createDataFrame([(float(v),) for v in values] + [(None,)], "r double"), "r", 10)
    assert [r["count"] for r in got.orderBy("bin").collect()] == list(np.histogram(values, bins=10)[0])
    same = m.histogram(spark.createDataFrame([(3.0,)], "r double"), "r", 10).orderBy("bin").collect()
    assert same[0].lower == 2.5 and same[-1].upper == 3.5 and sum(r["count"] for r in same) == 1


def test_pca_matches_numpy(spark, sf, data):
    pdf, features, _ = data
    x = pdf[features].to_numpy(dtype=float)
    lo, hi = x.min(axis=0), x.max(axis=0)
    span = np.where(hi > lo, hi - lo, 1.0)
    xs = np.where(hi > lo, (x - lo) / span, 0.0)
    values = np.sort(np.linalg.eigvalsh(np.cov(xs, rowvar=False)))[::-1]
    fit = m.pca_fit(spark, sf).orderBy("component").toPandas()
    assert np.allclose(fit["explained_variance"], values, atol=1e-9)
    for v in fit["loadings"]:
        v = np.array(v)
        assert np.linalg.norm(v) == pytest.approx(1.0) and v[np.argmax(np.abs(v))] > 0
    ev = m.explained_variance(spark, sf).orderBy("component").toPandas()
    assert ev["cumulative"].iloc[-1] == pytest.approx(1.0)
    scores = np.stack(m.pca_scores(spark, sf).toPandas()["scores"].to_numpy())
    assert np.allclose(scores.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(scores.var(axis=0, ddof=1), values, atol=1e-8)


def naive_ward(points):
    clusters = {i: [i] for i in range(len(points))}
    steps, next_id = [], len(points)
    for step in range(1, len(points)):
        best = None
        for a in sorted(clusters):
            for b in sorted(clusters):
                if b <= a:
                    continue
                ca, cb = points[clusters[a]].mean(axis=0), points[clusters[b]].mean(axis=0)
                na, nb = len(clusters[a]), len(clusters[b])
                h = math.sqrt(2 * na * nb / (na + nb)) * np.linalg.norm(ca - cb)
                if best is None or h < best[0] - 1e-12:
                    best = (h, a, b)
        h, a, b = best
        clusters[next_id] = clusters.pop(a) + clusters.pop(b)
        steps.append((step, a, b, h, len(clusters[next_id])))
        next_id += 1
    return steps


def test_ward_columns_and_cut(spark, sf, data):
    _, features, _ = data
    steps = m.ward_columns(spark, sf).orderBy("step").collect()
    assert len(steps) == len(features) - 1
    assert all(a.height <= b.height + 1e-9 for a, b in zip(steps, steps[1:]))
    cut = m.dendrogram_cut(spark, sf).toPandas()
    assert sorted(cut["leaf_order"]) == list(range(len(features)))
    assert cut["group"].min() == 1


def test_network_and_score(spark, sf, data):
    hist = m.network_fit(spark, sf).orderBy("epoch").collect()
    assert [r.epoch for r in hist] == [0, 1, 2, 3, 4, 5]
    assert all(r.loss >= 0 and r.val_loss >= 0 for r in hist)
    scored = m.network_score(spark, sf)
    assert scored.count() == len(data[0])


def test_ward_rows_gives_every_row_a_group(spark, sf, data):
    assert m.ward_rows(spark, sf, leaves=20).count() == len(data[0])


def test_forest_score_and_slice(spark, sf, data):
    pdf, _, _ = data
    assert m.forest_score(spark, sf).count() == len(pdf)
    sl = m.cluster_slice(spark, sf, k=3).toPandas()
    assert len(sl) == len(pdf) and set(sl["cluster"]) <= {0, 1, 2}
    pva = m.predicted_vs_actual(spark, sf).toPandas()
    assert (pva["actual_min"] == pva["actual"].min()).all()
