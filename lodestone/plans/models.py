"""Model jobs over the multi-element drill-hole frame: split, scaling, clustering, regressors, network,
decompositions and Ward trees. Gold (``Au_ppm``) is the target; the converted numeric analytes are the
features. Fitted models are saved under the job's output folder.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.models import clustering, decompose, frame, network, supervised
from lodestone.session import cut_lineage, output_dir, write_and_read
from lodestone.sources import drillholes
from lodestone.sources.drillholes import LABEL, q
from lodestone.sources.tables import read_table

MODELS = ("forest", "adaboost", "boosting")


def model_data(spark: SparkSession, root: str) -> tuple[DataFrame, list[str], str]:
    """``(frame, features, target)``: one row per drill-hole row with sample_id, gold and the features."""
    return drillholes.model_frame(read_table(spark, root, "hole_assays"))


def split_data(spark: SparkSession, root: str, data_split: float = 0.8, seed: int = 10):
    df, features, target = model_data(spark, root)
    return frame.with_split(df, data_split, seed), features, target


def train_test_split(spark: SparkSession, root: str, data_split: float = 0.8, seed: int = 10) -> DataFrame:
    """Every row with ``is_train``: exactly floor(n * data_split) training rows by a seeded shuffle."""
    split, _, _ = split_data(spark, root, data_split, seed)
    return split.select(LABEL, "is_train")


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Gold and every feature scaled to [0, 1] by their minimum and maximum over all rows."""
    df, features, target = model_data(spark, root)
    return frame.minmax_scale(df, [target, *features])


def standardise(spark: SparkSession, root: str) -> DataFrame:
    """Features as z-scores with the mean and population deviation of the rows given (here all rows)."""
    df, features, _ = model_data(spark, root)
    df = df.select(LABEL, *[q(c) for c in features])
    return frame.standardise(df, features, frame.standard_stats(df, features))


# --- k-means -----------------------------------------------------------------------------------------

def _kmeans(spark: SparkSession, root: str, k: int = 8):
    df, features, _ = model_data(spark, root)
    df = cut_lineage(df)
    model = clustering.fit_kmeans(df, features, k=k)
    model.write().overwrite().save(output_dir(spark, "kmeans") + "/model")
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    return df, features, centres


def kmeans_fit(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Cluster sizes and centres of a k-means fit on the unscaled features (best of three starts)."""
    df, features, centres = _kmeans(spark, root, k)
    assigned = clustering.assign(df, features, centres)
    return clustering.cluster_summary(assigned, features).select(
        F.col("cluster").cast("int"), F.col("size").cast("long"), "centre")


def kmeans_assign(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Every row's nearest fitted centre and its distance to it."""
    df, features, centres = _kmeans(spark, root, k)
    return clustering.assign(df, features, centres).select(LABEL, "cluster", "distance")


def cluster_slice(spark: SparkSession, root: str, col1: str = "Cu_ppm", col2: str = "As_ppm", k: int = 8) -> DataFrame:
    """Two analytes for every row with its cluster and that cluster's centre in those analytes."""
    df, features, centres = _kmeans(spark, root, k)
    if col1 not in features or col2 not in features:
        raise ValueError("both columns must be features")
    i, j = features.index(col1), features.index(col2)
    cx = F.array(*[F.lit(c[i]) for c in centres])
    cy = F.array(*[F.lit(c[j]) for c in centres])
    out = clustering.assign(df, features, centres)
    return out.select(LABEL, q(col1).alias("x"), q(col2).alias("y"), "cluster",
                      cx[F.col("cluster")].alias("centre_x"), cy[F.col("cluster")].alias("centre_y"))


# --- regressors --------------------------------------------------------------------------------------

def _fit(kind: str, train: DataFrame, features: list[str], target: str):
    if kind == "forest":
        return supervised.fit_forest(train, features, target)
    if kind == "boosting":
        return supervised.fit_boosting(train, features, target)
    if kind == "adaboost":
        return supervised.fit_adaboost(train, features, target)
    raise ValueError(kind)


def _save(model, path: str) -> None:
    if isinstance(model, supervised.TreeModel):
        model.save(path)
    else:
        model.write().overwrite().save(path)


def load_model(kind: str, path: str):
    """Load a saved gold model; a missing model is an error."""
    return PipelineModel.load(path) if kind == "boosting" else supervised.TreeModel.load(path)


def fit_and_test(spark: SparkSession, root: str, kind: str) -> tuple[DataFrame, object, DataFrame, list[str], str]:
    """Fit one model on the training rows; returns the test predictions, the model and the split frame."""
    split, features, target = split_data(spark, root)
    train = split.where("is_train")
    model = _fit(kind, train, features, target)
    path = output_dir(spark, f"{kind}_model")
    _save(model, path)
    test = model.transform(split.where(~F.col("is_train"))).select(
        LABEL, q(target).alias("actual"), F.col("prediction").cast("double"))
    return test, model, split, features, target


def forest_fit(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest test predictions with actual gold."""
    return fit_and_test(spark, root, "forest")[0]


def boosting_fit(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted tree test predictions with actual gold."""
    return fit_and_test(spark, root, "boosting")[0]


def adaboost_fit(spark: SparkSession, root: str) -> DataFrame:
    """AdaBoost.R2 test predictions with actual gold."""
    return fit_and_test(spark, root, "adaboost")[0]


def score_saved(spark: SparkSession, kind: str, path: str, df: DataFrame) -> DataFrame:
    """Predictions of a saved model for every row of ``df``."""
    return load_model(kind, path).transform(df).select(LABEL, F.col("prediction").cast("double"))


def forest_score(spark: SparkSession, root: str) -> DataFrame:
    """Every row scored by a saved random-forest gold model (fitted on the training rows)."""
    split, features, target = split_data(spark, root)
    model = supervised.fit_forest(split.where("is_train"), features, target)
    path = output_dir(spark, "forest_model")
    model.save(path)
    df, _, _ = model_data(spark, root)
    return score_saved(spark, "forest", path, df)


def predicted_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Forest test pairs of actual and predicted gold with the actual range for the identity line."""
    test = cut_lineage(forest_fit(spark, root))
    lo, hi = test.agg(F.min("actual"), F.max("actual")).first()
    return test.select(LABEL, "actual", "prediction", F.lit(lo).cast("double").alias("actual_min"),
                       F.lit(hi).cast("double").alias("actual_max"))


def residual_histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Forest test residuals (prediction - actual) in equal bins, the last one closed, empty bins kept."""
    test = cut_lineage(forest_fit(spark, root)).select((F.col("prediction") - F.col("actual")).alias("r"))
    return histogram(test, "r", bins)


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """``(bin, lower, upper, count)`` over ``bins`` equal bins from min to max; equal values widen by 0.5."""
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    spark = df.sparkSession
    if lo is None:
        lo, hi = -0.5, 0.5
    elif lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    edges = [(i + 1, lo + i * width, lo + (i + 1) * width if i < bins - 1 else hi) for i in range(bins)]
    index = F.least(F.floor((F.col(column) - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = df.where(F.col(column).isNotNull()).groupBy(index.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    table = spark.createDataFrame(edges, "bin int, lower double, upper double")
    return table.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def fit_all_models(spark: SparkSession, root: str):
    """The split frame (written once) and the forest, AdaBoost and boosting gold models fitted on it."""
    split, features, target = split_data(spark, root)
    split = cut_lineage(split)
    train = split.where("is_train")
    fitted = {}
    for kind in MODELS:
        fitted[kind] = _fit(kind, train, features, target)
        _save(fitted[kind], output_dir(spark, f"{kind}_model"))
    return split, fitted, features, target


def ranking_of(spark: SparkSession, fitted: dict, features: list[str], order: str = "descending") -> DataFrame:
    rows = []
    for kind, model in fitted.items():
        imp = supervised.importances(model)
        pairs = list(zip(features, imp))
        if order == "descending":
            ranked = sorted(pairs, key=lambda t: (-t[1], t[0]))
        elif order == "ascending":
            ranked = sorted(pairs, key=lambda t: (t[1], t[0]))
        elif order == "input":
            ranked = pairs
        else:
            raise ValueError("order must be 'descending', 'ascending' or 'input'")
        rows += [(kind, f, float(v), r + 1) for r, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def importance_ranking(spark: SparkSession, root: str, order: str = "descending") -> DataFrame:
    """Feature importances and ranks of the forest, AdaBoost and boosting gold models."""
    _, fitted, features, _ = fit_all_models(spark, root)
    return ranking_of(spark, fitted, features, order)


def consensus_from(ranking: DataFrame, top_n: int = 10) -> DataFrame:
    """Features ranked within the top ``top_n`` by every model, sorted by name; all three must be present."""
    models = {r.model for r in ranking.select("model").distinct().collect()}
    if not set(MODELS) <= models:
        raise ValueError("consensus needs the forest, AdaBoost and boosting models")
    top = ranking.where(F.col("rank") <= top_n)
    out = None
    for kind in MODELS:
        part = top.where(F.col("model") == kind).select("feature")
        out = part if out is None else out.intersect(part)
    return out.orderBy("feature")


def consensus_features(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    """Features that all three gold models rank among their top n."""
    return consensus_from(importance_ranking(spark, root), top_n)


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Test errors of the three gold models on one split against predicting the training mean."""
    split, fitted, _, target = fit_all_models(spark, root)
    return comparison_of(spark, split, fitted, target)


def comparison_of(spark: SparkSession, split: DataFrame, fitted: dict, target: str) -> DataFrame:
    """Test mean absolute error of each fitted model and of predicting the training mean."""
    train = split.where("is_train")
    test = split.where(~F.col("is_train"))
    mean = train.agg(F.avg(q(target))).first()[0]
    n_train, n_test = train.count(), test.count()
    baseline = test.agg(F.avg(F.abs(q(target) - F.lit(mean)))).first()[0]
    rows = []
    for kind, model in fitted.items():
        mae = model.transform(test).agg(F.avg(F.abs(F.col("prediction") - q(target)))).first()[0]
        rows.append((kind, n_train, n_test, mae, baseline))
    return spark.createDataFrame(rows, "model string, n_train long, n_test long, mae_test double, mae_baseline double")


# --- dense network -----------------------------------------------------------------------------------

def _network(spark: SparkSession, root: str, epochs: int = 5, seed: int = 10):
    split, features, target = split_data(spark, root)
    split = cut_lineage(split)
    train = split.where("is_train")
    stats = frame.standard_stats(train, features)
    scaled = frame.standardise(split, features, stats)
    validate = (F.abs(F.xxhash64(F.lit(seed + 1), *[q(c) for c in split.columns])) % 4) == 0
    fit_rows = scaled.where(F.col("is_train") & ~validate)
    val_rows = scaled.where(F.col("is_train") & validate)
    flat, history = network.train(fit_rows, val_rows, features, target, epochs, seed)
    test_mae = network.mean_abs_error(network.as_xy(scaled.where(~F.col("is_train")), features, target),
                                      flat, len(features))
    path = output_dir(spark, "network")
    saved = spark.createDataFrame(
        [(features, flat.tolist(), [stats[c][0] for c in features], [stats[c][1] for c in features])],
        "features array<string>, weights array<double>, means array<double>, stds array<double>")
    write_and_read(saved, f"{path}/model")
    history_df = spark.createDataFrame([(e, float(a), float(b)) for e, a, b in history] + [(0, test_mae, test_mae)],
                                       "epoch int, loss double, val_loss double")
    write_and_read(history_df, f"{path}/history")
    return path, history_df, target


def network_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per-epoch training and validation mean absolute error, and the test error as epoch 0."""
    return _network(spark, root)[1]


def load_network(spark: SparkSession, path: str):
    row = spark.read.parquet(f"{path}/model").first()
    if row is None:
        raise FileNotFoundError(f"no network saved under {path}")
    stats = {c: (m, s) for c, m, s in zip(row.features, row.means, row.stds)}
    return list(row.features), np.asarray(row.weights), stats


def network_score(spark: SparkSession, root: str) -> DataFrame:
    """Every row scored by the saved network with its absolute error."""
    path, _, target = _network(spark, root)
    features, flat, stats = load_network(spark, path)
    df, _, _ = model_data(spark, root)
    scaled = frame.standardise(df, features, stats)
    scored = network.score(scaled, flat, features, [LABEL, target])
    return scored.select(LABEL, q(target).alias("actual"), "prediction",
                         F.abs(F.col("prediction") - q(target)).alias("abs_error"))


# --- decompositions and Ward -------------------------------------------------------------------------

def _scaled_features(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    df, features, _ = model_data(spark, root)
    scaled = frame.minmax_scale(df.select(LABEL, *[q(c) for c in features]), features)
    return cut_lineage(scaled), features


def _pca(spark: SparkSession, root: str, n_components=None):
    scaled, features = _scaled_features(spark, root)
    means, cov, _ = decompose.covariance(scaled, features)
    values, ratios, loadings = decompose.pca(cov, n_components)
    return scaled, features, means, values, ratios, loadings


def pca_fit(spark: SparkSession, root: str, n_components=None) -> DataFrame:
    """Components of the min-max scaled features: eigenvalue, variance ratio and unit loadings."""
    _, _, _, values, ratios, loadings = _pca(spark, root, n_components)
    rows = [(i + 1, float(v), float(r), [float(x) for x in vec]) for i, (v, r, vec) in enumerate(zip(values, ratios, loadings))]
    return spark.createDataFrame(rows, "component int, explained_variance double, variance_ratio double, "
                                       "loadings array<double>")


def explained_variance(spark: SparkSession, root: str) -> DataFrame:
    """Variance share of each component and its running total (scree and cumulative chart data)."""
    fit = pca_fit(spark, root)
    running = Window.orderBy("component").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return fit.select("component", "variance_ratio", F.sum("variance_ratio").over(running).alias("cumulative"))


def pca_scores(spark: SparkSession, root: str, n_components=None) -> DataFrame:
    """Every row projected on the components (centred scaled features); the scores table is saved."""
    scaled, features, means, _, _, loadings = _pca(spark, root, n_components)
    scores = decompose.project(scaled, features, means, loadings, [LABEL])
    return write_and_read(scores, output_dir(spark, "pca_scores") + "/scores")


def factor_scores(spark: SparkSession, root: str, n_factors: int | None = None) -> DataFrame:
    """Maximum-likelihood factor scores of every row from the min-max scaled features."""
    scaled, features = _scaled_features(spark, root)
    means, cov, n = decompose.covariance(scaled, features)
    model = decompose.fit_factors(cov * (n - 1) / max(n, 1), n_factors)
    return decompose.project(scaled, features, means, model.regression, [LABEL])


def _ward_columns(spark: SparkSession, root: str):
    scaled, features = _scaled_features(spark, root)
    g, _ = clustering.gram(scaled, features)
    return clustering.ward_from_gram(g), features


def ward_columns(spark: SparkSession, root: str) -> DataFrame:
    """Ward merge steps over the scaled feature columns (leaves are features in order)."""
    steps, _ = _ward_columns(spark, root)
    return spark.createDataFrame([(s, a, b, float(h), int(n)) for s, a, b, h, n in steps],
                                 "step int, left int, right int, height double, size int")


def dendrogram_cut(spark: SparkSession, root: str, ratio: float = 0.7) -> DataFrame:
    """Leaf order of the feature columns in the Ward tree and their groups below ratio x top height."""
    steps, features = _ward_columns(spark, root)
    order, groups = clustering.leaf_order_and_cut(steps, len(features), ratio)
    position = {leaf: i for i, leaf in enumerate(order)}
    return spark.createDataFrame([(features[i], position[i], groups[i]) for i in range(len(features))],
                                 "column_name string, leaf_order int, group int")


def ward_rows(spark: SparkSession, root: str, leaves: int = 200, ratio: float = 0.7) -> DataFrame:
    """Ward clustering of samples: k-means micro-clusters, a size-weighted Ward tree over their centres,
    and every row labelled with its micro-cluster and its group below ratio x top height."""
    scaled, features = _scaled_features(spark, root)
    return clustering.ward_groups(scaled, features, leaves, ratio).select(LABEL, "micro_cluster", "group")
