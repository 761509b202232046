"""A small dense regression network trained data-parallel: each partition runs mini-batch Adam on its own
rows from the same starting weights, and the driver averages the resulting weights by row count after
every epoch (federated averaging, McMahan et al., 2017). Only the weights (about 12,000 numbers) travel;
rows never leave their partitions. Scoring is an Arrow-batched forward pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.sources.drillholes import q

LAYERS = (64, 128)
LEARNING_RATE = 0.001
BATCH = 32


def init_params(n_in: int, seed: int = 10) -> list[np.ndarray]:
    """Glorot-uniform weights and zero biases for ReLU layers ``LAYERS`` and one linear output."""
    rng = np.random.default_rng(seed)
    sizes = [n_in, *LAYERS, 1]
    params = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        limit = np.sqrt(6.0 / (a + b))
        params += [rng.uniform(-limit, limit, size=(a, b)), np.zeros(b)]
    return params


def forward(params: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    acts = [x]
    h = x
    for i in range(0, len(params) - 2, 2):
        h = np.maximum(h @ params[i] + params[i + 1], 0.0)
        acts.append(h)
    return (h @ params[-2] + params[-1])[:, 0], acts


def gradients(params: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradient of the mean absolute error of one batch."""
    pred, acts = forward(params, x)
    delta = (np.sign(pred - y) / len(y))[:, None]
    grads = [None] * len(params)
    for layer in range(len(params) // 2 - 1, -1, -1):
        w = params[2 * layer]
        grads[2 * layer] = acts[layer].T @ delta
        grads[2 * layer + 1] = delta.sum(axis=0)
        if layer > 0:
            delta = (delta @ w.T) * (acts[layer] > 0)
    return grads


def flatten(params: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([p.ravel() for p in params])


def unflatten(flat: np.ndarray, n_in: int) -> list[np.ndarray]:
    sizes = [n_in, *LAYERS, 1]
    out, pos = [], 0
    for a, b in zip(sizes[:-1], sizes[1:]):
        out.append(flat[pos:pos + a * b].reshape(a, b))
        pos += a * b
        out.append(flat[pos:pos + b])
        pos += b
    return out


def _local_epoch(flat: np.ndarray, n_in: int, seed: int):
    """mapInPandas function: one epoch of Adam over this partition's rows from the shared weights.

    Rows are shuffled within each Arrow batch as it arrives, so only one batch is held at a time.
    """
    def run(batches):
        params = unflatten(flat.copy(), n_in)
        m = [np.zeros_like(p) for p in params]
        v = [np.zeros_like(p) for p in params]
        rng = np.random.default_rng(seed)
        rows = t = 0
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["x"].to_numpy()).astype(float)
            y = pdf["y"].to_numpy(dtype=float)
            rows += len(y)
            order = rng.permutation(len(y))
            for start in range(0, len(y), BATCH):
                idx = order[start:start + BATCH]
                t += 1
                for i, g in enumerate(gradients(params, x[idx], y[idx])):
                    m[i] = 0.9 * m[i] + 0.1 * g
                    v[i] = 0.999 * v[i] + 0.001 * g * g
                    mh = m[i] / (1 - 0.9 ** t)
                    vh = v[i] / (1 - 0.999 ** t)
                    params[i] = params[i] - LEARNING_RATE * mh / (np.sqrt(vh) + 1e-7)
        if rows:
            yield pd.DataFrame({"n": [rows], "w": [flatten(params).tolist()]})
    return run


def _abs_errors(flat: np.ndarray, n_in: int):
    def run(batches):
        params = unflatten(flat, n_in)
        for pdf in batches:
            x = np.stack(pdf["x"].to_numpy()).astype(float) if len(pdf) else np.zeros((0, n_in))
            pred, _ = forward(params, x)
            yield pd.DataFrame({"n": [len(pdf)], "e": [float(np.abs(pred - pdf["y"].to_numpy(dtype=float)).sum())]})
    return run


def as_xy(df: DataFrame, features: list[str], target: str) -> DataFrame:
    return df.select(F.array(*[q(c).cast("double") for c in features]).alias("x"), q(target).cast("double").alias("y"))


def mean_abs_error(xy: DataFrame, flat: np.ndarray, n_in: int) -> float | None:
    row = xy.mapInPandas(_abs_errors(flat, n_in), "n long, e double").agg(F.sum("n"), F.sum("e")).first()
    return row[1] / row[0] if row[0] else None


def train(fit: DataFrame, val: DataFrame, features: list[str], target: str, epochs: int = 5,
          seed: int = 10) -> tuple[np.ndarray, list[tuple[int, float, float]]]:
    """Train on ``fit`` rows (already standardised); returns the weights and ``(epoch, loss, val_loss)``."""
    n_in = len(features)
    flat = flatten(init_params(n_in, seed))
    fit_xy = as_xy(fit, features, target).cache()
    val_xy = as_xy(val, features, target).cache()
    history = []
    try:
        for epoch in range(1, epochs + 1):
            parts = fit_xy.mapInPandas(_local_epoch(flat, n_in, seed + epoch), "n long, w array<double>")
            summed = parts.select("n", F.posexplode("w").alias("pos", "v")).groupBy("pos").agg(
                F.sum(F.col("v") * F.col("n")).alias("v"), F.sum("n").alias("n")).collect()
            new = np.zeros_like(flat)
            for r in summed:
                new[r.pos] = r.v / r.n if r.n else flat[r.pos]
            if summed:
                flat = new
            history.append((epoch, mean_abs_error(fit_xy, flat, n_in), mean_abs_error(val_xy, flat, n_in)))
    finally:
        fit_xy.unpersist()
        val_xy.unpersist()
    return flat, history


def score(df: DataFrame, flat: np.ndarray, features: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns and ``prediction`` for every row (features already standardised)."""
    n_in = len(features)
    params = unflatten(np.asarray(flat, dtype=float), n_in)

    def run(batches):
        for pdf in batches:
            x = pdf[[f"__x{i}" for i in range(n_in)]].to_numpy(dtype=float)
            pred, _ = forward(params, x)
            out = pdf[keep].copy()
            out["prediction"] = pred
            yield out

    prepared = df.select(*[q(c) for c in keep], *[q(c).cast("double").alias(f"__x{i}") for i, c in enumerate(features)])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in prepared.schema.fields if f.name in keep)
    return prepared.mapInPandas(run, f"{schema}, prediction double")
