"""Exact top-k search by inner product with a vector-approximation file.

Each component is also stored as one of 256 equal cells of its range. The cells bound every inner product from
above; exact vectors are read from the highest bound down, until the kth best result beats all bounds left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.llm.vectors import best, search_blocks, usable_vectors

CELLS = 256
READ_ROWS = 64
QUERIES_AT_ONCE = 64


def top_inner_products(df: DataFrame, is_query: str, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` highest integer inner products for the rows of ``df (vec_id, embedding)`` where ``is_query``.

    Components become ``floor(scale * x)``. Scores are exact while they stay below 2^53. A query's own row is no
    candidate, its copies are. Vectors with null or non-finite components take no part. Returns ``query_id``,
    ``rank``, ``vec_id`` and ``score`` (long), ties by smaller ``vec_id``; a query with fewer candidates gets all.
    """
    rows = usable_vectors(df).withColumn("vector", F.expr(f"transform(vector, x -> floor({int(scale)} * x))").cast("array<double>"))

    def build(vectors: np.ndarray) -> dict[str, np.ndarray]:
        low = vectors.min(axis=0)
        width = np.floor((vectors.max(axis=0) - low) / CELLS) + 1
        return {"vectors": vectors, "cells": (vectors - low) // width, "low": low, "width": width}

    def search(queries: np.ndarray, keys: np.ndarray, block: dict[str, np.ndarray]) -> Iterator[tuple]:
        ids, low, width = block["ids"], block["low"], block["width"]
        vectors, cells = block["vectors"].reshape(len(ids), -1), block["cells"].reshape(len(ids), -1).astype(float)
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            part = queries[start:start + QUERIES_AT_ONCE]
            # A component lies between low + cell * width and width - 1 above it; the upper end counts where q > 0.
            bounds = (part * width) @ cells.T + (part @ low + np.maximum(part, 0) @ (width - 1))[:, None]
            slack = np.abs(part) @ (width - 1)
            for q, (query, bound) in enumerate(zip(part, bounds), start):
                bound = np.where(block["keys"] == keys[q], -np.inf, bound)
                if len(bound) > k:  # k rows surely reach this score, so rows bounded below it are out
                    sure = np.partition(bound, len(bound) - k)[len(bound) - k] - slack[q - start]
                    near = np.flatnonzero(bound >= sure)
                else:
                    near = np.arange(len(bound))
                near = near[np.isfinite(bound[near])]
                near = near[np.argsort(-bound[near], kind="stable")]
                score, read = np.zeros(0), 0
                while read < len(near):
                    if read >= k and np.partition(score, read - k)[read - k] > bound[near[read]]:
                        break
                    score = np.append(score, vectors[near[read:read + READ_ROWS]] @ query)
                    read = len(score)
                top = best(score, ids[near[:read]], k)
                yield q, near[top], score[top]

    fields = {"vectors": "f8", "cells": "u1", "low": "f8", "width": "f8"}
    found = search_blocks(rows, rows.where(is_query), k, fields, build, search)
    return found.withColumn("score", F.col("score").cast("long"))
