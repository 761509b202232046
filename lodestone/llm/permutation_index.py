"""Approximate nearest neighbours by how vectors order a set of pivots.

Each vector is represented by its nearest pivots in order and posted, with its place in that order, in the
inverted file of each of them. A query reads the files of its own nearest pivots, which gives the footrule
distance between its order and that of every vector; the closest share is ranked again by exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.llm.vectors import best, search_blocks, usable_vectors


def choose_pivots(vectors: DataFrame, pivots: int) -> np.ndarray:
    """Up to ``pivots`` different vectors, those with the smallest hash of their content."""
    rows = vectors.select("vector", F.xxhash64("vector").alias("h")).orderBy("h").limit(8 * pivots).collect()
    found = list(dict.fromkeys(tuple(r["vector"]) for r in rows))[:pivots]
    return np.array(found, float) if found else np.zeros((0, 1))


def _nearest(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Numbers of the ``prefix`` pivots with the largest inner product, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :prefix]


def nearest_neighbours(df: DataFrame, is_query: str, k: int = 20, pivots: int = 256, prefix: int = 64,
                       rerank_share: float = 0.15, rerank_least: int = 1024) -> DataFrame:
    """The ``k`` nearest rows found, by inner product, for the rows of ``df (vec_id, embedding)`` where ``is_query``.

    The pivots are fitted on a sample of at most ``8 * pivots`` vectors; every vector is posted. Of each block
    of the table, a query ranks ``rerank_share`` exactly, at least ``rerank_least`` rows. A query's own row is no
    candidate, its copies are. Zero vectors and those with null or non-finite components take no part. Returns
    ``query_id``, ``rank``, ``vec_id`` and ``score``; a query with fewer candidates gets them all.
    """
    rows = usable_vectors(df, nonzero=True)
    centres = choose_pivots(rows, pivots)
    prefix = min(prefix, len(centres))

    def build(vectors: np.ndarray) -> dict[str, np.ndarray]:
        order = np.concatenate([_nearest(vectors[i:i + 4096], centres, prefix) for i in range(0, len(vectors), 4096)])
        by_pivot = np.argsort(order.ravel(), kind="stable")
        sizes = np.bincount(order.ravel(), minlength=len(centres))
        return {"vectors": vectors, "posted": by_pivot // prefix, "places": by_pivot % prefix,
                "starts": np.append(0, np.cumsum(sizes))}

    def search(queries: np.ndarray, keys: np.ndarray, block: dict[str, np.ndarray]) -> Iterator[tuple]:
        vectors, starts = block["vectors"].reshape(len(block["ids"]), -1), block["starts"]
        closeness = (prefix - block["places"]).astype(np.int32)
        share = max(rerank_least, int(rerank_share * len(vectors)))
        for q, order in enumerate(_nearest(queries, centres, prefix)):
            # The footrule distance is a constant less twice the sum of the smaller closeness to each shared pivot.
            shared = np.zeros(len(vectors), np.int32)
            for place, pivot in enumerate(order):
                file = slice(starts[pivot], starts[pivot + 1])
                shared[block["posted"][file]] += np.minimum(closeness[file], prefix - place)
            near = np.argpartition(-shared, share)[:share] if share < len(vectors) else np.arange(len(vectors))
            near = near[block["keys"][near] != keys[q]]
            score = (vectors[near] * queries[q]).sum(axis=1)
            top = best(score, block["ids"][near], k)
            yield q, near[top], score[top]

    fields = {"vectors": "f8", "posted": "i4", "places": "u1", "starts": "i8"}
    return search_blocks(rows, rows.where(is_query), k, fields, build, search)
