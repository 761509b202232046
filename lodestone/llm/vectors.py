"""Search of many query vectors against a whole table of vectors, block by block.

The table is packed into blocks of rows with what the search method stores for them; every block of queries is
sent to every block of the table. No task holds more than one block of each, and each pair of blocks hands on
only the best hits of its queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestone.session import cut_lineage

BLOCK_ROWS = 16384
QUERY_ROWS = 1024

#: Of queries and of a packed block, the positions in their arrays of the best rows and the scores, by query.
Search = Callable[[np.ndarray, np.ndarray, dict[str, np.ndarray]], Iterator[tuple[int, np.ndarray, np.ndarray]]]


def usable_vectors(df: DataFrame, nonzero: bool = False) -> DataFrame:
    """``vec_id``, ``vector`` (doubles) and a row key of the rows of ``df (vec_id, embedding)`` that take part.

    Left out are rows without an id, vectors that are null, empty or hold null or non-finite components, with
    ``nonzero`` also zero vectors, and vectors whose length is not the most common one.
    """
    good = "size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    rows = df.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(f"vec_id IS NOT NULL AND {good}")
    if nonzero:
        rows = rows.where("exists(vector, x -> x != 0)")
    rows = cut_lineage(rows.withColumn("row_key", F.monotonically_increasing_id()))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common["n"] if common else 0))


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    flat = batch["vector"].flatten().to_numpy(zero_copy_only=False)
    return (batch["vec_id"].to_numpy(zero_copy_only=False), batch["row_key"].to_numpy(zero_copy_only=False),
            flat.reshape(len(batch), -1) if len(batch) else flat.reshape(0, 1))


def _packed(build: Callable[[np.ndarray], dict[str, np.ndarray]], fields: dict[str, str]):
    """Pack each partition into one record: ids, keys and the arrays that ``build`` makes of its vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_arrays(b) for b in batches if len(b)]
        if parts:
            ids, keys, vectors = map(np.concatenate, zip(*parts))
            made = {"ids": ids, "keys": keys, **build(vectors)}
            block = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [block, *(pa.array([np.ascontiguousarray(made[c], t).tobytes()], pa.binary()) for c, t in fields.items())],
                names=["block", *fields])
    return run


def search_blocks(index: DataFrame, queries: DataFrame, k: int, fields: dict[str, str],
                  build: Callable[[np.ndarray], dict[str, np.ndarray]], search: Search) -> DataFrame:
    """The ``k`` best rows of ``index`` for each row of ``queries``, both from ``usable_vectors``.

    ``build`` makes the arrays stored for a block, whose names and types ``fields`` gives; ``search`` finds the
    best rows of one block, its own row left out by key. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score`` (double), ties by smaller ``vec_id``.
    """
    fields = {"ids": "i8", "keys": "i8", **fields}
    blocks = max(1, -(-index.count() // BLOCK_ROWS))
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    binary = ", ".join(f"{c} binary" for c in fields)
    packed = index.repartition(blocks).mapInArrow(_packed(build, fields), f"block int, {binary}")
    asked = queries.repartition(groups).mapInArrow(
        _packed(lambda v: {"vectors": v}, {"ids": "i8", "keys": "i8", "vectors": "f8"}),
        "block int, ids binary, keys binary, vectors binary")
    asked = asked.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.struct(
        "ids", "keys", "vectors").alias("query"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = {c: np.frombuffer(batch[c][row].as_py(), t) for c, t in fields.items()}
                query = batch["query"][row].as_py()
                ids, keys = (np.frombuffer(query[c], "i8") for c in ("ids", "keys"))
                vectors = np.frombuffer(query["vectors"], "f8").reshape(len(ids), -1)
                found = list(search(vectors, keys, block))
                own = np.repeat([q for q, _, _ in found], [len(at) for _, at, _ in found]).astype(int)
                at = np.concatenate([np.zeros(0, int), *(at for _, at, _ in found)])
                score = np.concatenate([np.zeros(0), *(s for _, _, s in found)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[own]), pa.array(ids[own]), pa.array(block["ids"][at]), pa.array(score)],
                    names=["query_key", "query_id", "vec_id", "score"])

    hits = packed.join(asked, "block").select(*fields, "query").mapInArrow(
        run, "query_key long, query_id long, vec_id long, score double")
    order = Window.partitionBy("query_key").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties by smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))
