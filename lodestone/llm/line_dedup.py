"""Removal of lines that many documents share, keeping them in one document.

A line's key is the line without outer white space and with A-Z lower-cased. Key hashes are range-partitioned
and sorted by document, largest id first, so one pass over a partition sees the document that keeps the line
before all others. A key with very many documents spreads over several partitions; the few runs that touch a
partition's edge are settled afterwards. The result names no text: it is one compressed bitmap of kept lines
for each document that loses some.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from lodestone.llm.batches import encoded, text_slices
from lodestone.session import cut_lineage

BLANKS = b" \t\n\x0b\x0c\r"
NO_ID = -(1 << 63)
DROP, OPEN, WITNESS = 0, 1, 2

KEYS = "hi long, lo long, doc long, version long, lines array<int>"
ID = "coalesce(doc_id, -9223372036854775808L)"


def line_keys(text: bytes, least_chars: int) -> dict[bytes, list[int]]:
    """Positions of the lines of a text by the 128-bit hash of their key; shorter keys are left out."""
    found: dict[bytes, list[int]] = {}
    for at, line in enumerate(text.lower().split(b"\n")):
        key = line.strip(BLANKS)
        if len(key) >= least_chars and (key.isascii() or len(key.decode()) >= least_chars):
            found.setdefault(xxhash.xxh3_128_digest(key), []).append(at)
    return found


def _keyed(least_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch["text"]):
                part = batch.slice(start, stop - start)
                found = [line_keys(t, least_chars) for t in encoded(part["text"])]
                owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
                halves = np.frombuffer(b"".join(k for f in found for k in f), ">i8").astype(np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(halves[:, 0]), pa.array(halves[:, 1]), part["doc"].take(pa.array(owner)),
                     part["version"].take(pa.array(owner)),
                     pa.array([p for f in found for p in f.values()], pa.list_(pa.int32()))],
                    names=["hi", "lo", "doc", "version", "lines"])
    return run


def _decided(least_docs: int):
    """Stream over sorted keys: mark lines to drop, and what the partition alone cannot decide.

    DROP rows lose their lines. OPEN rows belong to a run that began before this partition or ended, still
    short of ``least_docs`` documents, at its end. WITNESS rows name the first documents of the last run, for
    the partition that goes on with it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = key = None
        docs: list[int] = []
        waiting: list[tuple] = []

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) if rows else [[]] * 6
            kinds = [pa.int64()] * 4 + [pa.list_(pa.int32()), pa.int32()]
            return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)],
                                              names=["hi", "lo", "doc", "version", "lines", "kind"])

        for batch in batches:
            out = []
            his, los, ids, versions = (batch[c].to_pylist() for c in ("hi", "lo", "doc", "version"))
            for at, (hi, lo, doc, version) in enumerate(zip(his, los, ids, versions)):
                if key != (hi, lo):
                    first = first or (hi, lo)
                    key, docs, waiting = (hi, lo), [], []
                if len(docs) < least_docs and doc not in docs:
                    docs.append(doc)
                if key == first:
                    out.append((hi, lo, doc, version, batch["lines"][at].as_py(), OPEN))
                elif len(docs) < least_docs:
                    waiting.append((hi, lo, doc, version, batch["lines"][at].as_py()))
                else:
                    out += [(*row, DROP) for row in waiting if row[2] != docs[0]]
                    waiting = []
                    if doc != docs[0]:
                        out.append((hi, lo, doc, version, batch["lines"][at].as_py(), DROP))
            yield table(out)
        if key and key != first:
            yield table([(*row, OPEN) for row in waiting] + [(*key, doc, 0, None, WITNESS) for doc in docs])
    return run


@F.arrow_udf(BinaryType())
def _packed(dropped: pa.Array) -> pa.Array:
    def pack(lines: list[int]) -> bytes:
        keep = np.ones(max(lines) // 8 * 8 + 8, bool)  # whole bytes, so that no padding reads as dropped
        keep[lines] = False
        return zlib.compress(np.packbits(keep).tobytes())
    return pa.array(map(pack, dropped.to_pylist()), pa.binary())


def keep_bitmaps(docs: DataFrame, least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """Which lines each document keeps, for the documents that lose any.

    ``docs`` holds ``doc_id`` and ``text``; other columns are ignored. Keys of at least ``least_chars`` code
    points found in at least ``least_docs`` documents stay only in the document with the largest id. Returns
    ``doc`` (the id; the smallest long for a null id), ``version`` (hash of the text, which tells rows that
    share an id apart), ``n_dropped`` and ``keep``: zlib-compressed bits, one per line, 1 for a kept line; lines
    past the last bit are kept. Null and empty texts have one empty line and lose nothing.
    """
    texts = docs.select(F.expr(ID).alias("doc"), F.xxhash64("text").alias("version"), "text")
    keys = cut_lineage(texts.mapInArrow(_keyed(least_chars), KEYS))
    order = ["hi", "lo", F.desc("doc"), "version"]
    ranged = keys.repartitionByRange(*order).sortWithinPartitions(*order)
    marked = cut_lineage(ranged.mapInArrow(_decided(least_docs), f"{KEYS}, kind int"))
    # At most two runs of each partition are open, so this table is no longer than twice the partition count.
    edges = (marked.where(F.col("kind") != DROP).groupBy("hi", "lo", "doc").agg(F.lit(1).alias("one"))
             .groupBy("hi", "lo").agg(F.max("doc").alias("keeper"), F.count("one").alias("docs"))
             .where(F.col("docs") >= least_docs))
    late = (marked.where(F.col("kind") == OPEN).join(F.broadcast(edges), ["hi", "lo"])
            .where(F.col("doc") != F.col("keeper")))
    columns = ["doc", "version", "lines"]
    dropped = marked.where(F.col("kind") == DROP).select(*columns).unionByName(late.select(*columns))
    return (dropped.groupBy("doc", "version").agg(F.array_distinct(F.flatten(F.collect_set("lines"))).alias("lines"))
            .select("doc", "version", F.size("lines").cast("long").alias("n_dropped"), _packed("lines").alias("keep")))


@F.arrow_udf(StringType())
def _kept_text(texts: pa.Array, keeps: pa.Array) -> pa.Array:
    def kept(text: str | None, keep: bytes | None) -> str | None:
        if keep is None:
            return None
        lines = text.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)]
        stay = np.ones(len(lines), bool)
        stay[:len(bits)] = bits
        return "\n".join(line for line, one in zip(lines, stay) if one)
    return pa.array((kept(*x) for x in zip(texts.to_pylist(), keeps.to_pylist())), pa.string())


def kept_text(text: Column, keep: Column) -> Column:
    """``text`` without the lines that the bitmap ``keep`` drops; all of it where ``keep`` is null."""
    return F.when(keep.isNull(), text).otherwise(_kept_text(F.when(keep.isNotNull(), text), keep))


def drop_shared_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """``docs`` with its shared lines gone from ``text``; every row and column stays.

    Adds nothing but the struct column ``dropped`` with ``n_lines`` (before dropping) and ``n_dropped``.
    """
    maps = keep_bitmaps(docs, least_chars, least_docs)
    rows = docs.select(F.struct("*").alias("row"), F.expr(ID).alias("doc"), F.xxhash64("text").alias("version"))
    joined = rows.join(maps, ["doc", "version"], "left")
    text = kept_text(F.col("row.text"), F.col("keep"))
    counts = F.struct(F.size(F.split(F.coalesce("row.text", F.lit("")), "\n", -1)).cast("long").alias("n_lines"),
                      F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"))
    kept = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return joined.select(*kept, counts.alias("dropped"))
