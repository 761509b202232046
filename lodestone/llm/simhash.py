"""Near-duplicate documents by SimHash fingerprints, found through anchors of a covering code.

A fingerprint is cut into parts, so that two linked ones differ by one bit at most in some part. The anchors of
a part are the words of a Hamming code: every value lies within one bit of exactly one anchor, its home. Each
fingerprint is posted to its home and to every anchor it could share with a value one bit away; linked
fingerprints then meet at an anchor, where they are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.llm.batches import encoded, text_slices
from lodestone.llm.components import connected_components
from lodestone.session import cut_lineage

SEED = 42
BITS = 64
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """A bit is set where it is set in over half the shingle hashes; a text without words gives zero."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], np.uint64)
    else:
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], np.uint64)
    lanes = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = (np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """64-bit SimHash, as a long, of a text's word shingles; null counts as empty."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for a, b in text_slices(texts) for t in encoded(texts[a:b])],
                        pa.int64())

    return prints(F.coalesce(text, F.lit("")))


def home_anchor(values: np.ndarray, width: int) -> np.ndarray:
    """The nearest anchor of each value of ``width`` bits.

    The longest Hamming code that fits covers the low bits; the bits above it belong to the anchor as they are.
    """
    checks = (width + 1).bit_length() - 1
    places = np.arange(1, 1 << checks, dtype=np.uint64)
    syndrome = np.zeros_like(values)
    for j in range(checks):
        mask = np.bitwise_or.reduce(np.uint64(1) << (places[(places >> np.uint64(j)) & np.uint64(1) == 1] - np.uint64(1)))
        syndrome |= (np.bitwise_count(values & mask) & 1).astype(np.uint64) << np.uint64(j)
    flip = np.where(syndrome > 0, np.uint64(1) << (np.maximum(syndrome, 1) - np.uint64(1)), 0).astype(np.uint64)
    return values ^ flip


def _posted(max_distance: int, visits: bool):
    """Anchors of each fingerprint: its homes, or with ``visits`` the homes of all values one bit away too."""
    parts = max_distance // 2 + 1  # one of so many parts differs by one bit at most
    edges = [BITS * p // parts for p in range(parts + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy(zero_copy_only=False)
            for part, (low, high) in enumerate(zip(edges, edges[1:])):
                width = high - low
                mask = np.uint64((1 << width) - 1)
                values = (prints.view(np.uint64) >> np.uint64(low)) & mask
                if visits:
                    flips = np.append(np.uint64(0), np.uint64(1) << np.arange(width, dtype=np.uint64))
                    anchors = np.sort(home_anchor(values[:, None] ^ flips, width), axis=1)
                    fresh = np.append(np.ones((len(values), 1), bool), anchors[:, 1:] != anchors[:, :-1], axis=1)
                    owner, anchors = np.nonzero(fresh)[0], anchors[fresh]
                else:
                    owner, anchors = np.arange(len(values)), home_anchor(values, width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(owner), part, np.int32)), pa.array(anchors.view(np.int64)),
                     pa.array(prints[owner])], names=["part", "anchor", "fingerprint"])
    return run


def fingerprint_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of the distinct values in ``prints (fingerprint)`` that differ by few bits."""
    schema = "part int, anchor long, fingerprint long"
    homes = prints.mapInArrow(_posted(max_distance, visits=False), schema).withColumnRenamed("fingerprint", "a")
    guests = prints.mapInArrow(_posted(max_distance, visits=True), schema).withColumnRenamed("fingerprint", "b")
    near = F.expr(f"a < b AND bit_count(a ^ b) <= {int(max_distance)}")
    return homes.join(guests, ["part", "anchor"]).where(near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others, at ``max_distance`` bits or fewer.

    ``docs`` holds ``doc_id`` and ``text``; other columns are ignored. Returns a row per document: ``doc_id``,
    ``version`` (hash of the text, which tells rows that share an id apart), ``fingerprint`` (long), ``group``
    (the smallest fingerprint of the group) and ``component_id``, the smallest ``doc_id`` of the group. Copies of
    a text share a fingerprint and are folded into one before any comparison. Texts without words have
    fingerprint zero. A group without any id has a null ``component_id``. The joins are merges, as tables with a row per
    fingerprint would fill the driver's memory if they were broadcast.
    """
    prints = cut_lineage(docs.select("doc_id", F.xxhash64("text").alias("version"),
                                     simhash(F.col("text"), shingle_words).alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    rooted = (distinct.join(roots.hint("merge"), distinct.fingerprint == roots.node, "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("group")))
    first = rooted.groupBy("group").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(first.hint("merge"), "group").select("fingerprint", "group", "component_id")
    return prints.join(groups.hint("merge"), "fingerprint").select("doc_id", "version", "fingerprint", "group", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of every group of near-duplicates: that with the smallest id, null last."""
    ids = [F.col("doc_id").isNull().alias("none"), F.col("doc_id"), F.col("version")]
    kept = (near_duplicates(docs, shingle_words, max_distance).groupBy("group").agg(F.min(F.struct(*ids)).alias("first"))
            .select(F.col("first.doc_id").alias("id"), F.col("first.version").alias("version")))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"))
    found = rows.alias("r").join(kept.alias("k").hint("merge"), F.expr("r.id <=> k.id AND r.version = k.version"), "left_semi")
    rest = F.to_json(F.col("row").dropFields("text"))  # tells rows of one id and text apart
    return found.groupBy("id", "version").agg(F.min_by("row", rest).alias("row")).select("row.*")
