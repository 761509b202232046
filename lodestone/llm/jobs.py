"""Jobs over the text tables: each takes ``(spark, root)``, reads what it needs from the folder ``root`` and
returns a DataFrame with one digest row per document, page or search hit."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm import (bpe, line_dedup, mixing, page_text, passages, permutation_index, quality, sharding, simhash,
                           toxicity, va_file)
from lodestone.session import cut_lineage
from lodestone.sources.tables import read_table

HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 5 = 0, false)"


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones and held out from the rest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.fit_labelled(docs, read_table(spark, root, "labels").where(f"NOT {HELD_OUT}"))
    scored = docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document before and after those shared by three documents or more go, with a digest."""
    kept = line_dedup.drop_shared_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "dropped.n_lines", "dropped.n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, max_distance=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shuffle all documents into 40 shards with row counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.shard_rows(docs, ["doc_id", "size", "text_crc32"], shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Copies of all documents that bring the sources to weights 3, 1, 2 in turn, at one and a half times the words."""
    docs = cut_lineage(read_table(spark, root, "documents").select("doc_id", "source", word_count().alias("size")))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = cut_lineage(mixing.capped_targets(sizes, weights=[3, 1, 2], share=1.5, most=2.0))
    mixed = mixing.mix(docs, targets, order=["doc_id"], most=2.0)
    taken = targets.withColumnRenamed("source", "of")
    return mixed.join(F.broadcast(taken), F.expr("source <=> of")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def tokenize_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them.

    ``vocabulary`` is the path of a byte-level BPE file; by default that of the folder in TOKENIZER_DIR.
    """
    known = bpe.Vocabulary.load(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = bpe.encode(read_table(spark, root, "documents").select("doc_id", "text"), known)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), known), 256).alias("decoded_sha256"))


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors found for every 20th one, by inner product."""
    return permutation_index.nearest_neighbours(read_table(spark, root, "embeddings"), "vec_id % 20 = 0", k=20)


def top_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The 10 highest integer inner products, exactly, for every 100th vector."""
    return va_file.top_inner_products(read_table(spark, root, "embeddings"), "vec_id % 100 = 0", k=10, scale=1024)


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", page_text.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def find_shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that documents share, also with some words changed."""
    return passages.shared_passages(read_table(spark, root, "documents"), least_words=50, similarity=0.8)


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document, and whether the quality rules keep it."""
    judged = quality.judge_quality(read_table(spark, root, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
