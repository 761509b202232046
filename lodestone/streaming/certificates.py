"""Streaming ingest of certificate files as they land in a folder, each file's readings appended once.

Each landed file is read whole (one row per file) and sits in a folder ``source_file=NAME``, the layout
Spark's partitioned writers produce, so its original name survives. A micro-batch splits its files into
lines and runs the batch certificate ingest on the files not seen before. Identity is the file's text
fingerprint, kept in a small index with one row per accepted file.

Every output of batch ``ID`` goes to folders named ``batch=ID`` and is overwritten when the batch is
replayed after a failure. The file source's checkpoint records which files were processed, so a
restarted query neither skips nor re-adds a file.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.session import path_exists
from lodestone.sources import certificates

READING_COLUMNS = ["source_file", "line_no", "position", "sample_id", "column_name", "unit", "qualifier", "value"]

LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def shared_listing(spark: SparkSession) -> Iterator[None]:
    """Let each task list many folders of a landing folder.

    Every certificate has a folder of its own. By default Spark starts a task for each, up to 10,000, and what a task
    reports besides its one file outweighs that file.
    """
    before = spark.conf.get(LISTING_CONF)
    spark.conf.set(LISTING_CONF, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_CONF, before)


def file_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .schema("value string, source_file string"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing)


def file_lines(files: DataFrame) -> DataFrame:
    """Whole files ``(source_file, value)`` as lines ``(source_file, line_no, line)``."""
    return files.select("source_file", F.posexplode(F.split("value", "\n", -1)).alias("line_no", "line")).select(
        "source_file", F.col("line_no").cast("int").alias("line_no"), "line")


def _seen_prints(spark: SparkSession, table_path: str, batch_id: int) -> DataFrame | None:
    path = f"{table_path}/files"
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("batch") < batch_id).select("h1", "h2", "n")


def ingest_batch(files: DataFrame, batch_id: int, table_path: str) -> None:
    """Ingest one micro-batch of landed files into ``table_path``; safe to replay."""
    spark = files.sparkSession
    lines = file_lines(files)
    prints = certificates.file_prints(lines)
    seen = _seen_prints(spark, table_path, batch_id)
    if seen is not None:
        prints = prints.join(seen, ["h1", "h2", "n"], "left_anti")
    accepted = prints.groupBy("h1", "h2", "n").agg(F.min("source_file").alias("source_file"))
    new_lines = lines.join(accepted.select("source_file"), "source_file", "left_semi")
    readings, quarantine, _ = certificates.ingest(new_lines)
    part = f"batch={batch_id}"
    readings.select(*READING_COLUMNS).write.mode("overwrite").parquet(f"{table_path}/readings/{part}")
    quarantine.write.mode("overwrite").parquet(f"{table_path}/quarantine/{part}")
    accepted.write.mode("overwrite").parquet(f"{table_path}/files/{part}")


def run_certificate_files(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                          files_per_batch: int | None = None) -> None:
    """Ingest every file now in ``landing``, resuming from ``checkpoint``."""
    with shared_listing(spark):
        query = (file_stream(spark, landing, files_per_batch).writeStream
                 .option("checkpointLocation", checkpoint)
                 .foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, table_path))
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()


def readings_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(f"{table_path}/readings").select(*READING_COLUMNS)


def quarantine_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(f"{table_path}/quarantine")
