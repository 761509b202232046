"""Parquet tables of an assay data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ASSAY_TABLES = (
    "assay_readings", "sample_register", "hole_assays", "lab_lines",
    "sheet_cells", "crustal_abundance", "cleaning_log",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root`` (one Parquet file or folder per table)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
