"""CSV sink and reader that keep empty text and nulls apart.

Nulls are written as empty unquoted fields and empty strings as ``""``; reading back with the same
options returns the same rows and values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# A null marker that never occurs in data, so that only unquoted empty fields read as null.
NEVER = "\u0000"


def write_csv(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write ``df`` as CSV files with a header row, columns in ``df`` order."""
    (df.write.mode("errorifexists").option("header", True).option("compression", compression)
     .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_csv`` with a declared schema."""
    return spark.read.schema(schema).option("header", True).option("nullValue", NEVER).csv(path)
