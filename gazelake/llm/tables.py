"""Written intermediate tables, and hash identities of documents and lines.

``stored`` cuts the lineage: a lost executor costs a reread, not the work so far. A join
of two written tables also lets Spark split a key that holds many rows over several
tasks, which it can't do with the direct output of an aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazelake.session import written_once as stored

__all__ = ["hash_pair", "read_table", "stored"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def hash_pair(value: str | Column) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a value, 128 bits together."""
    value = F.col(value) if isinstance(value, str) else value
    return F.xxhash64(value), F.xxhash64(F.lit(1), value)
