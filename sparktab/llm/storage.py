"""Intermediate tables written to the shared work folder.

Writing a table cuts lineage: an executor lost later costs only the tasks
that read it, and both sides of a later join are plain scans that adaptive
execution can split when a key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparktab.operators.joins import broadcast_if_small
from sparktab.session import scratch_path


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read one table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keys_to_drop(keys: DataFrame, name: str, most: int = 1_000_000) -> DataFrame:
    """Write a narrow table of keys; up to ``most`` of them are broadcast, so that rows are dropped without a shuffle."""
    keys = materialise(keys, name)
    return broadcast_if_small(keys, keys.count(), most)


def fresh_name(df: DataFrame, stem: str) -> str:
    """A column name that starts with ``stem`` and clashes with none of ``df``'s."""
    taken = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in taken:
        name = f"_{name}"
    return name
