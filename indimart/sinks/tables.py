"""Writers for Parquet tables in a folder, and the star schema's DDL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_replace(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, replacing any earlier version whole, and
    return the rows read back from storage (lineage cut at the write)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path``; existing files are
    never rewritten."""
    df.write.mode("append").parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
