"""A table kept as numbered versions under one folder.

Each publication writes a complete new version next to the old ones and only
then records it in the folder's version log; readers take the latest
recorded version. The previous version stays readable until the new one is
fully written, and a failed write never becomes current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indimart.storage import read_if_written


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame | None:
        return read_if_written(
            self.spark, f"{self.root}/_versions", "version long, published_at timestamp"
        )

    def current_version(self) -> int | None:
        log = self._log()
        return log and log.agg(F.max("version")).first()[0]

    def read(self, version: int | None = None) -> DataFrame:
        v = self.current_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        return self.spark.read.parquet(f"{self.root}/data/version={v}")

    def publish(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version, record it, and return its rows."""
        v = (self.current_version() or 0) + 1
        df.write.mode("overwrite").parquet(f"{self.root}/data/version={v}")
        entry = self.spark.range(1).select(
            F.lit(v).cast("long").alias("version"), F.current_timestamp().alias("published_at")
        )
        entry.write.mode("append").parquet(f"{self.root}/_versions")
        return self.read(v)
