"""Table access and the shared work folder.

Jobs that must write intermediate or output tables put them under the shared
folder the cluster names in ``spark.checkpoint.dir``. Where that is unset they
use a folder inside ``spark.sql.warehouse.dir``, which executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The folder for intermediate data, also made the session's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/work-files"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def save(table: DataFrame, purpose: str, *parts: str) -> DataFrame:
    """Write ``table`` to a new work folder and read it back, which cuts its lineage.

    Rows are stored apart by the columns ``parts``, so a filter on these skips the rest.
    """
    path = new_work_dir(table.sparkSession, purpose)
    table.write.partitionBy(*parts).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def read_if_written(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was written; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
