"""Publishing and maintenance jobs over a folder of star-schema tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indimart.operators import facts as fact_ops
from indimart.operators import report
from indimart.sinks.versions import VersionedTable
from indimart.sinks.views import register_variation_view as register_view
from indimart.spec import DIM_GROUP, DIM_TIME, FACT
from indimart.storage import new_work_dir, read_table, shared_root


def _table(tables_dir: str, name: str) -> str:
    return f"parquet.`{tables_dir.rstrip('/')}/{name}.parquet`"


def register_variation_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create or replace the report view over the folder's star tables and
    read it back."""
    return register_view(spark, *[_table(tables_dir, name) for name in (FACT, DIM_TIME, DIM_GROUP)])


def materialize_variation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the report as a table (replacing any earlier one) and read the
    stored rows back, ordered by month."""
    facts = read_table(spark, tables_dir, FACT)
    rows = report.variation_report(
        facts, read_table(spark, tables_dir, DIM_TIME), read_table(spark, tables_dir, DIM_GROUP)
    )
    table = VersionedTable(spark, f"{shared_root(spark)}/published/variation_report")
    return table.publish(rows).orderBy("mes")


def duplicate_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of facts equal in everything but the fact id."""
    return fact_ops.duplicate_facts(read_table(spark, tables_dir, FACT))


def dedupe_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table without rerun copies, published as a new version."""
    table = VersionedTable(spark, new_work_dir(spark, "facts"))
    return table.publish(fact_ops.dedupe_facts(read_table(spark, tables_dir, FACT)))
