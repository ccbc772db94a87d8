"""Publishing the variation report as a view of Spark's catalog.

The view is permanent: every session that shares the catalog reads it, and each
read computes the report from the facts present at that time. Registering it
again replaces it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from indimart.spec import REPORT_GROUPS, REPORT_MEASURE, REPORT_VIEW


def variation_view_sql(
    facts: str,
    months: str,
    groups: str,
    measure: str = REPORT_MEASURE,
    columns: Sequence[str] = REPORT_GROUPS,
) -> str:
    """Spark SQL of the peer-variation report; the first three name its tables.

    A table is named as SQL reads it: ``database.table``, or ``parquet.`path` ``.
    """
    peers = ", ".join(
        f"AVG(change) - MAX(change) FILTER (WHERE nome_grupo_economico = '{name}') AS `{name}`" for name in columns
    )
    return f"""
WITH collapsed AS (
    SELECT id_tempo, id_grupo_economico, SUM({measure}) AS total, COUNT({measure}) AS known
    FROM {facts} WHERE {measure} IS NOT NULL GROUP BY ALL
), level AS (
    SELECT data_completa, nome_grupo_economico, CAST(SUM(total) AS DOUBLE) / SUM(known) AS mean
    FROM collapsed JOIN {months} USING (id_tempo) JOIN {groups} USING (id_grupo_economico) GROUP BY ALL
), moved AS (
    SELECT *, try_divide(mean - LAG(mean) OVER history, LAG(mean) OVER history) * 100 AS change
    FROM level WINDOW history AS (PARTITION BY nome_grupo_economico ORDER BY data_completa)
)
SELECT data_completa AS mes, AVG(change) AS taxa_variacao_media, {peers}
FROM moved GROUP BY data_completa ORDER BY mes"""


def register_variation_view(spark: SparkSession, facts: str, months: str, groups: str, name: str = REPORT_VIEW) -> DataFrame:
    """Create or replace the permanent view ``name`` over three tables and return a read of it."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {variation_view_sql(facts, months, groups)}")
    return spark.table(name)
