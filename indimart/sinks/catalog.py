"""The star schema as tables of Spark's catalog, with descriptions.

Creates the database and the four tables if they do not exist, so it can run
before every load. Tables are Parquet; constraints that the catalog does not
enforce (keys, uniqueness, references) are checked by
``indimart.operators.facts.check_constraints`` before each write.

A mart's folders can be the tables' storage. The tables are then partitioned by
load batch, and a batch shows up in them once its partitions are registered:
those of the dimensions first, so that no reader meets a fact without its members.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from indimart.sinks.mart import BATCH, RETIRED, Mart
from indimart.spec import METRIC_LABELS, METRIC_TYPES

# Descriptions stored with the tables and columns.
TABLE_COMMENTS = {
    "dim_tempo": "Calendar months of the indicator reports, one member per month.",
    "dim_servico": "Telecom services the reports are published for.",
    "dim_grupo_economico": "Economic groups (providers) the indicators describe.",
    "fato_desempenho_atendimento": "Monthly customer-service indicators per service and economic group.",
}


def _ddl(database: str, table: str, columns: list[tuple[str, str, bool, str]], location: str | None, batches: bool) -> str:
    cols = ",\n  ".join(
        f"`{name}` {dtype}{' NOT NULL' if not nullable else ''} COMMENT '{comment}'"
        for name, dtype, nullable, comment in columns
    )
    loc = f"\nLOCATION '{location.rstrip('/')}/{table}'" if location else ""
    by_batch = f"\nPARTITIONED BY ({BATCH})" if batches else ""
    return (
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` (\n  {cols}\n) USING parquet"
        f"{by_batch}{loc}\nCOMMENT '{TABLE_COMMENTS[table]}'"
    )


def create_star_schema(
    spark: SparkSession, database: str = "ida_datamart", location: str | None = None, batches: bool = False
) -> None:
    """Create ``database`` and the star-schema tables if absent; with
    ``location`` the tables live under that folder, and with ``batches`` they
    are partitioned by load batch."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    metric_cols = [
        (column, METRIC_TYPES[column].simpleString(), True, label.replace("'", ""))
        for label, column in METRIC_LABELS
    ]
    tables = {
        "dim_tempo": [
            ("id_tempo", "bigint", False, "Surrogate key"),
            ("ano", "int", False, "Year"),
            ("mes", "int", False, "Month, 1 to 12"),
            ("data_completa", "date", False, "First day of the month; unique"),
        ],
        "dim_servico": [
            ("id_servico", "bigint", False, "Surrogate key"),
            ("nome_servico", "varchar(50)", False, "Service name; unique"),
        ],
        "dim_grupo_economico": [
            ("id_grupo_economico", "bigint", False, "Surrogate key"),
            ("nome_grupo_economico", "varchar(100)", False, "First spelling seen; unique"),
        ],
        "fato_desempenho_atendimento": [
            ("id_fato", "bigint", False, "Surrogate key, in load order"),
            ("id_tempo", "bigint", False, "Month (dim_tempo)"),
            ("id_servico", "bigint", False, "Service (dim_servico)"),
            ("id_grupo_economico", "bigint", False, "Economic group (dim_grupo_economico)"),
            *metric_cols,
        ],
    }
    for table, columns in tables.items():
        if batches:
            columns = [*columns, (BATCH, "bigint", True, "Load that brought the row")]
        spark.sql(_ddl(database, table, columns, location, batches))


def publish_mart(mart: Mart, database: str = "ida_datamart") -> None:
    """Make the committed batches of ``mart`` the content of the catalog's tables.

    Creates the database and the tables over the mart's folders if absent. Only
    batches that the tables don't show yet are registered, so publishing again
    changes nothing, and a publication that was interrupted is completed. A mart
    layered on other tables, or with retired deliveries, can't be published, as
    its rows are not those of its folders.
    """
    spark = mart.spark
    if mart.base() is not None or mart.exists(RETIRED):
        raise ValueError(f"the folders under {mart.root} don't hold exactly the mart's rows")
    create_star_schema(spark, database, mart.root, batches=True)
    for table in TABLE_COMMENTS:  # the facts come last
        name = f"`{database}`.`{table}`"
        shown = {int(r[0].partition("=")[2]) for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
        current = set(mart.written_batches(table))
        for change, batches in (("ADD IF NOT EXISTS", current - shown), ("DROP IF EXISTS", shown - current)):
            parts = [f"PARTITION ({BATCH} = {b})" for b in sorted(batches)]
            if parts:
                separator = " " if change.startswith("ADD") else ", "
                spark.sql(f"ALTER TABLE {name} {change} {separator.join(parts)}")
