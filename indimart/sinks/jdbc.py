"""Delivery of a load's new members and facts to a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame

from indimart.spec import DIM_GROUP, DIM_SERVICE, DIM_TIME, FACT


def append_jdbc(
    url: str,
    new_members: dict[str, DataFrame],
    new_facts: DataFrame,
    properties: dict[str, str] | None = None,
    schema: str | None = None,
    batch_size: int = 10_000,
    partitions: int = 8,
) -> None:
    """Append new dimension members, then facts, through Spark's JDBC writer.

    Ids are written explicitly, as assigned by the load. Each table is one
    Spark write; partitions commit independently, so a failed write can
    leave part of a table delivered -- rerun the load's delivery after
    removing the batch's ids from the target.
    """
    props = {"batchsize": str(batch_size), **(properties or {})}
    prefix = f"{schema}." if schema else ""
    for table in (DIM_TIME, DIM_SERVICE, DIM_GROUP):
        if table in new_members:
            new_members[table].coalesce(partitions).write.jdbc(
                url, prefix + table, mode="append", properties=props
            )
    new_facts.repartition(partitions).write.jdbc(url, prefix + FACT, mode="append", properties=props)
