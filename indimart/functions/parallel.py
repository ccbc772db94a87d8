"""Spreading small inputs over the available cores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` over the session's default
    parallelism when its scan yields fewer partitions than that.

    A large input already arrives in many splits and is returned unchanged,
    so no shuffle is added; a small file with one row group would otherwise
    put every row of the following per-row work into a single task.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys)
