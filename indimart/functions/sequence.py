"""Gap-free numbering of rows in the order of a unique key, at any scale.

A window ``row_number() OVER (ORDER BY ...)`` without a partition moves every
row into one task. Here the rows are partitioned by ranges of the key and
sorted, and each is stored with its partition and its place there. A running
total of the partition sizes (one row per partition) gives each partition's
first number. As the places are stored, a task that runs again after an
executor is lost can't shift them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indimart.storage import save

# ``monotonically_increasing_id`` holds the place in the partition in its low bits.
_PLACE_BITS = 33


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "seq",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: consecutive numbers from ``start`` in ``order_by`` order.

    ``order_by`` must be a unique, non-null key of ``df``. The numbers don't
    depend on how ``df`` is partitioned, nor on ``partitions``, the number of key
    ranges, which Spark chooses by default. ``df`` is evaluated twice, once to
    sample the ranges; store it first when that is expensive.
    """
    ranges = df.repartitionByRange(*([partitions] if partitions else []), *order_by)
    row = F.monotonically_increasing_id()
    placed = save(
        ranges.sortWithinPartitions(*order_by).select(
            "*",
            F.shiftright(row, _PLACE_BITS).alias("_range"),
            row.bitwiseAND((1 << _PLACE_BITS) - 1).alias("_place"),
        ),
        "numbered",
    )
    sizes = placed.groupBy("_range").agg(F.count("*").alias("_size"))
    # One row per range, so this window's single partition stays small.
    before = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")
    return (
        placed.join(F.broadcast(sizes.select("_range", before.alias("_before"))), "_range")
        .withColumn(name, F.col("_before") + F.col("_place") + start)
        .drop("_range", "_place", "_before")
    )
