"""Join-side choices for frames whose size is bounded by a known count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows of a per-file (or similarly small) frame that is
# broadcast to every task.
MAX_BROADCAST_ROWS = 200_000


def bounded_side(df: DataFrame, row_bound: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` -- at most ``row_bound`` rows -- as the small side of a join.

    Within the budget it is broadcast, so the large side is never shuffled
    nor (through an optimistic size estimate of compressed files) broadcast
    itself. Beyond it, the join is a shuffled hash join building on ``df``;
    adaptive execution then splits skewed partitions of the large side.
    """
    if row_bound <= max_rows:
        return F.broadcast(df)
    return df.hint("shuffle_hash")
