"""Tidy metrics in the fact table's fixed-point types, rounded as written in the cells."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indimart.functions.numeric import to_fixed_point
from indimart.operators.reshape import TIDY_KEYS, first_values
from indimart.spec import METRIC_LABELS, METRIC_TYPES, METRICS


def _too_large(dtype: T.DecimalType) -> Column:
    """The smallest number that does not fit ``dtype``, in a type one digit wider."""
    return F.lit(10 ** (dtype.precision - dtype.scale)).cast(T.DecimalType(dtype.precision + 1, dtype.scale))


def pivot_decimals(cells: DataFrame) -> DataFrame:
    """The pivot of the month cells with each number rounded from its text.

    A number that does not fit its metric's type, or is infinite, stands as the smallest
    one that does not. So a value stays a plain 64-bit number in the aggregation.
    """
    taken = {}
    for dtype in dict.fromkeys(METRIC_TYPES.values()):
        own = [(label, metric) for label, metric in METRIC_LABELS if METRIC_TYPES[metric] == dtype]
        large = _too_large(dtype)
        rounded = F.coalesce(to_fixed_point(F.col("cell"), dtype).cast(T.DecimalType(dtype.precision + 1, dtype.scale)), large)
        name = f"_scale_{dtype.scale}"
        cells = cells.withColumn(name, F.when(F.col("variavel").isin([label for label, _ in own]), rounded))
        taken |= {metric: name for _, metric in own}
    return first_values(cells, taken)


def mark_overflow(tidy: DataFrame) -> DataFrame:
    """Tidy rows of ``pivot_decimals`` with metrics as ``decimal(10,4)`` (indices and
    rates) or ``decimal(15,0)`` (counts).

    ``overflow`` is true when a metric does not fit its type or is infinite; it is then
    null, and its file fails before anything is written.
    """
    lost = {m: F.coalesce(F.col(m) == _too_large(METRIC_TYPES[m]), F.lit(False)) for m in METRICS}
    return tidy.select(
        *TIDY_KEYS,
        *[F.when(~lost[m], F.col(m)).cast(METRIC_TYPES[m]).alias(m) for m in METRICS],
        reduce(lambda a, b: a | b, lost.values()).alias("overflow"),
    )
