"""Fixed-point conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import types as T


def to_fixed_point(col: Column, dtype: T.DecimalType) -> Column:
    """Convert a number, or the text of one, to a fixed-point decimal, rounding half away from zero.

    Spark converts a double through its shortest decimal text, so ``1.00005``
    becomes ``1.0001`` and ``2.5`` becomes ``3`` at scale 0. A text keeps all its
    digits until it is rounded. Values that do not fit the precision, and
    infinities, become null.
    """
    return col.try_cast(dtype)
