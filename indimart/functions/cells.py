"""Column expressions for reading report cells: missing-value tokens, lenient
numbers, month headers and header naming.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from indimart.spec import NULL_TOKENS

# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a point and digits), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Infinity in any case, optionally signed.
INFINITY_PATTERN = r"^[+-]?(inf|infinity)\z"
# A month header: four digits, a dash, then one or two digits.
PERIOD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}\z"


def null_tokens(col: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """The cell text, or null when the whole text is a missing-value token."""
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def parse_number(col: Column) -> Column:
    """Lenient number parse: the value of a plain decimal number or infinity,
    null for anything else (decimal commas, percent signs, words, null)."""
    return (
        F.when(col.rlike(NUMBER_PATTERN), col.try_cast("double"))
        .when(
            F.lower(col).rlike(INFINITY_PATTERN),
            F.when(col.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))),
        )
        .otherwise(F.lit(None).cast("double"))
    )


def is_period(name: Column) -> Column:
    """True when a header names a month (``2019-1`` or ``2019-01``)."""
    month = period_month(name)
    return F.coalesce(name.rlike(PERIOD_PATTERN) & month.between(1, 12), F.lit(False))


def period_year(name: Column) -> Column:
    return F.substring(name, 1, 4).try_cast("int")


def period_month(name: Column) -> Column:
    # get() yields null for names without a dash instead of failing.
    return F.get(F.split(name, "-"), 1).try_cast("int")


def header_names(header: Column) -> Column:
    """Column names for a header row, as spreadsheet readers assign them.

    A null or empty cell at position j is named ``Unnamed: j``; the k-th
    repeat of a name gets the suffix ``.k``.
    """

    def name_at(x: Column, i: Column) -> Column:
        repeats = F.size(F.filter(header, lambda y, j: (j < i) & (y == x)))
        return (
            F.when(x.isNull() | (x == ""), F.concat(F.lit("Unnamed: "), i.cast("string")))
            .when(repeats > 0, F.concat(x, F.lit("."), repeats.cast("string")))
            .otherwise(x)
        )

    return F.transform(header, name_at)
