"""The delivery manifest: which files arrived, for which service, in what
order, and which reader each one needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indimart.functions.sequence import number_rows
from indimart.spec import FORMAT_HEADER_ROW, SERVICES

ARRIVAL_ORDER = ["received_at", "file_id"]


def service_order(service: Column, services: Sequence[str] = SERVICES) -> Column:
    """1-based position of the code in the service catalog, null when unknown.
    Codes match exactly: case and spaces count."""
    pos = F.array_position(F.array(*[F.lit(s) for s in services]), service)
    return F.when(pos > 0, pos.cast("int"))


def file_format(path: Column) -> Column:
    """Reader for a path, from its lower-cased suffix; null when unsupported."""
    lower = F.lower(path)
    expr = None
    for fmt in FORMAT_HEADER_ROW:
        test = lower.endswith(f".{fmt}")
        expr = F.when(test, F.lit(fmt)) if expr is None else expr.when(test, F.lit(fmt))
    return expr


def header_row(fmt: Column) -> Column:
    """0-based row index of the header row for a format."""
    expr = None
    for f, row in FORMAT_HEADER_ROW.items():
        test = fmt == F.lit(f)
        expr = F.when(test, F.lit(row)) if expr is None else expr.when(test, F.lit(row))
    return expr


def source_manifest(files: DataFrame, services: Sequence[str] = SERVICES) -> DataFrame:
    """Each delivered file with its service checked against the catalog and its
    1-based arrival rank by (received_at, file_id)."""
    base = files.select(
        "file_id",
        "service",
        "path",
        "received_at",
        service_order(F.col("service"), services).alias("service_order"),
    )
    ranked = number_rows(base, ARRIVAL_ORDER, "arrival_rank")
    return ranked.select(
        "file_id",
        "service",
        "path",
        F.col("service_order").isNotNull().alias("known"),
        "service_order",
        "arrival_rank",
    )


def scan_by_format(files: DataFrame) -> DataFrame:
    """Reader choice per file and the error that stops it being read."""
    fmt = file_format(F.col("path"))
    return files.select(
        "file_id",
        fmt.alias("format"),
        header_row(fmt).alias("header_row"),
        F.when(fmt.isNull(), F.lit("unsupported_format"))
        .when(F.col("scan_error").isNotNull(), F.lit("unreadable"))
        .alias("error"),
    )
