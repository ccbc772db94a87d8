"""Per-file validation: the first check a delivered file fails, in the order
the job applies them, so a failing file can be set aside before anything is
written for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indimart.sources.manifest import file_format, header_row

# Reasons a file fails before reshaping, in the order they are checked.
PRE_RESHAPE_REASONS = [
    "unknown_service",
    "unsupported_format",
    "unreadable",
    "invalid_utf8",
    "missing_columns",
]
DECIMAL_OVERFLOW = "decimal_overflow"


def file_checks(
    files: DataFrame, undecodable: DataFrame, manifest: DataFrame, layouts: DataFrame
) -> DataFrame:
    """One row per delivered file with the first failed pre-reshape check.

    ``undecodable`` has the ``file_id`` of the files that were not valid UTF-8.

    Columns: ``file_id, service, arrival_rank, format, header_row, has_header,
    has_data, reason``; ``reason`` is null for files that reach reshaping.
    """
    fmt = file_format(F.col("path"))
    base = files.select(
        "file_id", "scan_error", fmt.alias("format"), header_row(fmt).alias("header_row")
    )
    bad_utf8 = undecodable.withColumn("_bad_utf8", F.lit(True))
    lay = layouts.select("file_id", "has_data", "ok", F.lit(True).alias("_has_header"))
    joined = (
        base.join(manifest.select("file_id", "service", "known", "arrival_rank"), "file_id")
        .join(bad_utf8, "file_id", "left")
        .join(lay, "file_id", "left")
    )
    has_data = F.coalesce(F.col("has_data"), F.lit(False))
    reason = (
        F.when(~F.col("known"), F.lit("unknown_service"))
        .when(F.col("format").isNull(), F.lit("unsupported_format"))
        .when(F.col("scan_error").isNotNull(), F.lit("unreadable"))
        .when((F.col("format") == "csv") & F.col("_bad_utf8").isNotNull(), F.lit("invalid_utf8"))
        .when(has_data & ~F.col("ok"), F.lit("missing_columns"))
    )
    return joined.select(
        "file_id",
        "service",
        "arrival_rank",
        "format",
        "header_row",
        F.coalesce(F.col("_has_header"), F.lit(False)).alias("has_header"),
        has_data.alias("has_data"),
        reason.alias("reason"),
    )


def empty_passthrough(checks: DataFrame, tidy: DataFrame) -> DataFrame:
    """Files that pass every pre-reshape check yet give no tidy rows, with why:
    ``no_rows`` (no header row), ``no_data_rows`` (header only) or
    ``no_indicator`` (no group and month has the headline indicator)."""
    produced = tidy.select("file_id").distinct()
    return (
        checks.where(F.col("reason").isNull())
        .join(produced, "file_id", "left_anti")
        .select(
            "file_id",
            F.when(~F.col("has_header"), F.lit("no_rows"))
            .when(~F.col("has_data"), F.lit("no_data_rows"))
            .otherwise(F.lit("no_indicator"))
            .alias("reason"),
        )
    )
