"""Wide report rows to tidy monthly metrics.

Pipeline: per-file layouts (``indimart.sources.scan.file_layouts``) ->
month cells (one row per data row and month column) -> first non-null value
per (file, month, group, label) -> one tidy row per (file, month, group) with
the twelve metrics.

Repeated rows of one group and label are resolved by the cell order a
spreadsheet reader would see -- header position first, then row -- packed
into one ``long`` so that the pivot is a hash aggregation with map-side
partial results, never a sort of a hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indimart.functions.cells import null_tokens, parse_number
from indimart.functions.joins import bounded_side
from indimart.sources.scan import data_rows
from indimart.spec import HEADER_RENAMES, HEADLINE_METRIC, METRIC_LABELS, NULL_TOKENS

TIDY_KEYS = ["file_id", "ano", "mes", "grupo_economico"]


def header_cells(layouts: DataFrame) -> DataFrame:
    """One row per (file, header position): ``file_id, position, column_name``."""
    return layouts.select("file_id", F.posexplode("names").alias("position", "column_name"))


def rename_headers(layouts: DataFrame, renames: dict[str, str] = HEADER_RENAMES) -> DataFrame:
    """Each header name beside its internal name; only exact matches of the
    two identifying names are renamed."""
    cells = header_cells(layouts)
    renamed = F.col("column_name")
    for original, new in reversed(list(renames.items())):
        renamed = F.when(F.col("column_name") == original, F.lit(new)).otherwise(renamed)
    return cells.select(
        "file_id", "position", F.col("column_name").alias("original"), renamed.alias("renamed")
    )


def require_columns(layouts: DataFrame) -> DataFrame:
    """Files with data rows: whether both identifying columns are present,
    which are missing and the header names present, in position order."""
    return layouts.where("has_data").select(
        "file_id", "ok", "missing", F.col("names").alias("present")
    )


def parse_period(layouts: DataFrame) -> DataFrame:
    """Header names that are months, with their year and month."""
    return (
        layouts.select("file_id", F.explode("months").alias("m"))
        .select("file_id", "m.column_name", "m.ano", "m.mes")
        .distinct()
    )


def _key_cell(pos: str) -> Column:
    return null_tokens(F.get(F.col("cells"), F.col(pos)))


def month_cells(rows: DataFrame, layouts: DataFrame, file_count: int) -> DataFrame:
    """One row per (data row, month column) of every readable file.

    Columns: ``file_id, row_idx, ok, grupo_economico, variavel, position,
    column_name, ano, mes, cell, valor``. The group and label are null when
    the cell is missing, a missing-value token or its column is absent.
    """
    data = data_rows(
        rows.select("file_id", "row_idx", "cells"),
        layouts.select("file_id", "header_row", "ok", "group_pos", "label_pos", "months"),
        file_count,
    )
    # Group and label are read from the cell array before the explode; the
    # explode itself is a plain generator (higher-order functions run
    # interpreted, a plain explode stays in generated code).
    keyed = data.select(
        "file_id",
        "row_idx",
        "ok",
        _key_cell("group_pos").alias("grupo_economico"),
        _key_cell("label_pos").alias("variavel"),
        "months",
        "cells",
    )
    return keyed.select(
        "file_id",
        "row_idx",
        "ok",
        "grupo_economico",
        "variavel",
        F.explode("months").alias("m"),
        "cells",
    ).select(
        "file_id",
        "row_idx",
        "ok",
        "grupo_economico",
        "variavel",
        F.col("m.position").alias("position"),
        F.col("m.column_name").alias("column_name"),
        F.col("m.ano").alias("ano"),
        F.col("m.mes").alias("mes"),
        F.get(F.col("cells"), F.col("m.position")).alias("cell"),
    ).withColumn("valor", parse_number(F.col("cell")))


def coerce_period_columns(cells: DataFrame) -> DataFrame:
    """Every month cell of every readable file with its parsed number."""
    return cells.select("file_id", "row_idx", "column_name", "cell", "valor")


def _extracted(cells: DataFrame) -> DataFrame:
    return cells.where(
        F.col("ok") & F.col("grupo_economico").isNotNull() & F.col("variavel").isNotNull()
    )


def extract_cells(cells: DataFrame) -> DataFrame:
    """Month cells of files with both identifying columns whose group and
    label are present; texts unchanged, value parsed (null kept)."""
    return _extracted(cells).select(
        "file_id", "row_idx", "column_name", "ano", "mes", "grupo_economico", "variavel", "valor"
    )


def cell_coercion_failures(cells: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Month cells with text that is neither missing nor a number."""
    failed = (
        F.col("cell").isNotNull()
        & ~F.col("cell").isin(list(tokens))
        & F.col("valor").isNull()
        & F.col("grupo_economico").isNotNull()
        & F.col("variavel").isNotNull()
    )
    return cells.where(failed).select(
        "file_id", "row_idx", "column_name", "grupo_economico", "variavel", "cell"
    )


def keyed_rows(rows: DataFrame, layouts: DataFrame, file_count: int) -> DataFrame:
    """Data rows of files with both identifying columns and at least one month
    column: ``file_id, row_idx, grupo_economico, variavel`` (null tokens
    applied)."""
    data = data_rows(
        rows.select("file_id", "row_idx", "cells"),
        layouts.where(F.col("ok") & (F.size("months") > 0)).select(
            "file_id", "header_row", "group_pos", "label_pos"
        ),
        file_count,
    )
    return data.select(
        "file_id",
        "row_idx",
        _key_cell("group_pos").alias("grupo_economico"),
        _key_cell("label_pos").alias("variavel"),
    )


def unpivot_periods(rows: DataFrame, layouts: DataFrame, file_count: int) -> DataFrame:
    """Every non-identifying column of each data row as its own row, before
    any month filtering; null tokens become null, other texts unchanged."""
    data = data_rows(
        rows.select("file_id", "row_idx", "cells"),
        layouts.where("ok").select("file_id", "header_row", "names", "group_pos", "label_pos"),
        file_count,
    )
    exploded = data.select(
        "file_id",
        "row_idx",
        "group_pos",
        "label_pos",
        _key_cell("group_pos").alias("grupo_economico"),
        _key_cell("label_pos").alias("variavel"),
        F.posexplode("names").alias("position", "column_name"),
        "cells",
    )
    return exploded.where(
        (F.col("position") != F.col("group_pos")) & (F.col("position") != F.col("label_pos"))
    ).select(
        "file_id",
        "row_idx",
        "column_name",
        "grupo_economico",
        "variavel",
        null_tokens(F.get(F.col("cells"), F.col("position"))).alias("cell"),
    )


def drop_null_keys(keyed: DataFrame) -> DataFrame:
    """Data rows dropped because the group or the label is missing."""
    return keyed.where(
        F.col("grupo_economico").isNull() | F.col("variavel").isNull()
    ).select(
        "file_id",
        "row_idx",
        F.when(F.col("grupo_economico").isNull(), F.lit("grupo_economico"))
        .otherwise(F.lit("variavel"))
        .alias("null_key"),
    )


def label_map(labels: Sequence[tuple[str, str]] = METRIC_LABELS) -> Column:
    """Literal map from metric label text to metric column name."""
    return F.create_map(*[F.lit(x) for pair in labels for x in pair])


def map_metric_labels(
    keyed: DataFrame, labels: Sequence[tuple[str, str]] = METRIC_LABELS
) -> DataFrame:
    """Distinct labels with their metric column (exact text) and the number of
    data rows carrying them."""
    return (
        keyed.where(F.col("grupo_economico").isNotNull() & F.col("variavel").isNotNull())
        .groupBy("variavel")
        .agg(F.count(F.lit(1)).alias("data_rows"))
        .select(
            "variavel",
            F.try_element_at(label_map(labels), F.col("variavel")).alias("metric_column"),
            "data_rows",
        )
    )


def first_values(cells: DataFrame, taken: dict[str, str], labels: Sequence[tuple[str, str]] = METRIC_LABELS) -> DataFrame:
    """One row per (file, month, group) with any number, and per known label what
    belongs to its first number in (header position, row) order.

    ``taken`` names the column of ``cells`` to take for each metric.
    """
    order = F.col("position").cast("long") * F.lit(1 << 32) + F.col("row_idx").cast("long")
    valued = _extracted(cells).where(F.col("valor").isNotNull()).select(
        *TIDY_KEYS, "variavel", *dict.fromkeys(taken.values()), order.alias("_ord")
    )
    firsts = [
        F.min_by(taken[metric], F.when(F.col("variavel") == F.lit(label), F.col("_ord"))).alias(metric)
        for label, metric in labels
    ]
    return valued.groupBy(*TIDY_KEYS).agg(*firsts)


def pivot_first(cells: DataFrame, labels: Sequence[tuple[str, str]] = METRIC_LABELS) -> DataFrame:
    """One row per (file, month, group) with any non-null value, and per known
    label the first non-null value in (header position, row) order."""
    return first_values(cells, dict.fromkeys([metric for _, metric in labels], "valor"), labels)


def require_metric(pivoted: DataFrame, headline: str = HEADLINE_METRIC) -> DataFrame:
    """Pivoted rows without the headline indicator and how many other metrics
    they carry."""
    others = [c for c in pivoted.columns if c not in TIDY_KEYS and c != headline]
    count = sum((F.col(c).isNotNull().cast("int") for c in others), F.lit(0))
    return pivoted.where(F.col(headline).isNull()).select(
        *TIDY_KEYS, count.cast("int").alias("other_metrics")
    )


def transform_report(
    pivoted: DataFrame,
    manifest: DataFrame,
    headline: str = HEADLINE_METRIC,
    file_count: int | None = None,
) -> DataFrame:
    """Tidy metrics: pivoted rows with the headline indicator, of files whose
    service is in the catalog. ``file_count`` bounds the manifest."""
    known = manifest.where("known").select("file_id")
    if file_count is not None:
        known = bounded_side(known, file_count)
    return pivoted.where(F.col(headline).isNotNull()).join(known, "file_id", "left_semi")

