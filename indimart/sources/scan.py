"""Scans of delivered report files given as decoded rows.

A decoded file is a set of rows ``(file_id, row_idx, cells)``. The header is
the row at the format's header index (0 for CSV, 8 for spreadsheets, whose
eight preamble rows include blank ones); later rows are data rows. Column
names follow spreadsheet-reader rules: an empty header cell at position j is
``Unnamed: j`` and the k-th repeat of a name gets the suffix ``.k``.

The per-file layout (names, identifying column positions, month columns) is
computed once from the header rows -- one row per file -- and joined to the
data rows, so the wide rows are never exploded more than the query needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indimart.functions.cells import header_names, is_period, period_month, period_year
from indimart.functions.joins import bounded_side
from indimart.sources.manifest import scan_by_format
from indimart.spec import FORMAT_HEADER_ROW, GROUP_HEADER, LABEL_HEADER

# A CSV decoded with replacement characters was not valid UTF-8.
REPLACEMENT_CHAR = "\ufffd"


def undecodable_files(rows: DataFrame) -> DataFrame:
    """Files with a cell holding U+FFFD; one row per ``file_id``."""
    # One joined string per row keeps the test in generated code.
    bad = F.array_join("cells", "\u0001").contains(REPLACEMENT_CHAR)
    return rows.where(bad).select("file_id").distinct()


def readable_candidates(files: DataFrame, undecodable: DataFrame) -> DataFrame:
    """Files a scan may open: supported format, no decode error and, for CSV,
    valid UTF-8. Returns ``file_id, format, header_row``."""
    chosen = scan_by_format(files).where(F.col("error").isNull()).drop("error")
    csv_ok = chosen.where(F.col("format") == "csv").join(undecodable, "file_id", "left_anti")
    return csv_ok.unionByName(chosen.where(F.col("format") != "csv"))


def month_columns(names: str) -> Column:
    """The months among header names as ``struct(position, column_name, ano, mes)``, in position order."""
    indexed = F.transform(names, lambda n, i: F.struct(i.alias("position"), n.alias("column_name")))
    return F.transform(
        F.filter(indexed, lambda s: is_period(s["column_name"])),
        lambda s: F.struct(
            s["position"].alias("position"),
            s["column_name"].alias("column_name"),
            period_year(s["column_name"]).alias("ano"),
            period_month(s["column_name"]).alias("mes"),
        ),
    )


def file_layouts(
    files: DataFrame, rows: DataFrame, file_count: int | None = None, undecodable: DataFrame | None = None
) -> DataFrame:
    """One row per file a scan reads (a candidate with a header row).

    Columns: ``file_id, format, header_row, names, group_pos, label_pos,
    months, has_data, missing, ok``. ``months`` lists the month columns as
    ``struct(position, column_name, ano, mes)`` in position order; positions
    are 0-based, -1 when an identifying column is absent. ``file_count``
    (the number of delivered files) bounds the per-file frames joined to
    the rows; it is counted when not given. So are the ``undecodable`` files found.
    """
    file_count = files.count() if file_count is None else file_count
    undecodable = undecodable_files(rows) if undecodable is None else undecodable
    cands = bounded_side(readable_candidates(files, undecodable), file_count)
    # Only rows at a possible header index can be headers. Filtering them
    # first also keeps predicates on the header names -- which the optimizer
    # pushes below this join -- from running on every data row.
    possible = rows.where(F.col("row_idx").isin(sorted(set(FORMAT_HEADER_ROW.values())))).alias("r")
    header = possible.join(
        cands.alias("c"),
        (F.col("r.file_id") == F.col("c.file_id")) & (F.col("r.row_idx") == F.col("c.header_row")),
    ).select(
        F.col("c.file_id").alias("file_id"),
        F.col("c.format").alias("format"),
        F.col("c.header_row").alias("header_row"),
        header_names(F.col("r.cells")).alias("names"),
    )
    last_row = rows.groupBy("file_id").agg(F.max("row_idx").alias("_last"))
    required = F.array(F.lit(GROUP_HEADER), F.lit(LABEL_HEADER))
    return (
        header.join(last_row, "file_id")
        .select(
            "file_id",
            "format",
            "header_row",
            "names",
            (F.array_position("names", GROUP_HEADER) - 1).cast("int").alias("group_pos"),
            (F.array_position("names", LABEL_HEADER) - 1).cast("int").alias("label_pos"),
            month_columns("names").alias("months"),
            (F.col("_last") > F.col("header_row")).alias("has_data"),
            F.filter(required, lambda x: ~F.array_contains("names", x)).alias("missing"),
        )
        .withColumn("ok", F.size("missing") == 0)
    )


def data_rows(rows: DataFrame, layouts: DataFrame, file_count: int) -> DataFrame:
    """Rows after each readable file's header, with the file's layout.
    ``file_count`` bounds the layouts (one row per file)."""
    return rows.join(bounded_side(layouts, file_count), "file_id").where(
        F.col("row_idx") > F.col("header_row")
    )


def scan(files: DataFrame, rows: DataFrame, fmt: str | None = None) -> DataFrame:
    """Header-named cells: one row per (data row, header position).

    ``cell`` is the text as delivered, null where the row is shorter than the
    header. ``fmt`` restricts the scan to one reader (``csv`` or ``ods``).
    """
    file_count = files.count()
    layouts = file_layouts(files, rows, file_count)
    if fmt is not None:
        layouts = layouts.where(F.col("format") == fmt)
    data = data_rows(
        rows.select("file_id", "row_idx", "cells"),
        layouts.select("file_id", "header_row", "names"),
        file_count,
    )
    return data.select(
        "file_id", "row_idx", F.posexplode("names").alias("position", "column_name"), "cells"
    ).select(
        "file_id",
        "row_idx",
        "position",
        "column_name",
        F.get(F.col("cells"), F.col("position")).alias("cell"),
    )


def scan_csv(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Cells of the CSV files (valid UTF-8, no decode error)."""
    return scan(files, rows, "csv")


def scan_ods(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Cells of the spreadsheet files after their eight preamble rows."""
    return scan(files, rows, "ods")
