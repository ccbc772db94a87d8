"""Decoding delivered report files into rows of cell texts.

Spark lists the files (``binaryFile``) and spreads them over tasks; each task
decodes its files with a small helper and emits ``(path, row_idx, cells,
decode_error)`` rows -- the shape the scans in :mod:`indimart.sources.scan`
read. A file is decoded whole inside one task, so a single file must fit in a
task's memory; many files decode in parallel.

* CSV: UTF-8, ``;``-separated, header on the first line. Bytes that are not
  valid UTF-8 become U+FFFD, which marks the file as undecodable downstream.
  Empty fields are ``""`` and every row keeps its own width.
* Spreadsheets (ODS): the first sheet of ``content.xml``. Repeated rows and
  columns are expanded, blank rows count, cells covered by a merge are empty,
  numeric cells (float, percentage, currency) give their stored value, date
  cells give ``yyyy-MM``, and text cells give their paragraphs with encoded
  spaces expanded. Empty cells are null; trailing empty cells and trailing
  blank rows are not stored.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DECODED_SCHEMA = "path string, row_idx int, cells array<string>, decode_error string"

_TABLE = "urn:oasis:names:tc:opendocument:xmlns:table:1.0"
_TEXT = "urn:oasis:names:tc:opendocument:xmlns:text:1.0"
_OFFICE = "urn:oasis:names:tc:opendocument:xmlns:office:1.0"
_NUMERIC_TYPES = {"float", "percentage", "currency"}


def _t(ns: str, name: str) -> str:
    return f"{{{ns}}}{name}"


def decode_csv(content: bytes) -> list[list[str]]:
    text = content.decode("utf-8", errors="replace")
    return [row for row in csv.reader(io.StringIO(text, newline=""), delimiter=";")]


def _paragraph_text(el: ElementTree.Element) -> str:
    parts = [el.text or ""]
    for child in el:
        if child.tag == _t(_TEXT, "s"):
            parts.append(" " * int(child.get(_t(_TEXT, "c"), "1")))
        elif child.tag == _t(_TEXT, "tab"):
            parts.append("\t")
        elif child.tag == _t(_TEXT, "line-break"):
            parts.append("\n")
        elif child.tag != _t(_OFFICE, "annotation"):
            parts.append(_paragraph_text(child))
        parts.append(child.tail or "")
    return "".join(parts)


def _cell_value(cell: ElementTree.Element) -> str | None:
    if cell.tag == _t(_TABLE, "covered-table-cell"):
        return None
    kind = cell.get(_t(_OFFICE, "value-type"))
    if kind in _NUMERIC_TYPES:
        return cell.get(_t(_OFFICE, "value"))
    if kind == "date":
        value = cell.get(_t(_OFFICE, "date-value")) or ""
        return value[:7] or None
    paragraphs = [_paragraph_text(p) for p in cell if p.tag == _t(_TEXT, "p")]
    text = "\n".join(paragraphs)
    return text if text != "" else None


def decode_ods(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet; see the module notes for the rules."""
    with zipfile.ZipFile(io.BytesIO(content)) as z, z.open("content.xml") as xml:
        rows: list[list[str | None]] = []
        pending_blank = 0
        for event, el in ElementTree.iterparse(xml, events=("end",)):
            if el.tag == _t(_TABLE, "table-row"):
                cells: list[str | None] = []
                trailing: list[str | None] = []
                for cell in el:
                    if cell.tag not in (_t(_TABLE, "table-cell"), _t(_TABLE, "covered-table-cell")):
                        continue
                    value = _cell_value(cell)
                    repeat = int(cell.get(_t(_TABLE, "number-columns-repeated"), "1"))
                    if value is None:
                        trailing.append(None) if repeat == 1 else trailing.extend([None] * repeat)
                        continue
                    cells.extend(trailing)
                    trailing = []
                    cells.extend([value] * repeat)
                repeat = int(el.get(_t(_TABLE, "number-rows-repeated"), "1"))
                if not cells:
                    pending_blank += repeat
                else:
                    rows.extend([[] for _ in range(pending_blank)])
                    pending_blank = 0
                    rows.extend([list(cells) for _ in range(repeat)])
                el.clear()
            elif el.tag == _t(_TABLE, "table"):
                return rows
        return rows


def _decode_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            lower = path.lower()
            try:
                if lower.endswith(".csv"):
                    rows = decode_csv(bytes(content))
                elif lower.endswith(".ods"):
                    rows = decode_ods(bytes(content))
                else:
                    raise ValueError("unsupported format")
            except Exception as exc:
                yield pd.DataFrame(
                    {"path": [path], "row_idx": [None], "cells": [None], "decode_error": [str(exc)]}
                )
                continue
            if rows:
                yield pd.DataFrame(
                    {
                        "path": [path] * len(rows),
                        "row_idx": list(range(len(rows))),
                        "cells": rows,
                        "decode_error": [None] * len(rows),
                    }
                )


def decode_report_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Decode the report files under ``paths`` (files, folders or globs).

    Returns one row per decoded row -- ``path, row_idx, cells`` -- and, for a
    file that cannot be opened, one row with ``decode_error`` set and null
    cells. Zero-byte files are not listed by Spark and give no row.
    """
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    return files.mapInPandas(_decode_partition, DECODED_SCHEMA)


def decoded_tables(decoded: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join decoded rows to a file catalog ``(file_id, path, ...)`` by path
    and return ``report_files`` (with ``scan_error``) and ``report_rows``."""
    catalog = files.withColumn("_p", F.regexp_replace("path", "^file:", ""))
    dec = decoded.withColumn("_p", F.regexp_replace("path", "^file:", "")).drop("path")
    errors = dec.where(F.col("decode_error").isNotNull()).select("_p", "decode_error")
    report_files = catalog.join(errors, "_p", "left").select(
        *[c for c in files.columns if c != "scan_error"],
        F.col("decode_error").alias("scan_error"),
    )
    report_rows = (
        dec.where(F.col("decode_error").isNull())
        .join(catalog.select("_p", "file_id"), "_p")
        .select(
            F.xxhash64("file_id", "row_idx").alias("row_id"),
            "file_id",
            F.col("row_idx").cast("int"),
            "cells",
        )
    )
    return report_files, report_rows
