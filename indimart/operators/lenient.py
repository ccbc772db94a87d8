"""Lenient reading of report files, to recover metrics that strict reading loses.

Case and surrounding white space don't matter in service codes, the two identifying
headings and the metric labels. The header may stand in any row, and numbers may have
a decimal comma. Everything else is read as strictly as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indimart.functions.cells import header_names, parse_number
from indimart.functions.joins import bounded_side
from indimart.operators import reshape
from indimart.sources.scan import month_columns, readable_candidates, undecodable_files
from indimart.spec import GROUP_HEADER, HEADLINE_METRIC, LABEL_HEADER, METRIC_LABELS, METRICS, SERVICES
from indimart.storage import save


def folded(text: Column) -> Column:
    """The text in lower case without white space at its ends."""
    return F.regexp_replace(F.lower(text), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def _one_of(text: Column, known: list[str]) -> Column:
    """The known text that ``text`` spells, or null."""
    spellings = F.create_map(*[x for k in known for x in (folded(F.lit(k)), F.lit(k))])
    return F.try_element_at(spellings, folded(text))


def lenient_layouts(files: DataFrame, rows: DataFrame, file_count: int) -> DataFrame:
    """Where each readable file of a known service has its header and columns.

    The header is the first row with both identifying headings; of equal headings the first counts.
    """
    known = files.where(_one_of(F.col("service"), SERVICES).isNotNull())
    candidates = readable_candidates(known, undecodable_files(rows)).select("file_id")
    # Only rows that hold both texts anywhere are looked at cell by cell.
    text = F.lower(F.array_join("cells", "\u0001"))
    likely = rows.where(text.contains(GROUP_HEADER.lower()) & text.contains(LABEL_HEADER.lower()))
    headings = F.transform("cells", folded)
    place = lambda name: (F.array_position(headings, name.lower()) - 1).cast("int")
    headers = (
        likely.join(bounded_side(candidates, file_count), "file_id")
        .select("file_id", "row_idx", "cells", place(GROUP_HEADER).alias("group_pos"), place(LABEL_HEADER).alias("label_pos"))
        .where("group_pos >= 0 AND label_pos >= 0")
    )
    first = headers.groupBy("file_id").agg(F.min(F.struct("row_idx", "cells", "group_pos", "label_pos")).alias("h"))
    named = first.select("file_id", "h.*", header_names(F.col("h.cells")).alias("names"))
    return save(
        named.select(
            "file_id", F.col("row_idx").alias("header_row"), F.lit(True).alias("ok"), "group_pos", "label_pos",
            month_columns("names").alias("months"),
        ),
        "lenient-layouts",
    )


def read_leniently(files: DataFrame, rows: DataFrame, file_count: int) -> DataFrame:
    """One row per file, month and group with any number, and the first value of each metric."""
    cells = reshape.month_cells(rows, lenient_layouts(files, rows, file_count), file_count)
    with_point = F.when(F.regexp_count("cell", F.lit(",")) == 1, parse_number(F.replace("cell", F.lit(","), F.lit("."))))
    return reshape.pivot_first(
        cells.withColumn("variavel", _one_of(F.col("variavel"), [label for label, _ in METRIC_LABELS]))
        .withColumn("valor", F.coalesce("valor", with_point))
    )


def completed(strict: DataFrame, lenient: DataFrame, files: DataFrame, file_count: int) -> DataFrame:
    """The ``strict`` tidy rows with nulls filled from ``lenient`` ones, and the rows only those have.

    Rows without the headline indicator are left out. ``service`` is the known code, and
    ``recuperados`` counts the metrics that the strict rows lack.
    """
    keys = reshape.TIDY_KEYS
    both = strict.alias("s").join(lenient.alias("l"), keys, "full_outer")
    metrics = [F.coalesce(f"s.{m}", f"l.{m}").alias(m) for m in METRICS]
    gained = [(F.col(f"s.{m}").isNull() & F.col(f"l.{m}").isNotNull()).cast("long") for m in METRICS]
    rows = both.select(*keys, *metrics, sum(gained[1:], gained[0]).alias("recuperados"))
    services = files.select("file_id", _one_of(F.col("service"), SERVICES).alias("service"))
    rows = rows.where(F.col(HEADLINE_METRIC).isNotNull()).join(bounded_side(services, file_count), "file_id")
    return rows.select("file_id", "service", *keys[1:], *METRICS, "recuperados")
