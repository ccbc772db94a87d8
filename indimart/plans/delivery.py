"""One delivery of report files and the frames derived from it.

Holds the delivered files and their decoded rows and builds, once each, the
layouts, month cells, pivot and tidy metrics that several jobs share, so a
job that needs several of them plans them from one set of subtrees.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indimart.functions.joins import bounded_side
from indimart.functions.parallel import spread
from indimart.operators import decimals, reshape, status
from indimart.sources import manifest as manifest_ops
from indimart.sources import scan
from indimart.storage import read_table, save, shared_root

#: Folders over which rows stored by arrival are divided; each writing task adds a file to every one.
ARRIVAL_PARTS = 16


class Delivery:
    """Derived frames of one set of ``report_files`` and ``report_rows``."""

    def __init__(self, files: DataFrame, rows: DataFrame):
        self.files = files
        self.rows = spread(rows, ["file_id", "row_idx"])

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> Delivery:
        return cls(
            read_table(spark, tables_dir, "report_files"),
            read_table(spark, tables_dir, "report_rows"),
        )

    @cached_property
    def file_count(self) -> int:
        """Number of delivered files; bounds every per-file frame."""
        return self.files.count()

    @cached_property
    def manifest(self) -> DataFrame:
        return manifest_ops.source_manifest(self.files)

    @cached_property
    def layouts(self) -> DataFrame:
        """Per-file layouts, checkpointed: one small row per file, read by
        every later stage. Cutting the lineage here keeps predicates on
        layout columns (derived from header cells) from being pushed into
        the scan of all rows."""
        shared_root(self.files.sparkSession)
        return scan.file_layouts(self.files, self.rows, self.file_count, self.undecodable).checkpoint(eager=True)

    @cached_property
    def undecodable(self) -> DataFrame:
        """Ids of files that were not valid UTF-8, stored: finding them reads every cell."""
        return save(scan.undecodable_files(self.rows), "undecodable-files")

    @cached_property
    def data(self) -> DataFrame:
        """Data rows of readable files (``file_id, row_idx``)."""
        return scan.data_rows(
            self.rows.select("file_id", "row_idx"),
            self.layouts.select("file_id", "header_row"),
            self.file_count,
        )

    @cached_property
    def cells(self) -> DataFrame:
        return reshape.month_cells(self.rows, self.layouts, self.file_count)

    @cached_property
    def extracted(self) -> DataFrame:
        return reshape.extract_cells(self.cells)

    @cached_property
    def keyed(self) -> DataFrame:
        return reshape.keyed_rows(self.rows, self.layouts, self.file_count)

    @cached_property
    def pivoted(self) -> DataFrame:
        return reshape.pivot_first(self.cells)

    @cached_property
    def tidy(self) -> DataFrame:
        return reshape.transform_report(
            self.pivoted, self.manifest, file_count=self.file_count
        )

    @cached_property
    def fixed(self) -> DataFrame:
        """The tidy rows in the fact table's fixed-point types, with ``overflow``."""
        pivoted = decimals.pivot_decimals(self.cells)
        return decimals.mark_overflow(reshape.transform_report(pivoted, self.manifest, file_count=self.file_count))

    @cached_property
    def stored(self) -> DataFrame:
        """``fixed``, stored: a load reads it several times, and every load of this delivery reads the same rows."""
        return save(self.fixed, "fixed")

    @cached_property
    def arrival_parts(self) -> DataFrame:
        """Per file the part of ``stored_by_arrival`` with its rows (``arrival_part``)."""
        first = self.manifest.groupBy("file_id").agg(F.min("arrival_rank").alias("_first"))
        part = F.expr(f"(_first - 1) * {ARRIVAL_PARTS} div {max(self.file_count, 1)}")
        return save(first.select("file_id", part.alias("arrival_part")), "arrival-parts")

    @cached_property
    def stored_by_arrival(self) -> DataFrame:
        """``stored``, kept apart by ``arrival_part``: a load in batches reads the parts with a batch's files only."""
        rows = self.__dict__.get("stored", self.fixed)
        placed = rows.join(bounded_side(self.arrival_parts, self.file_count), "file_id")
        return save(placed, "fixed-by-arrival", "arrival_part")

    @cached_property
    def checks(self) -> DataFrame:
        return status.file_checks(self.files, self.undecodable, self.manifest, self.layouts)

    @cached_property
    def read_files(self) -> DataFrame:
        """Files reshaping reads: those passing every pre-reshape check."""
        return self.checks.where(F.col("reason").isNull()).select("file_id")
