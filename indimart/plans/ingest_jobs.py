"""Ingest jobs over a folder holding ``report_files`` and ``report_rows``.

Each job takes a session and the tables folder and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indimart.operators import lenient, quality, reshape, status
from indimart.plans.delivery import Delivery
from indimart.sinks.tables import write_replace
from indimart.sources import manifest as manifest_ops
from indimart.sources import scan
from indimart.storage import new_work_dir, read_table, save


def source_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered file with its catalog check and arrival rank."""
    return Delivery.load(spark, tables_dir).manifest


def scan_by_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reader each file needs and the error that stops it."""
    return manifest_ops.scan_by_format(read_table(spark, tables_dir, "report_files"))


def scan_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header-named cells of the CSV files."""
    d = Delivery.load(spark, tables_dir)
    return scan.scan_csv(d.files, d.rows)


def scan_ods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header-named cells of the spreadsheet files."""
    d = Delivery.load(spark, tables_dir)
    return scan.scan_ods(d.files, d.rows)


def rename_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header names beside their internal names."""
    return reshape.rename_headers(Delivery.load(spark, tables_dir).layouts)


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each file with data has both identifying columns."""
    return reshape.require_columns(Delivery.load(spark, tables_dir).layouts)


def parse_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header names that are months, with year and month."""
    return reshape.parse_period(Delivery.load(spark, tables_dir).layouts)


def coerce_period_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month cell with its parsed number."""
    return reshape.coerce_period_columns(Delivery.load(spark, tables_dir).cells)


def extract_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long month cells with group, label and value."""
    return Delivery.load(spark, tables_dir).extracted


def unpivot_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-identifying column of each data row as its own row."""
    d = Delivery.load(spark, tables_dir)
    return reshape.unpivot_periods(d.rows, d.layouts, d.file_count)


def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows dropped for a missing group or label."""
    return reshape.drop_null_keys(Delivery.load(spark, tables_dir).keyed)


def map_metric_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label texts with their metric column."""
    return reshape.map_metric_labels(Delivery.load(spark, tables_dir).keyed)


def pivot_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First non-null value per file, month, group and label."""
    return Delivery.load(spark, tables_dir).pivoted


def require_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivoted rows dropped for lacking the headline indicator."""
    return reshape.require_metric(Delivery.load(spark, tables_dir).pivoted)


def transform_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tidy monthly metrics, written as a table and read back."""
    tidy = Delivery.load(spark, tables_dir).tidy
    return write_replace(tidy, f"{new_work_dir(spark, 'tidy')}/tidy_metrics")


def cast_fact_decimals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tidy metrics in the fact table's fixed-point types."""
    return Delivery.load(spark, tables_dir).fixed


def cell_coercion_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month cells with text that is not a number."""
    return reshape.cell_coercion_failures(Delivery.load(spark, tables_dir).cells)


def duplicate_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups and labels repeated on several rows of a file."""
    d = Delivery.load(spark, tables_dir)
    return quality.duplicate_report_rows(d.keyed, d.extracted)


def file_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file counts of rows read, failed cells, dropped and tidy rows."""
    d = Delivery.load(spark, tables_dir)
    return quality.file_quality_summary(
        d.layouts,
        d.data,
        d.cells,
        d.keyed,
        quality.duplicate_report_rows(d.keyed, d.extracted),
        d.pivoted,
        d.manifest.where("known").select("file_id"),
    )


def redelivered_file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each re-published file changed against its previous delivery."""
    d = Delivery.load(spark, tables_dir)
    return quality.redelivered_file_changes(d.manifest, d.read_files, d.tidy, d.file_count)


def empty_passthrough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that pass the checks but give no tidy rows, and why."""
    d = Delivery.load(spark, tables_dir)
    return status.empty_passthrough(d.checks, d.tidy)


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many months after its last covered month each file arrived."""
    d = Delivery.load(spark, tables_dir)
    return quality.late_deliveries(d.files, d.layouts)


def implausible_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tidy values that can't be true with the rule each breaks, written to a quarantine table."""
    return save(quality.implausible_values(Delivery.load(spark, tables_dir).tidy), "implausible-values")


def recover_lost_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tidy metrics, completed by what lenient reading finds beyond them."""
    d = Delivery.load(spark, tables_dir)
    return lenient.completed(d.tidy, lenient.read_leniently(d.files, d.rows, d.file_count), d.files, d.file_count)
