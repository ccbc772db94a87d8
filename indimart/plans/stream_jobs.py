"""Streaming jobs over a tables folder: the folder's ``report_files`` table is
the stream's source, and its decoded rows are looked up per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indimart.plans import load
from indimart.plans.load_jobs import fresh_mart
from indimart.storage import new_work_dir, read_table
from indimart.streaming import ingest
from indimart.streaming.current import CurrentMetrics, start_current_stream


def _files_glob(tables_dir: str) -> str:
    # A stream source is a folder or a glob; this glob matches exactly the
    # folder's report_files table.
    return f"{tables_dir.rstrip('/')}/report_files.parque[t]"


def stream_report_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reshape arriving files continuously; returns the tidy table once every
    available file has been processed."""
    work = new_work_dir(spark, "stream-ingest")
    arrivals = ingest.file_arrivals(spark, _files_glob(tables_dir))
    query = ingest.start_tidy_stream(
        arrivals, read_table(spark, tables_dir, "report_rows"), f"{work}/tidy", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return ingest.read_tidy_stream_output(spark, f"{work}/tidy")


def stream_report_ingest_late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current tidy metrics after streaming all files, where the file received last wins."""
    work = new_work_dir(spark, "stream-current")
    table = CurrentMetrics(spark, f"{work}/current")
    arrivals = ingest.file_arrivals(spark, _files_glob(tables_dir))
    start_current_stream(arrivals, read_table(spark, tables_dir, "report_rows"), table, f"{work}/checkpoint").awaitTermination()
    return table.read()


def stream_mart_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load arriving files into a star schema seeded from the folder; returns
    the per-file statuses once every available file has been loaded."""
    mart = fresh_mart(spark, tables_dir)
    work = new_work_dir(spark, "stream-load")
    run_id = "stream"
    arrivals = ingest.file_arrivals(spark, _files_glob(tables_dir))
    query = ingest.start_mart_stream(
        arrivals, read_table(spark, tables_dir, "report_rows"), mart, run_id, f"{work}/checkpoint"
    )
    query.awaitTermination()
    return load.run_status(mart, run_id)
