"""Structured Streaming jobs over arriving report files.

The stream's source is a folder (or file) of ``report_files`` rows; each
micro-batch is reshaped or loaded with the batch operators in
``foreachBatch``. The decoded rows of a micro-batch's files come from a
semi-join of the rows table with them.

Progress is kept twice over: the stream's checkpoint records which source
files were consumed, and every write is idempotent per micro-batch -- the
tidy table is written with dynamic overwrite of the micro-batch's partition,
and the load skips files its run already committed -- so a restart after a
failure neither loses nor repeats a file. No watermark is set: a file that
arrives years after its months is processed like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from indimart.functions.joins import bounded_side
from indimart.plans import load
from indimart.plans.delivery import Delivery
from indimart.sinks.mart import Mart

REPORT_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("service", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("byte_size", T.LongType()),
    T.StructField("scan_error", T.StringType()),
])
EPOCH = "stream_batch"


def file_arrivals(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """A streaming frame of delivered-file records read from ``source``, a
    folder or a glob of Parquet files; new files are picked up as they
    appear, oldest first."""
    reader = spark.readStream.schema(REPORT_FILES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def batch_delivery(batch: DataFrame, rows: DataFrame) -> Delivery:
    """The files of a micro-batch with their rows."""
    files = batch.select("file_id").distinct()
    return Delivery(batch, rows.join(bounded_side(files, files.count()), "file_id", "left_semi"))


def start(
    arrivals: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Run ``handle`` on every micro-batch of ``arrivals``, once over what is there or for good."""
    writer = arrivals.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_tidy_stream(
    arrivals: DataFrame,
    rows: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each micro-batch's tidy metrics to the Parquet table ``output``.

    The table is partitioned by micro-batch number; a replayed micro-batch
    replaces its own partition.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        tidy = batch_delivery(batch, rows).tidy
        (
            tidy.withColumn(EPOCH, F.lit(epoch).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(EPOCH)
            .parquet(output)
        )

    return start(arrivals, handle, checkpoint, available_now)


def read_tidy_stream_output(spark: SparkSession, output: str) -> DataFrame:
    """The tidy rows written so far by :func:`start_tidy_stream`."""
    return spark.read.parquet(output).drop(EPOCH)


def start_mart_stream(
    arrivals: DataFrame,
    rows: DataFrame,
    mart: Mart,
    run_id: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Load each micro-batch's files into ``mart`` in arrival order.

    All micro-batches load under one ``run_id``, so a replayed micro-batch
    skips the files already committed, and ids continue from the committed
    high-water marks in arrival order.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        load.run_all_sources(mart, batch_delivery(batch, rows), run_id=run_id)

    return start(arrivals, handle, checkpoint, available_now)
