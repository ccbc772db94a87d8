"""The current tidy metrics, kept while report files stream in any order.

For each service, month and group the table holds the row of the newest file that
has one, by reception and not by when the stream brought it. A micro-batch merges its
rows into the months they cover and writes those months anew in its own partition. Its
entries in the month list then make them current, all at once. A micro-batch that is
replayed starts from the state before it and replaces what it wrote, so a restart
neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from indimart.spec import METRICS
from indimart.storage import read_if_written, save
from indimart.streaming.ingest import EPOCH, batch_delivery, start

KEYS = ["service", "ano", "mes", "grupo_economico"]
MONTH = ["ano", "mes"]
COLUMNS = ["service", "file_id", "ano", "mes", "grupo_economico", *METRICS]
_SCHEMA = (
    "service string, file_id long, grupo_economico string, "
    + ", ".join(f"{m} double" for m in METRICS)
    + f", received_at timestamp_ntz, {EPOCH} long, ano int, mes int"
)


def newest(rows: DataFrame) -> DataFrame:
    """Of the rows with equal keys the one from the file received last, whole."""
    rest = [c for c in rows.columns if c not in KEYS]
    latest = F.max_by(F.struct(*rest), F.struct("received_at", "file_id"))
    return rows.groupBy(*KEYS).agg(latest.alias("row")).select(*KEYS, "row.*")


class CurrentMetrics:
    """The table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _months(self, before: int | None = None) -> list[tuple[int, int, int]]:
        """Each month's year, number and newest micro-batch, of those ``before`` one; bounded by the calendar."""
        months = read_if_written(self.spark, f"{self.root}/months", f"ano int, mes int, {EPOCH} long")
        if months is None:
            return []
        if before is not None:
            months = months.where(F.col(EPOCH) < before)
        return [tuple(r) for r in months.groupBy(*MONTH).agg(F.max(EPOCH)).collect()]

    def _rows(self, months: list[tuple[int, int, int]]) -> DataFrame:
        reader = self.spark.read.schema(_SCHEMA).option("basePath", f"{self.root}/rows")
        paths = [f"{self.root}/rows/{EPOCH}={epoch}/ano={year}/mes={month}" for year, month, epoch in months]
        return (reader.parquet(*paths) if paths else self.spark.createDataFrame([], _SCHEMA)).drop(EPOCH)

    def read(self) -> DataFrame:
        """One row per service, month and group, with the file it comes from."""
        return self._rows(self._months()).select(*COLUMNS)

    def _write(self, rows: DataFrame, path: str, epoch: int, by: list[str]) -> None:
        placed = rows.withColumn(EPOCH, F.lit(epoch).cast("long"))
        writer = placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(EPOCH, *by).parquet(f"{self.root}/{path}")

    def merge(self, rows: DataFrame, epoch: int) -> None:
        """Merge ``rows``, which have COLUMNS and ``received_at``, as micro-batch ``epoch``."""
        rows = save(rows.select(*COLUMNS, "received_at"), f"arrived-{epoch}")
        months = rows.select(*MONTH).distinct()
        touched = {tuple(r) for r in months.collect()}
        if not touched:
            return
        stored = self._rows([m for m in self._months(before=epoch) if m[:2] in touched])
        merged = newest(stored.unionByName(rows)).repartition(*MONTH, F.pmod(F.hash("grupo_economico"), F.lit(16)))
        self._write(merged, "rows", epoch, MONTH)
        self._write(months.coalesce(1), "months", epoch, [])


def start_current_stream(
    arrivals: DataFrame, rows: DataFrame, table: CurrentMetrics, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``table`` current with the files of ``arrivals``, whose decoded rows are in ``rows``."""

    def handle(batch: DataFrame, epoch: int) -> None:
        if not batch.isEmpty():
            files = batch.select("file_id", "service", "received_at")
            tidy = batch_delivery(batch, rows).tidy.drop("service")
            table.merge(tidy.join(files, "file_id"), epoch)

    return start(arrivals, handle, checkpoint, available_now)
