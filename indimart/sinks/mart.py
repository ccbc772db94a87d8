"""The star schema stored as Parquet tables under one folder.

Every table is partitioned by ``load_batch``. A load writes its new members,
facts and quarantined rows into its own batch partition and then appends its
per-file rows to ``load_log``. That last write is the commit: readers only see
batches present in the log, so a batch's members and facts become visible
together or not at all. Each attempt claims a new batch number, so what a
failed one left behind never becomes visible.

The log also carries the id high-water marks after each batch, so the next
load continues ids without scanning the fact table.

A batch can also take rows away, in the same commit. It can retire the facts of
earlier deliveries, which readers then leave out, and it can rewrite whole
tables, after which readers ignore those tables' earlier batches. For this,
every stored fact carries the file and the batch that brought it.

A mart can be layered on a prior star schema stored elsewhere: its tables
are read in place as batch 0 and never copied or written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indimart.functions.joins import bounded_side
from indimart.spec import (
    DIM_GROUP,
    DIM_GROUP_SCHEMA,
    DIM_SERVICE,
    DIM_SERVICE_SCHEMA,
    DIM_TIME,
    DIM_TIME_SCHEMA,
    FACT,
    FACT_SCHEMA,
)
from indimart.storage import read_if_written, read_table

BATCH = "load_batch"
LOG = "load_log"
REJECTED = "rejected_rows"
FACT_SOURCE = "fact_sources"
DELIVERED = "delivered_files"
RETIRED = "retired_deliveries"
REWRITTEN = "rewritten_tables"
CLAIMED = "claimed_batches"

REJECTED_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("ano", T.IntegerType()),
    T.StructField("mes", T.IntegerType()),
    T.StructField("grupo_economico", T.StringType()),
    T.StructField("reason", T.StringType()),
])
# Where each fact came from: its file and tidy-row key.
FACT_SOURCE_SCHEMA = T.StructType([
    T.StructField("id_fato", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("ano", T.IntegerType()),
    T.StructField("mes", T.IntegerType()),
    T.StructField("grupo_economico", T.StringType()),
])
LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("facts_written", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("max_id_tempo", T.LongType()),
    T.StructField("max_id_servico", T.LongType()),
    T.StructField("max_id_grupo_economico", T.LongType()),
    T.StructField("max_id_fato", T.LongType()),
    T.StructField("base_path", T.StringType()),
])
# Files whose facts a batch brought, by path, so that a later delivery finds its predecessor.
DELIVERED_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("arrival_rank", T.LongType()),
])
# What a stored fact was brought by; a retired delivery is named by the same two values.
ORIGIN_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_batch", T.LongType()),
])
ORIGIN = ORIGIN_SCHEMA.names
SCHEMAS = {
    DIM_TIME: DIM_TIME_SCHEMA,
    DIM_SERVICE: DIM_SERVICE_SCHEMA,
    DIM_GROUP: DIM_GROUP_SCHEMA,
    FACT: FACT_SCHEMA,
    REJECTED: REJECTED_SCHEMA,
    FACT_SOURCE: FACT_SOURCE_SCHEMA,
    LOG: LOG_SCHEMA,
    DELIVERED: DELIVERED_SCHEMA,
    RETIRED: ORIGIN_SCHEMA,
    REWRITTEN: T.StructType([T.StructField("table_name", T.StringType())]),
    CLAIMED: T.StructType([T.StructField("claimed_at", T.TimestampType())]),
}
ID_COLUMNS = {
    DIM_TIME: "id_tempo",
    DIM_SERVICE: "id_servico",
    DIM_GROUP: "id_grupo_economico",
    FACT: "id_fato",
}
SEED_RUN = "seed"


def _stored(table: str) -> T.StructType:
    """The schema of a table's files: its columns, a fact's origin and the batch."""
    origin = ORIGIN_SCHEMA.fields if table == FACT else []
    return T.StructType([*SCHEMAS[table].fields, *origin, T.StructField(BATCH, T.LongType())])


class Mart:
    """A star schema under ``root``: dimensions, facts, quarantine and log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._committed: list[int] | None = None
        self._base: str | None = None
        self._base_known = False
        self._present: set[str] = set()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _own(self, table: str) -> DataFrame:
        """The table's own batch partitions; empty while nothing was written."""
        schema = _stored(table)
        if table not in self._present:
            if not self.exists(table):
                return self.spark.createDataFrame([], schema)
            self._present.add(table)
        return self.spark.read.schema(schema).parquet(self.path(table))

    def base(self) -> str | None:
        """Folder of the prior star schema this mart is layered on, if any."""
        if not self._base_known:
            rows = self._own(LOG).where(F.col("base_path").isNotNull()).select("base_path").limit(1).collect()
            self._base = rows[0][0] if rows else None
            self._base_known = True
        return self._base

    def _raw(self, table: str) -> DataFrame:
        own = self._own(table)
        if table in ID_COLUMNS and self.base() is not None:
            prior = read_table(self.spark, self.base(), table).select(
                [F.col(f.name).cast(f.dataType) for f in SCHEMAS[table].fields]
            ).withColumn(BATCH, F.lit(0).cast("long"))
            return prior.unionByName(own, allowMissingColumns=True)
        return own

    def batch_rows(self, table: str, batches: list[int], origin: Sequence[str] = ()) -> DataFrame:
        """Rows of ``table`` written by the given batches (committed or not), with the columns of ``origin``."""
        return self._raw(table).where(F.col(BATCH).isin(batches)).select(*SCHEMAS[table].names, *origin)

    def exists(self, table: str) -> bool:
        return read_if_written(self.spark, self.path(table), _stored(table)) is not None

    def log(self) -> DataFrame:
        """Per-file rows of all committed batches."""
        return self._own(LOG)

    def committed_batches(self) -> list[int]:
        """Numbers of the committed batches (one per load, a short list).
        Kept until this object commits; a mart has one writer at a time."""
        if self._committed is None:
            self._committed = sorted(r[0] for r in self.log().select(BATCH).distinct().collect())
        return self._committed

    def current_batches(self, table: str) -> list[int]:
        """The committed batches that hold the rows of ``table``: from the last one that rewrote it on."""
        committed = self.committed_batches()
        if not self.exists(REWRITTEN):
            return committed
        rewrites = self._own(REWRITTEN).where(F.col(BATCH).isin(committed) & (F.col("table_name") == table))
        first = rewrites.agg(F.max(BATCH)).first()[0] or 0
        return [b for b in committed if b >= first]

    def written_batches(self, table: str) -> list[int]:
        """The batches of ``current_batches`` that wrote any rows of ``table``."""
        own = self._own(table).where(F.col(BATCH).isin(self.current_batches(table)))
        return sorted(r[0] for r in own.select(BATCH).distinct().collect())

    def read(self, table: str) -> DataFrame:
        """Committed rows of ``table``.

        Uncommitted batch partitions are pruned by a partition filter on the
        committed batch numbers, so they are never listed for reading -- a
        retry may replace them while earlier frames are still in use.
        """
        return self.read_stored(table).select(*SCHEMAS[table].names)

    def read_with_batch(self, table: str) -> DataFrame:
        """Committed rows of a table that is never rewritten, with the batch of each."""
        return self._raw(table).where(F.col(BATCH).isin(self.committed_batches()))

    def read_stored(self, table: str) -> DataFrame:
        """Committed rows of ``table``; facts with their origin."""
        rows = self._raw(table)
        if table == LOG:
            return rows.drop(BATCH)
        rows = rows.where(F.col(BATCH).isin(self.current_batches(table))).drop(BATCH)
        if table == FACT and self.exists(RETIRED):
            retired = self.read(RETIRED)
            rows = rows.join(bounded_side(retired, retired.count()), ORIGIN, "left_anti")
        return rows

    def next_batch(self) -> int:
        value = self.log().agg(F.max(BATCH)).first()[0]
        return 0 if value is None else int(value) + 1

    def claim_batch(self) -> int:
        """A batch number that no attempt has used before."""
        claimed = self._own(CLAIMED).agg(F.max(BATCH)).first()[0]
        batch = max(self.next_batch(), 0 if claimed is None else claimed + 1)
        self.write_batch(batch, {CLAIMED: self.spark.range(1).select(F.current_timestamp().alias("claimed_at"))})
        return batch

    def high_water(self) -> dict[str, int]:
        """Largest committed id of each table, from the log."""
        cols = ["max_id_tempo", "max_id_servico", "max_id_grupo_economico", "max_id_fato"]
        row = self.log().agg(*[F.max(c).alias(c) for c in cols]).first()
        return {c: int(row[c] or 0) for c in cols}

    def write_batch(self, batch: int, frames: dict[str, DataFrame]) -> None:
        """Write each table's rows of one batch, replacing that batch's
        partition from any earlier attempt."""
        for table, df in frames.items():
            brought_now = {"file_id": F.lit(None), "file_batch": F.lit(batch)}
            cols = [
                F.col(f.name) if f.name in df.columns else brought_now[f.name].cast("long").alias(f.name)
                for f in _stored(table).fields[:-1]
            ]
            (
                df.select(*cols)
                .withColumn(BATCH, F.lit(batch).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(BATCH)
                .parquet(self.path(table))
            )
            self._present.add(table)

    def append_members(self, table: str, members: DataFrame, run_id: str) -> None:
        """Commit new members of a dimension, whose ids loads then continue from."""
        last = members.agg(F.max(ID_COLUMNS[table])).first()[0]
        if last is None:
            return
        batch = self.claim_batch()
        self.write_batch(batch, {table: members})
        marks = [last if c == f"max_{ID_COLUMNS[table]}" else None for c in LOG_SCHEMA.names if c.startswith("max_")]
        self.commit(batch, self.spark.createDataFrame([(run_id, None, "appended", None, 0, 0, *marks, None)], LOG_SCHEMA))

    def rewrite(self, run_id: str, frames: dict[str, DataFrame], after_step: Callable[[str, int], None] | None = None) -> int:
        """Replace the rows of several tables with ``frames`` in one commit; returns the batch."""
        batch = self.claim_batch()
        names = self.spark.createDataFrame([(table,) for table in frames], SCHEMAS[REWRITTEN])
        self.write_batch(batch, {**frames, REWRITTEN: names})
        if after_step is not None:
            after_step("written", batch)
        entry = (run_id, None, "rewritten", None, 0, 0, *[None] * 5)
        self.commit(batch, self.spark.createDataFrame([entry], LOG_SCHEMA))
        return batch

    def commit(self, batch: int, log_rows: DataFrame) -> None:
        """Record a batch as committed by writing its log rows."""
        self._committed = None
        self.write_batch(batch, {LOG: log_rows})
        self._committed = None

    def seed(self, tables_dir: str) -> Mart:
        """Layer the mart on a prior star schema (one Parquet table per name in
        ``tables_dir``), read in place as the first committed batch, once."""
        if self.exists(LOG) and self.next_batch() > 0:
            return self
        marks = {}
        for table, id_col in ID_COLUMNS.items():
            value = read_table(self.spark, tables_dir, table).agg(F.max(id_col)).first()[0]
            marks[f"max_{id_col}"] = int(value or 0)
        log = self.spark.createDataFrame(
            [(SEED_RUN, None, "seed", None, 0, 0, marks["max_id_tempo"], marks["max_id_servico"],
              marks["max_id_grupo_economico"], marks["max_id_fato"], tables_dir.rstrip("/"))],
            LOG_SCHEMA,
        )
        self.commit(0, log)
        self._base_known = False
        return self
