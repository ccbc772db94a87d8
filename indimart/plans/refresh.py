"""Keeping a stored variation report current as files bring facts.

State: per (month, group) the exact sum and count of the report measure,
stored as versions that record the last load batch they include. A refresh
folds in only the facts of committed batches after that one (their partitions
are pruned by batch number, so the fact table is never rescanned).

The stored report gets one update for each file that a refresh folds in, in the
order of arrival. An update holds the months that the file changes: those it brought
facts for, and for each group in it, that group's next observed month, whose previous
value may have changed. So the report can be read as it stood after any file. All files
of a refresh are followed in one pass, so the number of jobs does not grow with the files.

Every step is idempotent: the updates that build on one state are replaced
whole, and the next state is published last, so a refresh interrupted anywhere
is simply run again.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indimart.functions.joins import bounded_side
from indimart.operators import report
from indimart.sinks.mart import ORIGIN, Mart
from indimart.sinks.versions import VersionedTable
from indimart.spec import DIM_GROUP, DIM_TIME, FACT, REPORT_GROUPS, REPORT_MEASURE
from indimart.storage import save

SUM_TYPE = T.DecimalType(38, 4)
#: Changes are summed exactly, so that one taken back leaves no trace.
CHANGE_TYPE = T.DecimalType(38, 12)
#: Stands before every fact id.
_STATE = -(2**63)
_SHIFTS = pa.schema({
    report.GROUP: pa.string(), "month": pa.int32(), "since": pa.int64(),
    "ida_mensal_medio": pa.float64(), "ida_mes_anterior": pa.float64(), "stands": pa.bool_(),
})


def _shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each monthly mean of a group and the one before it, when they begin and, not ``stands``, when they end.

    Rows come by group and ``since``. Only listed groups keep their name.
    """
    columns = (report.GROUP, "since", "month", "mean")
    rows = chain.from_iterable(zip(*(batch[name].to_pylist() for name in columns), strict=True) for batch in batches)
    found = []
    for group, own in groupby(rows, itemgetter(0)):
        name = group if group in REPORT_GROUPS else None
        months, means, stood = [], {}, {}
        for since, file in groupby(own, itemgetter(1)):
            touched = set()
            for *_, month, mean in file:
                if month not in means:
                    insort(months, month)
                means[month] = mean
                touched.add(month)
            following = {months[at] for month in touched if (at := bisect_right(months, month)) < len(months)}
            for month in touched | following:
                at = bisect_left(months, month)
                if month in stood:
                    found.append((name, month, since, *stood[month], False))
                stood[month] = means[month], means[months[at - 1]] if at else 0.0
                found.append((name, month, since, *stood[month], True))
            if len(found) > 50_000:
                yield _batch(found)
                found = []
    if found:
        yield _batch(found)


def _batch(found: list[tuple]) -> pa.RecordBatch:
    columns = zip(*found, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, _SHIFTS.types, strict=True)], schema=_SHIFTS)


def report_updates(versions: DataFrame) -> DataFrame:
    """The report's rows as each file changes them, from ``grupo_economico, month, since, mean``.

    ``since`` is the first fact id of the file that brought a mean about. Returns ``since`` and
    the report's columns.
    """
    rows = versions.repartition(report.GROUP).sortWithinPartitions(report.GROUP, "since")
    shifts = rows.mapInArrow(
        _shifts,
        "grupo_economico string, month int, since long, ida_mensal_medio double, ida_mes_anterior double, stands boolean",
    )
    change, stands = F.col("taxa_variacao_individual"), F.col("stands")
    exact = change.cast(CHANGE_TYPE)
    own = [stands & (F.col(report.GROUP) == group) for group in REPORT_GROUPS]
    files = report.pct_change(shifts).groupBy("month", "since").agg(
        F.sum(F.when(stands, exact).otherwise(-exact)).alias("total"),
        F.sum(F.when(change.isNotNull(), F.when(stands, 1).otherwise(-1))).alias("n"),
        *[F.max(is_own).alias(f"_has{i}") for i, is_own in enumerate(own)],
        *[F.max(F.when(is_own, change)).alias(f"_c{i}") for i, is_own in enumerate(own)],
    )
    so_far = Window.partitionBy("month").orderBy("since")
    total, n = F.sum("total").over(so_far), F.sum("n").over(so_far)
    last = lambda i: F.last(F.when(F.col(f"_has{i}"), F.struct(f"_c{i}")), ignorenulls=True).over(so_far)[f"_c{i}"]
    media = F.col("taxa_variacao_media")
    return files.select(
        "since",
        F.date_from_unix_date("month").alias(report.MONTH),
        F.when(n > 0, total.cast("double") / n).alias("taxa_variacao_media"),
        *[last(i).alias(f"_c{i}") for i in range(len(REPORT_GROUPS))],
    ).select("since", report.MONTH, media, *[(media - F.col(f"_c{i}")).alias(g) for i, g in enumerate(REPORT_GROUPS)])


class ReportRefresher:
    """A stored variation report over ``mart``, kept under ``root``."""

    def __init__(self, spark: SparkSession, mart: Mart, root: str, measure: str = REPORT_MEASURE):
        self.spark = spark
        self.mart = mart
        self.root = root.rstrip("/")
        self.measure = measure
        self.state = VersionedTable(spark, f"{self.root}/state")

    @property
    def report_path(self) -> str:
        return f"{self.root}/report"

    def _applied_through(self) -> int:
        if self.state.current_version() is None:
            return -1
        value = self.state.read().agg(F.max("through_batch")).first()[0]
        return -1 if value is None else int(value)

    def _current_state(self) -> DataFrame:
        if self.state.current_version() is None:
            schema = "mes date, grupo_economico string, s decimal(38,4), n long"
            return self.spark.createDataFrame([], schema)
        return self.state.read().select("mes", "grupo_economico", "s", "n")

    def refresh(self) -> bool:
        """Fold in the committed batches not yet in the state, file by file; returns
        whether anything was applied."""
        done = self._applied_through()
        new_batches = [b for b in self.mart.committed_batches() if b > done]
        if not new_batches:
            return False
        facts = self.mart.batch_rows(FACT, new_batches, ORIGIN).fillna(-1, ORIGIN)
        # Fact ids follow the files' order of arrival.
        files = save(facts.groupBy(*ORIGIN).agg(F.min("id_fato").alias("since")), "refreshed-files")
        sums = report.measure_sums(
            facts.join(bounded_side(files, files.count()), ORIGIN),
            self.mart.read(DIM_TIME), self.mart.read(DIM_GROUP), [self.measure], ["since"],
        )
        delta = sums.select(
            "mes",
            "grupo_economico",
            F.col(f"{self.measure}__sum").cast(SUM_TYPE).alias("s"),
            F.col(f"{self.measure}__n").alias("n"),
            "since",
        ).where(F.col("n") > 0)
        known = save(self._current_state().withColumn("since", F.lit(_STATE)).unionByName(delta), "refreshed-sums")

        so_far = Window.partitionBy("grupo_economico", "mes").orderBy("since")
        versions = known.repartition("grupo_economico").select(
            "grupo_economico",
            F.unix_date("mes").alias("month"),
            "since",
            (F.sum("s").over(so_far).cast("double") / F.sum("n").over(so_far)).alias("mean"),
        )
        (
            report_updates(versions).where(F.col("since") > _STATE)
            .withColumn("builds_on", F.lit(done))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("builds_on")
            .parquet(self.report_path)
        )
        state = known.groupBy("mes", "grupo_economico").agg(F.sum("s").cast(SUM_TYPE).alias("s"), F.sum("n").alias("n"))
        self.state.publish(state.withColumn("through_batch", F.lit(max(new_batches)).cast("long")))
        return True

    def read(self, through: int | None = None) -> DataFrame:
        """The stored report, ordered by month; with ``through``, as it stood after the file that brought this fact id."""
        columns = ["taxa_variacao_media", *REPORT_GROUPS]
        schema = f"since long, mes date, {', '.join(f'`{c}` double' for c in columns)}"
        updates = self.spark.read.schema(schema).parquet(self.report_path)
        if through is not None:
            updates = updates.where(F.col("since") <= through)
        latest = updates.groupBy("mes").agg(F.max_by(F.struct(*columns), "since").alias("row"))
        return latest.select("mes", "row.*").orderBy("mes")
