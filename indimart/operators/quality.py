"""Data-quality views of a delivery: repeated rows, per-file summaries and
what a re-published file changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indimart.functions.joins import bounded_side
from indimart.spec import HEADLINE_METRIC, METRICS, NULL_TOKENS

_PAIR = ["file_id", "grupo_economico", "variavel"]


def duplicate_report_rows(keyed: DataFrame, extracted: DataFrame) -> DataFrame:
    """(file, group, label) pairs on more than one data row, with the number
    of months where their non-null values disagree.

    ``keyed`` are the data rows with group and label; ``extracted`` their
    month cells. Both aggregations combine map-side, so a group repeated on
    many rows of a file is reduced before the shuffle.
    """
    repeated = (
        keyed.where(F.col("grupo_economico").isNotNull() & F.col("variavel").isNotNull())
        .groupBy(*_PAIR)
        .agg(F.count(F.lit(1)).alias("rows"), F.min("row_idx").alias("first_row_idx"))
        .where(F.col("rows") > 1)
    )
    per_month = (
        extracted.where(F.col("valor").isNotNull())
        .join(repeated.select(*_PAIR), _PAIR, "left_semi")
        .groupBy(*_PAIR, "ano", "mes")
        .agg((F.min("valor") != F.max("valor")).alias("_conflict"))
    )
    conflicts = per_month.groupBy(*_PAIR).agg(F.count_if("_conflict").alias("conflict_months"))
    return repeated.join(conflicts, _PAIR, "left").select(
        *_PAIR,
        "rows",
        "first_row_idx",
        F.coalesce(F.col("conflict_months"), F.lit(0)).cast("bigint").alias("conflict_months"),
    )


def file_quality_summary(
    layouts: DataFrame,
    data: DataFrame,
    month_cells: DataFrame,
    keyed: DataFrame,
    repeated: DataFrame,
    pivoted: DataFrame,
    known_files: DataFrame,
    tokens: Sequence[str] = NULL_TOKENS,
    headline: str = HEADLINE_METRIC,
) -> DataFrame:
    """Per readable file: data rows, month cells, unparsable cells, rows
    without group or label, repeated (group, label) pairs, pivoted rows
    without the headline indicator, and tidy rows. Absent counts are 0.

    Counts that share an input come out of one aggregation: all and
    unparsable cells from the month cells, rows without and with the
    headline indicator from the pivot (tidy rows only for ``known_files``,
    the files whose service is in the catalog).
    """
    failed = (
        F.col("cell").isNotNull()
        & ~F.col("cell").isin(list(tokens))
        & F.col("valor").isNull()
        & F.col("grupo_economico").isNotNull()
        & F.col("variavel").isNotNull()
    )
    parts = [
        data.groupBy("file_id").agg(F.count(F.lit(1)).alias("data_rows")),
        month_cells.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("month_cells"), F.count_if(failed).alias("bad_cells")
        ),
        keyed.groupBy("file_id").agg(
            F.count_if(F.col("grupo_economico").isNull() | F.col("variavel").isNull()).alias(
                "keyless_rows"
            )
        ),
        repeated.groupBy("file_id").agg(F.count(F.lit(1)).alias("repeated_pairs")),
        pivoted.groupBy("file_id")
        .agg(
            F.count_if(F.col(headline).isNull()).alias("no_indicator_rows"),
            F.count_if(F.col(headline).isNotNull()).alias("_with_indicator"),
        )
        .join(known_files.withColumn("_known", F.lit(True)), "file_id", "left")
        .select(
            "file_id",
            "no_indicator_rows",
            F.when(F.col("_known"), F.col("_with_indicator")).otherwise(F.lit(0)).alias("tidy_rows"),
        ),
    ]
    names = [
        "data_rows",
        "month_cells",
        "bad_cells",
        "keyless_rows",
        "repeated_pairs",
        "no_indicator_rows",
        "tidy_rows",
    ]
    out = layouts.select("file_id")
    for part in parts:
        out = out.join(part, "file_id", "left")
    return out.select(
        "file_id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]
    )


def redelivered_file_changes(
    manifest: DataFrame, read_files: DataFrame, tidy: DataFrame, file_count: int | None = None
) -> DataFrame:
    """Metric values a re-published file changed against the previous delivery
    of the same path.

    ``read_files`` lists the files reshaping reads (``file_id``); others give
    no rows and count as empty when they are the previous delivery. A row in
    only one delivery compares with null; null against null is no change.
    """
    w = Window.partitionBy("path").orderBy("arrival_rank")
    pairs = (
        manifest.select("file_id", "path", "arrival_rank")
        .withColumn("previous_file_id", F.lag("file_id").over(w))
        .where(F.col("previous_file_id").isNotNull())
        .join(read_files, "file_id", "left_semi")
        .select("path", "file_id", "previous_file_id")
    )
    if file_count is not None:
        pairs = bounded_side(pairs, file_count)
    keys = ["ano", "mes", "grupo_economico"]
    values = F.array(*[F.struct(F.lit(m).alias("metrica"), F.col(m).alias("v")) for m in METRICS])
    new = tidy.join(pairs, "file_id").select(
        "path", "file_id", "previous_file_id", *keys, values.alias("_new")
    )
    old = tidy.withColumnRenamed("file_id", "previous_file_id").join(pairs, "previous_file_id").select(
        "path", "file_id", "previous_file_id", *keys, values.alias("_old")
    )
    both = new.join(old, ["path", "file_id", "previous_file_id", *keys], "full_outer")
    zipped = both.select(
        "path",
        "file_id",
        "previous_file_id",
        *keys,
        F.posexplode(F.array(*[F.lit(m) for m in METRICS])).alias("_i", "metrica"),
        "_new",
        "_old",
    ).select(
        "path",
        "file_id",
        "previous_file_id",
        *keys,
        "metrica",
        F.get(F.col("_old"), F.col("_i"))["v"].alias("old_value"),
        F.get(F.col("_new"), F.col("_i"))["v"].alias("new_value"),
    )
    return zipped.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "path",
        "file_id",
        "previous_file_id",
        "ano",
        "mes",
        "grupo_economico",
        "metrica",
        "old_value",
        "new_value",
    )



# Months after the last covered month beyond which a delivery counts as late.
LATE_AFTER_MONTHS = 2


def late_deliveries(files: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per readable file with month columns: the last month it covers, when it
    arrived, the calendar months between the two, and whether that exceeds
    the usual publication delay."""
    last = layouts.select(
        "file_id",
        F.array_max(
            F.transform("months", lambda m: m["ano"] * 12 + (m["mes"] - 1))
        ).alias("_last"),
    ).where(F.col("_last").isNotNull())
    arrived = F.year("received_at") * 12 + (F.month("received_at") - 1)
    return files.join(last, "file_id").select(
        "file_id",
        "service",
        "path",
        F.make_date(
            (F.col("_last") / 12).cast("int"), (F.col("_last") % 12 + 1).cast("int"), F.lit(1)
        ).alias("last_mes"),
        "received_at",
        (arrived - F.col("_last")).cast("int").alias("months_late"),
        ((arrived - F.col("_last")) > LATE_AFTER_MONTHS).alias("late"),
    )


def _broken_rules(metric: str) -> list[tuple[str, Column]]:
    """The rules that a metric's values must keep, each with the test that shows it broken."""
    value = F.col(metric)
    infinite = F.abs(value) == float("inf")
    rules = [("negative", value < 0), ("infinite", infinite)]
    if metric.startswith("quantidade_"):
        return [*rules, ("fractional", ~infinite & (value != F.rint(value)))]
    if metric == HEADLINE_METRIC or metric.startswith("taxa_"):
        return [*rules, ("above_100", value > 100)]
    return rules


def implausible_values(tidy: DataFrame) -> DataFrame:
    """One row per value of the tidy metrics and rule it breaks, from one pass over the rows.

    Counts must be whole, percentages at most 100, and every value finite and not
    negative. Nulls break no rule.
    """
    broken = [
        F.when(test, F.struct(F.lit(metric).alias("metrica"), F.lit(rule).alias("regra"), F.col(metric).alias("valor")))
        for metric in METRICS
        for rule, test in _broken_rules(metric)
    ]
    found = F.explode(F.array_compact(F.array(*broken))).alias("found")
    return tidy.select("file_id", "ano", "mes", "grupo_economico", found).select(
        "file_id", "ano", "mes", "grupo_economico", "found.*"
    )
