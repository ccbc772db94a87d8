"""The report's monthly mean change as it stood at earlier dates."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indimart.operators import report
from indimart.spec import REPORT_MEASURE

_EPOCH = datetime.date(1970, 1, 1)
_ALWAYS = -(2**31)


def _spans(days: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """For one group: its monthly means beside the month before, and the dates between which they stood."""

    def spans(versions: pa.Table) -> pa.Table:
        month, since, mean = (versions[name].to_numpy() for name in ("month", "since", "mean"))
        months, row = np.unique(month, return_inverse=True)
        order = np.argsort(since, kind="stable")
        means = np.full((len(months), len(days)), np.nan)
        means[row[order], np.searchsorted(days, since[order])] = mean[order]
        # A mean stands until the next one; months without one are skipped, not filled.
        last = np.maximum.accumulate(np.where(np.isnan(means), 0, np.arange(len(days))), axis=1)
        means = np.take_along_axis(means, last, axis=1)
        last = np.maximum.accumulate(np.where(np.isnan(means), 0, np.arange(len(months))[:, None]), axis=0)
        before = np.zeros_like(means)
        before[1:] = np.nan_to_num(np.take_along_axis(means, last, axis=0)[:-1])
        begins = ~np.isnan(means)
        begins[:, 1:] &= (means[:, 1:] != means[:, :-1]) | (before[:, 1:] != before[:, :-1])
        row, first = np.nonzero(begins)
        after = np.where(np.append(row[1:] == row[:-1], False), np.append(first[1:], 0), len(days))
        return pa.table({
            "month": months[row], "first": first.astype(np.int32), "after": after.astype(np.int32),
            "ida_mensal_medio": means[row, first], "ida_mes_anterior": before[row, first],
        })

    return spans


def report_revisions(
    facts: DataFrame,
    dim_time: DataFrame,
    dim_group: DataFrame,
    dates: Sequence[datetime.date],
    measure: str = REPORT_MEASURE,
) -> DataFrame:
    """Per date of ``dates`` and month: the mean change over the groups, from the facts known on that date.

    ``facts`` have ``known_on``, the date from which they count; null means always. Returns
    ``as_of``, ``mes``, ``taxa_variacao_media`` and ``grupos``, the number of groups with a change.

    A group's change is worked out once for all the dates between which it stood the same,
    and the changes are summed by these spans. Only the sums, at most one for each month and pair of
    dates, are repeated for every date, so the work does not grow with the number of dates.
    """
    dates = sorted(set(dates))
    if not dates:
        dates = [_EPOCH]
        facts = facts.limit(0)
    known = facts.where(F.col(measure).isNotNull() & (F.col("known_on").isNull() | (F.col("known_on") <= F.lit(dates[-1]))))
    sums = report.measure_sums(known, dim_time, dim_group, [measure], ["known_on"])
    since = F.coalesce(F.unix_date("known_on"), F.lit(_ALWAYS))
    so_far = Window.partitionBy(report.GROUP, report.MONTH).orderBy("since")
    total = lambda part: F.sum(f"{measure}__{part}").over(so_far)
    versions = sums.repartition(report.GROUP).withColumn("since", since).select(
        report.GROUP,
        F.coalesce(F.unix_date(report.MONTH), F.lit(_ALWAYS)).alias("month"),
        "since",
        (total("sum").cast("double") / total("n")).alias("mean"),
    )
    days = np.array([(date - _EPOCH).days for date in dates])
    spans = versions.groupBy(report.GROUP).applyInArrow(
        _spans(days), "month int, first int, after int, ida_mensal_medio double, ida_mes_anterior double"
    )
    stood = report.pct_change(spans).groupBy("month", "first", "after").agg(
        F.sum("taxa_variacao_individual").alias("total"), F.count("taxa_variacao_individual").alias("n")
    )
    as_of = F.slice(F.array(*[F.lit(date) for date in dates]), F.col("first") + 1, F.col("after") - F.col("first"))
    return stood.select("*", F.explode(as_of).alias("as_of")).groupBy("as_of", "month").agg(
        F.try_divide(F.sum("total"), F.sum("n")).alias("taxa_variacao_media"), F.sum("n").alias("grupos")
    ).select("as_of", F.when(F.col("month") != _ALWAYS, F.date_from_unix_date("month")).alias(report.MONTH), "taxa_variacao_media", "grupos")
