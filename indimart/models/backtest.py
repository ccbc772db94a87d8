"""Backtest of the rate forecast: every past month forecast from earlier months only.

A forecast corrects a group's last mean by how far it lies from the group's recent and
long-run means and from its peers. Each month has its own linear model of that
correction, solved from sums over the months before it, and uses as much of it as would
have served best so far. All sums are exact, so equal input gives equal forecasts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How much of the correction a month may use.
SHARES = (0.0, 0.5, 1.0)
#: Rows' worth of belief that no correction is needed.
PENALTY = 10.0
INPUTS = ["one", "recent", "history", "peers"]


def _exact_sum(value: Column) -> Column:
    """A sum that does not depend on the order of the rows."""
    return F.sum(value.cast("decimal(28,9)")).cast("double")


def history_features(means: DataFrame, value: str = "ida_mensal_medio") -> DataFrame:
    """Per month and group with an earlier mean: that mean and what else was known before the month.

    ``recent`` and ``history`` are the group's means over its last three and all earlier
    months, ``peers`` the mean of all groups over the last three months; each as the
    difference from ``previous``.
    """
    own = Window.partitionBy("grupo_economico").orderBy("mes")
    # One row per month, so a single partition is bounded by the calendar.
    last = Window.orderBy("mes").rowsBetween(-3, -1)
    months = means.groupBy("mes").agg(_exact_sum(F.col(value)).alias("total"), F.count("*").alias("groups"))
    peers = months.select("mes", (F.sum("total").over(last) / F.sum("groups").over(last)).alias("peers"))
    known = means.select(
        "mes",
        "grupo_economico",
        F.col(value).alias("actual"),
        F.lag(value).over(own).alias("previous"),
        F.avg(value).over(own.rowsBetween(-3, -1)).alias("recent"),
        F.avg(value).over(own.rowsBetween(Window.unboundedPreceding, -1)).alias("history"),
    ).where(F.col("previous").isNotNull())
    differences = [(F.col(c) - F.col("previous")).alias(c) for c in ("recent", "history", "peers")]
    return known.join(F.broadcast(peers), "mes").select(
        "mes", "grupo_economico", "actual", "previous", F.lit(1.0).alias("one"), *differences
    )


def _before(table: np.ndarray) -> np.ndarray:
    """Running sums over the rows before each row."""
    return np.cumsum(np.concatenate([np.zeros_like(table[:1]), table[:-1]]), axis=0)


def _by_month(features: DataFrame, sums: list[Column]) -> tuple[list, np.ndarray]:
    """The months in order and their sums; one row per month comes to the driver."""
    rows = features.groupBy("mes").agg(*[_exact_sum(s).alias(f"s{i}") for i, s in enumerate(sums)]).orderBy("mes").collect()
    return [r.mes for r in rows], np.array([r[1:] for r in rows], float).reshape(len(rows), len(sums))


def _with_month_values(features: DataFrame, months: list, values: np.ndarray, names: list[str]) -> DataFrame:
    rows = [(month, *map(float, own)) for month, own in zip(months, values, strict=True)]
    table = features.sparkSession.createDataFrame(rows, "mes date, " + ", ".join(f"{n} double" for n in names))
    return features.join(F.broadcast(table), "mes")


def backtest(means: DataFrame) -> DataFrame:
    """Per month and group that has an earlier mean: ``actual``, ``previous`` and ``forecast``.

    ``means`` has ``mes, grupo_economico, ida_mensal_medio``, one row per month and group.
    """
    features = history_features(means)
    change = F.col("actual") - F.col("previous")
    size = len(INPUTS)
    products = [F.col(a) * F.col(b) for a in INPUTS for b in INPUTS] + [F.col(a) * change for a in INPUTS]
    months, sums = _by_month(features, products)
    sums = _before(sums)
    squares = sums[:, : size * size].reshape(-1, size, size) + PENALTY * np.eye(size)
    weights = np.linalg.solve(squares, sums[:, size * size :, None])[:, :, 0]
    names = [f"w_{name}" for name in INPUTS]
    correction = sum((F.col(w) * F.col(x) for w, x in zip(names, INPUTS, strict=True)), F.lit(0.0))
    features = _with_month_values(features, months, weights, names).withColumn("correction", correction)

    _, errors = _by_month(features, [F.abs(F.col("correction") * share - change) for share in SHARES])
    shares = np.array(SHARES)[_before(errors).argmin(axis=1)] if months else np.zeros(0)
    found = _with_month_values(features, months, shares[:, None], ["share"])
    forecast = F.col("previous") + F.col("share") * F.col("correction")
    return found.select("mes", "grupo_economico", "actual", "previous", forecast.alias("forecast"))
