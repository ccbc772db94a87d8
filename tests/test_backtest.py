import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from indimart.models.backtest import PENALTY, SHARES, backtest
from indimart.plans import report_jobs

SCHEMA = "mes date, grupo_economico string, ida_mensal_medio double"


def made_up_means(seed=3, months=14, groups=9):
    rng = random.Random(seed)
    level = {f"G{g}": rng.uniform(40, 90) for g in range(groups)}
    month = [datetime.date(2016 + m // 12, m % 12 + 1, 1) for m in range(months)]
    return [(m, g, x + rng.gauss(0, 6)) for m in month for g, x in level.items() if rng.random() < 0.8]


def plain_forecasts(rows):
    """Every forecast from a plain loop that sees earlier rows only."""
    def inputs(at, group):
        own = [x for m, g, x in sorted(rows) if g == group and m < at]
        recent = sorted({m for m, _, _ in rows if m < at})[-3:]
        return own and (own[-1], np.array([1, np.mean(own[-3:]) - own[-1], np.mean(own) - own[-1], np.mean([x for m, _, x in rows if m in recent]) - own[-1]]))

    seen, errors, found = [], np.zeros(len(SHARES)), {}
    for at in sorted({m for m, _, _ in rows}):
        now = [(g, x, *inputs(at, g)) for m, g, x in rows if m == at and inputs(at, g)]
        if not now:
            continue
        z = np.array([s[0] for s in seen]).reshape(-1, 4)
        weights = np.linalg.solve(z.T @ z + PENALTY * np.eye(4), z.T @ np.array([s[1] for s in seen]))
        share = SHARES[errors.argmin()]
        for group, actual, previous, x in now:
            found[at, group] = (actual, previous, previous + share * (x @ weights))
            errors = errors + [abs(s * (x @ weights) - actual + previous) for s in SHARES]
            seen.append((x, actual - previous))
    return found


def test_matches_a_plain_loop_and_ignores_the_future(spark):
    rows = made_up_means()
    found = {(r.mes, r.grupo_economico): tuple(r)[2:] for r in backtest(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = plain_forecasts(rows)
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, abs=1e-5)
    cut = rows[70][0]
    changed = [r if r[0] < cut else (r[0], r[1], r[2] * 3) for r in rows if r[0] <= cut]
    again = backtest(spark.createDataFrame(changed, SCHEMA).repartition(5)).where(F.col("mes") <= F.lit(cut)).collect()
    assert again and all(r.forecast == found[r.mes, r.grupo_economico][2] for r in again)
    assert backtest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_worse_than_the_last_value(spark, sf01):
    found = report_jobs.forecast_backtest(spark, sf01)
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("actual"))).alias(c)
    row = found.agg(F.count("*").alias("n"), F.count("forecast").alias("known"), error("forecast"), error("previous")).first()
    assert row.n == row.known >= 1000 and row.forecast <= row.previous
