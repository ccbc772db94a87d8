"""Preview of a load, similar names and report revisions, each beside a plain recomputation."""

import datetime
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indimart.operators import report
from indimart.operators.preview import fact_outlook
from indimart.operators.revisions import _spans, report_revisions
from indimart.spec import DIM_GROUP_SCHEMA, DIM_TIME_SCHEMA, FACT_SCHEMA


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_facts_are_judged_against_earlier_ones(spark):
    rng = random.Random(6)
    fact = lambda i: (i, rng.randrange(4), 1, rng.randrange(3), rng.choice([None, Decimal(1)]), *[None] * 11)
    stored, planned = [fact(i) for i in range(4)], [(fact(10 + i), 1 + i // 6) for i in range(60)]
    frame = lambda rows: spark.createDataFrame(rows, FACT_SCHEMA)
    ranks = spark.createDataFrame([(f[0], rank) for f, rank in planned], "id_fato long, arrival_rank int")
    found = fact_outlook(frame(stored), frame([f for f, _ in planned]).join(ranks, "id_fato")).collect()
    expected = defaultdict(Counter)
    for f, rank in planned:
        before = stored + [g for g, r in planned if r < rank]
        same, key = any(g[1:] == f[1:] for g in before), any(g[1:4] == f[1:4] for g in before)
        expected[rank]["repetidos" if same else "divergentes" if key else "novos"] += 1
    kinds = ["repetidos", "divergentes", "novos"]
    assert {r.arrival_rank: [r[k] for k in kinds] for r in found} == {n: [c[k] for k in kinds] for n, c in expected.items()}
    assert all(r.fatos == 6 for r in found)


def test_facts_meet_in_one_shuffle(spark, capsys):
    facts = spark.createDataFrame([], FACT_SCHEMA)
    fact_outlook(facts, facts.withColumn("arrival_rank", F.lit(1))).explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    # The other one brings the counts of a file together.
    assert len(shuffles) == 2 and sum("id_grupo_economico" in line for line in shuffles) == 1


def test_revisions_equal_a_report_for_each_date(spark):
    rng, day = random.Random(8), datetime.date(2020, 1, 1)
    later = lambda n: day + datetime.timedelta(days=n)
    fact = lambda i: (i, rng.randrange(1, 7), 1, rng.randrange(1, 5), *[None] * 10, Decimal(rng.randrange(3)), None)
    known = [None, *range(-3, 40)]
    rows = [(*fact(i), None if (n := rng.choice(known)) is None else later(n)) for i in range(150)]
    facts = spark.createDataFrame(rows, T.StructType([*FACT_SCHEMA, T.StructField("known_on", T.DateType())]))
    months = spark.createDataFrame([(i, 2019, i, datetime.date(2019, i, 1)) for i in range(1, 7)], DIM_TIME_SCHEMA)
    groups = spark.createDataFrame([(i, f"GROUP {i}") for i in range(1, 5)], DIM_GROUP_SCHEMA)
    dates = [later(n) for n in (30, 0, 1, 12)]
    found = {(r.as_of, r.mes): (r.taxa_variacao_media, r.grupos) for r in report_revisions(facts, months, groups, dates).collect()}
    expected = {}
    for date in dates:
        then = report.changes(facts.where(F.col("known_on").isNull() | (F.col("known_on") <= date)), months, groups)
        change = F.col("taxa_variacao_individual")
        for r in then.groupBy("mes").agg(F.avg(change).alias("mean"), F.count(change).alias("n")).collect():
            expected[date, r.mes] = (r.mean, r.n)
    assert found.keys() == expected.keys() and len(expected) > 20
    for key, (mean, n) in expected.items():
        assert found[key] == (None if mean is None else pytest.approx(mean), n)


def test_a_mean_that_stays_is_worked_out_once_for_all_dates():
    versions = pa.table({"month": [10, 40, 40], "since": [0, 0, 500], "mean": [2.0, 3.0, 5.0]})
    found = _spans(np.arange(1000))(versions).to_pylist()
    assert [(r["month"], r["first"], r["after"], r["ida_mensal_medio"], r["ida_mes_anterior"]) for r in found] == [
        (10, 0, 1000, 2.0, 0.0), (40, 0, 500, 3.0, 2.0), (40, 500, 1000, 5.0, 2.0)
    ]
