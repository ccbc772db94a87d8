from decimal import Decimal

import pytest

from indimart.operators import annual, facts_sql, quality, reshape_sql
from indimart.plans import ingest_jobs, report_jobs
from indimart.spec import DIM_GROUP_SCHEMA, DIM_SERVICE_SCHEMA, FACT_COLUMNS, FACT_SCHEMA, METRICS
from tests.oracle import assert_same_rows

CASES = [
    (report_jobs.annual_complaint_totals, facts_sql.ANNUAL_COMPLAINT_TOTALS_SQL),
    (report_jobs.annual_indicator_ranking, facts_sql.ANNUAL_INDICATOR_RANKING_SQL),
    (ingest_jobs.implausible_values, reshape_sql.IMPLAUSIBLE_VALUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def star(spark, facts):
    """Invented facts (year, group, values by metric) of one service, with their dimensions."""
    rows = []
    for i, (year, group, values) in enumerate(facts):
        own = {"id_fato": i, "id_tempo": year, "id_servico": 1, "id_grupo_economico": group}
        own |= {m: None if v is None else Decimal(v) for m, v in values.items()}
        rows.append(tuple(own.get(c) for c in FACT_COLUMNS))
    return (
        spark.createDataFrame(rows, FACT_SCHEMA),
        spark.createDataFrame([(y, y) for y in range(2015, 2020)], "id_tempo long, ano int"),
        spark.createDataFrame([(1, "SMP")], DIM_SERVICE_SCHEMA),
        spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], DIM_GROUP_SCHEMA),
    )


def test_complaint_totals_by_hand(spark):
    of = lambda asked, answered: {annual.COMPLAINTS: asked, annual.ANSWERED: answered}
    facts = [
        (2015, 1, of(30, 15)), (2015, 1, of(30, 15)), (2015, 1, of(None, 9)), (2015, 2, of(10, None)),
        (2016, 1, of(0, 0)), (2017, 2, of(None, None)), (2018, 9, of(5, 5)), (1999, 1, of(5, 5)),
    ]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in annual.annual_complaint_totals(*star(spark, facts)).collect()}
    totals = {
        (2015, "SMP", "A"): (2, 30, 24, 50.0, 75.0), (2015, "SMP", "B"): (1, 10, None, None, 25.0),
        2015: (3, 40, 24, 50.0, 100.0), 2016: (1, 0, 0, None, None), 2017: (1, None, None, None, None),
        (2016, "SMP", "A"): (1, 0, 0, None, None), (2017, "SMP", "B"): (1, None, None, None, None),
    }
    expected = {k: v for k, v in totals.items() if isinstance(k, tuple)}
    for year in (2015, 2016, 2017):
        expected |= {(year, "SMP", None): totals[year], (year, None, None): totals[year]}
    assert found == expected


def test_ranking_by_hand(spark):
    of = lambda value: {"indicador_desempenho_atendimento": value}
    facts = [
        (2015, 1, of("80")), (2015, 2, of("70")), (2015, 3, of("70")), (2016, 2, of("50.0001")), (2016, 2, of("50.0002")),
        (2016, 3, of("50.0002")), (2017, 1, of("-0.0001")), (2017, 1, of("0")), (2017, 2, of("-1")), (2017, 3, of(None)),
    ]
    found = {tuple(r)[::2][:2]: tuple(r)[3:] for r in annual.annual_indicator_ranking(*star(spark, facts)).collect()}
    assert found == {
        (2015, "A"): (Decimal("80"), 1, None, None), (2015, "B"): (Decimal("70"), 2, None, None),
        (2015, "C"): (Decimal("70"), 2, None, None), (2016, "B"): (Decimal("50.0002"), 1, 2, 1),
        (2016, "C"): (Decimal("50.0002"), 1, 2, 1), (2017, "A"): (Decimal("-0.0001"), 1, None, None),
        (2017, "B"): (Decimal("-1"), 2, 1, -1),
    }


def test_each_broken_rule_is_a_row(spark):
    inf = float("inf")
    values = dict.fromkeys(METRICS) | {
        "indicador_desempenho_atendimento": 100.0, "indice_reclamacoes": 1e6, "quantidade_reabertas": -2.5, "quantidade_respondidas": -inf,
        "quantidade_reclamacoes": -0.0, "taxa_reabertas": 100.5, "taxa_respondidas_periodo": inf,
    }
    tidy = spark.createDataFrame([(1, 2019, 1, "A", *values.values())], "file_id long, ano int, mes int, grupo_economico string, "
                                 + ", ".join(f"{m} double" for m in METRICS))
    assert sorted((r.metrica, r.regra, r.valor) for r in quality.implausible_values(tidy).collect()) == [
        ("quantidade_reabertas", "fractional", -2.5), ("quantidade_reabertas", "negative", -2.5),
        ("quantidade_respondidas", "infinite", -inf), ("quantidade_respondidas", "negative", -inf),
        ("taxa_reabertas", "above_100", 100.5), ("taxa_respondidas_periodo", "above_100", inf),
        ("taxa_respondidas_periodo", "infinite", inf),
    ]
