"""A small delivery with hand-derived results, run from decoded rows to the
report. All names and values are made up for the test."""

import datetime

import pytest

from indimart.operators import report
from indimart.plans import load
from indimart.plans.delivery import Delivery
from indimart.sinks.mart import Mart
from indimart.spec import DIM_GROUP_SCHEMA, DIM_SERVICE_SCHEMA, DIM_TIME_SCHEMA, FACT_SCHEMA

IDA = "Indicador de Desempenho no Atendimento (IDA)"
R5 = "Taxa de Respondidas em 5 dias Úteis"
HEADER = ["GRUPO ECONÔMICO", "VARIÁVEL", "2019-01", "2019-02", "2019-03", "2019-04", "Total"]
SMP = [
    ["ALGAR", IDA, "90", "91", "92", "93", "366"],
    ["ALGAR", R5, "ND", "88", "66", "66", ""],
    ["ALGAR", R5, "80", "11", "", "", ""],
    ["ALGAR", "Quantidade de reabertas", "2.5", "3", "", "", ""],
    ["CLARO", IDA, "70", "71", "72", "", ""],
    ["CLARO", R5, "50", "70", "90", "", ""],
    ["OI", IDA, "60", "-", "62", "63", ""],
    ["OI", R5, "50", "99", "60", "45", ""],
    ["TIM", IDA, "80", "81", "82", "", ""],
    ["TIM", R5, "0", "40", "50", "", ""],
    ["TIM", "Outra métrica", "1", "1", "1", "1", ""],
    ["OUTRA", IDA, "50", "51", "", "", ""],
    ["OUTRA", R5, "100", "95", "", "", ""],
    ["", R5, "7", "7", "7", "7", ""],
    ["Fonte: exemplo", "", "", "", "", "", ""],
]
SCM_HEADER = ["GRUPO ECONÔMICO", "VARIÁVEL", "2019-01", "2019-02", "2019-03"]
SCM = [["Claro", IDA, "75", "76", "77"], ["Claro", R5, "70", "80", "ND"]]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    t = datetime.datetime(2019, 5, 1)
    files = spark.createDataFrame(
        [
            (1, "SMP", "x/SMP2019.csv", t, 100, None),
            (2, "STFC", "x/STFC2019.csv", t + datetime.timedelta(hours=1), 50, None),
            (3, "SCM", "x/SCM2019.csv", t + datetime.timedelta(hours=2), 80, None),
        ],
        "file_id long, service string, path string, received_at timestamp_ntz, byte_size long, scan_error string",
    )
    rows = []
    for fid, header, body in ((1, HEADER, SMP), (2, HEADER[:6], []), (3, SCM_HEADER, SCM)):
        for idx, cells in enumerate([header, *body]):
            rows.append((len(rows) + 1, fid, idx, cells))
    rows = spark.createDataFrame(rows, "row_id long, file_id long, row_idx int, cells array<string>")
    for name, schema in (
        ("dim_tempo", DIM_TIME_SCHEMA),
        ("dim_servico", DIM_SERVICE_SCHEMA),
        ("dim_grupo_economico", DIM_GROUP_SCHEMA),
        ("fato_desempenho_atendimento", FACT_SCHEMA),
    ):
        spark.createDataFrame([], schema).write.parquet(str(root / f"{name}.parquet"))
    mart = Mart(spark, str(root / "mart")).seed(str(root))
    delivery = Delivery(files, rows)
    run_id = load.run_all_sources(mart, delivery)
    return spark, mart, delivery, run_id


def test_tidy_rows(golden):
    _, _, delivery, _ = golden
    per_file = {r[0]: r[1] for r in delivery.tidy.groupBy("file_id").count().collect()}
    assert per_file == {1: 15, 3: 3}


def test_members_and_facts(golden):
    spark, mart, _, run_id = golden
    groups = {r[1]: r[0] for r in mart.read("dim_grupo_economico").collect()}
    assert groups == {"ALGAR": 1, "CLARO": 2, "OI": 3, "OUTRA": 4, "TIM": 5}
    assert {r[1]: r[0] for r in mart.read("dim_servico").collect()} == {"SMP": 1, "SCM": 2}
    assert sorted((r.ano, r.mes, r.id_tempo) for r in mart.read("dim_tempo").collect()) == [
        (2019, m, m) for m in range(1, 5)
    ]
    facts = load.run_facts(mart, run_id)
    assert facts.count() == 18
    algar_jan = facts.where("id_grupo_economico = 1 AND id_tempo = 1").first()
    assert int(algar_jan.quantidade_reabertas) == 3
    statuses = {r.file_id: r.status for r in load.run_status(mart, run_id).collect()}
    assert statuses == {1: "loaded", 2: "empty", 3: "loaded"}


def test_report(golden):
    spark, mart, _, _ = golden
    out = report.variation_report(
        mart.read("fato_desempenho_atendimento"), mart.read("dim_tempo"), mart.read("dim_grupo_economico")
    ).collect()
    expected = [
        (datetime.date(2019, 1, 1), None, None, None, None, None),
        (datetime.date(2019, 2, 1), 10.0, 0.0, -15.0, None, None),
        (datetime.date(2019, 3, 1), 10.0, 35.0, -10.0, -10.0, -15.0),
        (datetime.date(2019, 4, 1), -12.5, -12.5, None, 12.5, None),
    ]
    assert len(out) == 4
    for row, exp in zip(out, expected):
        got = (row.mes, row.taxa_variacao_media, row.ALGAR, row.CLARO, row.OI, row.TIM)
        for g, e in zip(got, exp):
            assert (g is None and e is None) or g == pytest.approx(e, abs=1e-9)
        assert row.VIVO is None and row.NEXTEL is None and row.SKY is None and row.SERCOMTEL is None


def test_reload_appends_facts_and_keeps_report(golden):
    spark, mart, delivery, _ = golden
    before = report.variation_report(
        mart.read("fato_desempenho_atendimento"), mart.read("dim_tempo"), mart.read("dim_grupo_economico")
    ).collect()
    groups = mart.read("dim_grupo_economico").count()
    load.run_all_sources(mart, delivery)
    assert mart.read("fato_desempenho_atendimento").count() == 36
    assert mart.read("dim_grupo_economico").count() == groups
    after = report.variation_report(
        mart.read("fato_desempenho_atendimento"), mart.read("dim_tempo"), mart.read("dim_grupo_economico")
    ).collect()
    assert after == before
