"""Lenient reading: a delivery made up for the test, and the given tables against strict reading."""

import datetime

import pytest

from indimart.operators import lenient
from indimart.plans import ingest_jobs
from indimart.plans.delivery import Delivery
from indimart.spec import METRICS

IDA, REOPENED = "Indicador de Desempenho no Atendimento (IDA)", "Taxa de Reabertas"
HEADER = ["GRUPO ECONÔMICO", "VARIÁVEL", "2019-01", "2019-02"]


def test_recovers_what_spelling_and_layout_hide(spark):
    files = {
        1: (" smp", "a.CSV", [["x"], ["variável ", " Grupo Econômico", "GRUPO ECONÔMICO", "2019-1"], [IDA.upper(), "Oi", "B", "87,5"]]),
        2: ("SMP", "b.csv", [HEADER, ["A", IDA, "1", "2,5"], ["A", f" {REOPENED}", "7", "1.000,5"], ["A", REOPENED, "", "8"], ["A", REOPENED, "9", ""]]),
        3: ("other", "c.csv", [HEADER, ["A", IDA, "1", "2"]]),
        4: ("SCM", "d.csv", [HEADER, ["A�", IDA, "1", "2"]]),
        5: ("SCM", "e.xlsx", [HEADER, ["A", IDA, "1", "2"]]),
        6: ("SCM", "f.csv", [["GRUPO ECONÔMICO; VARIÁVEL", "2019-01"], ["A", "1"]]),
    }
    time = datetime.datetime(2020, 1, 1)
    listed = spark.createDataFrame(
        [(i, s, p, time, 1, None) for i, (s, p, _) in files.items()],
        "file_id long, service string, path string, received_at timestamp_ntz, byte_size long, scan_error string",
    )
    rows = [(i, n, cells) for i, (_, _, body) in files.items() for n, cells in enumerate(body)]
    d = Delivery(listed, spark.createDataFrame(rows, "file_id long, row_idx int, cells array<string>"))
    found = lenient.completed(d.tidy, lenient.read_leniently(d.files, d.rows, d.file_count), d.files, d.file_count)
    shown = found.select("file_id", "service", "ano", "mes", "grupo_economico", METRICS[0], "taxa_reabertas", "recuperados")
    assert sorted(map(tuple, shown.collect())) == [
        (1, "SMP", 2019, 1, "Oi", 87.5, None, 1),
        (2, "SMP", 2019, 1, "A", 1.0, 9.0, 0),  # the strict value stays, though a lenient one comes first
        (2, "SMP", 2019, 2, "A", 2.5, 8.0, 2),
    ]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_keeps_every_strict_value(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    key = lambda r: (r.file_id, r.ano, r.mes, r.grupo_economico)
    strict = {key(r): r for r in Delivery.load(spark, tables_dir).tidy.collect()}
    rows = ingest_jobs.recover_lost_metrics(spark, tables_dir).collect()
    found = {key(r): r for r in rows}
    assert len(found) == len(rows) > 0 and strict.keys() <= found.keys()
    for k, r in found.items():
        before = [strict[k][m] if k in strict else None for m in METRICS]
        assert all(b is None or b == r[m] for b, m in zip(before, METRICS, strict=True))
        assert r.recuperados == sum(b is None and r[m] is not None for b, m in zip(before, METRICS, strict=True))
    assert any(r.recuperados for r in rows)
