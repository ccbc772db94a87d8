import pytest
from pyspark.sql import functions as F

from indimart.operators import facts_sql, report
from indimart.plans import publish_jobs, report_jobs
from indimart.sinks.versions import VersionedTable
from indimart.spec import METRICS
from tests.oracle import assert_same_rows
from tests.peer_report import PeerReport, assert_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_stages(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    expected = PeerReport.read(tables_dir)
    assert_rows(report_jobs.group_period_mean(spark, tables_dir), expected.means)
    assert_rows(report_jobs.lag_default(spark, tables_dir), expected.previous)
    assert_rows(report_jobs.pct_change(spark, tables_dir), expected.changes)
    found = {r[0]: r[1] for r in report_jobs.period_mean_change(spark, tables_dir).collect()}
    assert found == pytest.approx(expected.mean_changes)
    long = {k: (v[0], expected.mean_changes[k[0]], expected.deviation(*k)) for k, v in expected.changes.items()}
    assert_rows(report_jobs.deviation_from_mean(spark, tables_dir), long)
    for job in (
        report_jobs.pivot_groups,
        report_jobs.variation_report,
        publish_jobs.register_variation_view,
        publish_jobs.materialize_variation_report,
    ):
        expected.assert_report(job(spark, tables_dir))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_other_measures_and_services(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    headline = PeerReport.read(tables_dir, "indicador_desempenho_atendimento")
    headline.assert_report(report_jobs.ida_variation_report(spark, tables_dir))
    by_service = report_jobs.service_variation_report(spark, tables_dir).persist()
    for service in [r[0] for r in by_service.select("id_servico").distinct().collect()]:
        own = by_service.filter(F.col("id_servico") == service).orderBy("mes")
        PeerReport.read(tables_dir, service=service).assert_report(own)
    every = report_jobs.variation_report_all_metrics(spark, tables_dir).persist()
    panel = report_jobs.group_month_panel(spark, tables_dir).persist()
    for measure in METRICS[:3]:
        expected = PeerReport.read(tables_dir, measure)
        means = {k: (m,) for k, (m, _) in expected.means.items()}
        assert_rows(panel.filter(f"{measure} IS NOT NULL").select("mes", "grupo_economico", measure), means)
        own = every.filter(F.col("metrica") == measure)
        assert_rows(own.select("mes", "grupo_economico", "taxa_variacao_individual"), expected.changes)


def test_one_measure_and_two_count_the_same_facts(spark, sf001):
    star = report_jobs._star(spark, sf001)
    one, two = (
        report.measure_sums(*star, METRICS[:n]).agg(F.count("*"), F.sum("facts")).first() for n in (1, 2)
    )
    assert one == two


def test_a_damaged_version_log_is_an_error(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    assert table.current_version() is None
    table.publish(spark.range(3))
    for part in (tmp_path / "table" / "_versions").glob("part-*"):
        part.write_bytes(b"damaged for the test")
    for crc in (tmp_path / "table" / "_versions").glob(".part-*"):
        crc.unlink()
    with pytest.raises(Exception, match="(?i)parquet|read"):
        table.publish(spark.range(5))
    assert table.read(1).count() == 3


CASES = [
    ("month_coverage", report_jobs.month_coverage, facts_sql.MONTH_COVERAGE_SQL),
    ("duplicate_facts", publish_jobs.duplicate_facts, facts_sql.DUPLICATE_FACTS_SQL),
    ("dedupe_facts", publish_jobs.dedupe_facts, facts_sql.DEDUPE_FACTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fact_jobs_match_sql(spark, request, which, name, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
