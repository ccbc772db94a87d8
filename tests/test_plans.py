"""Plan checks: the data-sized queries stay JVM-side and never pair rows
through Cartesian products or nested-loop joins."""

import re

import pytest

from indimart.plans import ingest_jobs, load, publish_jobs, report_jobs
from indimart.plans.delivery import Delivery

FORBIDDEN = re.compile(
    r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|CartesianProduct|BroadcastNestedLoopJoin"
)

JOBS = [
    report_jobs.variation_report,
    report_jobs.variation_report_all_metrics,
    report_jobs.service_variation_report,
    report_jobs.group_month_panel,
    report_jobs.month_coverage,
    report_jobs.deviation_from_mean,
    ingest_jobs.extract_cells,
    ingest_jobs.pivot_first,
    ingest_jobs.cast_fact_decimals,
    ingest_jobs.duplicate_report_rows,
    ingest_jobs.file_quality_summary,
    ingest_jobs.redelivered_file_changes,
    publish_jobs.duplicate_facts,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_row_pairing_or_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not FORBIDDEN.search(plan), FORBIDDEN.findall(plan)


def test_report_aggregates_facts_before_joining_dimensions(spark, sf001):
    plan = report_jobs.variation_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(taxa_respondidas_5_dias_uteis)" in plan
    assert "partial_sum(taxa_respondidas_5_dias_uteis" in plan
    assert "SortMergeJoin" not in plan


def test_a_delivery_is_decoded_once_for_all_its_loads(spark, sf001):
    delivery = Delivery.load(spark, sf001)
    assert delivery.stored is delivery.stored
    assert not any("report_rows" in path for path in delivery.stored.inputFiles())


def test_a_batch_reads_only_the_parts_with_its_files(spark, sf001):
    delivery = Delivery.load(spark, sf001)
    early = delivery.manifest.where("arrival_rank <= 2")
    rows = load.rows_of_files(delivery, early)
    assert re.search(r"PartitionFilters: \[[^]]*arrival_part", _plan(rows))
    own = rows.join(early, "file_id", "left_semi")
    assert 0 < rows.count() < delivery.stored_by_arrival.count() == delivery.stored.count()
    assert own.exceptAll(delivery.stored).isEmpty()
    assert own.count() == delivery.stored.join(early, "file_id", "left_semi").count()
