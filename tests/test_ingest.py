import pytest

from indimart.operators import reshape_sql as S
from indimart.plans import ingest_jobs as J
from tests.oracle import assert_same_rows

CASES = [
    ("source_manifest", J.source_manifest, S.SOURCE_MANIFEST_SQL),
    ("scan_by_format", J.scan_by_format, S.SCAN_BY_FORMAT_SQL),
    ("scan_csv", J.scan_csv, S.SCAN_CSV_SQL),
    ("scan_ods", J.scan_ods, S.SCAN_ODS_SQL),
    ("rename_headers", J.rename_headers, S.RENAME_HEADERS_SQL),
    ("require_columns", J.require_columns, S.REQUIRE_COLUMNS_SQL),
    ("parse_period", J.parse_period, S.PARSE_PERIOD_SQL),
    ("coerce_period_columns", J.coerce_period_columns, S.COERCE_PERIOD_COLUMNS_SQL),
    ("extract_cells", J.extract_cells, S.EXTRACT_CELLS_SQL),
    ("unpivot_periods", J.unpivot_periods, S.UNPIVOT_PERIODS_SQL),
    ("drop_null_keys", J.drop_null_keys, S.DROP_NULL_KEYS_SQL),
    ("map_metric_labels", J.map_metric_labels, S.MAP_METRIC_LABELS_SQL),
    ("pivot_first", J.pivot_first, S.PIVOT_FIRST_SQL),
    ("require_metric", J.require_metric, S.REQUIRE_METRIC_SQL),
    ("transform_report", J.transform_report, S.TRANSFORM_REPORT_SQL),
    ("cast_fact_decimals", J.cast_fact_decimals, S.CAST_FACT_DECIMALS_SQL),
    ("cell_coercion_failures", J.cell_coercion_failures, S.CELL_COERCION_FAILURES_SQL),
    ("duplicate_report_rows", J.duplicate_report_rows, S.DUPLICATE_REPORT_ROWS_SQL),
    ("file_quality_summary", J.file_quality_summary, S.FILE_QUALITY_SUMMARY_SQL),
    ("redelivered_file_changes", J.redelivered_file_changes, S.REDELIVERED_FILE_CHANGES_SQL),
    ("empty_passthrough", J.empty_passthrough, S.EMPTY_PASSTHROUGH_SQL),
    ("late_deliveries", J.late_deliveries, S.LATE_DELIVERIES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_matches_sql(spark, request, which, name, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
