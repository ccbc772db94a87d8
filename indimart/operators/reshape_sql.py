"""Reference SQL of the scan and reshape queries, in DuckDB's dialect.

The statements read ``report_files`` and ``report_rows`` registered as views
under those names and state what the scan, reshape and quality operators
return. Tests run them with DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from indimart.spec import METRIC_LABELS, METRICS, NULL_TOKENS


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TOKENS = ", ".join(_quote(t) for t in NULL_TOKENS)
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _tok(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def _num(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '{_NUMBER}') THEN TRY_CAST({x} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({x}), '[+-]?(inf|infinity)') THEN "
        f"(CASE WHEN {x} LIKE '-%' THEN -'inf'::DOUBLE ELSE 'inf'::DOUBLE END) END)"
    )


# Shared CTEs: files and formats, readable files, header names, layouts,
# data rows and month cells.
BASE_CTES = f"""
f AS (
    SELECT file_id, service, path, received_at, scan_error,
           CASE WHEN lower(path) LIKE '%.csv' THEN 'csv'
                WHEN lower(path) LIKE '%.ods' THEN 'ods' END AS format
    FROM report_files
),
bad AS (
    SELECT DISTINCT file_id FROM report_rows
    WHERE len(list_filter(cells, lambda c: contains(c, chr(65533)))) > 0
),
cand AS (
    SELECT file_id, format, CASE format WHEN 'csv' THEN 0 ELSE 8 END AS header_row
    FROM f
    WHERE format IS NOT NULL AND scan_error IS NULL
      AND NOT (format = 'csv' AND file_id IN (SELECT file_id FROM bad))
),
rd AS (
    SELECT c.file_id, c.format, c.header_row, r.cells AS header
    FROM cand c JOIN report_rows r ON r.file_id = c.file_id AND r.row_idx = c.header_row
),
hdr_raw AS (
    SELECT file_id, unnest(header) AS cell, generate_subscripts(header, 1) - 1 AS position
    FROM rd
),
hdr AS (
    SELECT file_id, position,
        CASE WHEN cell IS NULL OR cell = '' THEN 'Unnamed: ' || position
             WHEN count(*) OVER (PARTITION BY file_id, cell ORDER BY position
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0
             THEN cell || '.' || count(*) OVER (PARTITION BY file_id, cell ORDER BY position
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             ELSE cell END AS column_name
    FROM hdr_raw
),
dr AS (
    SELECT r.file_id, r.row_idx, r.cells
    FROM report_rows r JOIN rd ON r.file_id = rd.file_id AND r.row_idx > rd.header_row
),
lay AS (
    SELECT rd.file_id, rd.format, rd.header_row,
        (SELECT min(position) FROM hdr h WHERE h.file_id = rd.file_id
            AND h.column_name = 'GRUPO ECONÔMICO') AS group_pos,
        (SELECT min(position) FROM hdr h WHERE h.file_id = rd.file_id
            AND h.column_name = 'VARIÁVEL') AS label_pos,
        EXISTS (SELECT 1 FROM dr WHERE dr.file_id = rd.file_id) AS has_data
    FROM rd
),
months AS (
    SELECT file_id, position, column_name,
           TRY_CAST(split_part(column_name, '-', 1) AS INTEGER) AS ano,
           TRY_CAST(split_part(column_name, '-', 2) AS INTEGER) AS mes
    FROM hdr
    WHERE regexp_full_match(column_name, '[0-9]{{4}}-[0-9]{{1,2}}')
      AND TRY_CAST(split_part(column_name, '-', 2) AS INTEGER) BETWEEN 1 AND 12
),
mc AS (
    SELECT dr.file_id, dr.row_idx,
           (lay.group_pos IS NOT NULL AND lay.label_pos IS NOT NULL) AS ok,
           {_tok('dr.cells[lay.group_pos + 1]')} AS grupo_economico,
           {_tok('dr.cells[lay.label_pos + 1]')} AS variavel,
           m.position, m.column_name, m.ano, m.mes,
           dr.cells[m.position + 1] AS cell,
           {_num('dr.cells[m.position + 1]')} AS valor
    FROM dr JOIN lay ON dr.file_id = lay.file_id JOIN months m ON m.file_id = dr.file_id
),
ext AS (
    SELECT * FROM mc WHERE ok AND grupo_economico IS NOT NULL AND variavel IS NOT NULL
),
keyed AS (
    SELECT dr.file_id, dr.row_idx,
           {_tok('dr.cells[lay.group_pos + 1]')} AS grupo_economico,
           {_tok('dr.cells[lay.label_pos + 1]')} AS variavel
    FROM dr JOIN lay ON dr.file_id = lay.file_id
    WHERE lay.group_pos IS NOT NULL AND lay.label_pos IS NOT NULL
      AND EXISTS (SELECT 1 FROM months m WHERE m.file_id = dr.file_id)
),
piv AS (
    SELECT file_id, ano, mes, grupo_economico,
        {", ".join(f"arg_min(valor, position::BIGINT * 4294967296 + row_idx) FILTER (WHERE variavel = {_quote(label)}) AS {col}" for label, col in METRIC_LABELS)}
    FROM ext WHERE valor IS NOT NULL
    GROUP BY file_id, ano, mes, grupo_economico
),
manifest AS (
    SELECT file_id, service, path, service IN ('SMP', 'STFC', 'SCM') AS known,
           CASE service WHEN 'SMP' THEN 1 WHEN 'STFC' THEN 2 WHEN 'SCM' THEN 3 END AS service_order,
           row_number() OVER (ORDER BY received_at, file_id) AS arrival_rank
    FROM report_files
),
tidy AS (
    SELECT piv.* FROM piv
    WHERE indicador_desempenho_atendimento IS NOT NULL
      AND file_id IN (SELECT file_id FROM manifest WHERE known)
)"""

_W = f"WITH {BASE_CTES}\n"

SOURCE_MANIFEST_SQL = _W + "SELECT file_id, service, path, known, service_order::INTEGER AS service_order, arrival_rank FROM manifest"

SCAN_BY_FORMAT_SQL = _W + """SELECT file_id, format,
    CASE format WHEN 'csv' THEN 0 WHEN 'ods' THEN 8 END AS header_row,
    CASE WHEN format IS NULL THEN 'unsupported_format'
         WHEN scan_error IS NOT NULL THEN 'unreadable' END AS error
FROM f"""


def _scan(fmt: str) -> str:
    return _W + f"""SELECT dr.file_id, dr.row_idx, h.position::INTEGER AS position, h.column_name,
       dr.cells[h.position + 1] AS cell
FROM dr JOIN rd ON dr.file_id = rd.file_id JOIN hdr h ON h.file_id = dr.file_id
WHERE rd.format = '{fmt}'"""


SCAN_CSV_SQL = _scan("csv")
SCAN_ODS_SQL = _scan("ods")

RENAME_HEADERS_SQL = _W + """SELECT file_id, position::INTEGER AS position, column_name AS original,
    CASE column_name WHEN 'GRUPO ECONÔMICO' THEN 'Grupo Econômico'
                     WHEN 'VARIÁVEL' THEN 'Variavel' ELSE column_name END AS renamed
FROM hdr"""

REQUIRE_COLUMNS_SQL = _W + """SELECT lay.file_id,
    (group_pos IS NOT NULL AND label_pos IS NOT NULL) AS ok,
    list_filter(['GRUPO ECONÔMICO', 'VARIÁVEL'],
        lambda x: NOT list_contains(COALESCE(p.present, []::VARCHAR[]), x)) AS missing,
    COALESCE(p.present, []::VARCHAR[]) AS present
FROM lay LEFT JOIN (
    SELECT file_id, list(column_name ORDER BY position) AS present FROM hdr GROUP BY file_id
) p ON p.file_id = lay.file_id
WHERE has_data"""

PARSE_PERIOD_SQL = _W + "SELECT DISTINCT file_id, column_name, ano, mes FROM months"

COERCE_PERIOD_COLUMNS_SQL = _W + "SELECT file_id, row_idx, column_name, cell, valor FROM mc"

EXTRACT_CELLS_SQL = _W + """SELECT file_id, row_idx, column_name, ano, mes, grupo_economico, variavel, valor
FROM ext"""

UNPIVOT_PERIODS_SQL = _W + f"""SELECT dr.file_id, dr.row_idx, h.column_name,
    {_tok('dr.cells[lay.group_pos + 1]')} AS grupo_economico,
    {_tok('dr.cells[lay.label_pos + 1]')} AS variavel,
    {_tok('dr.cells[h.position + 1]')} AS cell
FROM dr JOIN lay ON dr.file_id = lay.file_id JOIN hdr h ON h.file_id = dr.file_id
WHERE lay.group_pos IS NOT NULL AND lay.label_pos IS NOT NULL
  AND h.position <> lay.group_pos AND h.position <> lay.label_pos"""

DROP_NULL_KEYS_SQL = _W + """SELECT file_id, row_idx,
    CASE WHEN grupo_economico IS NULL THEN 'grupo_economico' ELSE 'variavel' END AS null_key
FROM keyed WHERE grupo_economico IS NULL OR variavel IS NULL"""

MAP_METRIC_LABELS_SQL = _W + f"""SELECT variavel,
    CASE variavel {" ".join(f"WHEN {_quote(label)} THEN {_quote(col)}" for label, col in METRIC_LABELS)} END
        AS metric_column,
    COUNT(*) AS data_rows
FROM keyed WHERE grupo_economico IS NOT NULL AND variavel IS NOT NULL
GROUP BY variavel"""

PIVOT_FIRST_SQL = _W + "SELECT * FROM piv"

REQUIRE_METRIC_SQL = _W + f"""SELECT file_id, ano, mes, grupo_economico,
    ({" + ".join(f"({m} IS NOT NULL)::INTEGER" for m in METRICS[1:])})::INTEGER AS other_metrics
FROM piv WHERE indicador_desempenho_atendimento IS NULL"""

TRANSFORM_REPORT_SQL = _W + "SELECT * FROM tidy"


def _fixed(m: str) -> str:
    if m.startswith("quantidade_"):
        return f"(CASE WHEN abs(round(TRY_CAST({m} AS DECIMAL(38,10)), 0)) < 1e15 THEN round(TRY_CAST({m} AS DECIMAL(38,10)), 0)::DECIMAL(15,0) END)"
    return f"(CASE WHEN abs(round(TRY_CAST({m} AS DECIMAL(38,10)), 4)) < 1e6 THEN round(TRY_CAST({m} AS DECIMAL(38,10)), 4)::DECIMAL(10,4) END)"


CAST_FACT_DECIMALS_SQL = _W + f"""SELECT file_id, ano, mes, grupo_economico,
    {", ".join(f"(CASE WHEN isinf({m}) THEN NULL ELSE {_fixed(m)} END) AS {m}" for m in METRICS)},
    ({" OR ".join(f"({m} IS NOT NULL AND (isinf({m}) OR {_fixed(m)} IS NULL))" for m in METRICS)}) AS overflow
FROM tidy"""

CELL_COERCION_FAILURES_SQL = _W + f"""SELECT file_id, row_idx, column_name, grupo_economico, variavel, cell
FROM mc
WHERE cell IS NOT NULL AND cell NOT IN ({_TOKENS}) AND valor IS NULL
  AND grupo_economico IS NOT NULL AND variavel IS NOT NULL"""

_DUP = """dup AS (
    SELECT file_id, grupo_economico, variavel, COUNT(*) AS rows, MIN(row_idx) AS first_row_idx
    FROM keyed WHERE grupo_economico IS NOT NULL AND variavel IS NOT NULL
    GROUP BY file_id, grupo_economico, variavel HAVING COUNT(*) > 1
),
conf AS (
    SELECT file_id, grupo_economico, variavel, COUNT(*) AS conflict_months FROM (
        SELECT file_id, grupo_economico, variavel, ano, mes
        FROM ext WHERE valor IS NOT NULL
        GROUP BY file_id, grupo_economico, variavel, ano, mes
        HAVING MIN(valor) <> MAX(valor)
    ) GROUP BY file_id, grupo_economico, variavel
),
dups AS (
    SELECT d.file_id, d.grupo_economico, d.variavel, d.rows, d.first_row_idx,
           COALESCE(c.conflict_months, 0) AS conflict_months
    FROM dup d LEFT JOIN conf c USING (file_id, grupo_economico, variavel)
)"""

DUPLICATE_REPORT_ROWS_SQL = f"WITH {BASE_CTES},\n{_DUP}\nSELECT * FROM dups"

FILE_QUALITY_SUMMARY_SQL = f"""WITH {BASE_CTES},
{_DUP}
SELECT lay.file_id,
    (SELECT COUNT(*) FROM dr WHERE dr.file_id = lay.file_id) AS data_rows,
    (SELECT COUNT(*) FROM mc WHERE mc.file_id = lay.file_id) AS month_cells,
    (SELECT COUNT(*) FROM mc WHERE mc.file_id = lay.file_id AND cell IS NOT NULL
        AND cell NOT IN ({_TOKENS}) AND valor IS NULL
        AND grupo_economico IS NOT NULL AND variavel IS NOT NULL) AS bad_cells,
    (SELECT COUNT(*) FROM keyed k WHERE k.file_id = lay.file_id
        AND (grupo_economico IS NULL OR variavel IS NULL)) AS keyless_rows,
    (SELECT COUNT(*) FROM dups WHERE dups.file_id = lay.file_id) AS repeated_pairs,
    (SELECT COUNT(*) FROM piv WHERE piv.file_id = lay.file_id
        AND indicador_desempenho_atendimento IS NULL) AS no_indicator_rows,
    (SELECT COUNT(*) FROM tidy WHERE tidy.file_id = lay.file_id) AS tidy_rows
FROM lay"""

# Files reshaping reads and the first failed check of the others.
_CHECKS = """checks AS (
    SELECT f.file_id,
        CASE WHEN NOT m.known THEN 'unknown_service'
             WHEN f.format IS NULL THEN 'unsupported_format'
             WHEN f.scan_error IS NOT NULL THEN 'unreadable'
             WHEN f.format = 'csv' AND f.file_id IN (SELECT file_id FROM bad) THEN 'invalid_utf8'
             WHEN COALESCE(lay.has_data, false)
                  AND (lay.group_pos IS NULL OR lay.label_pos IS NULL) THEN 'missing_columns'
        END AS reason,
        lay.file_id IS NOT NULL AS has_header,
        COALESCE(lay.has_data, false) AS has_data
    FROM f JOIN manifest m ON m.file_id = f.file_id LEFT JOIN lay ON lay.file_id = f.file_id
)"""

EMPTY_PASSTHROUGH_SQL = f"""WITH {BASE_CTES},
{_CHECKS}
SELECT file_id,
    CASE WHEN NOT has_header THEN 'no_rows' WHEN NOT has_data THEN 'no_data_rows'
         ELSE 'no_indicator' END AS reason
FROM checks
WHERE reason IS NULL AND file_id NOT IN (SELECT file_id FROM tidy)"""

REDELIVERED_FILE_CHANGES_SQL = f"""WITH {BASE_CTES},
{_CHECKS},
pairs AS (
    SELECT * FROM (
        SELECT path, file_id,
               LAG(file_id) OVER (PARTITION BY path ORDER BY arrival_rank) AS previous_file_id
        FROM manifest
    ) WHERE previous_file_id IS NOT NULL
      AND file_id IN (SELECT file_id FROM checks WHERE reason IS NULL)
),
nw AS (
    SELECT p.path, p.file_id, p.previous_file_id, t.* EXCLUDE (file_id)
    FROM pairs p JOIN tidy t ON t.file_id = p.file_id
),
od AS (
    SELECT p.path, p.file_id, p.previous_file_id, t.* EXCLUDE (file_id)
    FROM pairs p JOIN tidy t ON t.file_id = p.previous_file_id
),
both_sides AS (
    SELECT COALESCE(nw.path, od.path) AS path, COALESCE(nw.file_id, od.file_id) AS file_id,
           COALESCE(nw.previous_file_id, od.previous_file_id) AS previous_file_id,
           COALESCE(nw.ano, od.ano) AS ano, COALESCE(nw.mes, od.mes) AS mes,
           COALESCE(nw.grupo_economico, od.grupo_economico) AS grupo_economico,
           {", ".join(f"od.{m} AS old_{m}, nw.{m} AS new_{m}" for m in METRICS)}
    FROM nw FULL OUTER JOIN od
      ON nw.file_id = od.file_id AND nw.ano = od.ano AND nw.mes = od.mes
     AND nw.grupo_economico = od.grupo_economico
)
{" UNION ALL ".join(f"SELECT path, file_id, previous_file_id, ano, mes, grupo_economico, '{m}' AS metrica, old_{m} AS old_value, new_{m} AS new_value FROM both_sides WHERE old_{m} IS DISTINCT FROM new_{m}" for m in METRICS)}"""

LATE_DELIVERIES_SQL = _W + """SELECT f.file_id, f.service, f.path,
    make_date((l.last // 12)::INTEGER, (l.last % 12 + 1)::INTEGER, 1) AS last_mes,
    f.received_at,
    ((year(f.received_at) * 12 + month(f.received_at) - 1) - l.last)::INTEGER AS months_late,
    ((year(f.received_at) * 12 + month(f.received_at) - 1) - l.last) > 2 AS late
FROM f JOIN (SELECT file_id, MAX(ano * 12 + mes - 1) AS last FROM months GROUP BY file_id) l
  ON l.file_id = f.file_id"""

CURRENT_METRICS_SQL = f"""WITH ranked AS (
    SELECT f.service, t.*, row_number() OVER (
        PARTITION BY f.service, ano, mes, grupo_economico ORDER BY f.received_at DESC, f.file_id DESC) AS place
    FROM ({TRANSFORM_REPORT_SQL}) t JOIN report_files f USING (file_id)
)
SELECT service, file_id, ano, mes, grupo_economico, {", ".join(METRICS)} FROM ranked WHERE place = 1"""


IMPLAUSIBLE_VALUES_SQL = f"""WITH cell AS (
    UNPIVOT ({TRANSFORM_REPORT_SQL}) ON {", ".join(METRICS)} INTO NAME metrica VALUE valor
), judged AS (
    SELECT *, unnest(list_value(
        CASE WHEN valor < 0 THEN 'negative' END,
        CASE WHEN isinf(valor) THEN 'infinite' END,
        CASE WHEN metrica LIKE 'quantidade%' AND NOT isinf(valor) AND valor <> trunc(valor) THEN 'fractional' END,
        CASE WHEN metrica NOT LIKE 'quantidade%' AND metrica <> 'indice_reclamacoes' AND valor > 100 THEN 'above_100' END
    )) AS regra FROM cell
)
SELECT file_id, ano, mes, grupo_economico, metrica, regra, valor FROM judged WHERE regra IS NOT NULL"""
