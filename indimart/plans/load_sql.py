"""Reference SQL of the load queries, in DuckDB's dialect.

Over ``report_files``, ``report_rows`` and the prior star tables registered
as views under their names, these statements state what one load over every
delivered file produces: file statuses, new members, resolved keys, fact ids
and the tables after the load. Tests compare them with the Spark load.
"""

from __future__ import annotations

from indimart.operators import reshape_sql as R
from indimart.spec import FACT_COLUMNS, METRICS

_FIXED_COLS = ", ".join(
    f"(CASE WHEN isinf({m}) THEN NULL ELSE {R._fixed(m)} END) AS {m}" for m in METRICS
)
_OVERFLOW = " OR ".join(f"({m} IS NOT NULL AND (isinf({m}) OR {R._fixed(m)} IS NULL))" for m in METRICS)

LOAD_CTES = f"""{R.BASE_CTES},
{R._CHECKS},
fixed AS (
    SELECT file_id, ano, mes, grupo_economico, {_FIXED_COLS}, ({_OVERFLOW}) AS overflow FROM tidy
),
per_file AS (
    SELECT file_id, COUNT(*) AS n, bool_or(overflow) AS ovf FROM fixed GROUP BY file_id
),
st AS (
    SELECT c.file_id, m.service, m.arrival_rank,
        COALESCE(c.reason, CASE WHEN p.ovf THEN 'decimal_overflow' END) AS reason,
        CASE WHEN COALESCE(c.reason, CASE WHEN p.ovf THEN 'decimal_overflow' END) IS NOT NULL THEN 'failed'
             WHEN p.n IS NULL THEN 'empty' ELSE 'loaded' END AS status
    FROM checks c JOIN manifest m ON m.file_id = c.file_id LEFT JOIN per_file p ON p.file_id = c.file_id
),
loadable AS (
    SELECT fx.* EXCLUDE (overflow), st.arrival_rank, st.service
    FROM fixed fx JOIN st ON st.file_id = fx.file_id WHERE st.status = 'loaded'
),
new_time AS (
    SELECT (SELECT COALESCE(MAX(id_tempo), 0) FROM dim_tempo)
               + row_number() OVER (ORDER BY first_rank, ano, mes) AS id_tempo,
           ano::INTEGER AS ano, mes::INTEGER AS mes, make_date(ano, mes, 1) AS data_completa
    FROM (SELECT ano, mes, MIN(arrival_rank) AS first_rank FROM loadable GROUP BY ano, mes) x
    WHERE NOT EXISTS (SELECT 1 FROM dim_tempo d WHERE d.ano = x.ano AND d.mes = x.mes)
),
time_after AS (SELECT * FROM dim_tempo UNION ALL SELECT * FROM new_time),
codes AS (
    SELECT service, MIN(arrival_rank) AS first_rank FROM st WHERE status = 'loaded' GROUP BY service
),
new_service AS (
    SELECT (SELECT COALESCE(MAX(id_servico), 0) FROM dim_servico)
               + row_number() OVER (ORDER BY first_rank, service) AS id_servico,
           service AS nome_servico
    FROM codes c
    WHERE NOT EXISTS (SELECT 1 FROM dim_servico d
                      WHERE contains(lower(d.nome_servico), lower(c.service)))
),
service_after AS (SELECT * FROM dim_servico UNION ALL SELECT * FROM new_service),
smap AS (
    SELECT c.service, MIN(s.id_servico) AS id_servico
    FROM codes c JOIN service_after s ON contains(lower(s.nome_servico), lower(c.service))
    GROUP BY c.service
),
gk AS (
    SELECT lower(nome_grupo_economico) AS k, COUNT(*) AS members FROM dim_grupo_economico GROUP BY 1
),
firsts AS (
    SELECT * FROM (
        SELECT lower(grupo_economico) AS k, grupo_economico, arrival_rank, ano, mes,
               row_number() OVER (PARTITION BY lower(grupo_economico)
                                  ORDER BY arrival_rank, ano, mes, grupo_economico) AS rn
        FROM loadable WHERE length(grupo_economico) <= 100
    ) WHERE rn = 1
),
new_group AS (
    SELECT (SELECT COALESCE(MAX(id_grupo_economico), 0) FROM dim_grupo_economico)
               + row_number() OVER (ORDER BY arrival_rank, ano, mes, grupo_economico) AS id_grupo_economico,
           grupo_economico AS nome_grupo_economico
    FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM gk WHERE gk.k = f.k)
),
group_after AS (SELECT * FROM dim_grupo_economico UNION ALL SELECT * FROM new_group),
gmap AS (
    SELECT lower(nome_grupo_economico) AS k, MIN(id_grupo_economico) AS id_grupo_economico
    FROM group_after GROUP BY 1 HAVING COUNT(*) = 1
),
chk AS (
    SELECT l.*, lower(l.grupo_economico) AS k,
        CASE WHEN length(l.grupo_economico) > 100 THEN 'too_long'
             WHEN gk.members >= 2 THEN 'ambiguous' END AS reason
    FROM loadable l LEFT JOIN gk ON gk.k = lower(l.grupo_economico)
),
resolved AS (
    SELECT c.*, t.id_tempo, s.id_servico, g.id_grupo_economico
    FROM chk c
    JOIN time_after t ON t.ano = c.ano AND t.mes = c.mes
    JOIN smap s ON s.service = c.service
    JOIN gmap g ON g.k = c.k
    WHERE c.reason IS NULL
),
new_facts AS (
    SELECT (SELECT COALESCE(MAX(id_fato), 0) FROM fato_desempenho_atendimento)
               + row_number() OVER (ORDER BY arrival_rank, ano, mes, grupo_economico) AS id_fato,
           row_number() OVER (ORDER BY arrival_rank, ano, mes, grupo_economico) AS seq,
           resolved.*
    FROM resolved
)"""

_W = f"WITH {LOAD_CTES}\n"
_FACTS = ", ".join(FACT_COLUMNS)

RUN_ALL_SOURCES_SQL = _W + """SELECT st.file_id, st.status, st.reason,
    CASE WHEN st.status = 'loaded' THEN (SELECT COUNT(*) FROM new_facts n WHERE n.file_id = st.file_id) ELSE 0 END
        AS facts_written,
    CASE WHEN st.status = 'loaded' THEN (SELECT COUNT(*) FROM chk WHERE chk.file_id = st.file_id
        AND chk.reason IS NOT NULL) ELSE 0 END AS rows_rejected
FROM st"""

LOAD_MART_SQL = _W + f"SELECT {_FACTS} FROM new_facts"

APPEND_FACT_SQL = _W + f"""SELECT {_FACTS} FROM fato_desempenho_atendimento
UNION ALL SELECT {_FACTS} FROM new_facts"""

RESUME_INTERRUPTED_LOAD_SQL = APPEND_FACT_SQL

RERUN_FULL_LOAD_SQL = _W + f"""SELECT {_FACTS} FROM fato_desempenho_atendimento
UNION ALL SELECT {_FACTS} FROM new_facts
UNION ALL SELECT id_fato + (SELECT COUNT(*) FROM new_facts) AS id_fato,
    {", ".join(c for c in FACT_COLUMNS if c != "id_fato")} FROM new_facts"""

UPSERT_TIME_DIM_SQL = _W + "SELECT * FROM time_after"
UPSERT_SERVICE_DIM_SQL = _W + "SELECT * FROM service_after"
UPSERT_GROUP_DIM_SQL = _W + "SELECT * FROM group_after"

RESOLVE_KEYS_SQL = _W + """SELECT file_id, ano, mes, grupo_economico, id_tempo, id_servico, id_grupo_economico
FROM resolved"""

REJECT_ROWS_SQL = _W + "SELECT file_id, ano, mes, grupo_economico, reason FROM chk WHERE reason IS NOT NULL"

SURROGATE_KEYS_SQL = _W + "SELECT file_id, ano, mes, grupo_economico, seq, id_fato FROM new_facts"

GROUP_NAME_VARIANTS_SQL = _W + """SELECT lower(grupo_economico) AS name_key,
    list_sort(list(DISTINCT grupo_economico)) AS spellings, COUNT(*) AS rows
FROM loadable GROUP BY 1 HAVING COUNT(DISTINCT grupo_economico) >= 2"""

REPLACE_REPUBLISHED_FACTS_SQL = _W + f""", last_loaded AS (
    SELECT arg_max(file_id, st.arrival_rank) AS file_id
    FROM st JOIN report_files USING (file_id) WHERE status = 'loaded' GROUP BY path
)
SELECT {_FACTS} FROM fato_desempenho_atendimento
UNION ALL SELECT {_FACTS} FROM new_facts WHERE file_id IN (SELECT file_id FROM last_loaded)"""

# The characters with the Unicode property White_Space.
_WHITE_SPACE = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)

MERGE_GROUP_MEMBERS_SQL = _W + f""", facts_after AS (
    SELECT id_grupo_economico FROM fato_desempenho_atendimento
    UNION ALL SELECT id_grupo_economico FROM new_facts
)
SELECT id_grupo_economico, nome_grupo_economico,
    MIN(id_grupo_economico) OVER (
        PARTITION BY trim(regexp_replace(lower(nome_grupo_economico), '{_WHITE_SPACE}', ' ', 'g'))) AS id_mantido,
    (SELECT COUNT(*) FROM facts_after f WHERE f.id_grupo_economico = g.id_grupo_economico) AS fatos
FROM group_after g"""
