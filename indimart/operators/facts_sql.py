"""Reference SQL of the fact-maintenance queries, in DuckDB's dialect, over
the star-schema tables registered as views under their own names."""

from __future__ import annotations

from indimart.spec import FACT_COLUMNS

_BODY = ", ".join(c for c in FACT_COLUMNS if c != "id_fato")

DUPLICATE_FACTS_SQL = f"""
SELECT MIN(id_fato) AS first_id_fato, MAX(id_fato) AS last_id_fato,
       id_tempo, id_servico, id_grupo_economico, COUNT(*) AS copies
FROM fato_desempenho_atendimento
GROUP BY {_BODY}
HAVING COUNT(*) > 1
"""

DEDUPE_FACTS_SQL = f"""
SELECT {", ".join(FACT_COLUMNS)} FROM (
    SELECT MIN(id_fato) AS id_fato, {_BODY}
    FROM fato_desempenho_atendimento
    GROUP BY {_BODY}
)
"""

MONTH_COVERAGE_SQL = """
WITH k AS (
    SELECT DISTINCT f.id_servico, dge.nome_grupo_economico AS grupo_economico,
           dt.data_completa AS mes
    FROM fato_desempenho_atendimento f
    JOIN dim_tempo dt ON f.id_tempo = dt.id_tempo
    JOIN dim_grupo_economico dge ON f.id_grupo_economico = dge.id_grupo_economico
),
s AS (
    SELECT id_servico, grupo_economico, MIN(mes) AS first_mes, MAX(mes) AS last_mes,
           COUNT(*) AS months
    FROM k GROUP BY id_servico, grupo_economico
)
SELECT s.id_servico, s.grupo_economico, s.first_mes, s.last_mes, s.months,
    COALESCE((
        SELECT list(d::DATE ORDER BY d)
        FROM generate_series(s.first_mes::TIMESTAMP, s.last_mes::TIMESTAMP, INTERVAL 1 MONTH) g(d)
        WHERE NOT EXISTS (
            SELECT 1 FROM k WHERE k.id_servico = s.id_servico
              AND k.grupo_economico = s.grupo_economico AND k.mes = d::DATE)
    ), []::DATE[]) AS missing
FROM s
"""

ANNUAL_COMPLAINT_TOTALS_SQL = f"""
WITH named AS (
    SELECT ano, nome_servico, nome_grupo_economico, quantidade_reclamacoes AS asked,
           quantidade_sol_respondidas_5_dias AS answered
    FROM ({DEDUPE_FACTS_SQL}) JOIN dim_tempo USING (id_tempo) JOIN dim_servico USING (id_servico)
    JOIN dim_grupo_economico USING (id_grupo_economico)
), totals AS (
    SELECT ano, nome_servico, nome_grupo_economico, COUNT(*) AS fatos, SUM(asked) AS reclamacoes,
        SUM(answered) AS respondidas_5_dias,
        100 * SUM(answered) FILTER (WHERE asked IS NOT NULL)::DOUBLE
            / NULLIF(SUM(asked) FILTER (WHERE answered IS NOT NULL), 0)::DOUBLE AS taxa_5_dias
    FROM named GROUP BY GROUPING SETS ((ano, nome_servico, nome_grupo_economico), (ano, nome_servico), (ano))
)
SELECT t.*, 100 * t.reclamacoes::DOUBLE / NULLIF(y.reclamacoes, 0)::DOUBLE AS participacao
FROM totals t JOIN totals y ON y.ano = t.ano AND y.nome_servico IS NULL
"""

ANNUAL_INDICATOR_RANKING_SQL = """
WITH means AS (
    SELECT ano, nome_servico, nome_grupo_economico, SUM(indicador_desempenho_atendimento * 10000)::HUGEINT AS s, COUNT(*) AS n
    FROM fato_desempenho_atendimento JOIN dim_tempo USING (id_tempo) JOIN dim_servico USING (id_servico)
    JOIN dim_grupo_economico USING (id_grupo_economico)
    WHERE indicador_desempenho_atendimento IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT ano, nome_servico, nome_grupo_economico,
        (sign(s) * ((2 * abs(s) + n) // (2 * n)))::DECIMAL(18, 4) / 10000 AS media,
        rank() OVER (PARTITION BY ano, nome_servico ORDER BY sign(s) * ((2 * abs(s) + n) // (2 * n)) DESC) AS posicao
    FROM means
)
SELECT p.ano, p.nome_servico, p.nome_grupo_economico, p.media, p.posicao, b.posicao AS posicao_anterior,
    b.posicao - p.posicao AS mudanca
FROM placed p LEFT JOIN placed b ON b.ano = p.ano - 1 AND b.nome_servico = p.nome_servico
    AND b.nome_grupo_economico = p.nome_grupo_economico
"""
