import math

import pytest

from indimart.plans import report_jobs
from tests.oracle import duck_rows

EXACT_GROUPS = """
SELECT f.id_servico, dt.data_completa AS mes, COUNT(DISTINCT f.id_grupo_economico) AS n
FROM fato_desempenho_atendimento f JOIN dim_tempo dt ON f.id_tempo = dt.id_tempo
GROUP BY 1, 2
"""

MEANS = """
SELECT dt.data_completa AS mes, dge.nome_grupo_economico AS g,
       SUM(f.taxa_respondidas_5_dias_uteis)::DOUBLE / COUNT(f.taxa_respondidas_5_dias_uteis) AS m
FROM fato_desempenho_atendimento f
JOIN dim_tempo dt ON f.id_tempo = dt.id_tempo
JOIN dim_grupo_economico dge ON f.id_grupo_economico = dge.id_grupo_economico
WHERE f.taxa_respondidas_5_dias_uteis IS NOT NULL
GROUP BY 1, 2
"""


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_groups_per_month_within_bounds(spark, request, which):
    d = request.getfixturevalue(which)
    exact = {(s, m): n for s, m, n in duck_rows(d, EXACT_GROUPS)[1]}
    got = {(r.id_servico, r.mes): r.groups for r in report_jobs.approx_groups_per_month(spark, d).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_rate_quartiles_within_rank_bounds(spark, request, which):
    d = request.getfixturevalue(which)
    per_month = {}
    for mes, _, m in duck_rows(d, MEANS)[1]:
        per_month.setdefault(mes, []).append(round(m, 6))
    rows = report_jobs.approx_rate_quantiles(spark, d).collect()
    assert {r.mes for r in rows} == set(per_month)
    for r in rows:
        values = sorted(per_month[r.mes])
        n = len(values)
        assert r.groups == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) <= 1e-6]
            assert ranks, (r.mes, q, got)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1
