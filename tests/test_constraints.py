import datetime

from indimart.operators.facts import check_constraints
from indimart.spec import SERVICE_NAME_MAX


def test_each_planted_violation_is_found_and_nothing_else(spark):
    """The tables are made up: one or more rows break each rule."""
    day = lambda month: datetime.date(2019, month, 1)
    long_name = "x" * (SERVICE_NAME_MAX + 1)
    months = spark.createDataFrame(
        [(1, 2019, 1, day(1)), (1, 2019, 2, day(2)), (2, 2019, 2, day(2)), (3, None, 4, day(4))],
        "id_tempo long, ano int, mes int, data_completa date",
    )
    services = spark.createDataFrame(
        [(1, "SMP"), (2, None), (3, long_name), (4, "SMP")], "id_servico long, nome_servico string"
    )
    groups = spark.createDataFrame(
        [(1, "A"), (2, "B"), (3, "B")], "id_grupo_economico long, nome_grupo_economico string"
    )
    facts = spark.createDataFrame(
        [(1, 1, 1, 1), (1, 9, 1, 2), (2, 9, None, 2), (3, 3, 4, 7)],
        "id_fato long, id_tempo long, id_servico long, id_grupo_economico long",
    )
    found = check_constraints(months, services, groups, facts).collect()
    fact = "fato_desempenho_atendimento"
    assert sorted(map(tuple, found), key=str) == sorted(
        [
            ("dim_tempo", "primary_key", "id_tempo", "1", 2),
            ("dim_tempo", "unique", "data_completa", "2019-02-01", 2),
            ("dim_tempo", "not_null", "ano", None, 1),
            ("dim_servico", "not_null", "nome_servico", None, 1),
            ("dim_servico", "length", "nome_servico", long_name, 1),
            ("dim_servico", "unique", "nome_servico", "SMP", 2),
            ("dim_grupo_economico", "unique", "nome_grupo_economico", "B", 2),
            (fact, "primary_key", "id_fato", "1", 2),
            (fact, "not_null", "id_servico", None, 1),
            (fact, "foreign_key", "id_tempo", "9", 2),
            (fact, "foreign_key", "id_grupo_economico", "7", 1),
        ],
        key=str,
    )
