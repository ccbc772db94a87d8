import re

from indimart.operators.patterns import pattern_group_upsert
from indimart.plans import load
from indimart.plans.delivery import Delivery
from indimart.storage import read_table


def _brute_force(names_in_order, given):
    """Sequential reference: each name in turn is a pattern over the members
    that exist at that moment."""
    members = list(given)
    next_id = max((i for i, _ in given), default=0) + 1
    out = {}
    for order, name in enumerate(names_in_order, start=1):
        if len(name) > 100:
            out[name] = (order, "too_long", None)
            continue
        rx = re.compile(
            "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in name.lower()),
            re.S,
        )
        hits = [mid for mid, m in members if rx.fullmatch(m.lower())]
        if len(hits) == 1:
            out[name] = (order, "matched", hits[0])
        elif hits:
            out[name] = (order, "ambiguous", None)
        else:
            members.append((next_id, name))
            out[name] = (order, "created", next_id)
            next_id += 1
    return out


def _check(spark, loadable, dim_group, tmp):
    got = {
        r.grupo_economico: (r.arrival_order, r.outcome, r.id_grupo_economico)
        for r in pattern_group_upsert(loadable, dim_group, tmp).collect()
    }
    first = {}
    for r in loadable.select("arrival_rank", "ano", "mes", "grupo_economico").collect():
        key = (r.arrival_rank, r.ano, r.mes, r.grupo_economico)
        first[r.grupo_economico] = min(first.get(r.grupo_economico, key), key)
    ordered = [n for n, _ in sorted(first.items(), key=lambda kv: kv[1])]
    given = [(r[0], r[1]) for r in dim_group.collect()]
    assert got == _brute_force(ordered, given)


def test_patterns_on_made_up_names(spark, tmp_path):
    # Made-up group names exercising wildcards, case and creation order.
    rows = [
        (1, 2019, 1, "T_M"), (1, 2019, 1, "tim"), (1, 2019, 2, "Oi"), (2, 2019, 1, "OI"),
        (2, 2019, 1, "NEW_CO"), (2, 2019, 2, "NEWXCO"), (3, 2019, 1, "NEW%"), (3, 2019, 2, "R%"),
        (3, 2019, 3, "X" * 101), (4, 2019, 1, "a\\b"), (4, 2019, 2, "A\\B"),
    ]
    loadable = spark.createDataFrame(rows, "arrival_rank long, ano int, mes int, grupo_economico string")
    dim_group = spark.createDataFrame(
        [(1, "TIM"), (2, "TOM"), (3, "REDE SUL"), (4, "Rede Sul")],
        "id_grupo_economico long, nome_grupo_economico string",
    )
    _check(spark, loadable, dim_group, str(tmp_path / "s"))


def test_patterns_on_delivery(spark, odd, tmp_path):
    d = Delivery.load(spark, odd)
    loadable = load.loadable_rows(d.fixed, load.file_statuses(d))
    _check(spark, loadable, read_table(spark, odd, "dim_grupo_economico"), str(tmp_path / "s"))
