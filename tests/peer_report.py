"""The peer report computed fact by fact in plain Python."""

import os
from collections import defaultdict

import pyarrow.parquet as pq

from tests.oracle import _close

RATE = "taxa_respondidas_5_dias_uteis"


class PeerReport:
    def __init__(self, facts, months, groups, measure=RATE):
        month = {m["id_tempo"]: m["data_completa"] for m in months}
        name = {g["id_grupo_economico"]: g["nome_grupo_economico"] for g in groups}
        values = defaultdict(list)
        for fact in facts:
            if fact[measure] is not None:
                values[name[fact["id_grupo_economico"]], month[fact["id_tempo"]]].append(fact[measure])
        self.means, self.previous, self.changes, self.peers = {}, {}, {}, defaultdict(list)
        last = {}
        for group, at in sorted(values):
            mean = float(sum(values[group, at])) / len(values[group, at])
            before = last.get(group, 0.0)
            change = (mean - before) / before * 100 if before else None
            key, last[group] = (at, group), mean
            self.means[key] = (mean, len(values[group, at]))
            self.previous[key], self.changes[key] = (mean, before), (change,)
            self.peers[at] += [change] if change is not None else []
        self.months = {at for at, _ in self.means}
        self.mean_changes = {
            at: sum(self.peers[at]) / len(self.peers[at]) if self.peers[at] else None for at in self.months
        }

    @classmethod
    def read(cls, tables_dir, measure=RATE, service=None):
        names = ("fato_desempenho_atendimento", "dim_tempo", "dim_grupo_economico")
        facts, months, groups = (
            pq.read_table(os.path.join(tables_dir, f"{n}.parquet")).to_pylist() for n in names
        )
        own = [f for f in facts if service is None or f["id_servico"] == service]
        return cls(own, months, groups, measure)

    def deviation(self, at, group):
        change, mean = self.changes.get((at, group), (None,))[0], self.mean_changes[at]
        return None if change is None or mean is None else mean - change

    def assert_report(self, found):
        groups = [c for c in found.columns if c not in ("id_servico", "mes", "taxa_variacao_media")]
        rows = found.collect()
        assert [r.mes for r in rows] == sorted(self.months)
        for r in rows:
            assert _close(r.taxa_variacao_media, self.mean_changes[r.mes])
            for group in groups:
                assert _close(r[group], self.deviation(r.mes, group)), (r.mes, group)


def assert_rows(found, expected):
    """Compare a long table keyed by its first two columns."""
    rows = {(r[0], r[1]): tuple(r[2:]) for r in found.collect()}
    assert rows.keys() == expected.keys()
    for key, values in rows.items():
        assert _close(values, tuple(expected[key])), (key, values, expected[key])
