"""The first-non-null pivot against a plain-Python reference, on a made-up
delivery where one group fills a third of the rows with conflicting repeats
and two headers name the same month."""

import datetime
import random

from indimart.plans.delivery import Delivery
from indimart.spec import METRIC_LABELS


def _delivery_rows(seed=7):
    rnd = random.Random(seed)
    header = ["GRUPO ECONÔMICO", "VARIÁVEL", "2019-1", "2019-02", "2019-01", "Total", "2019-03"]
    labels = [label for label, _ in METRIC_LABELS[:4]] + ["Outra métrica"]
    groups = ["HOT"] * 30 + [f"G{i}" for i in range(60)]
    body = []
    for g in groups:
        label = rnd.choice(labels)
        cells = [g, label]
        for _ in range(5):
            cells.append(rnd.choice(["", "ND", str(rnd.randint(0, 99)), f"{rnd.random():.3f}", "1,5"]))
        body.append(cells[: rnd.randint(3, 7)])
    rows = [(1, i, cells) for i, cells in enumerate([header, *body])]
    return header, body, rows


def _number(text):
    import re

    if text is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    return float(text)


def _reference(header, body):
    months = {}
    for pos, name in enumerate(header):
        parts = name.split("-")
        if len(parts) == 2 and len(parts[0]) == 4 and parts[0].isdigit() and parts[1].isdigit():
            if 1 <= int(parts[1]) <= 12 and len(parts[1]) <= 2:
                months[pos] = (int(parts[0]), int(parts[1]))
    metric_of = dict(METRIC_LABELS)
    cells = []
    for pos in sorted(months):
        for row_idx, row in enumerate(body, start=1):
            group, label = row[0], row[1]
            value = _number(row[pos]) if pos < len(row) else None
            if value is not None:
                cells.append((months[pos], group, label, value))
    out = {}
    for (ano, mes), group, label, value in cells:
        key = (ano, mes, group)
        entry = out.setdefault(key, {})
        if label in metric_of and metric_of[label] not in entry:
            entry[metric_of[label]] = value
    return out


def test_pivot_matches_reference_under_skew(spark):
    header, body, rows = _delivery_rows()
    files = spark.createDataFrame(
        [(1, "SMP", "x/SMP.csv", datetime.datetime(2019, 4, 1), 1, None)],
        "file_id long, service string, path string, received_at timestamp_ntz, byte_size long, scan_error string",
    )
    rows_df = spark.createDataFrame(
        [(i, f, r, c) for i, (f, r, c) in enumerate(rows)],
        "row_id long, file_id long, row_idx int, cells array<string>",
    ).repartition(5)
    got = {}
    for r in Delivery(files, rows_df).pivoted.collect():
        values = {m: r[m] for _, m in METRIC_LABELS if r[m] is not None}
        got[(r.ano, r.mes, r.grupo_economico)] = values
    assert got == _reference(header, body)
