"""Fact-table maintenance: duplicate detection, deduplication, coverage and
schema constraint checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indimart.spec import FACT_COLUMNS, GROUP_NAME_MAX, SERVICE_NAME_MAX

_BODY = [c for c in FACT_COLUMNS if c != "id_fato"]


def duplicate_facts(facts: DataFrame) -> DataFrame:
    """Sets of two or more facts equal in every column but ``id_fato``.

    Grouping treats nulls as equal. min, max and count combine map-side, so
    a set holding a large share of the table is collapsed before the shuffle.
    """
    return (
        facts.groupBy(*_BODY)
        .agg(
            F.min("id_fato").alias("first_id_fato"),
            F.max("id_fato").alias("last_id_fato"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") > 1)
        .select(
            "first_id_fato",
            "last_id_fato",
            "id_tempo",
            "id_servico",
            "id_grupo_economico",
            "copies",
        )
    )


def dedupe_facts(facts: DataFrame) -> DataFrame:
    """The fact table keeping only the earliest copy of each duplicated fact."""
    return facts.groupBy(*_BODY).agg(F.min("id_fato").alias("id_fato")).select(*FACT_COLUMNS)


def month_coverage(facts: DataFrame, dim_time: DataFrame, dim_group: DataFrame) -> DataFrame:
    """Per (id_servico, group): first and last month with facts, the number of
    months with facts and the months missing inside that span, ascending.

    Facts are reduced to distinct (service, month, group) keys before any
    join, so the collected month sets are bounded by the calendar span.
    """
    keys = facts.select("id_servico", "id_tempo", "id_grupo_economico").distinct()
    months = F.broadcast(dim_time.select("id_tempo", F.col("data_completa").alias("mes")))
    groups = dim_group.select(
        "id_grupo_economico", F.col("nome_grupo_economico").alias("grupo_economico")
    )
    joined = keys.join(months, "id_tempo").join(groups, "id_grupo_economico")
    spans = joined.groupBy("id_servico", "grupo_economico").agg(
        F.min("mes").alias("first_mes"),
        F.max("mes").alias("last_mes"),
        F.collect_set("mes").alias("_seen"),
    )
    calendar = F.sequence(F.col("first_mes"), F.col("last_mes"), F.expr("INTERVAL 1 MONTH"))
    return spans.select(
        "id_servico",
        "grupo_economico",
        "first_mes",
        "last_mes",
        F.size("_seen").cast("bigint").alias("months"),
        F.filter(calendar, lambda d: ~F.array_contains(F.col("_seen"), d)).alias("missing"),
    )


# Constraint checks -------------------------------------------------------

VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "value", "rows"]

# Rules of the star schema: primary keys, unique natural keys, columns that
# must not be null, length limits, and the fact table's references.
_PRIMARY = {
    "dim_tempo": "id_tempo",
    "dim_servico": "id_servico",
    "dim_grupo_economico": "id_grupo_economico",
    "fato_desempenho_atendimento": "id_fato",
}
_UNIQUE = {
    "dim_tempo": ["data_completa"],
    "dim_servico": ["nome_servico"],
    "dim_grupo_economico": ["nome_grupo_economico"],
}
_NOT_NULL = {
    "dim_tempo": ["id_tempo", "ano", "mes", "data_completa"],
    "dim_servico": ["id_servico", "nome_servico"],
    "dim_grupo_economico": ["id_grupo_economico", "nome_grupo_economico"],
}
_LENGTH = {
    "dim_servico": ("nome_servico", SERVICE_NAME_MAX),
    "dim_grupo_economico": ("nome_grupo_economico", GROUP_NAME_MAX),
}
_REFERENCES = {"id_tempo": "dim_tempo", "id_servico": "dim_servico", "id_grupo_economico": "dim_grupo_economico"}
_FACT = "fato_desempenho_atendimento"


def _entry(table: str, rule: str, column: str, value: Column, refs: int | Column, members: int) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        value.cast("string").alias("value"),
        (refs if isinstance(refs, Column) else F.lit(refs)).cast("long").alias("refs"),
        F.lit(members).cast("long").alias("members"),
    )


def _candidates(df: DataFrame, table: str) -> DataFrame:
    """Rule candidates of one table: one struct per (rule, column) a row
    takes part in; null structs are dropped by the explode."""
    entries = [_entry(table, "primary_key", _PRIMARY[table], F.col(_PRIMARY[table]), 1, 0)]
    entries += [_entry(table, "unique", c, F.col(c), 1, 0) for c in _UNIQUE[table]]
    entries += [
        F.when(F.col(c).isNull(), _entry(table, "not_null", c, F.lit(None), 1, 0))
        for c in _NOT_NULL[table]
    ]
    if table in _LENGTH:
        col, limit = _LENGTH[table]
        entries.append(F.when(F.length(col) > limit, _entry(table, "length", col, F.col(col), 1, 0)))
    for column, dim in _REFERENCES.items():
        if dim == table:
            entries.append(_entry(_FACT, "foreign_key", column, F.col(column), 0, 1))
    return _exploded(df, entries)


def _exploded(df: DataFrame, entries: list[Column]) -> DataFrame:
    return df.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e")).select("e.*")


def _fact_candidates(facts: DataFrame) -> DataFrame:
    """Rule candidates of the facts, counted by their numeric ids first: only repeated or
    missing fact ids and the different sets of keys become text."""
    n, key = F.col("n"), _PRIMARY[_FACT]
    missing = lambda c: F.when(F.col(c).isNull(), _entry(_FACT, "not_null", c, F.lit(None), n, 0))
    ids = facts.groupBy(key).agg(F.count("*").alias("n")).where((n > 1) | F.col(key).isNull())
    keys = facts.groupBy(*_REFERENCES).agg(F.count("*").alias("n"))
    references = [_entry(_FACT, "foreign_key", c, F.col(c), n, 0) for c in _REFERENCES]
    return _exploded(ids, [_entry(_FACT, "primary_key", key, F.col(key), n, 0), missing(key)]).unionByName(
        _exploded(keys, [*references, *map(missing, _REFERENCES)])
    )


def check_constraints(
    dim_time: DataFrame,
    dim_service: DataFrame,
    dim_group: DataFrame,
    facts: DataFrame,
) -> DataFrame:
    """One row per violation of the star schema's rules.

    Rules: ``primary_key`` (id repeated), ``unique`` (natural key repeated),
    ``not_null``, ``length`` (name longer than its column allows) and
    ``foreign_key`` (fact key with no member). ``value`` is the offending
    value as text (null for not_null) and ``rows`` the rows involved. An
    empty result means the schema is consistent.

    Every table contributes rule candidates to one union and a single
    aggregation decides all rules; references and members of a key
    meet in the same group instead of in separate anti joins. The facts are
    counted by id and by keys before that, so few of them reach it.
    """
    tables = {"dim_tempo": dim_time, "dim_servico": dim_service, "dim_grupo_economico": dim_group}
    parts = [*[_candidates(df, name) for name, df in tables.items()], _fact_candidates(facts)]
    union = reduce(DataFrame.unionByName, parts)
    grouped = union.groupBy("table_name", "rule", "column_name", "value").agg(
        F.sum("refs").alias("rows"), F.sum("members").alias("_members")
    )
    rule = F.col("rule")
    violated = (
        (rule.isin("primary_key", "unique") & F.col("value").isNotNull() & (F.col("rows") > 1))
        | (rule.isin("not_null", "length") & (F.col("rows") > 0))
        | ((rule == "foreign_key") & F.col("value").isNotNull() & (F.col("rows") > 0) & (F.col("_members") == 0))
    )
    return grouped.where(violated).select(*VIOLATION_COLUMNS)
