"""Yearly views of the facts: complaint totals and indicator rankings.

Facts are summed by their ids first, so only one row per month, service and group
meets the dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indimart.operators.facts import dedupe_facts
from indimart.spec import HEADLINE_METRIC

NAMES = ["ano", "nome_servico", "nome_grupo_economico"]
COMPLAINTS = "quantidade_reclamacoes"
ANSWERED = "quantidade_sol_respondidas_5_dias"


def yearly_sums(
    facts: DataFrame, dim_time: DataFrame, dim_service: DataFrame, dim_group: DataFrame, sums: Sequence[Column]
) -> DataFrame:
    """``sums`` per month, service and group, with the names; facts without one of their members drop."""
    collapsed = facts.groupBy("id_tempo", "id_servico", "id_grupo_economico").agg(*sums)
    return (
        collapsed.join(F.broadcast(dim_time.select("id_tempo", "ano")), "id_tempo")
        .join(F.broadcast(dim_service), "id_servico")
        .join(dim_group, "id_grupo_economico")
        .drop("id_tempo", "id_servico", "id_grupo_economico")
    )


def _percent(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double")) * 100


def annual_complaint_totals(facts: DataFrame, dim_time: DataFrame, dim_service: DataFrame, dim_group: DataFrame) -> DataFrame:
    """Complaints and 5-day answers per year, service and group, with subtotals.

    A subtotal has nulls for what it spans: the group, or the service and the group.
    Facts repeated by a rerun count once. ``taxa_5_dias`` is the share of complaints
    answered within 5 days, over the facts that have both counts; ``participacao`` is the
    share in the year's complaints. A share of nothing is null.
    """
    both = F.col(COMPLAINTS).isNotNull() & F.col(ANSWERED).isNotNull()
    sums = [
        F.count("*").alias("fatos"),
        F.sum(COMPLAINTS).alias("reclamacoes"),
        F.sum(ANSWERED).alias("respondidas_5_dias"),
        F.sum(F.when(both, F.col(ANSWERED))).alias("answered"),
        F.sum(F.when(both, F.col(COMPLAINTS))).alias("asked"),
    ]
    yearly = yearly_sums(dedupe_facts(facts), dim_time, dim_service, dim_group, sums)
    year, service, group = map(F.col, NAMES)
    totals = yearly.groupingSets([[year, service, group], [year, service], [year]], year, service, group).agg(
        F.sum("fatos").alias("fatos"),
        *[F.sum(c).cast("decimal(25,0)").alias(c) for c in ("reclamacoes", "respondidas_5_dias", "answered", "asked")],
        F.grouping("nome_servico").alias("whole_year"),
    )
    # Of each year the window sees one row per service and group.
    of_year = F.max(F.when(F.col("whole_year") == 1, F.col("reclamacoes"))).over(Window.partitionBy("ano"))
    return totals.select(
        *NAMES,
        "fatos",
        "reclamacoes",
        "respondidas_5_dias",
        _percent(F.col("answered"), F.col("asked")).alias("taxa_5_dias"),
        _percent(F.col("reclamacoes"), of_year).alias("participacao"),
    )


def _exact_mean(total: Column, count: Column) -> Column:
    """The mean of values with 4 decimals, rounded half away from zero to 4 decimals in whole numbers."""
    units = (F.abs(total) * 20_000).cast("decimal(38,0)")
    count = count.cast("decimal(19,0)")
    rounded = F.call_function("div", units + count, count * 2).cast("decimal(19,0)")
    return (F.when(total < 0, -rounded).otherwise(rounded) / 10_000).cast("decimal(10,4)")


def annual_indicator_ranking(
    facts: DataFrame, dim_time: DataFrame, dim_service: DataFrame, dim_group: DataFrame, measure: str = HEADLINE_METRIC
) -> DataFrame:
    """Each group's place among its service's groups by its mean ``measure`` of the year, best first.

    Equal means share a place. ``posicao_anterior`` is the place in the calendar year
    before, null if the group was not ranked then, and ``mudanca`` the places won since.
    """
    sums = [F.sum(measure).alias("total"), F.count("*").alias("n")]
    known = facts.where(F.col(measure).isNotNull())
    yearly = yearly_sums(known, dim_time, dim_service, dim_group, sums).groupBy(*NAMES)
    means = yearly.agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    means = means.select(*NAMES, _exact_mean(F.col("total"), F.col("n")).alias("media"))
    place = F.rank().over(Window.partitionBy("ano", "nome_servico").orderBy(F.desc("media"))).cast("long")
    ranked = means.withColumn("posicao", place)
    years = Window.partitionBy("nome_servico", "nome_grupo_economico").orderBy("ano")
    before = F.when(F.lag("ano").over(years) == F.col("ano") - 1, F.lag("posicao").over(years))
    ranked = ranked.withColumn("posicao_anterior", before)
    return ranked.withColumn("mudanca", F.col("posicao_anterior") - F.col("posicao"))
