"""Period-over-period peer report over the star schema.

The report follows one measure per economic group and month, takes each
group's percentage change against its previous observed month, and compares
it with the mean change of all groups in that month.

Plan shape: facts are first aggregated to (month id, group id) partial sums
and counts, so the only shuffle whose size depends on the fact table is a
partial-aggregated one, and a group holding a large share of the facts is
collapsed map-side. Dimensions are joined to that small aggregate, never to
the raw facts. The later steps work on at most months x groups rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indimart.spec import METRICS, REPORT_GROUPS, REPORT_MEASURE

MONTH = "mes"
GROUP = "grupo_economico"


def _months(dim_time: DataFrame) -> DataFrame:
    # One row per calendar month: its size is bounded by the calendar, not by
    # the facts, so it is broadcast.
    return F.broadcast(dim_time.select("id_tempo", F.col("data_completa").alias(MONTH)))


def _groups(dim_group: DataFrame) -> DataFrame:
    return dim_group.select(
        "id_grupo_economico", F.col("nome_grupo_economico").alias(GROUP)
    )


def star_join(
    facts: DataFrame,
    dim_time: DataFrame,
    dim_group: DataFrame,
    columns: Sequence[str] = ("id_servico", REPORT_MEASURE),
) -> DataFrame:
    """Facts joined to their month and group members; unmatched facts drop.

    Returns ``id_fato, mes, grupo_economico`` and the fact ``columns``. The
    service is not joined. Duplicate facts stay duplicated.
    """
    slim = facts.select("id_fato", "id_tempo", "id_grupo_economico", *columns)
    return (
        slim.join(_months(dim_time), "id_tempo")
        .join(_groups(dim_group), "id_grupo_economico")
        .select("id_fato", MONTH, GROUP, *columns)
    )


def measure_sums(
    facts: DataFrame,
    dim_time: DataFrame,
    dim_group: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Exact sums and non-null counts of ``measures`` per (``by``, mes, group).

    Returns ``by, mes, grupo_economico, facts`` and ``<m>__sum, <m>__n`` per
    measure. Decimal sums stay exact; facts count every joined fact.
    """
    aggs = [F.count(F.lit(1)).alias("facts")]
    for m in measures:
        aggs += [F.sum(m).alias(f"{m}__sum"), F.count(m).alias(f"{m}__n")]
    slim = facts.select("id_tempo", "id_grupo_economico", *by, *measures)
    partial = slim.groupBy("id_tempo", "id_grupo_economico", *by).agg(*aggs)
    joined = partial.join(_months(dim_time), "id_tempo").join(
        _groups(dim_group), "id_grupo_economico"
    )
    # Two ids may carry one name only in a schema that breaks its unique
    # rule; re-aggregating by name keeps the mean per name exact regardless.
    reaggs = [F.sum("facts").alias("facts")]
    for m in measures:
        reaggs += [F.sum(f"{m}__sum").alias(f"{m}__sum"), F.sum(f"{m}__n").alias(f"{m}__n")]
    return joined.groupBy(*by, MONTH, GROUP).agg(*reaggs)


def _mean(m: str) -> Column:
    return F.col(f"{m}__sum").cast("double") / F.col(f"{m}__n")


def group_period_mean(
    facts: DataFrame,
    dim_time: DataFrame,
    dim_group: DataFrame,
    measure: str = REPORT_MEASURE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Plain mean of ``measure`` per (``by``, mes, group) over all facts.

    Returns ``by, mes, grupo_economico, ida_mensal_medio, facts`` where facts
    is the number of facts with a non-null measure. Groups and months with no
    non-null value give no row.
    """
    measured = facts.where(F.col(measure).isNotNull())
    sums = measure_sums(measured, dim_time, dim_group, [measure], by)
    return sums.where(F.col(f"{measure}__n") > 0).select(
        *by,
        MONTH,
        GROUP,
        _mean(measure).alias("ida_mensal_medio"),
        F.col(f"{measure}__n").alias("facts"),
    )


def lag_default(means: DataFrame, by: Sequence[str] = (), value: str = "ida_mensal_medio") -> DataFrame:
    """Add ``ida_mes_anterior``: the group's previous observed monthly value,
    0 for its first month. Months without a row are skipped, not filled."""
    w = Window.partitionBy(*by, GROUP).orderBy(MONTH)
    return means.withColumn("ida_mes_anterior", F.lag(value, 1, 0.0).over(w))


def pct_change(lagged: DataFrame, value: str = "ida_mensal_medio") -> DataFrame:
    """Add ``taxa_variacao_individual`` = (value - previous) / previous * 100,
    null when the previous value is 0 (a first month or a real zero)."""
    prev = F.col("ida_mes_anterior")
    change = F.when(prev == 0, F.lit(None).cast("double")).otherwise(
        F.try_divide(F.col(value) - prev, prev) * F.lit(100.0)
    )
    return lagged.withColumn("taxa_variacao_individual", change)


def period_mean_change(changes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean of the non-null changes of all groups per (``by``, mes)."""
    return changes.groupBy(*by, MONTH).agg(
        F.avg("taxa_variacao_individual").alias("taxa_variacao_media")
    )


def deviation_from_mean(changes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each group's change beside its month's mean change and their difference
    (mean - individual)."""
    # One row per month (per ``by`` key): bounded by the calendar.
    month_means = F.broadcast(period_mean_change(changes, by))
    return changes.join(month_means, [*by, MONTH]).withColumn(
        "diferenca_da_media",
        F.col("taxa_variacao_media") - F.col("taxa_variacao_individual"),
    )


def pivot_groups(
    deviations: DataFrame, groups: Sequence[str] = REPORT_GROUPS, by: Sequence[str] = ()
) -> DataFrame:
    """One row per (``by``, mes) with a column per listed group holding its
    difference from the mean; names match exactly, case included."""
    cols = [F.max(F.when(F.col(GROUP) == g, F.col("diferenca_da_media"))).alias(g) for g in groups]
    return (
        deviations.groupBy(*by, MONTH)
        .agg(F.max("taxa_variacao_media").alias("taxa_variacao_media"), *cols)
        .orderBy(*by, MONTH)
    )


def changes(
    facts: DataFrame,
    dim_time: DataFrame,
    dim_group: DataFrame,
    measure: str = REPORT_MEASURE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Group means with previous value and percentage change."""
    return pct_change(lag_default(group_period_mean(facts, dim_time, dim_group, measure, by), by))


def variation_report(
    facts: DataFrame,
    dim_time: DataFrame,
    dim_group: DataFrame,
    measure: str = REPORT_MEASURE,
    groups: Sequence[str] = REPORT_GROUPS,
    by: Sequence[str] = (),
) -> DataFrame:
    """The monthly peer-variation report.

    One row per (``by``, mes) with any group mean: ``taxa_variacao_media`` is
    the mean change over all groups, and each listed group's column is that
    mean minus the group's own change. A positive value means the group
    changed less than its peers. Ordered by ``by`` then mes.
    """
    means = group_period_mean(facts, dim_time, dim_group, measure, by)
    return report_from_means(means, groups, by).orderBy(*by, MONTH)


def report_from_means(
    means: DataFrame, groups: Sequence[str] = REPORT_GROUPS, by: Sequence[str] = ()
) -> DataFrame:
    """The report rows from group means (``by, mes, grupo_economico,
    ida_mensal_medio``), unordered.

    The month mean and the listed groups' changes come out of one
    aggregation, so the per-group rows are read once and never joined back.
    """
    ch = pct_change(lag_default(means, by))
    picks = [
        F.max(F.when(F.col(GROUP) == g, F.col("taxa_variacao_individual"))).alias(f"_c{i}")
        for i, g in enumerate(groups)
    ]
    monthly = ch.groupBy(*by, MONTH).agg(
        F.avg("taxa_variacao_individual").alias("taxa_variacao_media"), *picks
    )
    media = F.col("taxa_variacao_media")
    return monthly.select(
        *by,
        MONTH,
        media,
        *[(media - F.col(f"_c{i}")).alias(g) for i, g in enumerate(groups)],
    )


def variation_long_all_metrics(
    facts: DataFrame,
    dim_time: DataFrame,
    dim_group: DataFrame,
    measures: Sequence[str] = METRICS,
) -> DataFrame:
    """Change and deviation from the peer mean for every group and metric.

    All metrics are summed in one pass over the facts, then unpivoted, so the
    fact table is scanned and shuffled once rather than once per metric.
    Returns ``metrica, mes, grupo_economico, media, taxa_variacao_individual,
    taxa_variacao_media, diferenca_da_media``.
    """
    sums = measure_sums(facts, dim_time, dim_group, measures)
    long = sums.select(
        MONTH,
        GROUP,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("metrica"),
                        _mean(m).alias("media"),
                        F.col(f"{m}__n").alias("n"),
                    )
                    for m in measures
                ]
            )
        ).alias("x"),
    ).select("x.metrica", MONTH, GROUP, "x.media", "x.n")
    means = long.where(F.col("n") > 0).drop("n")
    ch = pct_change(lag_default(means, ["metrica"], "media"), "media")
    dev = deviation_from_mean(ch, ["metrica"])
    return dev.select(
        "metrica",
        MONTH,
        GROUP,
        "media",
        "taxa_variacao_individual",
        "taxa_variacao_media",
        "diferenca_da_media",
    )


def group_month_panel(
    facts: DataFrame, dim_time: DataFrame, dim_group: DataFrame, measures: Sequence[str] = METRICS
) -> DataFrame:
    """Per (mes, group): number of facts and the plain mean of each metric."""
    sums = measure_sums(facts, dim_time, dim_group, measures)
    return sums.select(
        MONTH,
        GROUP,
        F.col("facts"),
        *[
            F.when(F.col(f"{m}__n") > 0, _mean(m)).otherwise(F.lit(None).cast("double")).alias(m)
            for m in measures
        ],
    )
