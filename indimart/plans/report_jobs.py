"""Report jobs over a folder of star-schema tables.

Each job takes a session and the folder holding the Parquet tables and returns
the published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indimart.models.backtest import backtest
from indimart.operators import annual, approx, report
from indimart.operators import facts as fact_ops
from indimart.spec import DIM_GROUP, DIM_SERVICE, DIM_TIME, FACT, HEADLINE_METRIC, REPORT_MEASURE
from indimart.storage import read_table


def _star(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, FACT),
        read_table(spark, tables_dir, DIM_TIME),
        read_table(spark, tables_dir, DIM_GROUP),
    )


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts with their month and group, as the report reads them."""
    return report.star_join(*_star(spark, tables_dir))


def group_period_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean 5-day response rate per month and group."""
    return report.group_period_mean(*_star(spark, tables_dir))


def lag_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means with the group's previous observed mean (0 at first)."""
    means = report.group_period_mean(*_star(spark, tables_dir))
    out = report.lag_default(means).select(
        "mes", "grupo_economico", "ida_mensal_medio", "ida_mes_anterior"
    )
    return out


def pct_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage change of each group's monthly mean."""
    ch = report.changes(*_star(spark, tables_dir))
    return ch.select("mes", "grupo_economico", "taxa_variacao_individual")


def period_mean_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean change over all groups per month."""
    return report.period_mean_change(report.changes(*_star(spark, tables_dir)))


def deviation_from_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form of the report: change, month mean and their difference."""
    dev = report.deviation_from_mean(report.changes(*_star(spark, tables_dir)))
    return (
        dev.select(
            "mes",
            "grupo_economico",
            "taxa_variacao_individual",
            "taxa_variacao_media",
            "diferenca_da_media",
        )
    )


def pivot_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deviations pivoted to one column per listed group."""
    dev = report.deviation_from_mean(report.changes(*_star(spark, tables_dir)))
    return report.pivot_groups(dev)


def variation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly peer-variation report of the 5-day response rate."""
    return report.variation_report(*_star(spark, tables_dir))


def ida_variation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The variation report of the headline indicator."""
    return (
        report.variation_report(*_star(spark, tables_dir), measure=HEADLINE_METRIC)
    )


def service_variation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The variation report computed within each service."""
    return (
        report.variation_report(*_star(spark, tables_dir), measure=REPORT_MEASURE, by=["id_servico"])
    )


def variation_report_all_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change and deviation from the peer mean for all twelve metrics."""
    return report.variation_long_all_metrics(*_star(spark, tables_dir))


def group_month_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of every metric per month and group."""
    return report.group_month_panel(*_star(spark, tables_dir))


def approx_groups_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct groups with facts per service and month."""
    facts = read_table(spark, tables_dir, FACT)
    return approx.groups_per_month(facts, read_table(spark, tables_dir, DIM_TIME))


def approx_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of the groups' monthly mean rates."""
    means = report.group_period_mean(*_star(spark, tables_dir))
    return approx.rate_quantiles(means)


def month_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span of months with facts and the gaps inside it, per service and group."""
    return fact_ops.month_coverage(*_star(spark, tables_dir))


def forecast_five_day_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-month forecast of each group's 5-day response rate."""
    from indimart.models.forecast import forecast_next_month

    means = report.group_period_mean(*_star(spark, tables_dir))
    return forecast_next_month(means)


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every past month's 5-day response rate beside its forecast from earlier months."""
    return backtest(report.group_period_mean(*_star(spark, tables_dir)))


def _named_star(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in (FACT, DIM_TIME, DIM_SERVICE, DIM_GROUP)]


def annual_complaint_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly complaints and 5-day answers by service and group, with subtotals."""
    return annual.annual_complaint_totals(*_named_star(spark, tables_dir))


def annual_indicator_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group's yearly place in its service by the headline indicator, and the places it won."""
    return annual.annual_indicator_ranking(*_named_star(spark, tables_dir))
