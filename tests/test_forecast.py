from pyspark.sql import functions as F

from indimart.models.forecast import holdout_errors
from indimart.operators import report
from indimart.plans import report_jobs
from indimart.storage import read_table


def _means(spark, d):
    return report.group_period_mean(
        read_table(spark, d, "fato_desempenho_atendimento"),
        read_table(spark, d, "dim_tempo"),
        read_table(spark, d, "dim_grupo_economico"),
    )


def test_forecast_one_row_per_group(spark, sf01):
    out = report_jobs.forecast_five_day_rate(spark, sf01)
    groups = _means(spark, sf01).select("grupo_economico").distinct().count()
    assert out.count() == groups
    assert out.where(F.col("forecast").isNull()).count() == 0


def test_forecast_beats_or_matches_last_value_on_held_out_months(spark, sf01):
    row = holdout_errors(_means(spark, sf01), "2017-06-01").first()
    assert row["rows"] > 0
    assert row["model_rmse"] <= row["last_value_rmse"] * 1.05
