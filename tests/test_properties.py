from pyspark.sql import functions as F

from indimart.operators import report
from indimart.plans.delivery import Delivery
from indimart.storage import read_table
from tests.oracle import _key


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_tidy_rows_do_not_depend_on_partitioning(spark, odd):
    base = Delivery.load(spark, odd)
    shuffled = Delivery(base.files.repartition(3), read_table(spark, odd, "report_rows").repartition(7, "row_idx"))
    assert _rows(base.tidy) == _rows(shuffled.tidy)


def test_monthly_deviations_sum_to_zero(spark, sf01):
    ch = report.changes(
        read_table(spark, sf01, "fato_desempenho_atendimento"),
        read_table(spark, sf01, "dim_tempo"),
        read_table(spark, sf01, "dim_grupo_economico"),
    )
    dev = report.deviation_from_mean(ch).where(F.col("diferenca_da_media").isNotNull())
    worst = dev.groupBy("mes").agg(F.abs(F.sum("diferenca_da_media")).alias("s")).agg(F.max("s")).first()[0]
    assert worst < 1e-6
