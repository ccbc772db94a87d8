from pyspark.sql import functions as F

from indimart.sinks.mart import LOG_SCHEMA, Mart
from indimart.spec import DIM_SERVICE_SCHEMA


def _log_row(spark, run_id, file_id, max_service):
    return spark.createDataFrame(
        [(run_id, file_id, "loaded", None, 0, 0, 0, max_service, 0, 0, None)], LOG_SCHEMA
    )


def test_uncommitted_batches_are_invisible_and_retries_replace(spark, tmp_path):
    mart = Mart(spark, str(tmp_path / "mart"))

    def services(rows):
        return spark.createDataFrame(rows, DIM_SERVICE_SCHEMA)

    mart.write_batch(0, {"dim_servico": services([(1, "SMP")])})
    assert mart.read("dim_servico").count() == 0
    mart.commit(0, _log_row(spark, "r", 10, 1))
    assert [r.nome_servico for r in mart.read("dim_servico").collect()] == ["SMP"]

    # A failed attempt of batch 1 leaves rows behind; they stay invisible.
    mart.write_batch(1, {"dim_servico": services([(2, "STFC"), (3, "SCM")])})
    assert mart.read("dim_servico").count() == 1
    # The retry replaces the attempt's partition instead of adding to it.
    mart.write_batch(1, {"dim_servico": services([(2, "STFC")])})
    mart.commit(1, _log_row(spark, "r", 11, 2))
    assert sorted(r.nome_servico for r in mart.read("dim_servico").collect()) == ["SMP", "STFC"]
    assert mart.high_water()["max_id_servico"] == 2
    assert mart.read("load_log").where(F.col("run_id") == "r").count() == 2
