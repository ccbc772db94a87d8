from indimart.sinks.catalog import create_star_schema


def test_create_star_schema_is_idempotent(spark, tmp_path):
    create_star_schema(spark, "test_mart", str(tmp_path))
    create_star_schema(spark, "test_mart", str(tmp_path))
    tables = {r.tableName for r in spark.sql("SHOW TABLES IN test_mart").collect()}
    assert tables == {"dim_tempo", "dim_servico", "dim_grupo_economico", "fato_desempenho_atendimento"}
    fact = spark.table("test_mart.fato_desempenho_atendimento")
    assert fact.columns[:4] == ["id_fato", "id_tempo", "id_servico", "id_grupo_economico"]
    assert dict(fact.dtypes)["taxa_respondidas_5_dias_uteis"] == "decimal(10,4)"
    info = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED test_mart.dim_tempo").collect()}
    assert "Comment" in info
    spark.sql("INSERT INTO test_mart.dim_servico VALUES (1, 'SMP')")
    assert spark.table("test_mart.dim_servico").count() == 1
