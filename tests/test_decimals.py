from decimal import Decimal

from indimart.operators.decimals import mark_overflow, pivot_decimals

IDA = "Indicador de Desempenho no Atendimento (IDA)"
REOPENED = "Quantidade de reabertas"


def test_values_are_rounded_as_written(spark):
    cases = [
        (IDA, "87.53124999999999999999", Decimal("87.5312")), (IDA, "87.53125", Decimal("87.5313")), (IDA, "-1.00005", Decimal("-1.0001")),
        (IDA, "999999.99994999999999999999999999999999999999999", Decimal("999999.9999")), (IDA, "999999.99995", None), (IDA, "1e6", None),
        (IDA, "-inf", None), (IDA, "1e-400", Decimal(0)), (IDA, "1e400", None), (IDA, "-1e6", None), (IDA, "+.5", Decimal("0.5")),
        (REOPENED, "2.5", Decimal(3)), (REOPENED, "-2.5", Decimal(-3)), (REOPENED, "2.4999999999999999999999", Decimal(2)),
        (REOPENED, "999999999999999.4", Decimal(999999999999999)), (REOPENED, "999999999999999.5", None), (REOPENED, "7.", Decimal(7)),
    ]
    rows = [(i, 1, True, "G", label, 2, 2019, 1, text, 1.0) for i, (label, text, _) in enumerate(cases)]
    # A later number of the same month does not count; a cell without a number is skipped.
    rows += [(0, 5, True, "G", IDA, 2, 2019, 1, "5", 5.0), (0, 0, True, "G", IDA, 2, 2019, 1, "ND", None)]
    schema = "file_id long, row_idx int, ok boolean, grupo_economico string, variavel string, position int, ano int, mes int, cell string, valor double"
    found = {r.file_id: r for r in mark_overflow(pivot_decimals(spark.createDataFrame(rows, schema))).collect()}
    for i, (label, text, expected) in enumerate(cases):
        own = found[i].indicador_desempenho_atendimento if label == IDA else found[i].quantidade_reabertas
        assert (own, found[i].overflow) == (expected, expected is None), text
