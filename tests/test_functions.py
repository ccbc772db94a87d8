import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indimart.functions.cells import header_names, is_period, null_tokens, parse_number
from indimart.functions.numeric import to_fixed_point
from indimart.functions.sequence import number_rows


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()[0]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1,5", None), ("ND", None), ("-", None), ("95%", None), ("1d", None), ("NaN", None),
        ("", None), (None, None), (" 12", None), ("1e3", 1000.0), ("-2.5", -2.5), (".5", 0.5),
        ("+7", 7.0), ("1.", 1.0), ("1E-2", 0.01),
    ],
)
def test_parse_number(spark, text, expected):
    assert _one(spark, parse_number, text) == expected


@pytest.mark.parametrize("text,sign", [("inf", 1), ("-Infinity", -1), ("+INF", 1)])
def test_parse_infinity(spark, text, sign):
    assert _one(spark, parse_number, text) == sign * math.inf


@pytest.mark.parametrize(
    "name,ok",
    [("2019-1", True), ("2019-01", True), ("1999-12", True), ("2019-13", False),
     ("2019-01-15", False), ("Total", False), ("2019-03.1", False), ("2019-0", False), (None, False)],
)
def test_is_period(spark, name, ok):
    assert _one(spark, is_period, name) is ok


def test_null_tokens(spark):
    assert _one(spark, null_tokens, "NA") is None
    assert _one(spark, null_tokens, "VIVO") == "VIVO"


def test_header_names(spark):
    header = ["A", None, "B", "A", "", "A"]
    got = spark.createDataFrame([(header,)], "h array<string>").select(header_names(F.col("h"))).first()[0]
    assert got == ["A", "Unnamed: 1", "B", "A.1", "Unnamed: 4", "A.2"]


@pytest.mark.parametrize(
    "value,dtype,expected",
    [
        (2.5, T.DecimalType(15, 0), "3"), (-2.5, T.DecimalType(15, 0), "-3"),
        (1.00005, T.DecimalType(10, 4), "1.0001"), (1000000.0, T.DecimalType(10, 4), None),
        (999999.99994, T.DecimalType(10, 4), "999999.9999"), (math.inf, T.DecimalType(10, 4), None),
    ],
)
def test_to_fixed_point(spark, value, dtype, expected):
    got = _one(spark, lambda c: to_fixed_point(c, dtype), value, "double")
    assert (None if got is None else str(got)) == expected


@settings(max_examples=15, deadline=None)
@given(
    keys=st.lists(st.tuples(st.integers(0, 50), st.text(max_size=3)), min_size=0, max_size=60, unique=True),
    ranges=st.integers(1, 20),
    parts=st.integers(1, 5),
)
def test_number_rows_is_dense_ordered_and_partition_free(spark, keys, ranges, parts):
    df = spark.createDataFrame(keys, "a int, b string").repartition(parts)
    got = number_rows(df, ["a", "b"], "seq", start=10, partitions=ranges)
    pairs = sorted((r.seq, (r.a, r.b)) for r in got.collect())
    assert [s for s, _ in pairs] == list(range(10, 10 + len(keys)))
    assert [k for _, k in pairs] == sorted(keys, key=lambda k: (k[0], k[1].encode("utf-8")))


def test_number_rows_with_time_keys_over_ranges(spark):
    import datetime

    base = datetime.datetime(2019, 1, 1, 23, 30)
    rows = [(base + datetime.timedelta(hours=7 * i), i % 3) for i in range(40)]
    df = spark.createDataFrame(rows, "t timestamp_ntz, k int").repartition(4)
    got = number_rows(df, ["t", "k"], "seq", partitions=7).orderBy("seq").collect()
    assert [r.seq for r in got] == list(range(1, 41))
    assert [(r.t, r.k) for r in got] == sorted(rows)


def test_number_rows_is_the_same_for_any_number_of_ranges(spark):
    df = spark.createDataFrame([(i, str(i % 7)) for i in range(50)], "a int, b string").repartition(3)
    few, many, default = (
        {(r.a, r.b): r.seq for r in number_rows(df, ["b", "a"], "seq", partitions=n).collect()}
        for n in (2, 1000, None)
    )
    assert few == many == default


def test_a_final_line_break_is_part_of_the_cell(spark):
    assert _one(spark, parse_number, "12\n", "string") is None
    assert _one(spark, parse_number, "inf\n", "string") is None
    assert _one(spark, is_period, "2019-01\n", "string") is False
