"""Column functions: status rule, rounding, ratios, coercion, dates, tiers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.functions import (
    completed_flag,
    date_token,
    file_date,
    order_total,
    ratio_half_up_2,
    strict,
    zero_if_missing,
)
from orderlake.functions.coerce import null_if_token


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_completed_rule_ignores_case_but_not_spaces(spark):
    got = one_col(spark, ["Completed", "COMPLETED", "completed", "completed ", None, "pending"], "s string",
                  completed_flag(F.col("s")))
    assert got == [True, True, True, False, False, False]


def test_order_total_rounds_half_even_on_the_double(spark):
    df = spark.createDataFrame([(1, 0.125), (1, 0.545), (1, 1.015), (2, 19.99), (None, 5.0), (3, None)],
                               "qty long, unit_price double")
    got = [r[0] for r in df.select(order_total("qty", "unit_price")).collect()]
    assert got == [0.12, 0.55, 1.01, 39.98, None, None]


def test_ratio_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 8), (0, 5), (5, 5), (1, 3), (2, 3), (1, 200), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up_2("n", "d")).collect()]
    assert got == [0.13, 0.0, 1.0, 0.33, 0.67, 0.01, None]


@pytest.mark.parametrize(
    "raw,value,ok",
    [
        ("2", 2, True),
        ("2.0", 2, True),
        ("+3", 3, True),
        ("1e2", 100, True),
        (" 7 ", 7, True),
        ("2.5", None, False),
        ("abc", None, False),
        ("99999999999999999999", None, False),
        (None, None, True),
    ],
)
def test_strict_int(spark, raw, value, ok):
    v, k = strict("int", F.col("r"))
    row = spark.createDataFrame([(raw,)], "r string").select(v, k).collect()[0]
    assert (row[0], row[1]) == (value, ok)


@pytest.mark.parametrize(
    "raw,value,ok",
    [("24.99", 24.99, True), ("1e-2", 0.01, True), (".5", 0.5, True), ("abc", None, False), ("inf", None, False),
     (None, None, True)],
)
def test_strict_float(spark, raw, value, ok):
    v, k = strict("float", F.col("r"))
    row = spark.createDataFrame([(raw,)], "r string").select(v, k).collect()[0]
    assert (row[0], row[1]) == (value, ok)


@pytest.mark.parametrize(
    "raw,value,ok",
    [
        ("2025-11-01", dt.datetime(2025, 11, 1), True),
        ("2025-11-01 10:11:12", dt.datetime(2025, 11, 1, 10, 11, 12), True),
        ("2025-11-01 10:11:12.5", dt.datetime(2025, 11, 1, 10, 11, 12, 500000), True),
        ("2025-02-30", None, False),
        ("11/01/2025", None, False),
        (None, None, True),
    ],
)
def test_strict_timestamp(spark, raw, value, ok):
    v, k = strict("timestamp", F.col("r"))
    row = spark.createDataFrame([(raw,)], "r string").select(v, k).collect()[0]
    assert (row[0], row[1]) == (value, ok)


def test_contract_text_turns_missing_into_nan(spark):
    v, _ = strict("text", F.col("r"))
    assert one_col(spark, ["Books ", None], "r string", v) == ["Books ", "nan"]


def test_missing_value_tokens(spark):
    got = one_col(spark, ["", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "none", " NA"], "r string",
                  null_if_token(F.col("r")))
    assert got == [None] * 8 + ["none", " NA"]


def test_lenient_total(spark):
    got = one_col(spark, [None, float("nan"), 12.5], "x double", zero_if_missing(F.col("x")))
    assert got == [0.0, 0.0, 12.5]


def test_date_tokens_from_file_names(spark):
    names = ["orders_20240101.csv", "orders_extra.csv", "orders_20251340.csv", "orders_20251130.csv.bak",
             "orders_20251201_v2.csv"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    rows = df.select(date_token("n"), file_date("n")).collect()
    assert [r[0] for r in rows] == ["20240101", None, "20251340", "20251130", "20251201"]
    assert [r[1] for r in rows] == [dt.date(2024, 1, 1), None, None, dt.date(2025, 11, 30), dt.date(2025, 12, 1)]


def test_fractions_and_padding_are_judged_on_the_text(spark):
    texts = ["2", "2.0", "1e3", "1e-19", "2.0000000000000000001", "9223372036854775808", " 7 ", "-0", ".5", ".0"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    value, ok = strict("int", "t")
    assert [r.v for r in frame.select(value.alias("v")).collect()] == [2, 2, 1000, None, None, None, 7, 0, None, 0]
    dates = spark.createDataFrame([("2025-11-01",), (" 2025-11-01 ",)], "t string")
    assert [r.ok for r in dates.select(strict("timestamp", "t")[1].alias("ok")).collect()] == [True, False]
