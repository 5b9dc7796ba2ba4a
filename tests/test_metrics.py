"""Numeric conventions: half-away rounding, safe division, plain numbers and weekday order."""

from __future__ import annotations

from pyspark.sql import functions as F

from spendlens.functions.metrics import day_order, plain_number, ratio, round_half_up, safe_div


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,), (2.5,), (0.00725,)], "x double")
    got = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    assert got == [0.13, -0.13, 2.5, 0.01]


def test_safe_div_null_on_zero_or_null(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (None, 2), (3, 4)], "a bigint, b bigint")
    got = [r[0] for r in df.select(safe_div("a", "b")).collect()]
    assert got == [None, None, None, 0.75]
    got = [r[0] for r in df.select(ratio("a", "b", 100, 4)).collect()]
    assert got == [None, None, None, 75.0]


def test_plain_number(spark):
    df = spark.createDataFrame([(9.81,), (9.8,), (10.0,), (0.0,), (None,)], "x double")
    got = [r[0] for r in df.select(plain_number(F.col("x"), 2)).collect()]
    assert got == ["9.81", "9.8", "10", "0", None]


def test_day_order_monday_first(spark):
    df = spark.range(1, 8).select(F.col("id").alias("n"))
    got = [r[0] for r in df.select(day_order("n")).orderBy("n").collect()]
    assert got == [7, 1, 2, 3, 4, 5, 6]
