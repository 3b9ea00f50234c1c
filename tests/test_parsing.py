"""Parsing, rounding and label expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from requestflow.functions.days import in_day
from requestflow.functions.parsing import days_between, parse_double, parse_timestamp, round_half_up_ratio

TIMES = [
    ("2024-04-15T09:30:05.123", dt.datetime(2024, 4, 15, 9, 30, 5, 123000)),
    ("2024-04-15 09:30:05", dt.datetime(2024, 4, 15, 9, 30, 5)),
    ("2024-04-15", None),
    ("2024-04-15T09:30:05.123\n", None),
    ("2024-01-15T23:59:59.999", dt.datetime(2024, 1, 15, 23, 59, 59, 999000)),
    ("0000-00-00T00:00:00.000", None),
    ("N/A", None),
    ("2024-03-06T13:54:38.845Z?", None),
    ("2024-03-06T13:54:38.845Z", None),
    ("2024-02-30T00:00:00.000", None),
    (" 2024-04-15", None),
    ("2024-04-15T9:3:5", None),
    ("2024", None),
    ("", None),
]

NUMBERS = [
    ("44.53428100347", 44.53428100347),
    ("-91.2", -91.2),
    ("+3", 3.0),
    ("0", 0.0),
    (".5", 0.5),
    ("", None),
    (" 1.5", None),
    ("1.5d", None),
    ("NaN", None),
    ("abc", None),
]


def test_parse_timestamp(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
    got = dict(df.select("t", parse_timestamp("t").alias("p")).collect())
    assert got == dict(TIMES)


def test_parse_double(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBERS], "t string")
    got = dict(df.select("t", parse_double("t").alias("p")).collect())
    assert got == dict(NUMBERS)


@pytest.mark.parametrize(
    "n,d,want",
    [(201, 200, 1.01), (1, 3, 0.33), (2, 3, 0.67), (1, 200, 0.01), (1, 400, 0.0), (-201, 200, -1.01), (0, 5, 0.0), (5, 2, 2.5)],
)
def test_round_half_up_ratio(spark, n, d, want):
    got = spark.range(1).select(round_half_up_ratio(F.lit(n), F.lit(d)).alias("r")).first().r
    assert got == want


def test_days_between_counts_midnights(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 14, 10), dt.datetime(2024, 1, 15, 9)),
         (dt.datetime(2024, 1, 15, 0), dt.datetime(2024, 1, 15, 23, 59, 59, 999000)),
         (dt.datetime(2024, 1, 15, 23), dt.datetime(2024, 1, 16, 0, 30)),
         (dt.datetime(2024, 1, 16), dt.datetime(2024, 1, 15))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r.d for r in df.select(days_between("b", "a").alias("d")).collect()] == [1, 0, 1, -1]


def test_day_window_is_half_open(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 15, 23, 59, 59, 999000),), (dt.datetime(2024, 1, 16),), (dt.datetime(2024, 1, 15),), (None,)],
        "t timestamp_ntz",
    )
    assert [r.x for r in df.select(in_day("t", "2024-01-15").alias("x")).collect()] == [True, False, True, None]
