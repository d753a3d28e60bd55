"""Punch validation, durations and exact half-up rounding on small built rows."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiftcost.functions import clock
from shiftcost.functions.rounding import half_up_mean, salary_per_hour, seconds_to_hours

# Made-up clock texts covering every malformed shape seen in device exports.
CASES = [
    ("09:00:00", "valid"),
    ("23:59:59", "valid"),
    ("00:00:00", "valid"),
    (None, "missing"),
    ("", "missing"),
    ("   ", "missing"),
    ("24:00:00", "malformed"),
    ("12:60:00", "malformed"),
    ("12:00:60", "malformed"),
    (" 09:00:00", "malformed"),
    ("09:00:00 ", "malformed"),
    ("09:00", "malformed"),
    ("090000", "malformed"),
    ("09.00.00", "malformed"),
    ("9:15:30 PM", "malformed"),
    ("09:00:00.123", "malformed"),
    ("０９:００:００", "malformed"),
    ("N/A", "malformed"),
    ("09:00:00\n", "malformed"),
    ("READER FAULT " + "ab" * 150, "malformed"),
]


def test_punch_classes(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = df.select(
        "t",
        F.when(clock.punch_missing("t"), "missing")
        .when(clock.punch_valid("t"), "valid")
        .otherwise("malformed")
        .alias("k"),
        clock.seconds_of_day("t").alias("s"),
    ).collect()
    expected = dict(CASES)
    for row in got:
        assert row.k == expected[row.t], row
        assert (row.s is not None) == (row.k == "valid")


def test_shift_seconds_wrap_and_zero(spark):
    rows = [("09:00:00", "17:00:00", 28800), ("22:00:00", "04:00:00", 21600), ("09:00:00", "09:00:00", 0),
            ("00:00:01", "00:00:00", 86399)]
    df = spark.createDataFrame(rows, "i string, o string, want int")
    out = df.select(
        clock.shift_seconds(clock.seconds_of_day("i"), clock.seconds_of_day("o")).alias("got"), "want"
    ).collect()
    assert all(r.got == r.want for r in out)


def test_hours_round_half_up(spark):
    df = spark.createDataFrame([(29250,), (1800 * 9,), (18,), (0,)], "s long")
    got = [r[0] for r in df.select(seconds_to_hours("s")).collect()]
    assert got == [Decimal("8.13"), Decimal("4.50"), Decimal("0.01"), Decimal("0.00")]


def test_rate_null_on_zero_hours(spark):
    df = spark.createDataFrame([(12000000, Decimal("20.50")), (7, Decimal("0.00")), (5, None)], "p long, h decimal(14,2)")
    got = [r[0] for r in df.select(salary_per_hour("p", "h")).collect()]
    assert got == [Decimal("585365.85"), None, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=86399), min_size=1, max_size=40))
def test_half_up_mean_is_exact(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = df.agg(half_up_mean(F.sum("v"), F.count("v"))).first()[0]
    exact = Fraction(sum(values), len(values))
    want = (Decimal(exact.numerator) / Decimal(exact.denominator)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert got == want


def test_timestamps_keep_calendar_day(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29), 79200, 14400)], "d date, i int, o int")
    row = df.select(clock.combine_date_time("d", "i").alias("a"), clock.combine_date_time("d", "o").alias("b")).first()
    assert row.a == dt.datetime(2024, 2, 29, 22, 0) and row.b == dt.datetime(2024, 2, 29, 4, 0)
