"""Exact half-up arithmetic for means, hours and rates.

Every figure the reports publish is rounded half up to two decimals: the daily
mean duration, the hours of each shift (rounded *before* any sum) and the cost
of an hour.  Spark's ``avg`` of integers returns a double, and ``avg`` of
decimals rounds at scale 4 before a second rounding; both can land on the wrong
side of a tie.  The mean is therefore computed from its integer sum and count
with exact integer division.  Hours and rates use decimal arithmetic, whose
``round`` is half up and whose intermediate scale is far finer than the
closest a quotient can come to a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECS_TYPE = "decimal(12,2)"
HOURS_TYPE = "decimal(14,2)"
RATE_TYPE = "decimal(22,2)"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_div(a: str | Column, b: str | Column) -> Column:
    """Exact floor division of non-negative integers, as BIGINT.

    ``a - (a mod b)`` is a multiple of ``b``, so the decimal quotient is an
    exact integer and the cast loses nothing.
    """
    a, b = _c(a).cast("bigint"), _c(b).cast("bigint")
    return ((a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("bigint")


def half_up_mean(total: str | Column, count: str | Column, out_type: str = SECS_TYPE) -> Column:
    """``round(total / count, 2)`` half up, exactly, for ``total >= 0``.

    In hundredths the result is ``floor((200*total + count) / (2*count))``.
    Null when ``count`` is 0 or null.
    """
    t = _c(total).cast("bigint")
    n = _c(count).cast("bigint")
    hundredths = F.when(n > 0, floor_div(t * 200 + n, n * 2))
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast(out_type)


def seconds_to_hours(secs: str | Column) -> Column:
    """Hours of a duration in seconds, rounded half up to 2 places (DECIMAL(14,2))."""
    return F.round(_c(secs).cast(SECS_TYPE) / F.lit(3600), 2).cast(HOURS_TYPE)


def salary_per_hour(payroll: str | Column, hours: str | Column) -> Column:
    """``payroll / hours`` rounded half up to 2 places.

    Null when hours are null or zero, or payroll is null (``try_divide`` keeps
    ANSI mode from raising on a zero divisor).
    """
    h = _c(hours)
    return F.round(
        F.try_divide(_c(payroll).cast("decimal(20,0)"), F.when(h != 0, h)), 2
    ).cast(RATE_TYPE)
