"""Binary floating-point rounding and number text, as the legacy Python job produced them.

That job worked on doubles.  It rounded single numbers correctly, that is, by
their exact binary value and ties to even, but columns by scaling them up,
rounding and scaling down again, which can differ in the last place.  All
expressions here are for numbers from 0 up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_scaled(x: Column) -> Column:
    """Two decimals by scaling: how columns and means were rounded."""
    return F.rint(x * 100.0) / 100.0


def round_exact(x: Column) -> Column:
    """Two decimals of the exact binary value, ties to even: how single hours were rounded.

    ``x`` lies between n and n + 1 hundredths.  The middle, (2n + 1) / 200, is
    seldom a double itself.  If ``x`` is not the double nearest to the middle,
    comparing the two decides.  Otherwise the middle lies to the side on which
    that double misses it, which integer arithmetic tells exactly.  Valid below
    2 ** 20.
    """
    guess = F.floor(x * 100.0)
    n = F.when(guess / 100.0 > x, guess - 1).otherwise(guess)  # the product may have been rounded up to the next hundredth
    odd = 2 * n + 1
    middle = odd / F.lit(200.0)
    # 200 * middle - odd, times 2 ** 60, from two halves of middle's digits.
    high = F.floor(middle * float(2**28))
    low = (middle * float(2**28) - high) * float(2**32)
    miss = (200 * high - odd * 2**28) * 2**32 + (200 * low).cast("bigint")
    up = F.when(x != middle, x > middle).when(miss != 0, miss > 0).otherwise(n % 2 == 1)
    return (n + up.cast("bigint")) / F.lit(100.0)


def exact_sum(x: Column) -> Column:
    """Sum of doubles below 2 ** 20, rounded once at the end; 0 without values.

    The legacy job's sums depended on the order of its rows and can miss this one in the last place.
    Every double from 0.01 up is a whole number of 2 ** -60, so its digits are added as integers.
    """
    high = F.floor(x * float(2**28))
    low = (x * float(2**28) - high) * float(2**32)
    units = F.sum(high.cast("decimal(20,0)")).cast("decimal(28,0)") * F.lit(2**32).cast("decimal(10,0)") + F.sum(low.cast("decimal(20,0)")).cast("decimal(28,0)")
    return F.coalesce(units.cast("double"), F.lit(0.0)) / float(2**60)


def float_text(x: Column) -> Column:
    """The text of a double in plain notation, such as ``8.5``, ``8.0`` or ``inf``; null for null or not a number."""
    finite = F.when(~x.isin(float("inf"), float("nan")), x)
    return F.when(x == float("inf"), "inf").otherwise(F.regexp_replace(finite.cast("decimal(38,14)").cast("string"), r"(\.[0-9]+?)0+\z", "$1"))
