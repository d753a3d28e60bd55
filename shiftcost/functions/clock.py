"""Column expressions for clock-in / clock-out text.

Punches arrive as free text.  A punch is *missing* when it is null or blank,
*valid* when it is exactly ``HH:mm:ss`` on a 24-hour clock with ASCII digits,
and *malformed* otherwise (padding, full-width digits, fractions, ``24:00:00``,
12-hour text, device dumps ...).  A malformed punch is never imputed: the row
goes to quarantine instead.

Everything here is a plain ``Column`` built from Spark SQL functions, so it is
evaluated inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# A valid punch: two ASCII digits for 00-23, colon, 00-59, colon, 00-59, and
# nothing else.  \z (not $) so that a trailing newline does not slip through.
VALID_CLOCK_PATTERN = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# Blank text: empty or only white space (any Unicode space character).
BLANK_PATTERN = r"(?U)^\s*\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def punch_valid(col: str | Column) -> Column:
    """True when the punch is well-formed ``HH:mm:ss`` text (never null)."""
    return F.coalesce(_c(col).rlike(VALID_CLOCK_PATTERN), F.lit(False))


def punch_missing(col: str | Column) -> Column:
    """True when the punch is null or empty after trimming white space."""
    c = _c(col)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def punch_malformed(col: str | Column) -> Column:
    """True when the punch is present but not valid clock text; the blank test runs only on invalid text."""
    return ~punch_valid(col) & ~punch_missing(col)


def row_rejected(checkin: str | Column = "checkin", checkout: str | Column = "checkout") -> Column:
    """A row is rejected when either punch is malformed."""
    return punch_malformed(checkin) | punch_malformed(checkout)


def row_complete(checkin: str | Column = "checkin", checkout: str | Column = "checkout") -> Column:
    """A row is complete when both punches are valid."""
    return punch_valid(checkin) & punch_valid(checkout)


def seconds_of_day(col: str | Column) -> Column:
    """``h*3600 + m*60 + s`` of a valid punch, null otherwise (INT)."""
    c = _c(col)
    secs = (
        F.substring(c, 1, 2).cast("int") * 3600
        + F.substring(c, 4, 2).cast("int") * 60
        + F.substring(c, 7, 2).cast("int")
    )
    return F.when(punch_valid(c), secs).cast("int")


def shift_seconds(checkin_secs: str | Column, checkout_secs: str | Column) -> Column:
    """Worked seconds, wrapping past midnight: ``(out - in) mod 86400``.

    Equal punches give 0, an overnight shift gives the time up to midnight plus
    the time after it.  Null when either side is null.
    """
    return F.pmod(_c(checkout_secs) - _c(checkin_secs), F.lit(SECONDS_PER_DAY))


def is_overnight(checkin_secs: str | Column, checkout_secs: str | Column) -> Column:
    """True when the checkout time of day is earlier than the checkin."""
    return _c(checkout_secs) < _c(checkin_secs)


def combine_date_time(date: str | Column, secs: str | Column) -> Column:
    """Naive timestamp of a date at a time of day given in seconds.

    Null when either part is null.  The date is never advanced, so an overnight
    checkout lands on the same calendar day as its checkin.
    """
    base = F.to_timestamp_ntz(F.date_format(_c(date), "yyyy-MM-dd"), F.lit("yyyy-MM-dd"))
    return F.when(
        _c(date).isNotNull() & _c(secs).isNotNull(),
        F.timestamp_add("SECOND", _c(secs), base),
    )
