"""Date expressions: period labels, run-date offsets and strict date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A replay bound: four-digit year, hyphen, one- or two-digit month, hyphen,
# one- or two-digit day, nothing around it.
DATE_BOUND_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def year_month(date: str | Column) -> Column:
    """Calendar month label ``yyyy-MM``."""
    return F.date_format(_c(date), "yyyy-MM")


def year_of(date: str | Column) -> Column:
    return F.year(_c(date)).cast("bigint")


def month_of(date: str | Column) -> Column:
    return F.month(_c(date)).cast("bigint")


def compact_date(date: str | Column) -> Column:
    """``yyyyMMdd`` text, as used in export file names."""
    return F.date_format(_c(date), "yyyyMMdd")


def parse_date_bound(text: str | Column) -> Column:
    """Parse a replay bound to DATE; null unless it is a real calendar date.

    The shape is checked by pattern first; ``make_date`` then rejects
    impossible days such as 2024-02-30 (``try_`` form, so no ANSI error).
    """
    t = _c(text)
    parts = F.split(t, "-")
    made = F.try_make_timestamp_ntz(
        parts.getItem(0).cast("int"),
        parts.getItem(1).cast("int"),
        parts.getItem(2).cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    )
    return F.when(t.rlike(DATE_BOUND_PATTERN), made.cast("date"))


def lit_date(value) -> Column:
    """A DATE literal from a ``datetime.date`` or ISO text."""
    return F.lit(str(value)).cast("date")
