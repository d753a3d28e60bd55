"""Default job parameters derived from the data itself.

A scheduled run passes its own run date or range.  When a job is started
without one, these helpers pick the natural choice from the punches: the
daily run that follows the latest shift date, or every run date that sees
any shift.  Each costs one small aggregate over the ``date`` column.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DateSpan:
    first: dt.date
    last: dt.date

    @property
    def first_run(self) -> dt.date:
        """First run date that processes a shift day."""
        return self.first + dt.timedelta(days=1)

    @property
    def last_run(self) -> dt.date:
        """Run date that processes the last shift day."""
        return self.last + dt.timedelta(days=1)

    @property
    def middle(self) -> dt.date:
        return self.first + (self.last - self.first) // 2


def shift_date_span(ts: DataFrame) -> DateSpan:
    """Smallest and largest non-null shift date."""
    row = ts.agg(F.min("date"), F.max("date")).first()
    if row[0] is None:
        raise ValueError("no dated shifts")
    return DateSpan(row[0], row[1])


def check_range(first_run, last_run) -> tuple[dt.date, dt.date]:
    """Reject a null or reversed run-date range before any work starts."""
    if first_run is None or last_run is None:
        raise ValueError("run-date range needs both bounds")
    s, e = _as_date(first_run), _as_date(last_run)
    if e < s:
        raise ValueError(f"reversed run-date range: {s} > {e}")
    return s, e


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_date(value) -> dt.date:
    return _as_date(value)
