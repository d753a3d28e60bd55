"""Shared building blocks for the independent SQL statements of the jobs.

Each job module keeps, next to its Spark code, a plain-SQL statement of what
it returns (``*_SQL`` constants, DuckDB dialect, over views named after the
input tables).  The test suite runs those statements in DuckDB and compares
them with the Spark results.  They use integer arithmetic in hundredths so
that half-up rounding is exact: for ``a >= 0`` and ``b > 0`` half-up
``a / b`` is ``(2*a + b) // (2*b)``.

The fragments below are the common ``WITH`` items: validation, durations,
the two fact tables and their parameters.
"""

from __future__ import annotations

# Valid clock text (full match): 00-23, colon, 00-59, colon, 00-59.
VALID_CLOCK_RE = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _valid(col: str) -> str:
    return f"coalesce(regexp_full_match({col}, '{VALID_CLOCK_RE}'), false)"


def _missing(col: str) -> str:
    return f"({col} IS NULL OR trim({col}) = '')"


def _malformed(col: str) -> str:
    return f"(NOT {_missing(col)} AND NOT {_valid(col)})"


def _secs(col: str) -> str:
    return (
        f"CASE WHEN {_valid(col)} THEN CAST(substr({col},1,2) AS INT)*3600"
        f" + CAST(substr({col},4,2) AS INT)*60 + CAST(substr({col},7,2) AS INT) END"
    )


# Accepted rows with parsed punches and the worked seconds of complete rows.
ACCEPTED = f"""
acc AS (
  SELECT t.*,
         {_secs('checkin')} AS in_s,
         {_secs('checkout')} AS out_s,
         {_valid('checkin')} AND {_valid('checkout')} AS is_complete,
         CASE WHEN {_valid('checkin')} AND {_valid('checkout')}
              THEN (({_secs('checkout')} - {_secs('checkin')}) % 86400 + 86400) % 86400 END AS secs
  FROM timesheets t
  WHERE NOT ({_malformed('checkin')} OR {_malformed('checkout')})
)"""

REJECTED_WHERE = f"({_malformed('checkin')} OR {_malformed('checkout')})"
MALFORMED_IN = _malformed("checkin")
MALFORMED_OUT = _malformed("checkout")
MISSING_IN = _missing("checkin")
MISSING_OUT = _missing("checkout")
VALID_IN = _valid("checkin")
VALID_OUT = _valid("checkout")

# Each key's first register line.
FIRST_LINES = """
first_line AS (
  SELECT e.employe_id AS employee_id, e.branch_id, e.salary AS monthly_salary,
         e.join_date, e.resign_date
  FROM employees e
  JOIN (SELECT employe_id, min(line_no) AS ml FROM employees GROUP BY employe_id) m
    ON e.employe_id = m.employe_id AND e.line_no = m.ml
)"""

# Full-refresh fact; cs = worked seconds in hundredths, ch = hours in hundredths.
FACT_FULL = f"""{ACCEPTED},
{FIRST_LINES},
kj AS (
  SELECT a.*, f.branch_id, f.monthly_salary FROM acc a JOIN first_line f USING (employee_id)
),
full_mean AS (
  SELECT date, (200 * sum(secs) + count(secs)) // (2 * count(secs)) AS mean_h, count(secs) AS n
  FROM kj WHERE date IS NOT NULL AND secs IS NOT NULL GROUP BY date
),
fact_full AS (
  SELECT kj.*, CASE WHEN kj.is_complete THEN 100 * kj.secs ELSE m.mean_h END AS cs,
         (CASE WHEN kj.is_complete THEN 100 * kj.secs ELSE m.mean_h END + 1800) // 3600 AS ch
  FROM kj LEFT JOIN full_mean m USING (date)
)"""

# Daily facts of every day (mean over everyone, then every register line).
FACT_DAILY = f"""{ACCEPTED},
day_mean AS (
  SELECT date, (200 * sum(secs) + count(secs)) // (2 * count(secs)) AS mean_h, count(secs) AS n
  FROM acc WHERE date IS NOT NULL AND secs IS NOT NULL GROUP BY date
),
filled AS (
  SELECT a.*, CASE WHEN a.is_complete THEN 100 * a.secs ELSE m.mean_h END AS cs
  FROM acc a LEFT JOIN day_mean m USING (date)
  WHERE a.date IS NOT NULL
),
fact_daily AS (
  SELECT f.timesheet_id, f.employee_id, e.branch_id, e.salary AS monthly_salary, f.date,
         year(f.date) AS year, month(f.date) AS month, f.checkin, f.checkout,
         f.cs, (f.cs + 1800) // 3600 AS ch, f.received_at, f.is_complete
  FROM filled f LEFT JOIN employees e ON f.employee_id = e.employe_id
)"""

# Default parameters: the run after the last shift day, and every run date.
SPAN = """
span AS (
  SELECT min(date) AS first_day, max(date) AS last_day,
         min(date) + 1 AS first_run, max(date) + 1 AS last_run
  FROM timesheets
)"""


def rate_sql(payroll: str, hours: str) -> str:
    """Half-up ``payroll / (hours/100)`` to 2 places, as DOUBLE; null for 0 hours."""
    return (
        f"CASE WHEN {hours} > 0 AND {payroll} IS NOT NULL THEN "
        f"((20000 * {payroll} + {hours}) // (2 * {hours})) / 100.0 END"
    )
