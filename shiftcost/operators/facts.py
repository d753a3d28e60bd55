"""Shift facts: daily means, imputation and enrichment.

Two jobs build the shift fact, and they deliberately differ:

* the **full refresh** joins accepted shifts to each key's *first* register
  line (inner join: unknown employees drop), then takes the per-date mean of
  complete shifts of *known* employees;
* the **daily job** takes the per-date mean over *everyone*, fills the gaps,
  and only then left-joins *every* register line (unknown employees keep null
  branch and salary; a key on k lines yields k rows).

Imputation never uses a window over a whole day (which would put a day's rows
in one task).  The per-date mean is an ordinary aggregate, partially
aggregated map-side, and is joined back with a broadcast: it has at most one
row per calendar day, a bound that does not grow with the number of shifts.

Reports need no single shifts.  For them the punches are first reduced to one
row per employee and day (:func:`employee_day_sums`), and only these rows meet
the register.  An employee then has at most one row per calendar day in a join,
however many workers share the badge, and the punches are scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.functions import clock
from shiftcost.functions.dates import month_of, year_of
from shiftcost.functions.rounding import SECS_TYPE, half_up_mean, seconds_to_hours
from shiftcost.operators import register, validation
from shiftcost.sources import store


def complete_seconds(df: DataFrame) -> DataFrame:
    """Add ``_secs``: worked seconds of a complete row, else null."""
    return df.withColumn(
        "_secs",
        F.when(F.col("is_complete"), clock.shift_seconds("checkin_secs", "checkout_secs")),
    )


def date_means(rows: DataFrame) -> DataFrame:
    """Mean worked seconds per non-null date over complete rows, half up to 2 places.

    ``rows`` are accepted rows with ``_secs``.  Columns: date,
    avg_work_duration_secs DECIMAL(12,2), complete_shifts BIGINT.  Dates
    without a complete row have no row.
    """
    per_day = (
        rows.where(F.col("date").isNotNull() & F.col("_secs").isNotNull())
        .groupBy("date")
        .agg(F.sum("_secs").alias("_total"), F.count(F.lit(1)).alias("complete_shifts"))
    )
    return per_day.select(
        "date",
        half_up_mean("_total", "complete_shifts").alias("avg_work_duration_secs"),
        "complete_shifts",
    )


def impute(rows: DataFrame, means: DataFrame) -> DataFrame:
    """Fill ``work_duration_secs`` with the date mean where a punch is missing.

    Adds ``work_duration_secs`` DECIMAL(12,2) and ``work_hours`` DECIMAL(14,2)
    (hours rounded per shift, before any sum).  A null date, or a date without
    a complete row, leaves both null for incomplete rows.
    """
    day_means = F.broadcast(means.select("date", F.col("avg_work_duration_secs").alias("_mean")))
    joined = rows.join(day_means, "date", "left")
    secs = F.when(F.col("is_complete"), F.col("_secs").cast(SECS_TYPE)).otherwise(F.col("_mean"))
    return (
        joined.withColumn("work_duration_secs", secs.cast(SECS_TYPE))
        .withColumn("work_hours", seconds_to_hours("work_duration_secs"))
        .drop("_mean")
    )


# ---------------------------------------------------------------------------
# Punches reduced per employee and day
# ---------------------------------------------------------------------------


def employee_day_sums(ts: DataFrame, *further_keys: str) -> DataFrame:
    """Accepted punches as one row per (employee, date, further keys), nulls included.

    Columns as :data:`shiftcost.schemas.EMPLOYEE_DAY_SUMS`; hours are rounded
    per shift before the sum.  Rows of several inputs can be combined with
    :func:`merge_day_sums`.
    """
    return complete_seconds(validation.accepted(ts)).groupBy("employee_id", "date", *further_keys).agg(
        F.count("_secs").alias("complete_shifts"),
        F.sum("_secs").alias("complete_secs"),
        F.sum(seconds_to_hours("_secs")).cast("decimal(24,2)").alias("complete_hours"),
        F.count(F.lit(1)).alias("shifts"),
    )


def merge_day_sums(sums: DataFrame, *keys: str) -> DataFrame:
    """One row per (employee, date), or per other keys, from the sums of several inputs."""
    return sums.groupBy(*(keys or ("employee_id", "date"))).agg(
        F.sum("complete_shifts").alias("complete_shifts"),
        F.sum("complete_secs").alias("complete_secs"),
        F.sum("complete_hours").cast("decimal(24,2)").alias("complete_hours"),
        F.sum("shifts").alias("shifts"),
    )


def fill_days(days: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """Add the hours of shifts missing a punch, from the mean of their date (by default that of ``days``).

    Adds ``work_hours`` (null when no shift of the row has hours),
    ``imputed_hours``, ``imputed_shifts`` and ``unfilled_shifts`` (those on a
    date without a complete shift).
    """
    means = (means or day_means(days)).select("date", seconds_to_hours("avg_work_duration_secs").alias("_mean"))
    gaps = F.col("shifts") - F.col("complete_shifts")
    filled = days.join(F.broadcast(means), "date", "left").withColumns(
        {
            "imputed_shifts": gaps,
            "unfilled_shifts": F.when(F.col("_mean").isNull(), gaps).otherwise(0),
            "imputed_hours": F.when(gaps > 0, (gaps * F.col("_mean")).cast("decimal(24,2)")),
        }
    )
    hours = F.coalesce(F.col("complete_hours") + F.col("imputed_hours"), "complete_hours", "imputed_hours")
    return filled.withColumn("work_hours", hours.cast("decimal(24,2)")).drop("_mean")


def day_means(days: DataFrame) -> DataFrame:
    """:func:`date_means` from rows per employee and day."""
    per_day = (
        days.where(F.col("date").isNotNull() & (F.col("complete_shifts") > 0))
        .groupBy("date")
        .agg(F.sum("complete_secs").alias("_total"), F.sum("complete_shifts").alias("complete_shifts"))
    )
    return per_day.select(
        "date", half_up_mean("_total", "complete_shifts").alias("avg_work_duration_secs"), "complete_shifts"
    )


def known_days(sums: DataFrame, emp: DataFrame) -> DataFrame:
    """Day sums of known employees with the branch and salary of their first register line."""
    return sums.join(first_pay(emp), "employee_id")


def full_refresh_days(sums: DataFrame, emp: DataFrame) -> DataFrame:
    """The full-refresh fact reduced to one row per employee and day.

    The rows are read for the means and again for the hours, so they are
    stored in between.
    """
    return fill_days(store.materialize(known_days(sums, emp), "employee_days"))


def daily_job_days(sums: DataFrame, emp: DataFrame) -> DataFrame:
    """The daily facts reduced to one row per employee, day and register line."""
    filled = fill_days(store.materialize(sums, "employee_days"))
    return filled.join(register.all_lines(emp), "employee_id", "left")


# ---------------------------------------------------------------------------
# Full refresh
# ---------------------------------------------------------------------------


def first_pay(emp: DataFrame) -> DataFrame:
    """Branch and salary of each key's first register line."""
    return register.first_lines(emp).select("employee_id", "branch_id", F.col("salary").alias("monthly_salary"))


def known_shifts(ts: DataFrame, emp: DataFrame) -> DataFrame:
    """Accepted shifts inner-joined to each key's first register line.

    The register, reduced to one row per key, is stored first.  Both sides of a
    sort-merge join then have an exchange of their own, which adaptive execution
    needs to split a hot employee key.  No broadcast hint: the register grows
    with the data and is broadcast only when its measured size is small.
    """
    acc = complete_seconds(validation.accepted(ts))
    return acc.join(store.materialize(first_pay(emp), "first_lines"), "employee_id", "inner")


def timesheet_fact_full(ts: DataFrame, emp: DataFrame) -> DataFrame:
    """Full-refresh shift fact: accepted shifts of known employees, gaps filled."""
    fact = impute(known_shifts(ts, emp), day_means(known_days(employee_day_sums(ts), emp)))
    return fact.select(schemas.FACT_FULL_COLUMNS)


def daily_mean_duration_full(ts: DataFrame, emp: DataFrame) -> DataFrame:
    """Per-date mean the full refresh imputes (complete shifts of known employees)."""
    return day_means(known_days(employee_day_sums(ts), emp)).select("date", "avg_work_duration_secs")


# ---------------------------------------------------------------------------
# Daily job
# ---------------------------------------------------------------------------


def daily_mean_duration_everyone(ts: DataFrame) -> DataFrame:
    """Per-date mean the daily job imputes (complete shifts of anyone)."""
    return date_means(complete_seconds(validation.accepted(ts)))


def daily_fact_rows(ts: DataFrame, emp: DataFrame) -> DataFrame:
    """Daily facts of every dated row, each day imputed from its own rows.

    ``ts`` may be pre-filtered to the days wanted (a filter on ``date`` is
    pushed to the scan).  The result is what one daily run per day stores:
    run date = date + 1.  Columns as :data:`shiftcost.schemas.FACT_DAILY`.
    """
    acc = complete_seconds(validation.accepted(ts).where(F.col("date").isNotNull()))
    filled = impute(acc, date_means(acc))
    lines = register.all_lines(emp)
    enriched = filled.join(lines, "employee_id", "left")
    return enriched.select(
        "timesheet_id",
        "employee_id",
        "branch_id",
        "monthly_salary",
        "date",
        year_of("date").alias("year"),
        month_of("date").alias("month"),
        "checkin",
        "checkout",
        "work_duration_secs",
        "work_hours",
    )


def daily_fact(ts: DataFrame, emp: DataFrame, run_date) -> DataFrame:
    """The daily increment for run date R: facts of day R - 1."""
    day = F.date_sub(F.lit(str(run_date)).cast("date"), 1)
    return daily_fact_rows(ts.where(F.col("date") == day), emp)
