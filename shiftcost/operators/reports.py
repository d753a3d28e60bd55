"""Branch cost reports: payroll, hours and the cost of an hour of work.

Rules shared by every report:

* rows with a null branch are dropped; a branch with no rows has no report row;
* hours are the sum of per-shift hours that were already rounded (null when
  all are null), so the input may be shifts or their sums per employee and day;
* payroll is the sum of ``monthly_salary`` over the *distinct*
  (employee, branch, salary) combinations in the period, at full salary
  (never prorated), nulls ignored;
* the rate is payroll / hours, half up to 2 places, null for 0 or null hours.

**One period** (a calendar month, month to date, trailing 30 days) is a
two-level aggregate: group by (period, branch, employee, salary) to collapse
shifts, then by (period, branch).  Both levels aggregate partially map-side,
so a hot employee key is reduced before any shuffle, and no join is needed.

**Many run dates at once** (backfill) avoid copying every fact row into each
of the ~30 windows that contain it.  Facts are first reduced per (branch, day)
and per (branch, employee, salary, day); a dense calendar per branch then
carries running sums:

* month to date: hours are a running sum within (branch, month); payroll adds
  each employee version on the first day it appears in the month;
* trailing 30 days: hours and row counts are a 30-row sliding sum over the
  dense calendar; payroll adds an employee version on an active day and
  removes it 30 days later or at its next active day, whichever is first, so
  each version is counted once while any of its days is in the window.

Window partitions are (branch, month) or branch over day-level rows, so their
size is bounded by the calendar, not by the number of shifts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.functions.dates import lit_date, month_of, year_month, year_of
from shiftcost.functions.rounding import HOURS_TYPE, salary_per_hour
from shiftcost.sources import store

L30D_DAYS = 30


def _branch_rows(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("branch_id").isNotNull() & F.col("date").isNotNull())


def rate_by(fact: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Payroll, hours and rate per (keys, branch) with the two-level aggregate.

    Columns: keys..., branch_id, salary, work_hours, salary_per_hour.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    base = _branch_rows(fact).select(
        *key_cols, "branch_id", "employee_id", "monthly_salary", "work_hours"
    )
    key_names = base.columns[: len(key_cols)]
    per_version = base.groupBy(*key_names, "branch_id", "employee_id", "monthly_salary").agg(
        F.sum("work_hours").alias("_hours")
    )
    per_branch = per_version.groupBy(*key_names, "branch_id").agg(
        F.sum("monthly_salary").alias("salary"),
        F.sum("_hours").cast(HOURS_TYPE).alias("work_hours"),
    )
    return per_branch.withColumn("salary_per_hour", salary_per_hour("salary", "work_hours"))


def monthly_branch_rate(fact: DataFrame) -> DataFrame:
    """Cost of an hour per branch and calendar month, ordered by month and branch."""
    rep = rate_by(fact, [year_month("date").alias("year_month")])
    return rep.select(schemas.MONTHLY_RATE_COLUMNS).orderBy("year_month", "branch_id")


def window_rate(fact: DataFrame, lo, hi) -> DataFrame:
    """Payroll, hours and rate per branch over the half-open range lo <= date < hi."""
    in_range = fact.where((F.col("date") >= lit_date(lo)) & (F.col("date") < lit_date(hi)))
    return rate_by(in_range, [])


def mtd_report(history: DataFrame, run_date) -> DataFrame:
    """Month-to-date report for run date R: days from the 1st of (R-1)'s month to R-1."""
    day = F.date_sub(lit_date(run_date), 1)
    window = history.where(
        (F.col("date") >= F.trunc(day, "month")) & (F.col("date") <= day)
    )
    rep = rate_by(window, [])
    return rep.select(
        year_of(day).alias("year"),
        month_of(day).alias("month"),
        "branch_id",
        F.col("salary").alias("monthly_salary"),
        "work_hours",
        "salary_per_hour",
        lit_date(run_date).alias("last_update"),
    )


def l30d_report(history: DataFrame, run_date) -> DataFrame:
    """Trailing 30-day report for run date R: days R-30 to R-1."""
    r = lit_date(run_date)
    window = history.where((F.col("date") >= F.date_sub(r, L30D_DAYS)) & (F.col("date") < r))
    rep = rate_by(window, [])
    return rep.select(
        F.date_sub(r, L30D_DAYS).alias("date_start"),
        F.date_sub(r, 1).alias("date_end"),
        "branch_id",
        F.col("salary").alias("monthly_salary"),
        F.col("work_hours").alias("l30d_work_hours"),
        F.col("salary_per_hour").alias("l30d_salary_per_hour"),
        r.alias("last_update"),
    )


def branch_range_hours(history: DataFrame, lo, hi) -> DataFrame:
    """Hours and shifts per branch over lo <= date < hi, from rows per employee and day."""
    in_range = _branch_rows(history).where(
        (F.col("date") >= lit_date(lo)) & (F.col("date") < lit_date(hi))
    )
    return in_range.groupBy("branch_id").agg(
        F.sum("work_hours").cast(HOURS_TYPE).alias("work_hours"),
        F.sum("shifts").alias("shifts"),
    )


def branch_range_payroll(history: DataFrame, lo, hi) -> DataFrame:
    """Payroll per branch over lo <= date < hi (distinct employee versions)."""
    rep = window_rate(history, lo, hi)
    return rep.select("branch_id", F.col("salary").alias("monthly_salary"))


# ---------------------------------------------------------------------------
# Many run dates at once
# ---------------------------------------------------------------------------


def _version_days(rows: DataFrame) -> DataFrame:
    """Per (branch, employee, salary, day): hours sum, non-null hours, rows.

    The one shuffle of the fact rows.  Three later steps read it (day
    totals, employee activity, calendar spans), and each would otherwise
    re-derive the facts from the raw punches, so it is written once below
    the session's checkpoint folder and read back; that also cuts the lineage.
    """
    base = rows.groupBy("branch_id", "employee_id", "monthly_salary", "date").agg(
        F.sum("work_hours").alias("_hours"),
        F.count("work_hours").alias("_hours_n"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return store.materialize(base, "employee_days")


def _day_totals(base: DataFrame) -> DataFrame:
    """Per (branch, day): hours sum, count of non-null hours, row count."""
    return base.groupBy("branch_id", "date").agg(
        F.sum("_hours").alias("_hours"),
        F.sum("_hours_n").alias("_hours_n"),
        F.sum("_rows").alias("_rows"),
    )


def _salaried(base: DataFrame) -> DataFrame:
    """Active (branch, employee, salary, day) with a non-null salary."""
    return base.where(F.col("monthly_salary").isNotNull()).select(
        "branch_id", "employee_id", "monthly_salary", "date"
    )


def _null_if_none(value: Column, count: Column) -> Column:
    return F.when(count > 0, value)


def mtd_reports(history: DataFrame, first_run, last_run, history_start=None) -> DataFrame:
    """Month-to-date reports for every run date in [first_run, last_run].

    Equal, row for row, to :func:`mtd_report` run for each date.  Facts
    dated before ``history_start`` are ignored (a cold start replays from
    an empty history); by default every day a window needs is read.
    """
    s, e = lit_date(first_run), lit_date(last_run)
    d_lo, d_hi = F.date_sub(s, 1), F.date_sub(e, 1)
    lo = F.trunc(d_lo, "month")
    if history_start is not None:
        lo = F.greatest(lo, lit_date(history_start))
    rows = _branch_rows(history).where((F.col("date") >= lo) & (F.col("date") <= d_hi))
    base = _version_days(rows)

    days = _day_totals(base)
    joiners = (
        _salaried(base)
        .withColumn("_month", F.trunc("date", "month"))
        .groupBy("branch_id", "employee_id", "monthly_salary", "_month")
        .agg(F.min("date").alias("date"))
        .groupBy("branch_id", "date")
        .agg(F.sum("monthly_salary").alias("_new_salary"), F.count(F.lit(1)).alias("_new_n"))
    )
    spans = base.groupBy("branch_id", F.trunc("date", "month").alias("_month")).agg(F.min("date").alias("_first"))
    calendar = spans.select(
        "branch_id",
        "_month",
        F.explode(F.sequence("_first", F.least(F.last_day("_month"), d_hi))).alias("date"),
    )
    dense = calendar.join(days, ["branch_id", "date"], "left").join(
        joiners, ["branch_id", "date"], "left"
    )
    w = Window.partitionBy("branch_id", "_month").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run = dense.select(
        "branch_id",
        "date",
        F.sum("_hours").over(w).alias("_hours"),
        F.sum("_hours_n").over(w).alias("_hours_n"),
        F.sum("_new_salary").over(w).alias("_salary"),
        F.sum("_new_n").over(w).alias("_salary_n"),
    ).where(F.col("date") >= d_lo)
    hours = _null_if_none(F.col("_hours"), F.col("_hours_n")).cast(HOURS_TYPE)
    salary = _null_if_none(F.col("_salary"), F.col("_salary_n")).cast("bigint")
    return run.select(
        year_of("date").alias("year"),
        month_of("date").alias("month"),
        "branch_id",
        salary.alias("monthly_salary"),
        hours.alias("work_hours"),
        salary_per_hour(salary, hours).alias("salary_per_hour"),
        F.date_add("date", 1).alias("last_update"),
    )


def l30d_reports(history: DataFrame, first_run, last_run, history_start=None) -> DataFrame:
    """Trailing 30-day reports for every run date in [first_run, last_run].

    Equal, row for row, to :func:`l30d_report` run for each date.
    """
    s, e = lit_date(first_run), lit_date(last_run)
    d_lo, d_hi = F.date_sub(s, 1), F.date_sub(e, 1)
    lo = F.date_sub(s, L30D_DAYS)
    if history_start is not None:
        lo = F.greatest(lo, lit_date(history_start))
    rows = _branch_rows(history).where((F.col("date") >= lo) & (F.col("date") <= d_hi))

    base = _version_days(rows)
    days = _day_totals(base)
    key = Window.partitionBy("branch_id", "employee_id", "monthly_salary").orderBy("date")
    stints = _salaried(base).withColumn(
        "_until",
        F.least(F.date_add("date", L30D_DAYS), F.coalesce(F.lead("date").over(key), F.date_add("date", L30D_DAYS))),
    )
    adds = stints.groupBy("branch_id", "date").agg(
        F.sum("monthly_salary").alias("_add"), F.count(F.lit(1)).alias("_add_n")
    )
    drops = (
        stints.groupBy("branch_id", F.col("_until").alias("date"))
        .agg(F.sum("monthly_salary").alias("_drop"), F.count(F.lit(1)).alias("_drop_n"))
    )
    spans = base.groupBy("branch_id").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    calendar = spans.select(
        "branch_id",
        F.explode(
            F.sequence("_first", F.least(F.date_add("_last", L30D_DAYS - 1), d_hi))
        ).alias("date"),
    )
    dense = (
        calendar.join(days, ["branch_id", "date"], "left")
        .join(adds, ["branch_id", "date"], "left")
        .join(drops, ["branch_id", "date"], "left")
        .na.fill(0, ["_add", "_add_n", "_drop", "_drop_n"])
    )
    order = Window.partitionBy("branch_id").orderBy("date")
    slide = order.rowsBetween(-(L30D_DAYS - 1), Window.currentRow)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = dense.select(
        "branch_id",
        "date",
        F.sum("_rows").over(slide).alias("_rows"),
        F.sum("_hours").over(slide).alias("_hours"),
        F.sum("_hours_n").over(slide).alias("_hours_n"),
        F.sum(F.col("_add") - F.col("_drop")).over(upto).alias("_salary"),
        F.sum(F.col("_add_n") - F.col("_drop_n")).over(upto).alias("_salary_n"),
    ).where((F.col("date") >= d_lo) & (F.col("_rows") > 0))
    hours = _null_if_none(F.col("_hours"), F.col("_hours_n")).cast(HOURS_TYPE)
    salary = _null_if_none(F.col("_salary"), F.col("_salary_n")).cast("bigint")
    return run.select(
        F.date_sub("date", L30D_DAYS - 1).alias("date_start"),
        F.col("date").alias("date_end"),
        "branch_id",
        salary.alias("monthly_salary"),
        hours.alias("l30d_work_hours"),
        salary_per_hour(salary, hours).alias("l30d_salary_per_hour"),
        F.date_add("date", 1).alias("last_update"),
    )
