"""The files of the legacy daily job, with its floating-point results.

For reconciling historic files.  The job replayed run dates one by one, wrote
three files for each and kept its facts in memory, so its reports cover the
days replayed so far.  Its number columns turned into floating point as soon as
one value was missing, which shows in the files as ``7.0`` instead of ``7``.
Rows with malformed punches, at which the job stopped, are left out.  Sums of
hours can differ in the last place, as they depended on the order of the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost.functions import floats
from shiftcost.functions.dates import compact_date, lit_date
from shiftcost.operators import facts, register, validation
from shiftcost.plans.params import as_date, shift_date_span
from shiftcost.sources import store
from shiftcost.sources.tables import read_employees, read_timesheets

MISSING = '""'


def _quoted(text: Column) -> Column:
    return F.coalesce(F.concat(F.lit('"'), F.replace(text.cast("string"), F.lit('"'), F.lit('""')), F.lit('"')), F.lit(MISSING))


def _whole(number: Column, has_gaps: bool) -> Column:
    """A whole number; with a decimal point if its column has gaps."""
    return F.coalesce(F.concat(number.cast("string"), F.lit(".0" if has_gaps else "")), F.lit(MISSING))


def _float(number: Column) -> Column:
    return F.coalesce(floats.float_text(number), F.lit(MISSING))


def replayed_facts(ts: DataFrame, emp: DataFrame) -> DataFrame:
    """The job's shift facts of all dates in ``ts``, with durations and hours as doubles."""
    rows = facts.complete_seconds(validation.accepted(ts.where("date IS NOT NULL")))
    sums = rows.groupBy("date").agg(F.sum("_secs").alias("total"), F.count("_secs").alias("n"))
    mean = floats.round_scaled(F.col("total").cast("double") / F.when(F.col("n") > 0, F.col("n")))
    means = F.broadcast(sums.select("date", mean.alias("_mean")))  # one row per calendar day
    secs = F.coalesce(F.col("_secs").cast("double"), F.col("_mean"))
    filled = rows.join(means, "date").withColumn("work_duration_secs", secs)
    filled = filled.withColumn("work_hours", floats.round_exact(F.col("work_duration_secs") / 3600.0))
    lines = register.all_lines(emp).withColumn("known", F.lit(True))
    return filled.join(lines, "employee_id", "left").select(
        "timesheet_id", "employee_id", "branch_id", "monthly_salary", "date", "checkin", "checkout", "work_duration_secs", "work_hours", "known"
    )


def _report(history: DataFrame, first: dt.date) -> DataFrame:
    """Payroll, hours and rate per branch from ``first`` on."""
    rows = history.where((F.col("date") >= lit_date(first)) & F.col("branch_id").isNotNull())
    people = rows.groupBy("branch_id", "employee_id", "monthly_salary").agg(F.lit(1))
    pay = people.groupBy("branch_id").agg(F.coalesce(F.sum("monthly_salary"), F.lit(0)).alias("pay"))
    hours = rows.groupBy("branch_id").agg(floats.exact_sum(F.col("work_hours")).alias("hours"))
    rate = F.when(F.col("hours") > 0, floats.round_scaled(F.col("pay").cast("double") / F.when(F.col("hours") > 0, F.col("hours"))))
    endless = F.when(F.col("pay") > 0, F.lit(float("inf")))
    return pay.join(hours, "branch_id").withColumn("rate", F.when(F.col("hours") > 0, rate).otherwise(endless))


def _lines(rows: DataFrame, name: str, run_date: dt.date, fields: dict[str, Column]) -> DataFrame:
    file = F.concat(F.lit(f"{name}_"), compact_date(lit_date(run_date)), F.lit(".csv")).alias("file")
    header = rows.sparkSession.range(1).select(file, F.lit(True).alias("is_header"), F.lit(",".join(f'"{f}"' for f in fields)).alias("line"))
    return header.union(rows.select(file, F.lit(False), F.concat_ws(",", *fields.values())))


def legacy_files(ts: DataFrame, emp: DataFrame, run_date: dt.date) -> DataFrame:
    """Lines of the three files of one run date (``file``, ``is_header``, ``line``), as if all earlier dates had been replayed."""
    last = run_date - dt.timedelta(days=1)
    month, thirty = last.replace(day=1), run_date - dt.timedelta(days=30)
    history = store.materialize(replayed_facts(ts.where(F.col("date") <= lit_date(last)), emp), "replayed_facts")
    today = history.where(F.col("date") == lit_date(last))

    gaps_in_register = emp.agg(F.count_if(F.col("branch_id").isNull()) > 0, F.count_if(F.col("salary").isNull()) > 0).first()
    unnamed = not ts.where("employee_id IS NULL").isEmpty()
    unknown_today, unknown = (not rows.where("known IS NULL").isEmpty() for rows in (today, history))
    branch_gaps, salary_gaps = gaps_in_register

    day = _lines(
        today,
        "FACT_TIMESHEETS",
        run_date,
        {
            "timesheet_id": _whole(F.col("timesheet_id"), False),
            "employee_id": _whole(F.col("employee_id"), unnamed),
            "branch_id": _whole(F.col("branch_id"), branch_gaps or unknown_today),
            "monthly_salary": _whole(F.col("monthly_salary"), salary_gaps or unknown_today),
            "date": _quoted(F.col("date")),
            "year": F.year("date").cast("string"),
            "month": F.month("date").cast("string"),
            "checkin": _quoted(F.col("checkin")),
            "checkout": _quoted(F.col("checkout")),
            "work_duration_secs": _float(F.col("work_duration_secs")),
            "work_hours": _float(F.col("work_hours")),
        },
    )
    branch, salary = _whole(F.col("branch_id"), branch_gaps or unknown), _whole(F.col("pay"), salary_gaps or unknown)
    hours, rate, updated = _float(F.col("hours")), _float(F.col("rate")), _quoted(lit_date(run_date))
    to_date = _lines(
        _report(history, month),
        "FACT_HOURLY_SALARY_MONTH_TO_DATE",
        run_date,
        {
            "year": F.lit(str(month.year)),
            "month": F.lit(str(month.month)),
            "branch_id": branch,
            "monthly_salary": salary,
            "work_hours": hours,
            "salary_per_hour": rate,
            "last_update": updated,
        },
    )
    trailing = _lines(
        _report(history, thirty),
        "FACT_HOURLY_SALARY_LAST30D",
        run_date,
        {
            "date_start": _quoted(lit_date(thirty)),
            "date_end": _quoted(lit_date(last)),
            "branch_id": branch,
            "monthly_salary": salary,
            "l30d_work_hours": hours,
            "l30d_salary_per_hour": rate,
            "last_update": updated,
        },
    )
    return day.union(to_date).union(trailing)


def legacy_float_replay(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """The legacy job's files of one run date, by default the one after the last shift."""
    ts = read_timesheets(spark, data_dir)
    return legacy_files(ts, read_employees(spark, data_dir), as_date(run_date) if run_date else shift_date_span(ts).last_run)
