"""Full-refresh jobs: rebuild the shift fact and the monthly branch rate.

Each ``(spark, data_dir)`` function reads the raw tables under ``data_dir``
and returns a DataFrame; :func:`full_refresh` additionally stores its tables.
The ``*_SQL`` constants state the same results in plain SQL (DuckDB dialect)
for the test suite.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.functions.dates import year_month
from shiftcost.operators import facts, register, reports, validation
from shiftcost.plans.sql_common import FACT_FULL, rate_sql
from shiftcost.sources import store
from shiftcost.sources.tables import read_employees, read_timesheets


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_timesheets(spark, data_dir), read_employees(spark, data_dir)


def timesheet_fact_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-refresh shift fact: accepted shifts of known employees, gaps filled."""
    return facts.timesheet_fact_full(*_inputs(spark, data_dir))


TIMESHEET_FACT_FULL_SQL = f"""
WITH {FACT_FULL}
SELECT timesheet_id, employee_id, branch_id, monthly_salary, date, checkin, checkout,
       cs / 100.0 AS work_duration_secs, ch / 100.0 AS work_hours
FROM fact_full
"""


def daily_mean_duration_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean worked seconds per date over complete shifts of known employees."""
    return facts.daily_mean_duration_full(*_inputs(spark, data_dir))


DAILY_MEAN_DURATION_FULL_SQL = f"""
WITH {FACT_FULL}
SELECT date, mean_h / 100.0 AS avg_work_duration_secs FROM full_mean
"""


def employee_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full-refresh fact reduced to one row per employee and dated day, for reports."""
    ts, emp = _inputs(spark, data_dir)
    return facts.full_refresh_days(facts.employee_day_sums(ts.where(F.col("date").isNotNull())), emp)


def monthly_branch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of an hour of work per branch and calendar month."""
    return reports.monthly_branch_rate(employee_days(spark, data_dir))


MONTHLY_BRANCH_RATE_SQL = f"""
WITH {FACT_FULL},
f AS (SELECT strftime(date, '%Y-%m') AS year_month, * FROM fact_full
      WHERE date IS NOT NULL AND branch_id IS NOT NULL),
hrs AS (SELECT year_month, branch_id, sum(ch) AS h FROM f GROUP BY ALL),
pay AS (SELECT year_month, branch_id, sum(monthly_salary) AS salary
        FROM (SELECT DISTINCT year_month, employee_id, branch_id, monthly_salary FROM f) GROUP BY ALL)
SELECT year_month, branch_id, salary, h / 100.0 AS work_hours, {rate_sql('salary', 'h')} AS salary_per_hour
FROM hrs JOIN pay USING (year_month, branch_id)
"""


def hours_by_month_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per calendar month and branch (null branch its own group)."""
    days = employee_days(spark, data_dir)
    return days.groupBy(year_month("date").alias("year_month"), "branch_id").agg(
        F.sum("work_hours").cast("decimal(14,2)").alias("work_hours"),
        F.sum("shifts").alias("shifts"),
    )


HOURS_BY_MONTH_BRANCH_SQL = f"""
WITH {FACT_FULL}
SELECT strftime(date, '%Y-%m') AS year_month, branch_id, sum(ch) / 100.0 AS work_hours, count(*) AS shifts
FROM fact_full WHERE date IS NOT NULL GROUP BY ALL
"""


def _active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated days of known employees, for reports that need no hours."""
    ts, emp = _inputs(spark, data_dir)
    return facts.known_days(facts.employee_day_sums(ts.where(F.col("date").isNotNull())), emp)


def payroll_by_month_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payroll per branch over distinct active employee versions."""
    versions = _active_days(spark, data_dir).groupBy(
        year_month("date").alias("year_month"), "branch_id", "employee_id", "monthly_salary"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return versions.groupBy("year_month", "branch_id").agg(
        F.sum("monthly_salary").alias("salary"),
        F.count_distinct("employee_id").alias("active_employees"),
    )


PAYROLL_BY_MONTH_BRANCH_SQL = f"""
WITH {FACT_FULL},
v AS (SELECT DISTINCT strftime(date, '%Y-%m') AS year_month, branch_id, employee_id, monthly_salary
      FROM fact_full WHERE date IS NOT NULL)
SELECT year_month, branch_id, sum(monthly_salary) AS salary, count(DISTINCT employee_id) AS active_employees
FROM v GROUP BY ALL
"""


def distinct_active_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (month, employee, branch, salary) with at least one shift."""
    return _active_days(spark, data_dir).groupBy(
        year_month("date").alias("year_month"), "employee_id", "branch_id", "monthly_salary"
    ).agg(F.sum("shifts").alias("shifts"))


DISTINCT_ACTIVE_EMPLOYEES_SQL = f"""
WITH {FACT_FULL}
SELECT strftime(date, '%Y-%m') AS year_month, employee_id, branch_id, monthly_salary, count(*) AS shifts
FROM fact_full WHERE date IS NOT NULL GROUP BY ALL
"""


def hours_by_date_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours, shifts and distinct employees per day and branch."""
    days = employee_days(spark, data_dir).where(F.col("branch_id").isNotNull())
    return days.groupBy("date", "branch_id").agg(
        F.sum("work_hours").cast("decimal(14,2)").alias("work_hours"),
        F.sum("shifts").alias("shifts"),
        F.count_distinct("employee_id").alias("employees"),
    )


HOURS_BY_DATE_BRANCH_SQL = f"""
WITH {FACT_FULL}
SELECT date, branch_id, sum(ch) / 100.0 AS work_hours, count(*) AS shifts, count(DISTINCT employee_id) AS employees
FROM fact_full WHERE date IS NOT NULL AND branch_id IS NOT NULL GROUP BY ALL
"""


def employee_monthly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours each employee worked per month, with the branch and salary paid under."""
    return employee_days(spark, data_dir).groupBy(
        year_month("date").alias("year_month"), "employee_id", "branch_id", "monthly_salary"
    ).agg(
        F.sum("work_hours").cast("decimal(14,2)").alias("work_hours"),
        F.sum("shifts").alias("shifts"),
        F.sum("imputed_shifts").alias("imputed_shifts"),
    )


EMPLOYEE_MONTHLY_HOURS_SQL = f"""
WITH {FACT_FULL}
SELECT strftime(date, '%Y-%m') AS year_month, employee_id, branch_id, monthly_salary,
       sum(ch) / 100.0 AS work_hours, count(*) AS shifts, count(*) FILTER (WHERE NOT is_complete) AS imputed_shifts
FROM fact_full WHERE date IS NOT NULL GROUP BY ALL
"""


def full_refresh(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The whole full-refresh job; returns the stored monthly rate report.

    Steps: load the typed register (published), report key violations
    (published beside it), quarantine malformed punches, rebuild and publish
    the shift fact, then compute and publish the monthly rate report sorted by
    month and branch.  Every table is published as a new committed version,
    so readers never see a missing or half-written table, and a rerun on
    unchanged input publishes identical tables.  The report is computed from
    the stored fact, which also cuts the lineage.
    """
    ts, emp = _inputs(spark, data_dir)
    root = store_dir or store.new_run_dir(spark, "full-refresh")
    store.publish(register.typed_register(emp), os.path.join(root, "employees"), ["employee_id"])
    store.publish(register.employee_key_violations(emp), os.path.join(root, "employee_key_violations"))
    store.publish(validation.timesheet_rejects(ts), os.path.join(root, "timesheet_quarantine"))
    store.publish(facts.timesheet_fact_full(ts, emp), os.path.join(root, "fact_timesheets"), ["date"])
    fact = store.read_published(spark, os.path.join(root, "fact_timesheets"))
    report = reports.monthly_branch_rate(fact)
    store.publish(report, os.path.join(root, "fact_branch_hourly_salary"), ["year_month", "branch_id"])
    stored = store.read_published(spark, os.path.join(root, "fact_branch_hourly_salary"))
    return stored.select(schemas.MONTHLY_RATE_COLUMNS).orderBy("year_month", "branch_id")


FULL_REFRESH_SQL = MONTHLY_BRANCH_RATE_SQL
