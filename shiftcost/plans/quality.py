"""Loading and data-quality jobs: typed tables, quarantine and anomaly reports.

These jobs read the raw register and punches, validate them and report what
would make pay or reporting wrong, so it can be fixed at the source instead
of being silently imputed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost.operators import facts, register, validation
from shiftcost.plans.sql_common import (
    ACCEPTED,
    FACT_FULL,
    FIRST_LINES,
    MALFORMED_IN,
    MALFORMED_OUT,
    MISSING_IN,
    MISSING_OUT,
    REJECTED_WHERE,
    VALID_IN,
    VALID_OUT,
)
from shiftcost.sources import store
from shiftcost.sources.tables import read_employees, read_timesheets

# ---------------------------------------------------------------------------
# Register
# ---------------------------------------------------------------------------


def load_employees_typed(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Typed register with each key's first line marked, stored and read back."""
    typed = register.typed_register(read_employees(spark, data_dir))
    table = os.path.join(store_dir or store.new_run_dir(spark, "employees-typed"), "employees")
    store.publish(typed, table, ["employee_id", "line_no"])
    return store.read_published(spark, table)


LOAD_EMPLOYEES_TYPED_SQL = """
SELECT employe_id AS employee_id, branch_id, salary, join_date, resign_date, line_no,
       line_no = min(line_no) OVER (PARTITION BY employe_id) AS is_first
FROM employees
"""


def employee_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that are null or appear on more than one register line."""
    return register.employee_key_violations(read_employees(spark, data_dir))


EMPLOYEE_KEY_VIOLATIONS_SQL = """
SELECT employe_id AS employee_id, count(*) AS line_count,
       count(DISTINCT (branch_id, salary, join_date, resign_date)) AS version_count,
       min(line_no) AS first_line_no
FROM employees GROUP BY employe_id
HAVING employe_id IS NULL OR count(*) > 1
"""


def employee_field_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register lines with missing or contradictory fields, one row per issue."""
    return register.employee_field_anomalies(read_employees(spark, data_dir))


EMPLOYEE_FIELD_ANOMALIES_SQL = """
SELECT line_no, employe_id AS employee_id, 'null_branch' AS issue FROM employees WHERE branch_id IS NULL
UNION ALL SELECT line_no, employe_id, 'null_salary' FROM employees WHERE salary IS NULL
UNION ALL SELECT line_no, employe_id, 'null_join_date' FROM employees WHERE join_date IS NULL
UNION ALL SELECT line_no, employe_id, 'resign_before_join' FROM employees WHERE resign_date < join_date
"""


def salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive register lines of a key whose branch or salary differ."""
    return register.salary_changes(read_employees(spark, data_dir))


SALARY_CHANGES_SQL = """
WITH p AS (
  SELECT employe_id AS employee_id,
         lag(line_no) OVER w AS from_line, line_no AS to_line,
         lag(branch_id) OVER w AS old_branch_id, branch_id AS new_branch_id,
         lag(salary) OVER w AS old_salary, salary AS new_salary
  FROM employees WINDOW w AS (PARTITION BY employe_id ORDER BY line_no)
)
SELECT * FROM p
WHERE from_line IS NOT NULL
  AND (old_branch_id IS DISTINCT FROM new_branch_id OR old_salary IS DISTINCT FROM new_salary)
"""


def employee_register_upsert(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Keyed register holding each key's latest line, maintained by upserts.

    The raw lines are merged in two batches (later lines first, then earlier
    ones, then the later batch again) into a stored line history; the keyed
    table is derived from it after each merge.  Order and repetition do not
    change the result.
    """
    emp = read_employees(spark, data_dir)
    root = store_dir or store.new_run_dir(spark, "employee-register")
    lines_table = os.path.join(root, "employee_lines")
    keyed_table = os.path.join(root, "employees_current")
    cut = emp.agg(F.percentile_approx("line_no", 0.5)).first()[0] or 0
    newer, older = emp.where(F.col("line_no") > cut), emp.where(F.col("line_no") <= cut)
    stored = None
    for batch in (newer, older, newer):
        merged = register.merge_register_lines(stored, batch)
        store.publish(merged, lines_table)
        stored = store.read_published(spark, lines_table)
        store.publish(register.latest_lines(stored), keyed_table, ["employee_id"])
    keyed = store.read_published(spark, keyed_table)
    return keyed.select(
        "employee_id", "branch_id", "salary", "join_date", "resign_date", "line_no",
        F.col("versions").cast("bigint").alias("versions"),
    )


EMPLOYEE_REGISTER_UPSERT_SQL = """
SELECT e.employe_id AS employee_id, e.branch_id, e.salary, e.join_date, e.resign_date, e.line_no, m.versions
FROM employees e
JOIN (SELECT employe_id, max(line_no) AS ml, count(*) AS versions FROM employees GROUP BY employe_id) m
  ON e.employe_id = m.employe_id AND e.line_no = m.ml
"""

# ---------------------------------------------------------------------------
# Punches
# ---------------------------------------------------------------------------


def load_timesheets_typed(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Validated, typed punches; malformed rows are written to a quarantine table.

    Both tables are stored; the accepted table is read back and returned.
    """
    ts = read_timesheets(spark, data_dir)
    root = store_dir or store.new_run_dir(spark, "timesheets-typed")
    store.publish(validation.timesheet_rejects(ts), os.path.join(root, "timesheet_quarantine"))
    store.publish(validation.load_timesheets_typed(ts), os.path.join(root, "timesheets"))
    return store.read_published(spark, os.path.join(root, "timesheets"))


LOAD_TIMESHEETS_TYPED_SQL = f"""
WITH {ACCEPTED}
SELECT timesheet_id, employee_id, date,
       CASE WHEN NOT {MISSING_IN} THEN checkin END AS checkin,
       CASE WHEN NOT {MISSING_OUT} THEN checkout END AS checkout,
       in_s AS checkin_secs, out_s AS checkout_secs, is_complete, received_at
FROM acc
"""


def timesheet_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw punch rows with malformed clock text, with the reason."""
    return validation.timesheet_rejects(read_timesheets(spark, data_dir))


TIMESHEET_REJECTS_SQL = f"""
SELECT timesheet_id, employee_id, date, checkin, checkout, received_at,
       CASE WHEN {MALFORMED_IN} AND {MALFORMED_OUT} THEN 'both'
            WHEN {MALFORMED_IN} THEN 'checkin' ELSE 'checkout' END AS reason
FROM timesheets WHERE {REJECTED_WHERE}
"""


def shift_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worked seconds and hours of every complete shift, no imputation."""
    return validation.shift_duration(read_timesheets(spark, data_dir))


SHIFT_DURATION_SQL = f"""
WITH {ACCEPTED}
SELECT timesheet_id, employee_id, date, secs AS work_duration_secs,
       ((100 * secs + 1800) // 3600) / 100.0 AS work_hours, out_s < in_s AS overnight
FROM acc WHERE is_complete
"""


def punch_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive checkin and checkout timestamps of accepted rows."""
    return validation.punch_timestamps(read_timesheets(spark, data_dir))


PUNCH_TIMESTAMPS_SQL = f"""
WITH {ACCEPTED}
SELECT timesheet_id, date,
       CAST(date AS TIMESTAMP) + to_seconds(in_s) AS checkin_ts,
       CAST(date AS TIMESTAMP) + to_seconds(out_s) AS checkout_ts
FROM acc
"""


def punch_completeness_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shift date, counts of complete, incomplete and rejected records."""
    return validation.punch_completeness_by_date(read_timesheets(spark, data_dir))


PUNCH_COMPLETENESS_BY_DATE_SQL = f"""
WITH c AS (
  SELECT date,
    CASE WHEN {REJECTED_WHERE} THEN 'rejected'
         WHEN {VALID_IN} AND {VALID_OUT} THEN 'complete'
         WHEN {MISSING_IN} AND {MISSING_OUT} THEN 'missing_both'
         WHEN {MISSING_IN} THEN 'missing_checkin' ELSE 'missing_checkout' END AS k
  FROM timesheets)
SELECT date, count(*) AS rows,
  count(*) FILTER (WHERE k = 'complete') AS complete,
  count(*) FILTER (WHERE k = 'missing_checkin') AS missing_checkin,
  count(*) FILTER (WHERE k = 'missing_checkout') AS missing_checkout,
  count(*) FILTER (WHERE k = 'missing_both') AS missing_both,
  count(*) FILTER (WHERE k = 'rejected') AS rejected
FROM c GROUP BY date
"""


def dates_without_complete_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days on which the daily mean cannot be computed."""
    return validation.dates_without_complete_shift(read_timesheets(spark, data_dir))


DATES_WITHOUT_COMPLETE_SHIFT_SQL = f"""
WITH d AS (
  SELECT date, count(*) AS rows, count(*) FILTER (WHERE {VALID_IN} AND {VALID_OUT}) AS ok
  FROM timesheets WHERE date IS NOT NULL GROUP BY date),
cal AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM d)
SELECT cal.date, CASE WHEN d.rows IS NULL THEN 'no_rows' ELSE 'no_complete_shift' END AS issue,
       coalesce(d.rows, 0) AS rows
FROM cal LEFT JOIN d USING (date) WHERE coalesce(d.ok, 0) = 0
"""


def daily_mean_duration_everyone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean worked seconds per date over complete shifts of anyone."""
    return facts.daily_mean_duration_everyone(read_timesheets(spark, data_dir))


DAILY_MEAN_DURATION_EVERYONE_SQL = f"""
WITH {ACCEPTED}
SELECT date, ((200 * sum(secs) + count(secs)) // (2 * count(secs))) / 100.0 AS avg_work_duration_secs,
       count(secs) AS complete_shifts
FROM acc WHERE date IS NOT NULL AND secs IS NOT NULL GROUP BY date
"""


def imputation_mean_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the full refresh's imputation mean beside the daily job's."""
    ts, emp = read_timesheets(spark, data_dir), read_employees(spark, data_dir)
    full = facts.daily_mean_duration_full(ts, emp).withColumnRenamed("avg_work_duration_secs", "full_mean")
    daily = facts.daily_mean_duration_everyone(ts).select(
        "date", F.col("avg_work_duration_secs").alias("daily_mean")
    )
    both = full.join(daily, "date", "full_outer")
    return both.select(
        "date",
        "full_mean",
        "daily_mean",
        (F.col("daily_mean") - F.col("full_mean")).cast("decimal(13,2)").alias("difference"),
    )


IMPUTATION_MEAN_COMPARISON_SQL = f"""
WITH {FACT_FULL},
dm AS (SELECT date, (200 * sum(secs) + count(secs)) // (2 * count(secs)) AS mh
       FROM acc WHERE date IS NOT NULL AND secs IS NOT NULL GROUP BY date)
SELECT coalesce(f.date, d.date) AS date, f.mean_h / 100.0 AS full_mean, d.mh / 100.0 AS daily_mean,
       (d.mh - f.mean_h) / 100.0 AS difference
FROM full_mean f FULL OUTER JOIN dm d ON f.date = d.date
"""


def unknown_employee_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted shifts whose employee is null or not in the register."""
    ts, emp = read_timesheets(spark, data_dir), read_employees(spark, data_dir)
    keys = emp.select(F.col("employe_id").alias("employee_id")).distinct()
    acc = validation.accepted(ts)
    return acc.join(keys, "employee_id", "left_anti").select(
        "timesheet_id", "employee_id", "date", "received_at"
    )


UNKNOWN_EMPLOYEE_SHIFTS_SQL = f"""
WITH {ACCEPTED}
SELECT timesheet_id, employee_id, date, received_at FROM acc
WHERE employee_id IS NULL OR employee_id NOT IN (SELECT employe_id FROM employees WHERE employe_id IS NOT NULL)
"""


def duplicate_employee_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys on several register lines: their shifts and the extra daily fact rows."""
    ts, emp = read_timesheets(spark, data_dir), read_employees(spark, data_dir)
    multi = (
        emp.groupBy("employe_id")
        .agg(F.count(F.lit(1)).alias("lines"))
        .where("lines > 1")
        .withColumnRenamed("employe_id", "employee_id")
    )
    shifts = (
        validation.accepted(ts)
        .where(F.col("date").isNotNull())
        .join(multi.select("employee_id"), "employee_id", "left_semi")
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("shifts"))
    )
    out = multi.join(shifts, "employee_id", "left").na.fill(0, ["shifts"])
    return out.select(
        "employee_id",
        "lines",
        F.col("shifts").cast("bigint").alias("shifts"),
        (F.col("shifts") * (F.col("lines") - 1)).cast("bigint").alias("extra_rows"),
    )


DUPLICATE_EMPLOYEE_FANOUT_SQL = f"""
WITH {ACCEPTED},
m AS (SELECT employe_id AS employee_id, count(*) AS lines FROM employees GROUP BY employe_id HAVING count(*) > 1),
s AS (SELECT employee_id, count(*) AS shifts FROM acc WHERE date IS NOT NULL GROUP BY employee_id)
SELECT m.employee_id, m.lines, coalesce(s.shifts, 0) AS shifts, coalesce(s.shifts, 0) * (m.lines - 1) AS extra_rows
FROM m LEFT JOIN s USING (employee_id)
"""


def shifts_outside_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifts dated before joining or after resigning (first register line)."""
    ts, emp = read_timesheets(spark, data_dir), read_employees(spark, data_dir)
    first = register.first_lines(emp).select("employee_id", "join_date", "resign_date")
    acc = validation.accepted(ts).where(F.col("date").isNotNull())
    joined = acc.join(first, "employee_id", "inner")
    issue = (
        F.when(F.col("date") < F.col("join_date"), "before_join")
        .when(F.col("date") > F.col("resign_date"), "after_resign")
    )
    return (
        joined.withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select("timesheet_id", "employee_id", "date", "join_date", "resign_date", "issue")
    )


SHIFTS_OUTSIDE_EMPLOYMENT_SQL = f"""
WITH {ACCEPTED}, {FIRST_LINES.strip()}
SELECT a.timesheet_id, a.employee_id, a.date, f.join_date, f.resign_date,
       CASE WHEN a.date < f.join_date THEN 'before_join' ELSE 'after_resign' END AS issue
FROM acc a JOIN first_line f USING (employee_id)
WHERE a.date IS NOT NULL AND (a.date < f.join_date OR a.date > f.resign_date)
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shift date, how late its records arrived."""
    ts = read_timesheets(spark, data_dir).where(F.col("date").isNotNull())
    lag = F.date_diff(F.to_date("received_at"), F.col("date"))
    return ts.withColumn("_lag", lag).groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_lag") <= 1).alias("in_time"),
        F.count_if(F.col("_lag") >= 2).alias("late"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )


LATE_ARRIVALS_SQL = """
WITH l AS (SELECT date, CAST(received_at AS DATE) - date AS lag FROM timesheets WHERE date IS NOT NULL)
SELECT date, count(*) AS rows, count(*) FILTER (WHERE lag <= 1) AS in_time,
       count(*) FILTER (WHERE lag >= 2) AS late, max(lag) AS max_lag_days
FROM l GROUP BY date
"""


def timesheet_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift keys received more than once: plain repeats or corrections."""
    ts = read_timesheets(spark, data_dir)
    return _duplicate_ids(ts)


def _duplicate_ids(ts: DataFrame) -> DataFrame:
    cols = ["employee_id", "date", "checkin", "checkout", "received_at"]
    per_version = ts.groupBy("timesheet_id", *cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_version.groupBy("timesheet_id").agg(
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return per_key.where("copies > 1").select(
        "timesheet_id",
        F.col("copies").cast("bigint").alias("copies"),
        "versions",
        F.when(F.col("versions") == 1, "repeat").otherwise("correction").alias("kind"),
        "first_received",
        "last_received",
    )


TIMESHEET_DUPLICATE_IDS_SQL = """
WITH v AS (SELECT timesheet_id, employee_id, date, checkin, checkout, received_at, count(*) AS c
           FROM timesheets GROUP BY ALL)
SELECT timesheet_id, sum(c) AS copies, count(*) AS versions,
       CASE WHEN count(*) = 1 THEN 'repeat' ELSE 'correction' END AS kind,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM v GROUP BY timesheet_id HAVING sum(c) > 1
"""

