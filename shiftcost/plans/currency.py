"""Current shift versions: a keyed current table and a refresh on it.

Repeated loads and superseded corrections inflate hours when every received
record is counted; these jobs keep one current version per shift key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shiftcost.operators import facts, reports, versions
from shiftcost.plans.sql_common import FACT_FULL, rate_sql
from shiftcost.sources import store
from shiftcost.sources.tables import read_employees, read_timesheets

CURRENT_CTE = """
cur AS (
  SELECT timesheet_id, employee_id, date, checkin, checkout, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY timesheet_id
      ORDER BY received_at DESC NULLS LAST, checkout DESC NULLS LAST, checkin DESC NULLS LAST,
               employee_id DESC NULLS LAST, date DESC NULLS LAST) AS rn
    FROM timesheets) WHERE rn = 1
)"""


def upsert_current(batch: DataFrame, table: str) -> DataFrame:
    """Merge raw records into the stored current table at ``table``; returns the table.

    The merged table is published as a new committed version.  Batches may come
    in any order and more than once.
    """
    spark = batch.sparkSession
    stored = store.read_published(spark, table) if store.path_exists(spark, table) else None
    store.publish(versions.merge_current(stored, batch), table)
    return store.read_published(spark, table)


def timesheet_current_upsert(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """All records merged into the stored current table, keyed by ``timesheet_id``."""
    root = store_dir or store.new_run_dir(spark, "timesheets-current")
    return upsert_current(read_timesheets(spark, data_dir), os.path.join(root, "timesheets_current"))


TIMESHEET_CURRENT_UPSERT_SQL = f"""
WITH {CURRENT_CTE.strip()}
SELECT * FROM cur
"""


def full_refresh_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly branch rate computed on current shift versions only."""
    ts, emp = read_timesheets(spark, data_dir), read_employees(spark, data_dir)
    current = versions.current_versions(ts)
    return reports.monthly_branch_rate(facts.full_refresh_days(facts.employee_day_sums(current), emp))


FULL_REFRESH_CURRENT_SQL = f"""
WITH {CURRENT_CTE.strip()},
{FACT_FULL.replace("FROM timesheets t", "FROM cur t")},
f AS (SELECT strftime(date, '%Y-%m') AS year_month, * FROM fact_full
      WHERE date IS NOT NULL AND branch_id IS NOT NULL),
hrs AS (SELECT year_month, branch_id, sum(ch) AS h FROM f GROUP BY ALL),
pay AS (SELECT year_month, branch_id, sum(monthly_salary) AS salary
        FROM (SELECT DISTINCT year_month, employee_id, branch_id, monthly_salary FROM f) GROUP BY ALL)
SELECT year_month, branch_id, salary, h / 100.0 AS work_hours, {rate_sql('salary', 'h')} AS salary_per_hour
FROM hrs JOIN pay USING (year_month, branch_id)
"""
