"""The daily incremental job and its one-day queries.

A run on date R processes the shifts dated R - 1 ("yesterday"):

1. build the day's facts (mean over everyone, then every register line) and
   replace partition ``run_date=R`` of the stored fact history;
2. read the stored history back, pruned to the partitions the windows need,
   and compute the month-to-date and trailing 30-day branch reports;
3. replace partition ``last_update=R`` of both report histories;
4. export one CSV per table named ``<TABLE>_<yyyyMMdd>``;
5. write a completion marker for R.

Every step overwrites exactly what R owns, so running R twice leaves every
store as after one run, and a run stopped part way is simply redone.  A cold
start (no stored history yet) reads the missing tables as empty.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.functions.dates import lit_date
from shiftcost.operators import facts, reports
from shiftcost.plans.params import as_date, shift_date_span
from shiftcost.plans.sql_common import FACT_DAILY, SPAN, rate_sql
from shiftcost.sources import store
from shiftcost.sources.tables import read_employees, read_timesheets

FACT_TABLE = "FACT_TIMESHEETS"
MTD_TABLE = "FACT_HOURLY_SALARY_MONTH_TO_DATE"
L30D_TABLE = "FACT_HOURLY_SALARY_LAST30D"
RUN_KEY = "run_date"
REPORT_KEY = "last_update"

FACT_SCHEMA = schemas.FACT_DAILY
MTD_SCHEMA = schemas.T.StructType([f for f in schemas.MTD_REPORT.fields if f.name != REPORT_KEY])
L30D_SCHEMA = schemas.T.StructType([f for f in schemas.L30D_REPORT.fields if f.name != REPORT_KEY])


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_timesheets(spark, data_dir), read_employees(spark, data_dir)


def _default_run(ts: DataFrame, run_date):
    return as_date(run_date) if run_date is not None else shift_date_span(ts).last_run


# ---------------------------------------------------------------------------
# One-day queries on raw input
# ---------------------------------------------------------------------------


def daily_fact(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Daily increment for run date R (default: the run after the last shift day)."""
    ts, emp = _inputs(spark, data_dir)
    return facts.daily_fact(ts, emp, _default_run(ts, run_date))


DAILY_FACT_SQL = f"""
WITH {FACT_DAILY}, {SPAN.strip()}
SELECT timesheet_id, employee_id, branch_id, monthly_salary, date, year, month, checkin, checkout,
       cs / 100.0 AS work_duration_secs, ch / 100.0 AS work_hours
FROM fact_daily WHERE date = (SELECT last_day FROM span)
"""


def history_for(ts: DataFrame, emp: DataFrame, lo, hi) -> DataFrame:
    """Daily facts of the days lo..hi inclusive per employee and day, each day imputed from its own rows."""
    days = ts.where((F.col("date") >= lit_date(lo)) & (F.col("date") <= lit_date(hi)))
    return facts.daily_job_days(facts.employee_day_sums(days), emp)


def daily_mtd_report(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Month-to-date branch report for run date R over the daily facts."""
    ts, emp = _inputs(spark, data_dir)
    r = _default_run(ts, run_date)
    day = r - dt.timedelta(days=1)
    return reports.mtd_report(history_for(ts, emp, day.replace(day=1), day), r)


def _mtd_sql(run_date_sql: str) -> str:
    return f"""
WITH {FACT_DAILY}, {SPAN.strip()},
p AS (SELECT {run_date_sql} AS r),
w AS (SELECT f.* FROM fact_daily f, p
      WHERE f.branch_id IS NOT NULL AND f.date >= date_trunc('month', p.r - 1) AND f.date < p.r),
h AS (SELECT branch_id, sum(ch) AS h FROM w GROUP BY branch_id),
s AS (SELECT branch_id, sum(monthly_salary) AS salary
      FROM (SELECT DISTINCT employee_id, branch_id, monthly_salary FROM w) GROUP BY branch_id)
SELECT year(p.r - 1) AS year, month(p.r - 1) AS month, branch_id, salary AS monthly_salary,
       h / 100.0 AS work_hours, {rate_sql('salary', 'h')} AS salary_per_hour, p.r AS last_update
FROM h JOIN s USING (branch_id), p
"""


DAILY_MTD_REPORT_SQL = _mtd_sql("(SELECT last_run FROM span)")


def daily_l30d_report(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Trailing 30-day branch report for run date R over the daily facts."""
    ts, emp = _inputs(spark, data_dir)
    r = _default_run(ts, run_date)
    hist = history_for(ts, emp, r - dt.timedelta(days=30), r - dt.timedelta(days=1))
    return reports.l30d_report(hist, r)


def _l30d_sql(run_date_sql: str) -> str:
    return f"""
WITH {FACT_DAILY}, {SPAN.strip()},
p AS (SELECT {run_date_sql} AS r),
w AS (SELECT f.* FROM fact_daily f, p
      WHERE f.branch_id IS NOT NULL AND f.date >= p.r - 30 AND f.date < p.r),
h AS (SELECT branch_id, sum(ch) AS h FROM w GROUP BY branch_id),
s AS (SELECT branch_id, sum(monthly_salary) AS salary
      FROM (SELECT DISTINCT employee_id, branch_id, monthly_salary FROM w) GROUP BY branch_id)
SELECT p.r - 30 AS date_start, p.r - 1 AS date_end, branch_id, salary AS monthly_salary,
       h / 100.0 AS l30d_work_hours, {rate_sql('salary', 'h')} AS l30d_salary_per_hour, p.r AS last_update
FROM h JOIN s USING (branch_id), p
"""


DAILY_L30D_REPORT_SQL = _l30d_sql("(SELECT last_run FROM span)")


def hours_by_branch_range(spark: SparkSession, data_dir: str, lo=None, hi=None) -> DataFrame:
    """Hours and fact rows per branch over lo <= date < hi (default: all days)."""
    ts, emp = _inputs(spark, data_dir)
    if lo is None or hi is None:
        span = shift_date_span(ts)
        lo, hi = lo or span.first, hi or span.last_run
    return reports.branch_range_hours(history_for(ts, emp, lo, as_date(hi) - dt.timedelta(days=1)), lo, hi)


HOURS_BY_BRANCH_RANGE_SQL = f"""
WITH {FACT_DAILY}
SELECT branch_id, sum(ch) / 100.0 AS work_hours, count(*) AS shifts
FROM fact_daily WHERE branch_id IS NOT NULL GROUP BY branch_id
"""


def payroll_by_branch_range(spark: SparkSession, data_dir: str, lo=None, hi=None) -> DataFrame:
    """Payroll per branch over lo <= date < hi (default: all days)."""
    ts, emp = _inputs(spark, data_dir)
    if lo is None or hi is None:
        span = shift_date_span(ts)
        lo, hi = lo or span.first, hi or span.last_run
    return reports.branch_range_payroll(history_for(ts, emp, lo, as_date(hi) - dt.timedelta(days=1)), lo, hi)


PAYROLL_BY_BRANCH_RANGE_SQL = f"""
WITH {FACT_DAILY}
SELECT branch_id, sum(monthly_salary) AS monthly_salary
FROM (SELECT DISTINCT employee_id, branch_id, monthly_salary FROM fact_daily WHERE branch_id IS NOT NULL)
GROUP BY branch_id
"""


def as_arrived_daily_fact(spark: SparkSession, data_dir: str, run_date=None, run_time=None) -> DataFrame:
    """The daily fact of run date R as seen at run time T (received_at <= T).

    Defaults: the run after the last shift day, at 06:00 that morning.
    """
    ts, emp = _inputs(spark, data_dir)
    r = _default_run(ts, run_date)
    t = run_time or dt.datetime.combine(r, dt.time(6, 0))
    seen = ts.where(F.col("received_at") <= F.lit(str(t)).cast("timestamp_ntz"))
    return facts.daily_fact(seen, emp, r)


AS_ARRIVED_DAILY_FACT_SQL = f"""
WITH seen AS (
  SELECT * FROM timesheets
  WHERE received_at <= CAST((SELECT max(date) + 1 FROM timesheets) AS TIMESTAMP) + INTERVAL 6 HOUR
), {FACT_DAILY.replace("FROM timesheets t", "FROM seen t")}
SELECT timesheet_id, employee_id, branch_id, monthly_salary, date, year, month, checkin, checkout,
       cs / 100.0 AS work_duration_secs, ch / 100.0 AS work_hours
FROM fact_daily WHERE date = (SELECT max(date) FROM timesheets)
"""


# ---------------------------------------------------------------------------
# The stored daily run
# ---------------------------------------------------------------------------


class DailyStore:
    """Locations of the stored histories, exports and run markers of one store."""

    def __init__(self, root: str):
        self.root = root
        self.facts = os.path.join(root, "fact_timesheets")
        self.mtd = os.path.join(root, "fact_hourly_salary_month_to_date")
        self.l30d = os.path.join(root, "fact_hourly_salary_last30d")
        self.exports = os.path.join(root, "export")
        self.markers = os.path.join(root, "_runs")

    def read_facts(self, spark: SparkSession) -> DataFrame:
        return store.read_partitions(spark, self.facts, FACT_SCHEMA, RUN_KEY)

    def read_mtd(self, spark: SparkSession) -> DataFrame:
        return store.read_partitions(spark, self.mtd, MTD_SCHEMA, REPORT_KEY).select(schemas.MTD_COLUMNS)

    def read_l30d(self, spark: SparkSession) -> DataFrame:
        return store.read_partitions(spark, self.l30d, L30D_SCHEMA, REPORT_KEY).select(schemas.L30D_COLUMNS)

    def export_path(self, table: str, run_date: dt.date) -> str:
        return os.path.join(self.exports, table, f"{table}_{run_date:%Y%m%d}")

    def completed_runs(self, spark: SparkSession) -> set[dt.date]:
        """Run dates whose whole daily run finished (marker written last)."""
        if not store.path_exists(spark, self.markers):
            return set()
        marks = spark.read.option("basePath", self.markers).parquet(self.markers)
        return {r[0] for r in marks.select(F.col(RUN_KEY).cast("date")).distinct().collect()}

    def mark_complete(self, spark: SparkSession, run_date: dt.date, counts: dict[str, int]) -> None:
        rows = [(t, n) for t, n in counts.items()]
        marker = spark.createDataFrame(rows, "table_name string, rows_written bigint")
        store.write_partition(marker.coalesce(1), self.markers, RUN_KEY, run_date)


def run_day(spark: SparkSession, ts: DataFrame, emp: DataFrame, daily: DailyStore, run_date, export: bool = True) -> DataFrame:
    """One daily run for run date R against a store; returns the three row counts."""
    r = as_date(run_date)
    fact = facts.daily_fact(ts, emp, r)
    store.write_partition(fact, daily.facts, RUN_KEY, r)

    history = daily.read_facts(spark).where(
        (F.col(RUN_KEY) > lit_date(r - dt.timedelta(days=31))) & (F.col(RUN_KEY) <= lit_date(r))
    )
    mtd = reports.mtd_report(history, r)
    l30d = reports.l30d_report(history, r)
    store.write_partition(mtd.drop(REPORT_KEY), daily.mtd, REPORT_KEY, r)
    store.write_partition(l30d.drop(REPORT_KEY), daily.l30d, REPORT_KEY, r)

    stored = {
        FACT_TABLE: daily.read_facts(spark).where(F.col(RUN_KEY) == lit_date(r)).drop(RUN_KEY),
        MTD_TABLE: daily.read_mtd(spark).where(F.col(REPORT_KEY) == lit_date(r)),
        L30D_TABLE: daily.read_l30d(spark).where(F.col(REPORT_KEY) == lit_date(r)),
    }
    if export:
        counts = {table: store.export_csv(df, daily.export_path(table, r)) for table, df in stored.items()}
    else:
        counts = {table: df.count() for table, df in stored.items()}
    daily.mark_complete(spark, r, counts)
    return spark.createDataFrame(
        [(t, r, n) for t, n in counts.items()], "table_name string, run_date date, rows_written bigint"
    )


def replay(spark: SparkSession, ts: DataFrame, emp: DataFrame, daily: DailyStore, first_run, last_run) -> list[dt.date]:
    """Run the daily job for every run date in the range, resuming after a stop.

    Run dates whose completion marker exists are skipped; any other run date,
    including one stopped part way, is run (again) from the start.  Returns
    the run dates that were run.
    """
    from shiftcost.plans.params import check_range

    s, e = check_range(first_run, last_run)
    done = daily.completed_runs(spark)
    todo = [day for day in (s + dt.timedelta(days=k) for k in range((e - s).days + 1)) if day not in done]
    if len(todo) > 1:  # each run reads one day of punches; reading the whole table for every run is avoided
        one = dt.timedelta(days=1)
        ts = store.materialize(ts.where(F.col("date").between(lit_date(todo[0] - one), lit_date(todo[-1] - one))), "replayed_punches")
    for r in todo:
        run_day(spark, ts, emp, daily, r)
    return todo


def daily_run(spark: SparkSession, data_dir: str, run_date=None, store_dir: str | None = None) -> DataFrame:
    """The whole daily job for run date R (default: the run after the last shift day).

    Without a ``store_dir`` a new store is created and the fact history of
    every earlier day is loaded first by the set-based backfill, as a
    scheduler would have stored it.
    """
    from shiftcost.plans import backfill

    ts, emp = _inputs(spark, data_dir)
    r = _default_run(ts, run_date)
    if store_dir is None:
        store_dir = store.new_run_dir(spark, "daily")
        span = shift_date_span(ts)
        if span.first_run < r:
            backfill.store_facts(ts, emp, DailyStore(store_dir), span.first_run, r - dt.timedelta(days=1))
    return run_day(spark, ts, emp, DailyStore(store_dir), r)


DAILY_RUN_SQL = f"""
SELECT 'FACT_TIMESHEETS' AS table_name, (SELECT max(date) + 1 FROM timesheets) AS run_date,
       (SELECT count(*) FROM ({DAILY_FACT_SQL})) AS rows_written
UNION ALL SELECT 'FACT_HOURLY_SALARY_MONTH_TO_DATE', (SELECT max(date) + 1 FROM timesheets),
       (SELECT count(*) FROM ({DAILY_MTD_REPORT_SQL}))
UNION ALL SELECT 'FACT_HOURLY_SALARY_LAST30D', (SELECT max(date) + 1 FROM timesheets),
       (SELECT count(*) FROM ({DAILY_L30D_REPORT_SQL}))
"""


def export_daily_csv(spark: SparkSession, data_dir: str, run_date=None, store_dir: str | None = None) -> DataFrame:
    """Export the daily fact of run date R as CSV and return the file's lines.

    Columns: is_header BOOLEAN, line STRING.
    """
    ts, emp = _inputs(spark, data_dir)
    r = _default_run(ts, run_date)
    daily = DailyStore(store_dir or store.new_run_dir(spark, "export"))
    path = daily.export_path(FACT_TABLE, r)
    store.export_csv(facts.daily_fact(ts, emp, r), path)
    header = ",".join(f'"{c}"' for c in schemas.FACT_DAILY_COLUMNS)
    lines = spark.read.text(path)
    return lines.select((F.col("value") == header).alias("is_header"), F.col("value").alias("line"))
