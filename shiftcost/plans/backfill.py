"""Set-based backfill: the daily job's outputs for a whole range of run dates.

Instead of replaying the daily loop one date at a time, each output is one
Spark plan over the range:

* facts: every day of the range imputed from its own rows, tagged with its
  run date (date + 1), written with one dynamic-partition overwrite;
* month-to-date and trailing 30-day reports: the running-sum plans of
  :mod:`shiftcost.operators.reports`, which read each fact once instead of
  once per window that contains it.

A reversed or null range is rejected before any work.  Run dates of the
range that produce no rows have their old partitions replaced by empty ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.functions.dates import lit_date
from shiftcost.operators import facts, reports, validation
from shiftcost.operators import requests as request_ops
from shiftcost.operators.requests import validate_requests
from shiftcost.plans.daily import REPORT_KEY, RUN_KEY, DailyStore, history_for
from shiftcost.plans.params import check_range, shift_date_span
from shiftcost.plans.sql_common import FACT_DAILY
from shiftcost.sources import store
from shiftcost.sources.tables import read_employees, read_run_requests, read_timesheets


def _days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


#: Stands for a bound that was not given; a null bound is an error.
EVERY_RUN = "every run"


def _range(ts: DataFrame, first_run, last_run) -> tuple[dt.date, dt.date]:
    if EVERY_RUN in (first_run, last_run):
        span = shift_date_span(ts)
        first_run = span.first_run if first_run == EVERY_RUN else first_run
        last_run = span.last_run if last_run == EVERY_RUN else last_run
    return check_range(first_run, last_run)


def fact_rows(ts: DataFrame, emp: DataFrame, first_run: dt.date, last_run: dt.date) -> DataFrame:
    """Daily facts for run dates first_run..last_run, with their ``run_date``."""
    lo, hi = first_run - dt.timedelta(days=1), last_run - dt.timedelta(days=1)
    days = ts.where((F.col("date") >= lit_date(lo)) & (F.col("date") <= lit_date(hi)))
    return facts.daily_fact_rows(days, emp).withColumn(RUN_KEY, F.date_add("date", 1))


def store_facts(ts: DataFrame, emp: DataFrame, daily: DailyStore, first_run, last_run) -> None:
    """Replace the stored fact partitions of every run date in the range."""
    s, e = check_range(first_run, last_run)
    rows = fact_rows(ts, emp, s, e)
    # Run dates with facts: days with an accepted dated row, from a cheap
    # scan of the punches rather than a second run of the fact plan.
    lo, hi = s - dt.timedelta(days=1), e - dt.timedelta(days=1)
    dated = validation.accepted(ts.where((F.col("date") >= lit_date(lo)) & (F.col("date") <= lit_date(hi))))
    present = [r[0] + dt.timedelta(days=1) for r in dated.select("date").distinct().collect()]
    store.replace_partitions(rows, daily.facts, RUN_KEY, _days(s, e), present, spread_by=["timesheet_id"])


def _history(ts: DataFrame, emp: DataFrame, first_run: dt.date, last_run: dt.date, back_days: int) -> DataFrame:
    lo = first_run - dt.timedelta(days=back_days)
    hi = last_run - dt.timedelta(days=1)
    return history_for(ts, emp, lo, hi)


def backfill_fact(spark: SparkSession, data_dir: str, first_run=EVERY_RUN, last_run=EVERY_RUN, store_dir: str | None = None) -> DataFrame:
    """Store the daily facts of every run date in the range; return the stored rows."""
    ts, emp = read_timesheets(spark, data_dir), read_employees(spark, data_dir)
    s, e = _range(ts, first_run, last_run)
    daily = DailyStore(store_dir or store.new_run_dir(spark, "backfill"))
    store_facts(ts, emp, daily, s, e)
    stored = daily.read_facts(spark).where(
        (F.col(RUN_KEY) >= lit_date(s)) & (F.col(RUN_KEY) <= lit_date(e))
    )
    return stored.select(*schemas.FACT_DAILY_COLUMNS, RUN_KEY)


BACKFILL_FACT_SQL = f"""
WITH {FACT_DAILY}
SELECT timesheet_id, employee_id, branch_id, monthly_salary, date, year, month, checkin, checkout,
       cs / 100.0 AS work_duration_secs, ch / 100.0 AS work_hours, date + 1 AS run_date
FROM fact_daily
"""


def mtd_range(ts: DataFrame, emp: DataFrame, first_run: dt.date, last_run: dt.date, history_start=None) -> DataFrame:
    """Month-to-date reports of every run date in the range, from raw input."""
    hist = _history(ts, emp, first_run, last_run, 32)
    return reports.mtd_reports(hist, first_run, last_run, history_start)


def l30d_range(ts: DataFrame, emp: DataFrame, first_run: dt.date, last_run: dt.date, history_start=None) -> DataFrame:
    """Trailing 30-day reports of every run date in the range, from raw input."""
    hist = _history(ts, emp, first_run, last_run, 31)
    return reports.l30d_reports(hist, first_run, last_run, history_start)


def _store_reports(rep: DataFrame, table_dir: str, s: dt.date, e: dt.date) -> None:
    store.replace_partitions(rep, table_dir, REPORT_KEY, _days(s, e))


def backfill_mtd(spark: SparkSession, data_dir: str, first_run=EVERY_RUN, last_run=EVERY_RUN, store_dir: str | None = None) -> DataFrame:
    """Store month-to-date reports for every run date in the range; return them."""
    ts, emp = read_timesheets(spark, data_dir), read_employees(spark, data_dir)
    s, e = _range(ts, first_run, last_run)
    daily = DailyStore(store_dir or store.new_run_dir(spark, "backfill"))
    _store_reports(mtd_range(ts, emp, s, e), daily.mtd, s, e)
    stored = daily.read_mtd(spark)
    return stored.where((F.col(REPORT_KEY) >= lit_date(s)) & (F.col(REPORT_KEY) <= lit_date(e)))


def backfill_l30d(spark: SparkSession, data_dir: str, first_run=EVERY_RUN, last_run=EVERY_RUN, store_dir: str | None = None) -> DataFrame:
    """Store trailing 30-day reports for every run date in the range; return them."""
    ts, emp = read_timesheets(spark, data_dir), read_employees(spark, data_dir)
    s, e = _range(ts, first_run, last_run)
    daily = DailyStore(store_dir or store.new_run_dir(spark, "backfill"))
    _store_reports(l30d_range(ts, emp, s, e), daily.l30d, s, e)
    stored = daily.read_l30d(spark)
    return stored.where((F.col(REPORT_KEY) >= lit_date(s)) & (F.col(REPORT_KEY) <= lit_date(e)))


_RUNS = """
runs AS (SELECT unnest(generate_series(min(date) + 1, max(date) + 1, INTERVAL 1 DAY))::DATE AS r FROM timesheets)"""

BACKFILL_MTD_SQL = f"""
WITH {FACT_DAILY}, {_RUNS.strip()},
w AS (SELECT runs.r, f.* FROM fact_daily f JOIN runs
      ON f.date >= date_trunc('month', runs.r - 1) AND f.date < runs.r WHERE f.branch_id IS NOT NULL),
h AS (SELECT r, branch_id, sum(ch) AS h FROM w GROUP BY ALL),
s AS (SELECT r, branch_id, sum(monthly_salary) AS salary
      FROM (SELECT DISTINCT r, employee_id, branch_id, monthly_salary FROM w) GROUP BY ALL)
SELECT year(r - 1) AS year, month(r - 1) AS month, branch_id, salary AS monthly_salary,
       h / 100.0 AS work_hours,
       CASE WHEN h > 0 AND salary IS NOT NULL THEN ((20000 * salary + h) // (2 * h)) / 100.0 END AS salary_per_hour,
       r AS last_update
FROM h JOIN s USING (r, branch_id)
"""

BACKFILL_L30D_SQL = f"""
WITH {FACT_DAILY}, {_RUNS.strip()},
w AS (SELECT runs.r, f.* FROM fact_daily f JOIN runs
      ON f.date >= runs.r - 30 AND f.date < runs.r WHERE f.branch_id IS NOT NULL),
h AS (SELECT r, branch_id, sum(ch) AS h FROM w GROUP BY ALL),
s AS (SELECT r, branch_id, sum(monthly_salary) AS salary
      FROM (SELECT DISTINCT r, employee_id, branch_id, monthly_salary FROM w) GROUP BY ALL)
SELECT r - 30 AS date_start, r - 1 AS date_end, branch_id, salary AS monthly_salary,
       h / 100.0 AS l30d_work_hours,
       CASE WHEN h > 0 AND salary IS NOT NULL THEN ((20000 * salary + h) // (2 * h)) / 100.0 END AS l30d_salary_per_hour,
       r AS last_update
FROM h JOIN s USING (r, branch_id)
"""


def cold_start_replay_mtd(spark: SparkSession, data_dir: str, first_run=EVERY_RUN, last_run=EVERY_RUN) -> DataFrame:
    """Month-to-date reports replayed from an empty history starting at S - 1."""
    ts, emp = read_timesheets(spark, data_dir), read_employees(spark, data_dir)
    s, e = _range(ts, first_run, last_run)
    return mtd_range(ts, emp, s, e, history_start=s - dt.timedelta(days=1))


def cold_start_replay_l30d(spark: SparkSession, data_dir: str, first_run=EVERY_RUN, last_run=EVERY_RUN) -> DataFrame:
    """Trailing 30-day reports replayed from an empty history starting at S - 1."""
    ts, emp = read_timesheets(spark, data_dir), read_employees(spark, data_dir)
    s, e = _range(ts, first_run, last_run)
    return l30d_range(ts, emp, s, e, history_start=s - dt.timedelta(days=1))


# Over the whole span the history starts at the first shift day, so a cold
# start gives the same rows as the backfill.
COLD_START_REPLAY_MTD_SQL = BACKFILL_MTD_SQL
COLD_START_REPLAY_L30D_SQL = BACKFILL_L30D_SQL


def l30d_vs_mtd(spark: SparkSession, data_dir: str, first_run=EVERY_RUN, last_run=EVERY_RUN) -> DataFrame:
    """Per run date and branch, the month-to-date and trailing 30-day rates side by side."""
    ts, emp = read_timesheets(spark, data_dir), read_employees(spark, data_dir)
    s, e = _range(ts, first_run, last_run)
    mtd = mtd_range(ts, emp, s, e).select(
        F.col("last_update").alias("run_date"),
        "branch_id",
        F.col("monthly_salary").alias("mtd_salary"),
        F.col("work_hours").alias("mtd_work_hours"),
        F.col("salary_per_hour").alias("mtd_salary_per_hour"),
    )
    l30d = l30d_range(ts, emp, s, e).select(
        F.col("last_update").alias("run_date"),
        "branch_id",
        F.col("monthly_salary").alias("l30d_salary"),
        "l30d_work_hours",
        "l30d_salary_per_hour",
    )
    return mtd.join(l30d, ["run_date", "branch_id"], "full_outer")


L30D_VS_MTD_SQL = f"""
WITH m AS ({BACKFILL_MTD_SQL}), l AS ({BACKFILL_L30D_SQL})
SELECT coalesce(m.last_update, l.last_update) AS run_date, coalesce(m.branch_id, l.branch_id) AS branch_id,
       m.monthly_salary AS mtd_salary, m.work_hours AS mtd_work_hours, m.salary_per_hour AS mtd_salary_per_hour,
       l.monthly_salary AS l30d_salary, l.l30d_work_hours, l.l30d_salary_per_hour
FROM m FULL OUTER JOIN l ON m.last_update = l.last_update AND m.branch_id = l.branch_id
"""


# ---------------------------------------------------------------------------
# Operator requests
# ---------------------------------------------------------------------------


def run_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and parsed bounds of every replay request."""
    return validate_requests(read_run_requests(spark, data_dir))


_BOUND = "regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')"


def _parse(c: str) -> str:
    parts = ", ".join(f"CAST(split_part({c}, '-', {i}) AS INT)" for i in (1, 2, 3))
    return (
        f"CASE WHEN coalesce({_BOUND.format(c=c)}, false) THEN "
        f"TRY_CAST(printf('%04d-%02d-%02d', {parts}) AS DATE) END"
    )


RUN_REQUEST_VALIDATION_SQL = f"""
WITH p AS (SELECT request_id, ds_start, ds_end,
                  {_parse('ds_start')} AS start_date, {_parse('ds_end')} AS end_date FROM run_requests),
c AS (SELECT *, CASE WHEN ds_start IS NULL OR ds_end IS NULL OR ds_start = '' OR ds_end = '' THEN 'missing'
                     WHEN start_date IS NULL OR end_date IS NULL THEN 'malformed'
                     WHEN end_date < start_date THEN 'reversed' ELSE 'ok' END AS status FROM p)
SELECT request_id, status, start_date, end_date,
       CASE WHEN status = 'ok' THEN end_date - start_date + 1 END AS run_dates
FROM c
"""


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run date asked for by every valid request."""
    return request_ops.date_spine(validate_requests(read_run_requests(spark, data_dir)))


DATE_SPINE_SQL = f"""
WITH v AS ({RUN_REQUEST_VALIDATION_SQL})
SELECT request_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS run_date
FROM v WHERE status = 'ok'
"""


def requested_backfill_mtd(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Serve every valid replay request with its month-to-date reports.

    All requests are validated first; rejected ones are stored with their
    status and served nothing.  The reports of the union of requested run
    dates are computed once by the set-based plan and joined to the spine
    (one row per requested day); the join strategy is left to the optimizer,
    which broadcasts the spine when its estimated size is small.
    """
    ts, emp = read_timesheets(spark, data_dir), read_employees(spark, data_dir)
    validated = validate_requests(read_run_requests(spark, data_dir))
    root = store_dir or store.new_run_dir(spark, "requests")
    store.publish(validated, f"{root}/run_requests_validated")
    validated = store.read_published(spark, f"{root}/run_requests_validated")
    bounds = validated.where("status = 'ok'").agg(F.min("start_date"), F.max("end_date")).first()
    spine = request_ops.date_spine(validated)
    # Months that nobody asked for are not read.  The list is bounded by the calendar.
    months = [r[0] for r in spine.select(F.trunc(F.date_sub("run_date", 1), "month")).distinct().collect()]
    if bounds[0] is None:
        empty = spark.createDataFrame([], schemas.MTD_REPORT)
        return spine.join(empty, spine.run_date == empty.last_update).select("request_id", *schemas.MTD_COLUMNS)
    asked = ts.where(F.trunc("date", "month").isin(months))
    rep = mtd_range(asked, emp, bounds[0], bounds[1])
    served = rep.join(spine, rep.last_update == spine.run_date)
    return served.select("request_id", *schemas.MTD_COLUMNS)


REQUESTED_BACKFILL_MTD_SQL = f"""
WITH spine AS ({DATE_SPINE_SQL}), {FACT_DAILY},
w AS (SELECT sp.run_date AS r, f.* FROM fact_daily f JOIN (SELECT DISTINCT run_date FROM spine) sp
      ON f.date >= date_trunc('month', sp.run_date - 1) AND f.date < sp.run_date WHERE f.branch_id IS NOT NULL),
h AS (SELECT r, branch_id, sum(ch) AS h FROM w GROUP BY ALL),
s AS (SELECT r, branch_id, sum(monthly_salary) AS salary
      FROM (SELECT DISTINCT r, employee_id, branch_id, monthly_salary FROM w) GROUP BY ALL),
rep AS (SELECT year(r - 1) AS year, month(r - 1) AS month, branch_id, salary AS monthly_salary,
       h / 100.0 AS work_hours,
       CASE WHEN h > 0 AND salary IS NOT NULL THEN ((20000 * salary + h) // (2 * h)) / 100.0 END AS salary_per_hour,
       r AS last_update FROM h JOIN s USING (r, branch_id))
SELECT spine.request_id, rep.* FROM rep JOIN spine ON rep.last_update = spine.run_date
"""

