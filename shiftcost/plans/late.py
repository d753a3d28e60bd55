"""Late data: find the run dates a late record makes stale, and repair them.

A record dated d that arrives after its day was processed changes the stored
facts of run date d+1 and every report whose window holds d: month to date up
to the day after the last day of d's month, trailing 30 days up to d+30.  The
repair rebuilds only those partitions, from the stored facts, as the daily
job would have.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost.functions.dates import lit_date
from shiftcost.operators import reports
from shiftcost.plans import backfill
from shiftcost.plans.daily import REPORT_KEY, RUN_KEY, DailyStore
from shiftcost.plans.params import shift_date_span
from shiftcost.sources import store
from shiftcost.sources.tables import read_employees, read_timesheets


def default_cutoff(ts: DataFrame) -> dt.datetime:
    """Midnight at the middle of the shift-date span."""
    return dt.datetime.combine(shift_date_span(ts).middle, dt.time(0, 0))


def affected_run_dates(ts: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Run dates made stale by records received after ``cutoff``.

    Late rows are first counted per shift date (a partial aggregate), so the
    expansion into affected run dates is bounded by days, not by rows.
    Columns: run_date, late_rows, earliest_date.
    """
    c = F.lit(str(cutoff)).cast("timestamp_ntz")
    c_day = F.to_date(c)
    late = ts.where((F.col("received_at") > c) & F.col("date").isNotNull() & (F.col("date") < c_day))
    per_day = late.groupBy("date").agg(F.count(F.lit(1)).alias("_n"))
    last = F.least(F.greatest(F.date_add("date", 30), F.date_add(F.last_day("date"), 1)), c_day)
    spread = per_day.select(
        "date", "_n", F.explode(F.sequence(F.date_add("date", 1), last)).alias("run_date")
    )
    return spread.groupBy("run_date").agg(
        F.sum("_n").cast("bigint").alias("late_rows"), F.min("date").alias("earliest_date")
    )


def late_rows_affected_run_dates(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Stale run dates for a processing cutoff (default: midnight mid-span)."""
    ts = read_timesheets(spark, data_dir)
    return affected_run_dates(ts, cutoff or default_cutoff(ts))


_CUTOFF = """
cut AS (SELECT CAST(min(date) + CAST((max(date) - min(date)) // 2 AS INT) AS TIMESTAMP) AS c FROM timesheets)"""

LATE_ROWS_AFFECTED_RUN_DATES_SQL = f"""
WITH {_CUTOFF.strip()},
late AS (SELECT t.date FROM timesheets t, cut
         WHERE t.received_at > cut.c AND t.date IS NOT NULL AND t.date < CAST(cut.c AS DATE)),
spread AS (
  SELECT l.date, unnest(generate_series(l.date + 1,
           least(greatest(l.date + 30, last_day(l.date) + 1), CAST(cut.c AS DATE)), INTERVAL 1 DAY))::DATE AS run_date
  FROM late l, cut)
SELECT run_date, count(*) AS late_rows, min(date) AS earliest_date FROM spread GROUP BY run_date
"""


def repair(spark: SparkSession, ts: DataFrame, emp: DataFrame, daily: DailyStore, cutoff: dt.datetime) -> list[dt.date]:
    """Repair a store built from records received up to ``cutoff``.

    Rebuilds the fact partitions of the days that received late records,
    then rewrites the month-to-date and trailing 30-day partitions of the
    affected run dates only, from the stored facts.  A branch that vanished
    from a run date disappears with the rewritten partition.  Returns the
    affected run dates.
    """
    affected_df = affected_run_dates(ts, cutoff)
    affected = sorted(r[0] for r in affected_df.select("run_date").collect())
    if not affected:
        return []
    late_days = sorted(
        r[0]
        for r in ts.where(
            (F.col("received_at") > F.lit(str(cutoff)).cast("timestamp_ntz"))
            & (F.col("date") < F.lit(str(cutoff.date())).cast("date"))
        )
        .select(F.date_add("date", 1).alias("r"))
        .distinct()
        .collect()
    )
    rows = backfill.fact_rows(ts, emp, late_days[0], late_days[-1]).where(
        F.col(RUN_KEY).isin([lit_date(d) for d in late_days])
    )
    store.replace_partitions(rows, daily.facts, RUN_KEY, late_days, spread_by=["timesheet_id"])
    history = daily.read_facts(spark)
    first, last = affected[0], affected[-1]
    wanted = F.col(REPORT_KEY).isin([lit_date(d) for d in affected])
    mtd = reports.mtd_reports(history, first, last).where(wanted)
    l30d = reports.l30d_reports(history, first, last).where(wanted)
    store.replace_partitions(mtd, daily.mtd, REPORT_KEY, affected)
    store.replace_partitions(l30d, daily.l30d, REPORT_KEY, affected)
    return affected


def late_data_repair(spark: SparkSession, data_dir: str, cutoff=None, store_dir: str | None = None) -> DataFrame:
    """Build the store as of ``cutoff``, repair it, return the repaired mtd rows.

    The store before the repair holds the facts and both reports of every
    run date up to the cutoff day, built from records received by then.
    """
    ts, emp = read_timesheets(spark, data_dir), read_employees(spark, data_dir)
    c = cutoff or default_cutoff(ts)
    daily = DailyStore(store_dir or store.new_run_dir(spark, "late-repair"))
    seen = ts.where(F.col("received_at") <= F.lit(str(c)).cast("timestamp_ntz"))
    span = shift_date_span(ts)
    first, last = span.first_run, c.date()
    backfill.store_facts(seen, emp, daily, first, last)
    history = daily.read_facts(spark)
    present_mtd = reports.mtd_reports(history, first, last)
    present_l30d = reports.l30d_reports(history, first, last)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    store.replace_partitions(present_mtd, daily.mtd, REPORT_KEY, days)
    store.replace_partitions(present_l30d, daily.l30d, REPORT_KEY, days)
    affected = repair(spark, ts, emp, daily, c)
    stored = daily.read_mtd(spark)
    return stored.where(F.col(REPORT_KEY).isin([lit_date(d) for d in affected]) if affected else F.lit(False))


LATE_DATA_REPAIR_SQL = f"""
WITH a AS ({LATE_ROWS_AFFECTED_RUN_DATES_SQL}),
m AS ({backfill.BACKFILL_MTD_SQL})
SELECT m.* FROM m WHERE m.last_update IN (SELECT run_date FROM a)
"""
