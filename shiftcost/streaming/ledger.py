"""Streams that correct results already given out.

Both keep sums per employee and day instead of single shifts, in logs keyed by
batch, and recompute only the days or months that a batch touches.  A batch
replayed after a stop replaces its own entries, so nothing is lost or counted
twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftcost import schemas
from shiftcost.operators import facts, register
from shiftcost.plans.sql_common import FACT_DAILY
from shiftcost.sources import store
from shiftcost.sources.tables import read_employees
from shiftcost.streaming import sinks, totals
from shiftcost.streaming.jobs import CLOSE_AFTER_DAYS, latest_emission, run_foreach, timesheet_stream

# ---------------------------------------------------------------------------
# Late records of closed days
# ---------------------------------------------------------------------------

_HOURS = T.DecimalType(14, 2)
_BOOKED = T.StructType(
    [
        T.StructField("branch_id", T.LongType()),
        T.StructField("closed_shifts", T.LongType()),
        T.StructField("closed_hours", _HOURS),
        T.StructField("final_shifts", T.LongType()),
        T.StructField("final_hours", _HOURS),
        T.StructField("date", T.DateType()),
    ]
)


def _adjustment_totals(spark: SparkSession, lines: DataFrame) -> totals.Totals:
    """On-time and late sums per date and branch, and of everyone per date (no branch), which give the means."""

    def reduce(sums: DataFrame) -> DataFrame:
        keys = [totals.MONTH.name, "date", "late"]
        branches = sums.join(lines, "employee_id").where("branch_id IS NOT NULL")
        return facts.merge_day_sums(branches, *keys, "branch_id").unionByName(facts.merge_day_sums(sums, *keys), allowMissingColumns=True)

    return totals.Totals(spark, "adjustment-totals", reduce)


def _branch_hours(days: DataFrame, name: str) -> DataFrame:
    """Rows and hours of the daily facts per date and branch."""
    means = facts.day_means(days.where("branch_id IS NULL"))
    filled = facts.fill_days(facts.merge_day_sums(days.where("branch_id IS NOT NULL"), "date", "branch_id"), means)
    return filled.select("date", "branch_id", F.col("shifts").alias(f"{name}_shifts"), F.col("work_hours").cast(_HOURS).alias(f"{name}_hours"))


def closed_day_adjustments_stream(spark: SparkSession, landing_dir: str, employees_dir: str, out_dir: str, max_files: int = 1) -> DataFrame:
    """Posts late records as adjustments: per closed date and branch, hours as closed and as known by now.

    Only days with late records can differ, and a batch books anew only those
    of them that it brings records for.  A late record also moves the mean of
    its day, and with it the hours of other shifts that miss a punch.
    """
    lines = store.materialize(register.all_lines(read_employees(spark, employees_dir)), "register_lines")
    day_totals = _adjustment_totals(spark, lines)
    sums_dir, booked_dir = os.path.join(out_dir, "day_sums"), os.path.join(out_dir, "adjustments")
    sums_schema = T.StructType([*schemas.EMPLOYEE_DAY_SUMS.fields, T.StructField("late", T.BooleanType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("date IS NOT NULL")
        late = F.col("received_at") >= F.date_add("date", CLOSE_AFTER_DAYS).cast("timestamp_ntz")
        sums = facts.employee_day_sums(rows.where(~late)).withColumn("late", F.lit(False))
        sums = sums.union(facts.employee_day_sums(rows.where(late)).withColumn("late", F.lit(True)))
        sums = sums.withColumn("year_month", F.date_format("date", "yyyy-MM"))
        sinks.write_batch(sums, sums_dir, batch_id, ["year_month"])

        log = sinks.read_batches(spark, sums_dir, sums_schema, [totals.MONTH])
        own = log.where(F.col(sinks.BATCH_KEY) == batch_id).groupBy("year_month", "date").agg(F.lit(1)).collect()  # bounded by the calendar
        months, dates = ({r[c] for r in own} for c in ("year_month", "date"))
        touched = day_totals.add(log, batch_id, months).where(F.col("date").isin(dates))
        days = store.materialize(touched, "touched_days")
        revised = F.broadcast(days.where("late").select("date").distinct())
        closed, final = _branch_hours(days.where("NOT late"), "closed"), _branch_hours(days, "final")
        booked = final.join(revised, "date", "left_semi").join(closed, ["date", "branch_id"], "left")
        sinks.write_batch(booked.withColumn("closed_shifts", F.coalesce("closed_shifts", F.lit(0))).select(_BOOKED.names), booked_dir, batch_id)

    run_foreach(timesheet_stream(spark, landing_dir, max_files), handle, out_dir, "closed_day_adjustments")
    booked = latest_emission(sinks.read_batches(spark, booked_dir, _BOOKED), "date")
    zero = F.lit(0).cast("decimal(14,2)")
    change = (F.coalesce("final_hours", zero) - F.coalesce("closed_hours", zero)).cast("decimal(14,2)")
    differs = (F.col("closed_shifts") != F.col("final_shifts")) | ~F.col("closed_hours").eqNullSafe(F.col("final_hours"))
    return booked.where(differs).select(
        "date", "branch_id", "closed_shifts", "final_shifts", "closed_hours", "final_hours", change.alias("hours_adjustment")
    )


_TOTALS = "SELECT date, branch_id, count(*) AS n, sum(ch) AS h FROM fact_daily WHERE branch_id IS NOT NULL GROUP BY ALL"
_ON_TIME = "FROM (SELECT * FROM timesheets WHERE received_at < date + INTERVAL 2 DAY) t"

STREAM_CLOSED_DAY_ADJUSTMENTS_SQL = f"""
WITH final AS (WITH {FACT_DAILY} {_TOTALS}),
closed AS (WITH {FACT_DAILY.replace("FROM timesheets t", _ON_TIME)} {_TOTALS})
SELECT date, branch_id, coalesce(c.n, 0) AS closed_shifts, f.n AS final_shifts,
       c.h / 100.0 AS closed_hours, f.h / 100.0 AS final_hours, (coalesce(f.h, 0) - coalesce(c.h, 0)) / 100.0 AS hours_adjustment
FROM final f LEFT JOIN closed c USING (date, branch_id)
WHERE (c.n IS DISTINCT FROM f.n OR c.h IS DISTINCT FROM f.h)
  AND date + INTERVAL 2 DAY <= (SELECT max(received_at) FROM timesheets)
"""


# ---------------------------------------------------------------------------
# Monthly report from a change feed
# ---------------------------------------------------------------------------

#: A change to a shift: its new values as of ``received_at``, or its deletion.
CHANGES = T.StructType([*schemas.TIMESHEETS_RAW.fields, T.StructField("deleted", T.BooleanType())])
_ORDER = ["received_at", "deleted", "checkout", "checkin", "employee_id", "date"]
_REPORT_KEY = ["year_month", "branch_id"]
_VALUES = ["salary", "work_hours", "salary_per_hour"]


def _signed_sums(shifts: DataFrame, sign: int) -> DataFrame:
    """Sums per employee and day of a version of shifts, to be added or taken back."""
    sums = facts.employee_day_sums(shifts.where("NOT deleted AND date IS NOT NULL"))
    return sums.select("employee_id", "date", *((sign * F.col(f.name)).cast(f.dataType).alias(f.name) for f in sums.schema.fields[2:]))


def rate_from_changes_stream(spark: SparkSession, landing_dir: str, employees_dir: str, out_dir: str, max_files: int = 1) -> DataFrame:
    """Keeps the monthly branch rate right while shifts are inserted, corrected and deleted.

    A change takes back what the shift's earlier version added to its day and
    adds what the new one does.  Months with such days are computed anew from
    totals per branch and day; report rows are written only where they changed,
    and branches left without shifts lose theirs.
    """
    rate_totals = totals.monthly_rate_totals(spark, read_employees(spark, employees_dir))
    shifts_dir, sums_dir = os.path.join(out_dir, "shift_versions"), os.path.join(out_dir, "signed_sums")

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = sinks.read_batches(spark, shifts_dir, CHANGES).where(F.col(sinks.BATCH_KEY) < batch_id)
        known = known.join(batch.select("timesheet_id").distinct(), "timesheet_id", "left_semi").select(*CHANGES.names, F.lit(True).alias("known"))
        version = F.struct(*_ORDER)  # its largest value is the last change, however often and in which order changes are delivered
        both = known.unionByName(batch.select(*CHANGES.names, F.lit(False).alias("known"))).groupBy("timesheet_id").agg(
            F.max(version).alias("new"), F.max(F.when(F.col("known"), version)).alias("old")
        )
        changed = store.materialize(both.where("NOT new <=> old"), "changed_shifts")
        new, old = changed.select("timesheet_id", "new.*"), changed.where("old IS NOT NULL").select("timesheet_id", "old.*")
        sinks.write_batch(new.select(CHANGES.names), shifts_dir, batch_id)
        signed = _signed_sums(new, 1).union(_signed_sums(old, -1)).withColumn("year_month", F.date_format("date", "yyyy-MM"))
        sinks.write_batch(signed, sums_dir, batch_id, ["year_month"])

        log = sinks.read_batches(spark, sums_dir, schemas.EMPLOYEE_DAY_SUMS, [totals.MONTH])
        months = {r[0] for r in log.where(F.col(sinks.BATCH_KEY) == batch_id).select("year_month").distinct().collect()}
        report = totals.monthly_rate(rate_totals.add(log, batch_id, months))
        stored = read_rate_from_changes(spark, out_dir, before=batch_id).where(F.col("year_month").isin(months))
        sinks.write_batch(_revisions(report, stored), _report_dir(out_dir), batch_id)

    changes = spark.readStream.schema(CHANGES).option("maxFilesPerTrigger", max_files).parquet(landing_dir)
    run_foreach(changes, handle, out_dir, "rate_from_changes")
    return read_rate_from_changes(spark, out_dir)


def _revisions(report: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows to write: those that are new or differ, and keys to remove (``gone``)."""
    a = report.select(*_REPORT_KEY, F.struct(*_VALUES).alias("new"))
    b = stored.select(*_REPORT_KEY, F.struct(*_VALUES).alias("old"))
    both = a.join(b, _REPORT_KEY, "full_outer").where(~F.col("new").eqNullSafe(F.col("old")))
    return both.select(*_REPORT_KEY, "new.*", F.col("new").isNull().alias("gone"))


def _report_dir(out_dir: str) -> str:
    return os.path.join(out_dir, "monthly_rate_revisions")


def read_rate_from_changes(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The stored report: the last revision of every row, as of now or before a batch."""
    log = sinks.read_batches(spark, _report_dir(out_dir), T.StructType([*schemas.MONTHLY_RATE.fields, T.StructField("gone", T.BooleanType())]))
    if before is not None:
        log = log.where(F.col(sinks.BATCH_KEY) < before)
    last = log.groupBy(*_REPORT_KEY).agg(F.max_by(F.struct(*_VALUES, "gone"), sinks.BATCH_KEY).alias("v"))
    return last.where("NOT v.gone").select(*_REPORT_KEY, *(F.col(f"v.{c}").alias(c) for c in _VALUES))
