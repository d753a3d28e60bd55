"""Small totals of the sums that a stream has logged, so that a batch need not read them all again.

A stream that revises months logs sums per employee and day, which are nearly
as many as the punches.  Records come late, so a batch touches most months, and
computing these anew from the log would take longer with every batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftcost.operators import facts, reports
from shiftcost.sources import store
from shiftcost.streaming import sinks

MONTH = T.StructField("year_month", T.StringType())


class Totals:
    """What ``reduce`` makes of a log, added up batch by batch for one run of a stream.

    The log has the columns ``batch_id`` and ``year_month``; ``reduce`` keeps
    ``year_month``, and its rows for parts of the log can be added up.  A month's
    earlier batches are read when a run first touches it.  So a run needs nothing
    of the totals of earlier runs, which may have had another register.
    """

    def __init__(self, spark: SparkSession, name: str, reduce: Callable[[DataFrame], DataFrame]):
        self.spark, self.reduce = spark, reduce
        self.folder = store.new_run_dir(spark, name)
        self.months: set[str] = set()

    def add(self, log: DataFrame, batch_id: int, months: set[str]) -> DataFrame:
        """Add a batch, which has rows in ``months``; return the totals of these months."""
        batch, month = F.col(sinks.BATCH_KEY), F.col(MONTH.name)
        earlier = (batch < batch_id) & month.isin(months - self.months)
        added = self.reduce(log.where((batch == batch_id) | earlier).drop(sinks.BATCH_KEY))
        sinks.write_batch(added, self.folder, batch_id)
        self.months |= months
        return sinks.read_batches(self.spark, self.folder, added.schema).where(month.isin(months)).drop(sinks.BATCH_KEY)


def monthly_rate_totals(spark: SparkSession, emp: DataFrame) -> Totals:
    """Totals for :func:`monthly_rate`: known employees' sums per branch and day, and their shifts per month."""
    pay = store.materialize(facts.first_pay(emp), "first_lines")

    def reduce(sums: DataFrame) -> DataFrame:
        known = sums.join(pay, "employee_id")
        days = facts.merge_day_sums(known, MONTH.name, "date", "branch_id")
        staff = known.groupBy(MONTH.name, "branch_id", "employee_id", "monthly_salary").agg(F.sum("shifts").alias("shifts"), F.min("date").alias("date"))
        return days.unionByName(staff, allowMissingColumns=True)

    return Totals(spark, "monthly-rate-totals", reduce)


def monthly_rate(totals: DataFrame) -> DataFrame:
    """:func:`shiftcost.operators.reports.monthly_branch_rate` from the totals of whole months.

    Shifts can have been taken back: days and employees without any left don't count.
    """
    days = facts.merge_day_sums(totals.where("employee_id IS NULL"), "date", "branch_id").where("shifts > 0")
    worked = F.col("complete_shifts") > 0
    hours = facts.fill_days(days.withColumns({c: F.when(worked, F.col(c)) for c in ("complete_secs", "complete_hours")}))
    staff = totals.where("employee_id IS NOT NULL").groupBy(MONTH.name, "branch_id", "employee_id", "monthly_salary")
    staff = staff.agg(F.sum("shifts").alias("shifts"), F.min("date").alias("date")).where("shifts > 0")
    columns = ["date", "branch_id", "employee_id", "monthly_salary", "work_hours"]
    rows = hours.select("date", "branch_id", "work_hours").unionByName(staff.drop(MONTH.name, "shifts"), allowMissingColumns=True)
    return reports.monthly_branch_rate(rows.select(columns))
