"""How the monthly cost of an hour came about, when it was final, and what may be published of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftcost.functions.dates import year_month
from shiftcost.functions.rounding import HOURS_TYPE, half_up_mean, salary_per_hour, seconds_to_hours
from shiftcost.operators import facts
from shiftcost.plans.refresh import employee_days
from shiftcost.plans.sql_common import ACCEPTED, FACT_FULL, FIRST_LINES, rate_sql
from shiftcost.sources import store
from shiftcost.sources.tables import read_employees, read_timesheets

FEWEST_PEOPLE = 5


# ---------------------------------------------------------------------------
# Revisions
# ---------------------------------------------------------------------------


def rate_revisions(ts: DataFrame, emp: DataFrame) -> DataFrame:
    """Every figure that a monthly branch rate has had, by the month's first day on which it was new.

    On the first day of each month the rates of all ended months are taken from
    the punches received before that day.  A row is returned where salary, hours
    or rate differ from a month earlier.

    No report is computed twice.  Punches are reduced per employee, date and
    report day.  A late punch changes its branch's hours on its date, and the
    hours imputed on that date in every branch, so these changes are added up
    over the report days.  An employee adds their salary on the report day that
    first knows of a shift.  The running sums see at most one row per branch,
    date and report day.
    """
    received = ts.where(F.col("received_at").isNotNull())
    newest = received.agg(F.add_months(F.trunc(F.max("received_at"), "month"), 1)).first()[0]
    month_end = F.add_months(F.trunc("date", "month"), 1)
    as_of = F.greatest(F.add_months(F.trunc("received_at", "month"), 1), month_end)
    dated = received.where(F.col("date").isNotNull()).withColumn("as_of", as_of).where(F.col("as_of") <= F.lit(newest))
    days = store.materialize(facts.known_days(facts.employee_day_sums(dated, "as_of"), emp), "received_days")

    def so_far(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
        upto = Window.partitionBy(*keys).orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.withColumns({name: F.sum(name).over(upto) for name in columns})

    per_date = days.groupBy("date", "as_of").agg(F.sum("complete_secs").alias("secs"), F.sum("complete_shifts").alias("n"))
    means = so_far(per_date, ["date"], ["secs", "n"]).select(
        "date", "as_of", seconds_to_hours(half_up_mean("secs", "n")).alias("mean")
    )
    in_branch = days.where(F.col("branch_id").isNotNull())
    received_in_branch = in_branch.groupBy("branch_id", "date", "as_of").agg(
        F.sum("complete_hours").alias("hours"),
        F.sum("complete_shifts").alias("complete"),
        F.sum(F.col("shifts") - F.col("complete_shifts")).alias("gaps"),
    )
    spans = received_in_branch.groupBy("branch_id", "date").agg(F.min("as_of").alias("since"))
    states = so_far(
        spans.join(means, "date").where("as_of >= since").join(received_in_branch, ["branch_id", "date", "as_of"], "left"),
        ["branch_id", "date"],
        ["hours", "complete", "gaps"],
    )
    imputed = F.col("gaps") * F.coalesce("mean", F.lit(0))
    known = (F.col("complete") > 0) | ((F.col("gaps") > 0) & F.col("mean").isNotNull())
    before = Window.partitionBy("branch_id", "date").orderBy("as_of")
    totals = states.select(
        "branch_id", "date", "as_of",
        (F.coalesce("hours", F.lit(0)) + imputed).cast("decimal(24,2)").alias("hours"),
        known.cast("long").alias("known"),
    )
    hour_changes = totals.select(
        "branch_id", F.trunc("date", "month").alias("month"), "as_of",
        *[(F.col(c) - F.coalesce(F.lag(c).over(before), F.lit(0))).alias(c) for c in ("hours", "known")],
        F.lit(None).cast("long").alias("salary"),
    )
    arrivals = in_branch.groupBy("branch_id", F.trunc("date", "month").alias("month"), "employee_id", "monthly_salary").agg(
        F.min("as_of").alias("as_of")
    )
    joined = arrivals.select(
        "branch_id", "month", "as_of", F.lit(None).cast("decimal(24,2)").alias("hours"), F.lit(0).cast("long").alias("known"),
        F.col("monthly_salary").cast("long").alias("salary"),
    )
    changes = hour_changes.union(joined).groupBy("branch_id", "month", "as_of").agg(
        *[F.sum(c).alias(c) for c in ("hours", "known", "salary")]
    )
    reports = so_far(changes, ["branch_id", "month"], ["hours", "known", "salary"]).select(
        "as_of", "month", "branch_id", "salary", F.when(F.col("known") > 0, F.col("hours")).cast(HOURS_TYPE).alias("work_hours")
    )
    history = Window.partitionBy("branch_id", "month").orderBy("as_of")
    figures = F.struct("salary", "work_hours")  # the rate follows from both
    revised = reports.withColumn("last", F.lag(figures).over(history)).where(~F.col("last").eqNullSafe(figures))
    return revised.select(
        "as_of",
        year_month("month").alias("year_month"),
        "branch_id",
        F.row_number().over(history).cast("long").alias("revision"),
        "salary",
        "work_hours",
        salary_per_hour("salary", "work_hours").alias("salary_per_hour"),
    )


def monthly_rate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late and corrected punches revised each month's branch rate, to tell when it is final."""
    return rate_revisions(read_timesheets(spark, data_dir), read_employees(spark, data_dir))


# Computes every report in full and compares neighbours.
MONTHLY_RATE_REVISIONS_SQL = f"""
WITH {ACCEPTED},
{FIRST_LINES},
report_days AS (SELECT unnest(generate_series(date_trunc('month', min(received_at)) + INTERVAL 1 MONTH,
                                       date_trunc('month', max(received_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH))::DATE AS as_of
         FROM timesheets),
kj AS (SELECT s.as_of, a.*, f.branch_id, f.monthly_salary
       FROM acc a JOIN first_line f USING (employee_id) JOIN report_days s ON a.received_at < s.as_of
       WHERE a.date < s.as_of),
means AS (SELECT as_of, date, (200 * sum(secs) + count(secs)) // (2 * count(secs)) AS mean_h
          FROM kj WHERE secs IS NOT NULL GROUP BY ALL),
f AS (SELECT kj.as_of, strftime(kj.date, '%Y-%m') AS year_month, kj.branch_id, kj.employee_id, kj.monthly_salary,
             (CASE WHEN kj.is_complete THEN 100 * kj.secs ELSE m.mean_h END + 1800) // 3600 AS ch
      FROM kj LEFT JOIN means m USING (as_of, date) WHERE kj.branch_id IS NOT NULL),
hrs AS (SELECT as_of, year_month, branch_id, sum(ch) AS h FROM f GROUP BY ALL),
pay AS (SELECT as_of, year_month, branch_id, sum(monthly_salary) AS salary
        FROM (SELECT DISTINCT as_of, year_month, employee_id, branch_id, monthly_salary FROM f) GROUP BY ALL),
r AS (SELECT *, {rate_sql('salary', 'h')} AS salary_per_hour FROM hrs JOIN pay USING (as_of, year_month, branch_id)),
d AS (SELECT r.* FROM r LEFT JOIN r p ON p.year_month = r.year_month AND p.branch_id = r.branch_id
                                     AND p.as_of = r.as_of - INTERVAL 1 MONTH
      WHERE p.as_of IS NULL OR p.salary IS DISTINCT FROM r.salary OR p.h IS DISTINCT FROM r.h)
SELECT as_of, year_month, branch_id, row_number() OVER (PARTITION BY year_month, branch_id ORDER BY as_of) AS revision,
       salary, h / 100.0 AS work_hours, salary_per_hour
FROM d
"""


# ---------------------------------------------------------------------------
# Staff of a month
# ---------------------------------------------------------------------------


def branch_staff(days: DataFrame) -> DataFrame:
    """Salary and hours per employee, branch and month, from rows per employee and day."""
    return days.where("branch_id IS NOT NULL AND date IS NOT NULL").groupBy(
        F.trunc("date", "month").alias("month"), "branch_id", "employee_id", F.col("monthly_salary").cast("long").alias("salary")
    ).agg(F.sum("work_hours").alias("hours"))


def publishable_rates(staff: DataFrame, fewest_people: int = FEWEST_PEOPLE) -> DataFrame:
    """Monthly rates that each rest on the pay of at least ``fewest_people``.

    Smaller branches of a month are merged.  If the group is still too small,
    the smallest other branch joins it, which is always enough; a month without
    such a branch leaves the group out.  The group's ``branch_id`` is null.
    """
    if fewest_people < 1:
        raise ValueError("fewest_people must be at least 1")
    branches = staff.groupBy("month", "branch_id").agg(
        F.countDistinct(F.when(F.col("salary").isNotNull(), F.col("employee_id"))).alias("people"),
        F.sum("salary").alias("salary"),
        F.sum("hours").alias("hours"),
    )
    small = F.col("people") < fewest_people
    month = Window.partitionBy("month")  # one row per branch
    ranked = branches.withColumns({
        "grouped": F.coalesce(F.sum(F.when(small, F.col("people"))).over(month), F.lit(fewest_people)),
        "place": F.row_number().over(Window.partitionBy("month", small).orderBy("people", "branch_id")),
    })
    merged = small | ((F.col("grouped") < fewest_people) & (F.col("place") == 1))
    groups = ranked.withColumn("shown_id", F.when(~merged, F.col("branch_id"))).groupBy("month", "shown_id").agg(
        F.count("*").alias("branches"), F.sum("people").alias("people"), F.sum("salary").alias("salary"), F.sum("hours").alias("hours")
    )
    return groups.where(F.col("people") >= fewest_people).select(
        year_month("month").alias("year_month"),
        F.col("shown_id").alias("branch_id"),
        "branches",
        "people",
        salary_per_hour("salary", "hours").alias("salary_per_hour"),
    )


def publishable_branch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly branch rates that can be shown without giving away single salaries."""
    return publishable_rates(branch_staff(employee_days(spark, data_dir)))


def rate_drivers(staff: DataFrame) -> DataFrame:
    """Splits the change of a branch's rate since the month before into staff and hours.

    Joiners and leavers count with their salary over the hours of the month
    before; the rest is due to the hours.  The three effects add up to
    ``rate_change``.  Months are left out where they or the month before have no hours.
    """
    mine = Window.partitionBy("branch_id", "employee_id").orderBy("month")  # one row per month
    pay = F.coalesce("salary", F.lit(0))
    stayed = F.lag("month").over(mine).eqNullSafe(F.add_months("month", -1))
    stays = F.lead("month").over(mine).eqNullSafe(F.add_months("month", 1))
    moves = staff.select(
        "month", "branch_id", "hours", pay.alias("pay"),
        F.when(stayed, 0).otherwise(pay).alias("joined"), F.when(stays, 0).otherwise(pay).alias("leaving"),
    )
    months = moves.groupBy("month", "branch_id").agg(
        *[F.sum(c).cast("double").alias(c) for c in ("hours", "pay", "joined", "leaving")]
    )
    branch = Window.partitionBy("branch_id").orderBy("month")
    pairs = months.withColumn("past", F.lag(F.struct("month", "hours", "pay", "leaving")).over(branch)).where(
        (F.col("past.month") == F.add_months("month", -1)) & (F.col("hours") > 0) & (F.col("past.hours") > 0)
    )
    rate, hours_before = F.col("pay") / F.col("hours"), F.col("past.hours")
    return pairs.select(
        year_month("month").alias("year_month"),
        "branch_id",
        (rate - F.col("past.pay") / hours_before).alias("rate_change"),
        (F.col("joined") / hours_before).alias("joined_effect"),
        (F.lit(0.0) - F.col("past.leaving") / hours_before).alias("left_effect"),
        (rate - F.col("pay") / hours_before).alias("hours_effect"),
    )


def rate_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why a branch's cost per hour changed: staff who joined, staff who left, or hours worked."""
    return rate_drivers(branch_staff(employee_days(spark, data_dir)))


RATE_CHANGE_DRIVERS_SQL = f"""
WITH {FACT_FULL},
f AS (SELECT date_trunc('month', date)::DATE AS m, * FROM fact_full WHERE date IS NOT NULL AND branch_id IS NOT NULL),
s AS (SELECT DISTINCT m, branch_id, employee_id, coalesce(monthly_salary, 0) AS pay FROM f),
h AS (SELECT m, branch_id, sum(ch) / 100.0 AS h FROM f GROUP BY ALL HAVING sum(ch) > 0),
p AS (SELECT m, branch_id, sum(pay) AS p FROM s GROUP BY ALL),
came AS (SELECT m, branch_id, sum(pay) AS j FROM s WHERE NOT EXISTS (
           SELECT 1 FROM s o WHERE o.branch_id = s.branch_id AND o.employee_id = s.employee_id AND o.m = s.m - INTERVAL 1 MONTH)
         GROUP BY ALL),
went AS (SELECT (m + INTERVAL 1 MONTH)::DATE AS m, branch_id, sum(pay) AS l FROM s WHERE NOT EXISTS (
           SELECT 1 FROM s o WHERE o.branch_id = s.branch_id AND o.employee_id = s.employee_id AND o.m = s.m + INTERVAL 1 MONTH)
         GROUP BY ALL)
SELECT strftime(h.m, '%Y-%m') AS year_month, h.branch_id, p.p / h.h - q.p / g.h AS rate_change,
       coalesce(j, 0) / g.h AS joined_effect, -coalesce(l, 0) / g.h AS left_effect, p.p / h.h - p.p / g.h AS hours_effect
FROM h JOIN p USING (m, branch_id)
JOIN h g ON g.branch_id = h.branch_id AND g.m = h.m - INTERVAL 1 MONTH
JOIN p q ON q.branch_id = h.branch_id AND q.m = g.m
LEFT JOIN came ON came.m = h.m AND came.branch_id = h.branch_id
LEFT JOIN went ON went.m = h.m AND went.branch_id = h.branch_id
"""
