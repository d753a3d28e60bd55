"""What each day of work costs, and working time that was counted twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftcost.functions.dates import year_month
from shiftcost.operators import facts, validation
from shiftcost.plans.refresh import employee_days
from shiftcost.plans.sql_common import ACCEPTED, FACT_FULL
from shiftcost.sources.tables import read_timesheets

DAY_SECS = 86_400


def daily_labour_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labour cost per day and branch; over a month it adds up to the branch's payroll.

    An employee's monthly salary is spread over the hours they worked in the
    month, or evenly over their shifts when those hours are 0.
    """
    days = employee_days(spark, data_dir).where(F.col("branch_id").isNotNull())
    month = Window.partitionBy("employee_id", F.trunc("date", "month"))  # at most one row per day of the month
    hours = F.coalesce("work_hours", F.lit(0)).cast("double")
    total = F.sum(hours).over(month)
    share = F.when(total > 0, hours / total).otherwise(F.col("shifts") / F.sum("shifts").over(month))
    costs = days.withColumn("cost", F.col("monthly_salary") * share).groupBy("date", "branch_id").agg(
        F.sum("work_hours").cast("decimal(14,2)").alias("work_hours"), F.sum("cost").alias("labour_cost")
    )
    worked = F.col("work_hours").cast("double")
    return costs.withColumn("cost_per_hour", F.when(worked > 0, F.col("labour_cost") / worked))


DAILY_LABOUR_COST_SQL = f"""
WITH {FACT_FULL},
f AS (SELECT date_trunc('month', date) AS m, * FROM fact_full WHERE date IS NOT NULL AND branch_id IS NOT NULL),
t AS (SELECT m, employee_id, sum(coalesce(ch, 0)) AS h, count(*) AS n FROM f GROUP BY ALL),
p AS (SELECT f.date, f.branch_id, f.ch,
             f.monthly_salary * CASE WHEN t.h > 0 THEN coalesce(f.ch, 0) / t.h ELSE 1.0 / t.n END AS part
      FROM f JOIN t USING (m, employee_id))
SELECT date, branch_id, sum(ch) / 100.0 AS work_hours, sum(part) AS labour_cost,
       CASE WHEN sum(ch) > 0 THEN sum(part) / (sum(ch) / 100.0) END AS cost_per_hour
FROM p GROUP BY ALL
"""


def double_counted_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee and month, seconds that lie in more than one of their shifts.

    Shifts are cut at midnight and reduced to one row per employee, day and
    second of start.  The search for overlaps then sees at most 86,400 rows a
    day for a badge, however many workers share it.
    """
    shifts = facts.complete_seconds(validation.accepted(read_timesheets(spark, data_dir)))
    shifts = shifts.where("date IS NOT NULL AND employee_id IS NOT NULL AND _secs > 0")
    end = F.col("checkin_secs") + F.col("_secs")

    def piece(offset: int, start, stop):
        return F.struct(F.date_add("date", offset).alias("day"), start.alias("start"), stop.alias("stop"))

    today = piece(0, F.col("checkin_secs"), F.least(end, F.lit(DAY_SECS)))
    tomorrow = piece(1, F.lit(0), end - DAY_SECS)
    pieces = shifts.select("employee_id", F.inline(F.when(end > DAY_SECS, F.array(today, tomorrow)).otherwise(F.array(today))))
    starts = pieces.groupBy("employee_id", "day", "start").agg(
        F.max("stop").alias("stop"), F.sum(F.col("stop") - F.col("start")).alias("worked")
    )
    earlier = Window.partitionBy("employee_id", "day").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered_to = F.greatest("start", F.max("stop").over(earlier))  # greatest() skips the first row's null
    new = starts.withColumn("covered", F.greatest(F.col("stop") - covered_to, F.lit(0)))
    months = new.groupBy(year_month("day").alias("year_month"), "employee_id").agg(
        F.sum("worked").alias("worked_secs"), F.sum("covered").alias("covered_secs")
    )
    return months.withColumn("double_secs", F.col("worked_secs") - F.col("covered_secs")).where("double_secs > 0")


DOUBLE_COUNTED_HOURS_SQL = f"""
WITH {ACCEPTED},
s AS (SELECT employee_id, date, in_s AS a, in_s + secs AS b FROM acc
      WHERE secs > 0 AND date IS NOT NULL AND employee_id IS NOT NULL),
d AS (SELECT employee_id, date AS day, a, least(b, 86400) AS b FROM s
      UNION ALL SELECT employee_id, date + 1, 0, b - 86400 FROM s WHERE b > 86400),
m AS (SELECT strftime(day, '%Y-%m') AS year_month, employee_id,
             86400 * (day - DATE '2000-01-01') + a AS a, 86400 * (day - DATE '2000-01-01') + b AS b FROM d),
w AS (SELECT *, max(b) OVER (PARTITION BY year_month, employee_id ORDER BY a, b
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM m),
g AS (SELECT year_month, employee_id, sum(b - a) AS worked_secs,
             sum(greatest(0, b - greatest(a, coalesce(seen, a)))) AS covered_secs FROM w GROUP BY ALL)
SELECT *, worked_secs - covered_secs AS double_secs FROM g WHERE worked_secs > covered_secs
"""
