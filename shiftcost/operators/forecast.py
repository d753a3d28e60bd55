"""Forecast of each branch's daily hours.

Hours follow the weekday, the branch's size and the end of the month, when more
is worked.  The model learns the month-end effect from all branches together,
takes it out of the history, and averages each branch's remaining hours per
weekday over the last ``WEEKS`` weeks.  Everything it keeps is a row per branch
and weekday, and a row per calendar day at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcost.functions.dates import lit_date

DAYS_AHEAD = 28
WEEKS = 13
#: Days before the end of a month that have an effect of their own.
LAST_DAYS = 3


def _days_left(day: str) -> Column:
    """Days to the end of the month, as far as they matter."""
    return F.least(F.datediff(F.last_day(day), day), F.lit(LAST_DAYS))


def month_end_effect(days: DataFrame) -> DataFrame:
    """``days_left`` and ``effect``: total hours of such days, relative to usual days of the same weekdays."""
    totals = days.groupBy("date").agg(F.sum("work_hours").cast("double").alias("total"))
    usual = totals.groupBy(F.weekday("date").alias("weekday")).agg(F.expr("percentile(total, 0.5)").alias("usual"))
    rated = totals.withColumn("weekday", F.weekday("date")).join(F.broadcast(usual), "weekday")  # seven rows
    effect = F.try_divide(F.sum("total"), F.sum("usual"))
    return rated.groupBy(_days_left("date").alias("days_left")).agg(F.when(effect > 0, effect).otherwise(1.0).alias("effect"))


def forecast_hours(days: DataFrame, cutoff, days_ahead: int = DAYS_AHEAD, weeks: int = WEEKS) -> DataFrame:
    """``predicted_hours`` of every branch for the days after ``cutoff``.

    ``days`` has ``date``, ``branch_id`` and ``work_hours``; rows after the
    cutoff are not read.  A day without a row, or with null hours, counts as 0.
    """
    end = lit_date(cutoff)
    past = days.where(F.col("date") <= end)
    effects = F.broadcast(month_end_effect(past))  # at most LAST_DAYS + 1 rows
    first = past.agg(F.greatest(F.min("date"), F.date_sub(end, 7 * weeks - 1)).alias("first"))
    learned_days = first.select(F.explode(F.sequence("first", end)).alias("date")).groupBy(F.weekday("date").alias("weekday")).agg(F.count("*").alias("n"))
    recent = past.where(F.col("date") > F.date_sub(end, 7 * weeks)).withColumn("days_left", _days_left("date")).join(effects, "days_left", "left")
    usual = recent.groupBy("branch_id", F.weekday("date").alias("weekday")).agg(
        F.sum(F.col("work_hours").cast("double") / F.coalesce("effect", F.lit(1.0))).alias("hours")
    )
    ahead = F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, days_ahead))).alias("date")
    targets = past.select("branch_id").distinct().select("branch_id", ahead)
    targets = targets.withColumns({"weekday": F.weekday("date"), "days_left": _days_left("date")})
    found = targets.join(usual, ["branch_id", "weekday"], "left").join(F.broadcast(learned_days), "weekday", "left").join(effects, "days_left", "left")
    hours = F.coalesce(F.col("hours") / F.col("n"), F.lit(0.0)) * F.coalesce("effect", F.lit(1.0))
    return found.select("branch_id", "date", hours.alias("predicted_hours"))


def last_weeks_mean(days: DataFrame, cutoff, days_ahead: int = DAYS_AHEAD) -> DataFrame:
    """The baseline: a branch's mean hours over the four latest dates of the same weekday."""
    end = lit_date(cutoff)
    recent = days.where(F.col("date").between(F.date_sub(end, 27), end))
    usual = recent.groupBy("branch_id", F.weekday("date").alias("weekday")).agg((F.sum("work_hours").cast("double") / 4).alias("hours"))
    ahead = F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, days_ahead))).alias("date")
    targets = days.where(F.col("date") <= end).select("branch_id").distinct().select("branch_id", ahead).withColumn("weekday", F.weekday("date"))
    return targets.join(usual, ["branch_id", "weekday"], "left").select("branch_id", "date", F.coalesce("hours", F.lit(0.0)).alias("predicted_hours"))
