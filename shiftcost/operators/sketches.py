"""Approximate distinct counts that are exact for small groups.

A theta sketch keeps the smallest hashes of a group's values.  Up to its nominal
size it holds them all, so the count is exact; beyond, the relative error is
about one percent.  Sketches merge map-side, so one pass over the rows serves
groups of every size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcost.sources import store

LOG_SIZE = 14


def approx_distinct_by(
    df: DataFrame, keys: list[str], value: str, alias: str, log_size: int = LOG_SIZE, extra_aggs: list | None = None
) -> DataFrame:
    """Per ``keys``: distinct count of ``value``, exact up to about ``2 ** log_size`` values."""
    sketch = F.theta_sketch_agg(value, log_size)
    return df.groupBy(*keys).agg(F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias(alias), *(extra_aggs or []))


def staff_summaries(days: DataFrame) -> DataFrame:
    """One ``staff`` summary per branch and date, of bounded size however many people worked."""
    return days.groupBy("branch_id", "date").agg(F.theta_sketch_agg("employee_id", LOG_SIZE).alias("staff"))


def staff_overlap(summaries: DataFrame, period: Column) -> DataFrame:
    """Estimated staff in both, and in at least one, of any two periods of a branch (``period_a`` before ``period_b``)."""
    periods = store.materialize(
        summaries.groupBy("branch_id", period.alias("period")).agg(F.theta_union_agg("staff", LOG_SIZE).alias("staff")), "period_staff"
    )
    a, b = (periods.select("branch_id", F.col("period").alias(f"period_{x}"), F.col("staff").alias(f"staff_{x}")) for x in "ab")
    pairs = a.join(b, "branch_id").where("period_a < period_b")  # bounded by the calendar
    either = F.theta_sketch_estimate(F.theta_union("staff_a", "staff_b", LOG_SIZE))
    both = F.theta_sketch_estimate(F.theta_intersection("staff_a", "staff_b"))
    return pairs.select(
        "branch_id", "period_a", "period_b", F.least(both, either).cast("bigint").alias("approx_both"), either.cast("bigint").alias("approx_either")
    )
