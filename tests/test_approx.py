"""Approximate dashboards against exact brute-force counts and ranks."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from shiftcost.operators.sketches import approx_distinct_by


def _within(approx: int, exact: int) -> bool:
    return approx == exact if exact < 100 else abs(approx - exact) <= 0.05 * exact


def test_large_groups_use_the_sketch(spark):
    # Made-up keys: one large group of 5,000 distinct values and one small one.
    df = spark.range(0, 20000).select(
        F.when(F.col("id") < 19990, F.lit("big")).otherwise(F.lit("small")).alias("g"),
        (F.col("id") % 5000).alias("v"),
    )
    got = {r.g: r.n for r in approx_distinct_by(df, ["g"], "v", "n").collect()}
    assert got["small"] == 10 and abs(got["big"] - 5000) <= 250
