"""Days from which a branch's shifts are longer or shorter for good.

Durations are first reduced to one row per branch and day (count, sum and sum
of squares), so what is searched per branch is bounded by the calendar.  The
search is exact: among all ways to split a branch's days into stretches it
finds the one with the least squared deviation from the stretches' means, where
every further stretch has to pay for itself.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_DAYS = 28
#: A change day costs this factor times ln(shifts) times the variance of all durations.
PENALTY = 3.0


def best_stretches(days: list[date], n: list[int], total: list[int], squares: list[int], least_days: int = LEAST_DAYS) -> list[int]:
    """Places in ``days`` at which the best stretches begin, without the first; ties go to fewer, then to earlier ones."""
    centre = sum(total) // sum(n)  # keeps the sums small, and exact
    sums = np.array([0, *np.cumsum([t - centre * k for t, k in zip(total, n)], dtype=object)], float)
    powers = np.array([0, *np.cumsum([s - 2 * centre * t + centre * centre * k for s, t, k in zip(squares, total, n)], dtype=object)], float)
    counts = np.array([0, *np.cumsum(n)], float)
    at = np.array([d.toordinal() for d in days] + [days[-1].toordinal() + 1])

    def deviation(first: np.ndarray, end: int) -> np.ndarray:
        return powers[end] - powers[first] - (sums[end] - sums[first]) ** 2 / (counts[end] - counts[first])

    whole = float(deviation(np.array([0]), len(days))[0])
    price = PENALTY * math.log(counts[-1]) * whole / counts[-1]
    best: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}  # by where a stretch begins: cost of all before it, and the beginnings so far
    for end in range(1, len(days) + 1):
        firsts = np.array([k for k in best if at[end] - at[k] >= least_days or (k == 0 and end == len(days))], int)
        if not len(firsts):
            continue
        costs = deviation(firsts, end) + [best[k][0] for k in firsts]
        ties = firsts[costs <= costs.min() + 1e-9 * (whole + 1)]
        ways = [(best[k][1] + ((end,) if end < len(days) else ())) for k in ties]
        way = min(ways, key=lambda w: (len(w), w))
        best[end] = (float(costs.min()) + (price if end < len(days) else 0.0), way)
    return list(best[len(days)][1])


def _search(branch: pd.DataFrame) -> pd.DataFrame:
    branch = branch.sort_values("date")
    days = list(branch["date"])
    n, total, squares = ([int(x) for x in branch[c]] for c in ("n", "total", "squares"))
    begins = best_stretches(days, n, total, squares)
    bounds = [0, *begins, len(days)]
    means = [sum(total[a:b]) / sum(n[a:b]) for a, b in zip(bounds, bounds[1:])]
    return pd.DataFrame(
        {
            "branch_id": branch["branch_id"].iloc[0],
            "change_date": pd.Series([days[k] for k in begins], dtype=object),
            "mean_secs_before": means[:-1],
            "mean_secs_after": means[1:],
        }
    )


def length_change_days(shifts: DataFrame) -> DataFrame:
    """Change days from ``branch_id``, ``date`` and ``secs`` (whole seconds) of shifts; a row for each.

    Rows with a null are ignored.
    """
    secs = F.col("secs").cast("decimal(38,0)")
    days = shifts.where("branch_id IS NOT NULL AND date IS NOT NULL AND secs IS NOT NULL").groupBy("branch_id", "date").agg(
        F.count("*").alias("n"), F.sum("secs").cast("bigint").alias("total"), F.sum(secs * secs).cast("decimal(38,0)").alias("squares")
    )
    return days.groupBy("branch_id").applyInPandas(
        _search, "branch_id bigint, change_date date, mean_secs_before double, mean_secs_after double"
    )
