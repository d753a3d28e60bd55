"""Staffing plans, likely owners and change days against plain Python on small rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import statistics

import pytest
from shiftcost.operators import change_points, owners

DAY = dt.datetime(2024, 1, 1)
SPANS = "timesheet_id long, employee_id long, starts_at timestamp_ntz, ends_at timestamp_ntz"


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        off = [k for k in range(len(a)) if a[k] != b[k]]
        return len(off) == 1 or len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]]
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_likely_owners_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    known = sorted({rng.randint(1, 3_000) for _ in range(250)} | {7, 70, 110})
    used = [rng.randint(1, 3_500) for _ in range(900)] + [11, 101, None]
    emp = spark.createDataFrame([(k, 1, 1, None, None, n) for n, k in enumerate(known + known[:20])],
                                "employe_id long, branch_id long, salary long, join_date date, resign_date date, line_no long")
    got = {r[0]: tuple(r[1:]) for r in owners.likely_owners(spark.createDataFrame([(u,) for u in used], "employee_id long"), emp).collect()}
    want = {}
    for u in {u for u in used if u is not None} - set(known):
        near = [k for k in known if _near(str(u), str(k))]
        want[u] = (used.count(u), len(near), near[0] if len(near) == 1 else None)
    assert got == want


def _cheapest(days: list[dt.date], values: list[list[int]], least: int) -> tuple[int, ...]:
    flat = [v for day in values for v in day]
    spread = statistics.pvariance(flat)
    best = None
    for k in range(5):
        for cut in itertools.combinations(range(1, len(days)), k):
            bounds = [0, *cut, len(days)]
            ends = [*(days[c] for c in bounds[:-1]), days[-1] + dt.timedelta(days=1)]
            if k and any((b - a).days < least for a, b in zip(ends, ends[1:])):
                continue
            parts = [[v for day in values[a:b] for v in day] for a, b in zip(bounds, bounds[1:])]
            cost = sum(statistics.pvariance(p) * len(p) for p in parts) + 3 * math.log(len(flat)) * spread * k
            if best is None or (round(cost, 3), k, cut) < best:
                best = (round(cost, 3), k, cut)
    return best[2]


@pytest.mark.parametrize("seed", range(8))
def test_change_days_are_the_cheapest_of_all(seed):
    rng = random.Random(seed)
    days = sorted({dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(200)) for _ in range(24)})
    level = 28_000
    values = []
    for k in range(len(days)):
        level += rng.choice([0] * 6 + [3_600, -3_600])
        values.append([int(rng.gauss(level, 900)) for _ in range(rng.randint(1, 5))])
    sums = [(len(v), sum(v), sum(x * x for x in v)) for v in values]
    assert tuple(change_points.best_stretches(days, *map(list, zip(*sums)))) == _cheapest(days, values, 28)


def test_equal_durations_never_change(spark):
    rows = [(b, dt.date(2024, 1, 1) + dt.timedelta(days=k), 28_800) for b in (1, 2) for k in range(0, 90, b)] + [(3, dt.date(2024, 1, 1), 5), (None, None, None)]
    assert change_points.length_change_days(spark.createDataFrame(rows, "branch_id long, date date, secs long")).count() == 0
