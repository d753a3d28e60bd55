"""Revisions, publishable rates and drivers of the monthly branch rate."""

from __future__ import annotations

import collections
import decimal

import pytest

from compare import assert_same
from shiftcost.plans import rates, refresh

STAFF = "month string, branch_id long, employee_id long, salary long, hours long"


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (rates.monthly_rate_revisions, rates.MONTHLY_RATE_REVISIONS_SQL),
    (rates.rate_change_drivers, rates.RATE_CHANGE_DRIVERS_SQL),
])
def test_matches_sql(spark, request, folder, job, sql):
    data = request.getfixturevalue(folder)
    assert_same(job(spark, data), data, sql)


def test_latest_revisions_are_the_monthly_report(spark, sf0001):
    latest, revised = {}, 0
    for row in sorted(rates.monthly_rate_revisions(spark, sf0001).collect()):
        revised += row["revision"] > 1
        latest[row["year_month"], row["branch_id"]] = tuple(row[4:])
    last_month = max(month for month, _ in latest)
    report = refresh.monthly_branch_rate(spark, sf0001).where(f"year_month <= '{last_month}'").collect()
    assert latest == {(r["year_month"], r["branch_id"]): tuple(r[2:]) for r in report}
    assert revised


def test_effects_add_up(spark, sf0001):
    for row in rates.rate_change_drivers(spark, sf0001).collect():
        assert row["joined_effect"] + row["left_effect"] + row["hours_effect"] == pytest.approx(row["rate_change"], abs=1e-9)


def merged_by_hand(staff: list, fewest: int) -> set:
    """The rule for merging branches, step by step."""
    months, found = collections.defaultdict(lambda: collections.defaultdict(list)), set()
    for row in staff:
        months[row["month"]][row["branch_id"]].append(row)
    for month, branches in months.items():
        people = {b: sum(r["salary"] is not None for r in rows) for b, rows in branches.items()}
        group = [b for b in people if people[b] < fewest]
        rest = sorted((b for b in people if b not in group), key=lambda b: (people[b], b))
        while group and rest and sum(people[b] for b in group) < fewest:
            group.append(rest.pop(0))
        shown = [(b, [b]) for b in rest]
        if group and sum(people[b] for b in group) >= fewest:
            shown.append((None, group))
        for name, members in shown:
            rows = [r for b in members for r in branches[b]]
            hours = sum(r["hours"] or 0 for r in rows)
            rate = hours and (decimal.Decimal(sum(r["salary"] or 0 for r in rows)) / hours).quantize(decimal.Decimal("0.01"), "ROUND_HALF_UP")
            found.add((f"{month:%Y-%m}", name, len(members), sum(people[b] for b in members), rate or None))
    return found


@pytest.mark.parametrize("fewest", [1, 5, 25, 10_000])
def test_publishable_rates_follow_the_rule(spark, sf0001, fewest):
    staff = rates.branch_staff(refresh.employee_days(spark, sf0001))
    assert {tuple(r) for r in rates.publishable_rates(staff, fewest).collect()} == merged_by_hand(staff.collect(), fewest)


def test_small_branches_are_merged_or_left_out(spark):
    rows = []
    sizes = {("2024-01-01", 1): 2, ("2024-01-01", 2): 1, ("2024-01-01", 3): 6, ("2024-01-01", 4): 6,
             ("2024-02-01", 1): 3, ("2024-03-01", 1): 3, ("2024-03-01", 2): 4, ("2024-03-01", 3): 9}
    for (day, branch), people in sizes.items():
        rows += [(day, branch, 100 * branch + k, 1_000, 10) for k in range(people)]
    rows.append(("2024-03-01", 4, 999, None, None))  # nobody with a known salary
    staff = spark.createDataFrame(rows, STAFF).selectExpr(
        "CAST(month AS date) AS month", "branch_id", "employee_id", "salary", "CAST(hours AS decimal(14,2)) AS hours")
    got = {tuple(r)[:4] for r in rates.publishable_rates(staff).collect()}
    assert got == {("2024-01", None, 3, 9), ("2024-01", 4, 1, 6), ("2024-03", None, 3, 7), ("2024-03", 3, 1, 9)}
    assert rates.publishable_rates(staff.limit(0)).count() == 0
    with pytest.raises(ValueError):
        rates.publishable_rates(staff, 0)
