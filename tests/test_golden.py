"""Hand-computed golden case for both jobs: ten shifts, eight register lines.

Covers an ordinary shift, an overnight shift at month end, a duplicated
register key (the daily job fans out, the full refresh takes the first line),
an unknown employee, a missing punch whose mean differs between the jobs, a
rounding tie (29,250 s is 8.13 h), a mean that includes a zero-length shift,
a day without any complete shift and a null branch.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shiftcost import schemas
from shiftcost.operators import facts, reports

D = dt.date
TS = dt.datetime(2020, 3, 1, 1, 0)

EMPLOYEES = [
    (1, 10, 6000000, D(2019, 1, 1), None, 1),
    (2, 10, 6000000, D(2019, 1, 1), None, 2),
    (3, 20, 9000000, D(2019, 1, 1), None, 3),
    (3, 20, 12000000, D(2019, 1, 1), None, 9),
    (4, 30, 5000000, D(2019, 1, 1), None, 4),
    (5, 40, 7000000, D(2019, 1, 1), None, 5),
    (6, 10, 8000000, D(2019, 1, 1), None, 6),
    (7, None, 4000000, D(2019, 1, 1), None, 7),
]

TIMESHEETS = [
    (1, 1, D(2020, 1, 31), "09:00:00", "17:00:00", TS),
    (2, 2, D(2020, 1, 31), "22:00:00", "04:00:00", TS),
    (3, 3, D(2020, 1, 31), "08:00:00", "18:00:00", TS),
    (4, 99, D(2020, 1, 31), "09:00:00", "11:00:00", TS),
    (5, 1, D(2020, 1, 31), "09:00:00", None, TS),
    (6, 1, D(2020, 2, 1), "09:00:00", "17:07:30", TS),
    (7, 2, D(2020, 2, 1), None, "17:00:00", TS),
    (8, 5, D(2020, 2, 1), "09:00:00", "09:00:00", TS),
    (9, 4, D(2020, 2, 2), None, None, TS),
    (10, 7, D(2020, 2, 3), "09:00:00", "10:00:00", TS),
]


@pytest.fixture(scope="module")
def golden(spark):
    emp = spark.createDataFrame(EMPLOYEES, schemas.EMPLOYEES_RAW)
    ts = spark.createDataFrame(TIMESHEETS, schemas.TIMESHEETS_RAW)
    return ts, emp


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_full_refresh_fact_hours(golden):
    fact = facts.timesheet_fact_full(*golden)
    hours = {r.timesheet_id: r.work_hours for r in fact.collect()}
    assert 4 not in hours
    assert hours[5] == Decimal("8.00") and hours[6] == Decimal("8.13") and hours[7] == Decimal("4.06")
    assert hours[8] == Decimal("0.00") and hours[9] is None


def test_monthly_branch_rate(golden):
    rep = reports.monthly_branch_rate(facts.timesheet_fact_full(*golden))
    assert _rows(rep, ["year_month", "branch_id", "salary", "work_hours", "salary_per_hour"]) == [
        ("2020-01", 10, 12000000, Decimal("22.00"), Decimal("545454.55")),
        ("2020-01", 20, 9000000, Decimal("10.00"), Decimal("900000.00")),
        ("2020-02", 10, 12000000, Decimal("12.19"), Decimal("984413.45")),
        ("2020-02", 30, 5000000, None, None),
        ("2020-02", 40, 7000000, Decimal("0.00"), None),
    ]


def test_daily_fact_fans_out_and_keeps_unknown(golden):
    fact = facts.daily_fact(*golden, D(2020, 2, 1))
    rows = _rows(fact, ["timesheet_id", "branch_id", "monthly_salary", "work_hours"])
    assert (3, 20, 9000000, Decimal("10.00")) in rows and (3, 20, 12000000, Decimal("10.00")) in rows
    assert (4, None, None, Decimal("2.00")) in rows
    assert (5, 10, 6000000, Decimal("6.50")) in rows


MTD = ["branch_id", "monthly_salary", "work_hours", "salary_per_hour"]


def test_mtd_reports(golden):
    hist = facts.daily_fact_rows(*golden)
    assert _rows(reports.mtd_report(hist, D(2020, 2, 1)), MTD) == [
        (10, 12000000, Decimal("20.50"), Decimal("585365.85")),
        (20, 21000000, Decimal("20.00"), Decimal("1050000.00")),
    ]
    assert _rows(reports.mtd_report(hist, D(2020, 2, 3)), MTD) == [
        (10, 12000000, Decimal("12.19"), Decimal("984413.45")),
        (30, 5000000, None, None),
        (40, 7000000, Decimal("0.00"), None),
    ]


L30 = ["branch_id", "monthly_salary", "l30d_work_hours", "l30d_salary_per_hour"]


def test_l30d_window_edges(golden):
    hist = facts.daily_fact_rows(*golden)
    on_3rd = _rows(reports.l30d_report(hist, D(2020, 2, 3)), L30)
    assert on_3rd == [
        (10, 12000000, Decimal("32.69"), Decimal("367084.74")),
        (20, 21000000, Decimal("20.00"), Decimal("1050000.00")),
        (30, 5000000, None, None),
        (40, 7000000, Decimal("0.00"), None),
    ]
    assert _rows(reports.l30d_report(hist, D(2020, 3, 1)), L30) == on_3rd
    on_2nd = _rows(reports.l30d_report(hist, D(2020, 3, 2)), L30)
    assert [r[0] for r in on_2nd] == [10, 30, 40] and on_2nd[0][2] == Decimal("12.19")


def test_set_based_reports_equal_daily_reports(golden):
    hist = facts.daily_fact_rows(*golden)
    first, last = D(2020, 1, 31), D(2020, 2, 5)
    many_mtd = reports.mtd_reports(hist, first, last)
    many_l30 = reports.l30d_reports(hist, first, last)
    day = first
    while day <= last:
        one = _rows(reports.mtd_report(hist, day), MTD)
        assert _rows(many_mtd.where(f"last_update = '{day}'"), MTD) == one, day
        one = _rows(reports.l30d_report(hist, day), L30)
        assert _rows(many_l30.where(f"last_update = '{day}'"), L30) == one, day
        day += dt.timedelta(days=1)


def test_reports_on_day_sums_equal_reports_on_shifts(golden):
    ts, emp = golden
    sums = facts.employee_day_sums(ts)
    cols = schemas.MONTHLY_RATE_COLUMNS
    assert _rows(reports.monthly_branch_rate(facts.full_refresh_days(sums, emp)), cols) == _rows(
        reports.monthly_branch_rate(facts.timesheet_fact_full(ts, emp)), cols
    )
    shifts, days = facts.daily_fact_rows(ts, emp), facts.daily_job_days(sums, emp)
    for day in (D(2020, 2, 1), D(2020, 2, 3)):
        assert _rows(reports.mtd_report(days, day), MTD) == _rows(reports.mtd_report(shifts, day), MTD)
        assert _rows(reports.l30d_report(days, day), L30) == _rows(reports.l30d_report(shifts, day), L30)
    again = facts.merge_day_sums(facts.employee_day_sums(ts.where("timesheet_id < 5")).union(facts.employee_day_sums(ts.where("timesheet_id >= 5"))))
    assert sorted(again.collect(), key=repr) == sorted(sums.collect(), key=repr)
