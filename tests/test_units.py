"""Operators on small hand-built rows: requests, late rows, register, versions."""

from __future__ import annotations

import datetime as dt

from shiftcost import schemas
from shiftcost.operators import register
from shiftcost.operators.requests import date_spine, validate_requests
from shiftcost.plans.late import affected_run_dates

D = dt.date
T = dt.datetime


def test_request_validation_classes(spark):
    # Made-up operator requests covering every way a bound can be wrong.
    rows = [
        (1, "2024-01-05", "2024-01-07", T(2024, 1, 1), "ops"),
        (2, "2024-1-5", "2024-1-5", T(2024, 1, 1), "ops"),
        (3, None, "2024-01-07", T(2024, 1, 1), "ops"),
        (4, "", "2024-01-07", T(2024, 1, 1), "ops"),
        (5, " 2024-01-05", "2024-01-07", T(2024, 1, 1), "ops"),
        (6, "2024/01/05", "2024-01-07", T(2024, 1, 1), "ops"),
        (7, "20240105", "2024-01-07", T(2024, 1, 1), "ops"),
        (8, "2024-02-30", "2024-03-07", T(2024, 1, 1), "ops"),
        (9, "2024-01-07", "2024-01-05", T(2024, 1, 1), "ops"),
        (10, "2024-02-28", "2024-03-01", T(2024, 1, 1), "ops"),
    ]
    req = spark.createDataFrame(rows, schemas.RUN_REQUESTS_RAW)
    got = {r.request_id: (r.status, r.run_dates) for r in validate_requests(req).collect()}
    assert got == {
        1: ("ok", 3), 2: ("ok", 1), 3: ("missing", None), 4: ("missing", None), 5: ("malformed", None),
        6: ("malformed", None), 7: ("malformed", None), 8: ("malformed", None), 9: ("reversed", None),
        10: ("ok", 3),
    }
    spine = date_spine(validate_requests(req)).where("request_id = 10").orderBy("run_date").collect()
    assert [r.run_date for r in spine] == [D(2024, 2, 28), D(2024, 2, 29), D(2024, 3, 1)]


def test_late_rows_reach_month_end_or_thirty_days(spark):
    cutoff = T(2024, 4, 15)
    rows = [
        (1, 7, D(2024, 1, 31), "09:00:00", "17:00:00", T(2024, 4, 20)),
        (2, 7, D(2024, 3, 1), "09:00:00", "17:00:00", T(2024, 4, 20)),
        (3, 7, D(2024, 4, 10), "09:00:00", "17:00:00", T(2024, 4, 20)),
        (4, 7, D(2024, 3, 1), "09:00:00", "17:00:00", T(2024, 4, 1)),
        (5, 7, None, "09:00:00", "17:00:00", T(2024, 4, 20)),
        (6, 7, D(2024, 4, 16), "09:00:00", "17:00:00", T(2024, 4, 20)),
    ]
    ts = spark.createDataFrame(rows, schemas.TIMESHEETS_RAW)
    got = {r.run_date: (r.late_rows, r.earliest_date) for r in affected_run_dates(ts, cutoff).collect()}
    jan = {D(2024, 2, 1) + dt.timedelta(days=i) for i in range(30)}  # Feb 1 .. Mar 1
    mar = {D(2024, 3, 2) + dt.timedelta(days=i) for i in range(31)}  # Mar 2 .. Apr 1
    apr = {D(2024, 4, 11) + dt.timedelta(days=i) for i in range(5)}  # Apr 11 .. Apr 15 (cutoff day)
    assert set(got) == jan | mar | apr
    assert got[D(2024, 3, 1)] == (1, D(2024, 1, 31))
    assert got[D(2024, 3, 2)] == (1, D(2024, 3, 1))
    assert got[D(2024, 4, 15)] == (1, D(2024, 4, 10))


REGISTER = [
    (1, 10, 100, D(2020, 1, 1), None, 3),
    (1, 20, 150, D(2020, 1, 1), None, 7),
    (2, None, None, None, D(2019, 1, 1), 1),
    (1, 10, 100, D(2020, 1, 1), None, 5),
]


def test_first_and_latest_lines(spark):
    emp = spark.createDataFrame(REGISTER, schemas.EMPLOYEES_RAW)
    first = {r.employee_id: (r.branch_id, r.line_no) for r in register.first_lines(emp).collect()}
    latest = {r.employee_id: (r.branch_id, r.line_no, r.versions) for r in register.latest_lines(emp).collect()}
    assert first == {1: (10, 3), 2: (None, 1)}
    assert latest == {1: (20, 7, 3), 2: (None, 1, 1)}
    changes = [(r.from_line, r.to_line) for r in register.salary_changes(emp).collect()]
    assert changes == [(5, 7)]
    issues = sorted((r.line_no, r.issue) for r in register.employee_field_anomalies(emp).collect())
    assert issues == [(1, "null_branch"), (1, "null_join_date"), (1, "null_salary")]


def test_register_upsert_ignores_order_and_repeats(spark):
    emp = spark.createDataFrame(REGISTER, schemas.EMPLOYEES_RAW)
    newer, older = emp.where("line_no >= 5"), emp.where("line_no < 5")
    a = register.merge_register_lines(register.merge_register_lines(None, newer), older)
    b = register.merge_register_lines(register.merge_register_lines(a, newer), older)
    assert sorted(register.latest_lines(a).collect()) == sorted(register.latest_lines(b).collect())
    assert b.count() == 4


def test_csv_sources_round_trip(spark, sf0001):
    import os
    import tempfile

    from pyspark.sql import functions as F

    from shiftcost.sources.tables import read_employees, read_employees_csv, read_timesheets

    folder = tempfile.mkdtemp(prefix="shiftcost-csv-src-")
    ts = read_timesheets(spark, sf0001)
    emp = read_employees(spark, sf0001)
    keep_spaces = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    ts.write.options(**keep_spaces).csv(os.path.join(folder, "timesheets.csv"))
    emp.write.option("header", True).csv(os.path.join(folder, "employees.csv"))
    back_ts = read_timesheets(spark, folder, fmt="csv")
    back_emp = read_employees(spark, folder, fmt="csv")
    assert back_ts.schema == ts.schema
    # In the export convention an empty field is null, quoted or not.
    blank_as_null = ts.withColumns(
        {c: F.when(F.col(c) != "", F.col(c)) for c in ("checkin", "checkout")}
    )
    assert sorted(back_ts.collect(), key=repr) == sorted(blank_as_null.collect(), key=repr)
    assert sorted(back_emp.collect(), key=repr) == sorted(emp.collect(), key=repr)
    legacy = emp.drop("line_no")
    legacy.write.option("header", True).csv(os.path.join(folder, "legacy.csv"))
    five = read_employees_csv(spark, os.path.join(folder, "legacy.csv"))
    assert five.columns == emp.columns and five.select("line_no").distinct().count() == emp.count()
    assert five.count() == emp.count()
