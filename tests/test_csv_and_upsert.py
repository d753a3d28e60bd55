"""Jobs on CSV exports, and the stored current table under repeated and late batches."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from shiftcost.plans import daily, refresh
from shiftcost.sources.tables import import_csv_exports, read_employees_csv

# Invented exports: badge 3 is on two lines, and its first one counts in the full refresh.
EMPLOYEES = '''"employe_id","branch_id","salary","join_date","resign_date"
3,20,9000,2019-01-01,
1,10,6000,2019-01-01,2020-12-14
3,20,12000,2019-01-01,
'''
TIMESHEETS = '''"timesheet_id","employee_id","date","checkin","checkout"
1,1,2020-01-31,"09:00:00","17:00:00"
2,3,2020-01-31,"08:00:00","18:00:00"
3,3,2020-01-31,"08:00:00",
'''


def test_jobs_run_from_csv_exports(spark, tmp_path):
    employees, timesheets, data = (str(tmp_path / name) for name in ("employees.csv", "timesheets.csv", "data"))
    for path, content in ((employees, EMPLOYEES), (timesheets, TIMESHEETS)):
        with open(path, "w") as out:
            out.write(content)
    import_csv_exports(spark, employees, timesheets, data)
    got = [tuple(r) for r in refresh.full_refresh(spark, data).collect()]
    assert got == [
        ("2020-01", 10, 6000, Decimal("8.00"), Decimal("750.00")),
        ("2020-01", 20, 9000, Decimal("19.00"), Decimal("473.68")),
    ]
    assert daily.daily_fact(spark, data).count() == 5  # both lines of badge 3 for each of its shifts


def test_line_order_survives_file_splits(spark, tmp_path):
    path = str(tmp_path / "long.csv")
    with open(path, "w") as out:
        out.write(EMPLOYEES.splitlines()[0] + "\n" + "".join(f"{k},1,{k},2019-01-01,\n" for k in range(5000)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        rows = read_employees_csv(spark, path)
        assert rows.rdd.getNumPartitions() > 1
        ordered = sorted((r.line_no, r.employe_id) for r in rows.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [k for _, k in ordered] == list(range(5000)) and len({n for n, _ in ordered}) == 5000
