"""Floating-point replay against Python's and pandas' own arithmetic."""

from __future__ import annotations

import csv
import datetime as dt
import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shiftcost.functions import floats
from shiftcost.operators import validation
from shiftcost.plans import legacy
from shiftcost.sources.tables import read_employees, read_timesheets


def test_hours_round_like_single_python_floats(spark):
    rng = random.Random(3)
    secs = [float(s) for s in range(86400)] + [round(rng.uniform(0, 86399), 2) for _ in range(40_000)]
    rows = spark.createDataFrame(pd.DataFrame({"secs": secs}))
    got = rows.select("secs", floats.round_exact(F.col("secs") / 3600.0).alias("h"), floats.float_text(floats.round_exact(F.col("secs") / 3600.0)).alias("t"))
    wrong = [r for r in got.toPandas().itertuples() if r.h != round(r.secs / 3600, 2) or r.t != repr(r.h)]
    assert not wrong, wrong[:5]


def test_columns_round_and_add_up_like_numpy(spark):
    rng = random.Random(5)
    values = [rng.uniform(0, 90_000) for _ in range(20_000)] + [1.115, 0.285, 2.675, 1.005]
    rows = spark.createDataFrame(pd.DataFrame({"x": values}))
    assert [r[0] for r in rows.select(floats.round_scaled(F.col("x"))).collect()] == np.round(np.array(values), 2).tolist()
    hours = [round(rng.uniform(0, 24), 2) for _ in range(9_999)]
    frame = pd.DataFrame({"k": np.arange(9_999) % 40, "h": hours})
    got = spark.createDataFrame(frame).groupBy("k").agg(floats.exact_sum(F.col("h")).alias("h")).toPandas().set_index("k")["h"].sort_index()
    assert got.tolist() == frame.groupby("k")["h"].apply(math.fsum).tolist()
    texts = [12345678.0, 1674.3999999999999, float("inf"), float("nan"), None, 0.0, 10500000.5]
    shown = spark.createDataFrame([(t,) for t in texts], "x double").select(floats.float_text(F.col("x"))).collect()
    assert [r[0] for r in shown] == ["12345678.0", "1674.3999999999999", "inf", None, None, "0.0", "10500000.5"]


def _pandas_files(ts: pd.DataFrame, emp: pd.DataFrame, run: dt.date) -> dict[str, list[str]]:
    """The three files by plain pandas."""
    last = run - dt.timedelta(days=1)
    ts = ts[pd.notna(ts["date"]) & (ts["date"] <= last)]
    whole = ts["checkin"].notna() & ts["checkout"].notna()
    clock = [pd.to_timedelta(ts[c]).dt.total_seconds() for c in ("checkin", "checkout")]
    ts = ts.assign(work_duration_secs=((clock[1] - clock[0]) % 86400).where(whole))
    means = {day: round(rows["work_duration_secs"].mean(), 2) for day, rows in ts.groupby("date")}
    ts["work_duration_secs"] = ts["work_duration_secs"].fillna(ts["date"].map(means))
    ts["work_hours"] = [round(float(s) / 3600, 2) for s in ts["work_duration_secs"]]
    ts["date"] = pd.to_datetime(ts["date"])
    ts["year"], ts["month"] = ts["date"].dt.year, ts["date"].dt.month
    pay = emp.rename(columns={"employe_id": "employee_id", "salary": "monthly_salary"})[["employee_id", "branch_id", "monthly_salary"]]
    order = ["timesheet_id", "employee_id", "branch_id", "monthly_salary", "date", "year", "month", "checkin", "checkout", "work_duration_secs", "work_hours"]
    join = lambda rows: rows.merge(pay, on="employee_id", how="left")[order]
    history, today = join(ts), join(ts[ts["date"] == pd.Timestamp(last)])

    def report(first: dt.date, names: tuple[str, str], lead: dict) -> pd.DataFrame:
        rows = history[history["date"] >= pd.Timestamp(first)]
        salaries = rows[["employee_id", "branch_id", "monthly_salary"]].drop_duplicates().groupby("branch_id")["monthly_salary"].sum()
        out = pd.DataFrame({"monthly_salary": salaries, names[0]: rows.groupby("branch_id")["work_hours"].sum()}).reset_index()
        out[names[1]] = round(out["monthly_salary"] / out[names[0]], 2)
        out["last_update"] = pd.Timestamp(run)
        return out.assign(**lead)[[*lead, "branch_id", "monthly_salary", *names, "last_update"]]

    thirty = run - dt.timedelta(days=30)
    frames = {
        "FACT_TIMESHEETS": today,
        "FACT_HOURLY_SALARY_MONTH_TO_DATE": report(last.replace(day=1), ("work_hours", "salary_per_hour"), {"year": last.year, "month": last.month}),
        "FACT_HOURLY_SALARY_LAST30D": report(thirty, ("l30d_work_hours", "l30d_salary_per_hour"), {"date_start": pd.Timestamp(thirty), "date_end": pd.Timestamp(last)}),
    }
    return {f"{k}_{run:%Y%m%d}.csv": v.to_csv(index=False, quoting=csv.QUOTE_NONNUMERIC).splitlines() for k, v in frames.items()}


def test_files_equal_those_of_pandas(spark, sf0001):
    ts, emp = read_timesheets(spark, sf0001), read_employees(spark, sf0001)
    rows = validation.load_timesheets_typed(ts).select("timesheet_id", "employee_id", "date", "checkin", "checkout")
    for run in (dt.date(2023, 10, 18), dt.date(2024, 3, 1)):
        want = _pandas_files(rows.toPandas(), emp.toPandas(), run)
        rows_of = legacy.legacy_files(ts, emp, run).collect()
        assert {r["file"] for r in rows_of} == want.keys()
        for name, lines in want.items():
            assert [r["line"] for r in rows_of if r["file"] == name and r["is_header"]] == lines[:1]
            got = sorted(r["line"] for r in rows_of if r["file"] == name and not r["is_header"])
            assert len(got) == len(lines) - 1
            for a, b in zip(got, sorted(lines[1:])):
                assert all(x == y or _last_place(x, y) for x, y in zip(a.split(","), b.split(","), strict=True)), (a, b)


def _last_place(a: str, b: str) -> bool:
    """Sums of hours depend in the last place on the order of the rows."""
    return abs(float(a) - float(b)) <= 2 * math.ulp(float(b))
