"""The stored daily job: reruns, empty days, cold start, exports and resume."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.plans import backfill, daily
from shiftcost.sources import store
from shiftcost.sources.tables import read_employees, read_timesheets

RUN = dt.date(2024, 1, 5)
EMPTY_RUN = dt.date(2023, 12, 26)  # processes 2023-12-25, a day without shifts


@pytest.fixture()
def store_dir(spark):
    return store.new_run_dir(spark, "test-daily")


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return read_timesheets(spark, sf0001), read_employees(spark, sf0001)


def _snapshot(spark, s: daily.DailyStore):
    return (
        sorted(s.read_facts(spark).collect()),
        sorted(s.read_mtd(spark).collect()),
        sorted(s.read_l30d(spark).collect()),
    )


def test_cold_start_then_rerun_is_idempotent(spark, inputs, store_dir):
    ts, emp = inputs
    s = daily.DailyStore(store_dir)
    assert s.read_facts(spark).count() == 0
    first = daily.run_day(spark, ts, emp, s, RUN)
    once = _snapshot(spark, s)
    second = daily.run_day(spark, ts, emp, s, RUN)
    assert _snapshot(spark, s) == once
    assert sorted(first.collect()) == sorted(second.collect())


def test_reports_read_stored_history_equal_direct_reports(spark, sf0001, inputs, store_dir):
    ts, emp = inputs
    s = daily.DailyStore(store_dir)
    backfill.store_facts(ts, emp, s, RUN - dt.timedelta(days=31), RUN - dt.timedelta(days=1))
    daily.run_day(spark, ts, emp, s, RUN)
    stored = s.read_mtd(spark).where(F.col("last_update") == F.lit(str(RUN)).cast("date"))
    direct = daily.daily_mtd_report(spark, sf0001, RUN)
    assert sorted(stored.collect()) == sorted(direct.select(stored.columns).collect())


def test_empty_day_exports_header_only(spark, inputs, store_dir):
    ts, emp = inputs
    s = daily.DailyStore(store_dir)
    backfill.store_facts(ts, emp, s, EMPTY_RUN - dt.timedelta(days=25), EMPTY_RUN - dt.timedelta(days=1))
    counts = {r.table_name: r.rows_written for r in daily.run_day(spark, ts, emp, s, EMPTY_RUN).collect()}
    assert counts[daily.FACT_TABLE] == 0
    path = s.export_path(daily.FACT_TABLE, EMPTY_RUN).removeprefix("file:")
    lines = [ln for f in sorted(glob.glob(os.path.join(path, "*.csv"))) for ln in open(f, encoding="utf-8")]
    assert lines == [",".join(f'"{c}"' for c in schemas.FACT_DAILY_COLUMNS) + "\n"]
    assert counts[daily.MTD_TABLE] > 0


def test_export_quotes_text_and_dates_only(spark, sf0001):
    lines = daily.export_daily_csv(spark, sf0001, RUN).collect()
    header = [ln.line for ln in lines if ln.is_header]
    body = [ln.line for ln in lines if not ln.is_header]
    assert len(header) == 1 and body
    for row in csv.reader(io.StringIO("\n".join(body))):
        assert len(row) == 11
    sample = body[0].split(",")
    assert sample[0].isdigit() and sample[4].startswith('"') and sample[4].endswith('"')
    assert "." in sample[-1] and len(sample[-1].split(".")[1]) == 2


def test_rerun_clears_a_day_that_became_empty(spark, inputs, store_dir):
    ts, emp = inputs
    s = daily.DailyStore(store_dir)
    backfill.store_facts(ts, emp, s, RUN, RUN)
    assert s.read_facts(spark).count() > 0
    no_rows = ts.where(F.col("date") != F.lit(str(RUN - dt.timedelta(days=1))).cast("date"))
    backfill.store_facts(no_rows, emp, s, RUN, RUN)
    assert s.read_facts(spark).count() == 0


def test_replay_resumes_after_a_stop(spark, inputs, store_dir):
    ts, emp = inputs
    s = daily.DailyStore(store_dir)
    start, end = RUN, RUN + dt.timedelta(days=3)
    daily.replay(spark, ts, emp, s, start, start + dt.timedelta(days=1))
    ran = daily.replay(spark, ts, emp, s, start, end)
    assert ran == [start + dt.timedelta(days=2), end]
    # No history before the first run: the replay is a cold start.
    want = backfill.mtd_range(ts, emp, start, end, history_start=start - dt.timedelta(days=1))
    assert sorted(s.read_mtd(spark).collect()) == sorted(want.select(schemas.MTD_COLUMNS).collect())


def test_csv_reader_round_trip(spark, inputs):
    _, emp = inputs
    folder = tempfile.mkdtemp(prefix="shiftcost-csv-")
    path = os.path.join(folder, "employees.csv")
    emp.write.option("header", True).csv(path)
    back = spark.read.schema(schemas.EMPLOYEES_RAW).option("header", True).option("enforceSchema", False).csv(path)
    assert sorted(back.collect(), key=repr) == sorted(emp.collect(), key=repr)


def test_a_replay_hands_its_runs_only_the_punches_of_their_days(spark, inputs, store_dir, monkeypatch):
    ts, emp = inputs
    start = dt.date(2023, 9, 10)
    seen = []
    monkeypatch.setattr(daily, "run_day", lambda spark, ts, *rest: seen.append(ts))
    assert len(daily.replay(spark, ts, emp, daily.DailyStore(store_dir), start, start + dt.timedelta(days=2))) == 3
    first, last = seen[-1].agg(F.min("date"), F.max("date")).first()
    assert (first, last) == (start - dt.timedelta(days=1), start + dt.timedelta(days=1))
