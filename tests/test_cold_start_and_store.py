"""Replays from an empty history, days without rows, and CSV files read by several tasks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shiftcost.operators import facts, reports
from shiftcost.plans import backfill
from shiftcost.sources import store
from shiftcost.sources.tables import read_employees, read_timesheets, read_timesheets_csv

FIRST, LAST = dt.date(2023, 10, 25), dt.date(2023, 11, 3)


@pytest.mark.parametrize(
    "replay,report", [(backfill.cold_start_replay_mtd, reports.mtd_report), (backfill.cold_start_replay_l30d, reports.l30d_report)]
)
def test_cold_start_equals_a_replay_day_by_day(spark, sf0001, replay, report):
    """Only days from the one before the first run count, although earlier ones are in the data."""
    ts = read_timesheets(spark, sf0001).where(F.col("date") >= F.lit(FIRST - dt.timedelta(days=1)))
    history = store.materialize(facts.daily_fact_rows(ts, read_employees(spark, sf0001)), "test_history")
    got = replay(spark, sf0001, str(FIRST), str(LAST))
    want = []
    for k in range((LAST - FIRST).days + 1):
        run = FIRST + dt.timedelta(days=k)
        want += report(history.where(F.col("date") < F.lit(run)), run).select(got.columns).collect()
    assert sorted(got.collect(), key=repr) == sorted(want, key=repr) and want


def test_days_without_rows_cost_no_job_unless_they_had_some(spark):
    table = os.path.join(store.new_run_dir(spark, "test-days"), "days")
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in range(200)]
    rows = spark.createDataFrame([(1, days[0]), (2, days[5])], "v long, day date")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("days", "days")
    store.replace_partitions(rows, table, "day", days, days[:1] + days[5:6])
    jobs = len(tracker.getJobIdsForGroup("days"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs < 10
    store.replace_partitions(rows.where("v = 1"), table, "day", days, days[:1])
    assert [r["v"] for r in spark.read.parquet(table).collect()] == [1]


def test_a_large_csv_file_is_read_by_several_tasks(spark, tmp_path):
    path = str(tmp_path / "punches.csv")
    with open(path, "w") as out:
        out.write('"timesheet_id","employee_id","date","checkin","checkout"\n')
        out.writelines(f'{k},1,2020-01-31,"09:00:00","17:00:00"\n' for k in range(4_000))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_timesheets_csv(spark, path)
        assert rows.rdd.getNumPartitions() > 3
        assert sorted(r["timesheet_id"] for r in rows.collect()) == list(range(4_000))
        assert read_timesheets_csv(spark, path, line_breaks=True).rdd.getNumPartitions() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
