"""Streaming jobs on a landing folder the test builds from the smallest tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shiftcost.operators import facts, validation
from shiftcost.plans import refresh
from shiftcost.sources import store
from shiftcost.sources.tables import read_timesheets
from shiftcost.streaming import jobs, sinks

SLICES = 4


def _sorted(rows):
    return sorted(rows, key=repr)


def _land(spark, data_dir, landing, start, stop):
    ts = read_timesheets(spark, data_dir)
    cuts = ts.agg(F.percentile_approx("received_at", [i / SLICES for i in range(1, SLICES)], 100000)).first()[0]
    edges = [None, *cuts, None]
    for i in range(start, stop):
        lo, hi = edges[i], edges[i + 1]
        part = ts
        if lo is not None:
            part = part.where(F.col("received_at") > F.lit(lo))
        if hi is not None:
            part = part.where(F.col("received_at") <= F.lit(hi))
        part.orderBy("received_at").coalesce(1).write.parquet(os.path.join(landing, f"slice-{i}"))


@pytest.fixture()
def folders(spark):
    root = store.new_run_dir(spark, "test-stream")
    return os.path.join(root, "landing"), os.path.join(root, "out")


def _src(landing):
    return os.path.join(landing, "slice-*")


def test_monthly_report_survives_a_restart(spark, sf0001, folders):
    landing, out = folders
    _land(spark, sf0001, landing, 0, 2)
    jobs.monthly_report_stream(spark, _src(landing), sf0001, out)
    _land(spark, sf0001, landing, 2, SLICES)
    got = jobs.monthly_report_stream(spark, _src(landing), sf0001, out)
    want = refresh.monthly_branch_rate(spark, sf0001)
    assert _sorted(got.collect()) == _sorted(want.collect())
    rejects = validation.timesheet_rejects(read_timesheets(spark, sf0001))
    assert _sorted(jobs.quarantine(spark, out).collect()) == _sorted(rejects.collect())


def test_closed_day_means_use_on_time_rows_only(spark, sf0001, folders):
    landing, out = folders
    _land(spark, sf0001, landing, 0, SLICES)
    got = {r.date: r for r in jobs.daily_mean_closed_stream(spark, _src(landing), out).collect()}
    ts = read_timesheets(spark, sf0001)
    acc = facts.complete_seconds(validation.accepted(ts)).where(F.col("date").isNotNull())
    on_time = acc.where(F.col("received_at") < F.date_add("date", 2).cast("timestamp_ntz"))
    want = {r.date: r.avg_work_duration_secs for r in facts.date_means(on_time).collect()}
    late = acc.where(F.col("received_at") >= F.date_add("date", 2).cast("timestamp_ntz")).count()
    assert sum(r.late_rows for r in got.values()) == late
    for day, mean in want.items():
        assert got[day].avg_work_duration_secs == mean, day
    assert sum(r.on_time_rows for r in got.values()) == on_time.count()


def test_late_rows_are_kept_as_they_came_and_shift_hours_match(spark, sf0001, folders):
    landing, out = folders
    _land(spark, sf0001, landing, 0, SLICES)
    ts = read_timesheets(spark, sf0001)
    late = validation.accepted(ts).where(F.col("received_at") >= F.date_add("date", 2).cast("timestamp_ntz"))
    got = jobs.late_rows_stream(spark, _src(landing), out)
    assert _sorted(got.collect()) == _sorted(late.select(got.columns).collect()) and got.count() > 0
    hours = jobs.shift_hours_stream(spark, _src(landing), out)
    assert _sorted(hours.collect()) == _sorted(validation.shift_duration(ts).select(hours.columns).collect())


def test_repeats_are_dropped_at_any_distance_without_keeping_state(spark, sf0001, folders):
    landing, out = folders
    _land(spark, sf0001, landing, 0, 3)
    jobs.drop_repeats_stream(spark, _src(landing), out)
    _land(spark, sf0001, landing, 3, SLICES)
    ts = read_timesheets(spark, sf0001)
    ts.where("timesheet_id % 3 = 0").coalesce(1).write.parquet(os.path.join(landing, "slice-again"))  # delivered a second time
    got = jobs.drop_repeats_stream(spark, _src(landing), out)
    assert _sorted(got.collect()) == _sorted(ts.distinct().select(got.columns).collect())
    assert not store.path_exists(spark, os.path.join(out, "_checkpoints", "drop_repeats", "state"))


def test_a_batch_writes_one_file_for_each_small_partition(spark, tmp_path):
    rows = spark.range(0, 400, 1, 8).selectExpr("id", "date_add(DATE '2024-01-01', CAST(id % 5 AS INT)) AS date")
    sinks.write_batch(rows, str(tmp_path / "days"), 0, ["date"])
    assert len(list((tmp_path / "days").rglob("*.parquet"))) == 5
    stored = spark.read.parquet(str(tmp_path / "days" / "batch_id=0"))
    assert stored.exceptAll(rows).isEmpty() and stored.count() == 400
