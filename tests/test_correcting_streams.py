"""Streams that correct earlier results, in any order of delivery and across a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from shiftcost.plans import currency
from shiftcost.sources import store
from shiftcost.sources.tables import read_timesheets
from shiftcost.streaming import ledger, totals


@pytest.fixture()
def folders(spark):
    root = store.new_run_dir(spark, "test-ledger")
    return os.path.join(root, "landing"), os.path.join(root, "out")


def _land(rows, landing, name):
    rows.coalesce(1).write.parquet(os.path.join(landing, f"slice-{name}"))


def test_adjustments_count_every_late_record_once(spark, sf0001, folders):
    landing, out = folders
    ts = read_timesheets(spark, sf0001)
    third = F.pmod(F.xxhash64("timesheet_id", "received_at"), F.lit(3))  # deliveries mix all arrival times
    for k in range(2):
        _land(ts.where(third == k), landing, k)
    ledger.closed_day_adjustments_stream(spark, os.path.join(landing, "slice-*"), sf0001, out)
    _land(ts.where(third == 2), landing, 2)
    got = ledger.closed_day_adjustments_stream(spark, os.path.join(landing, "slice-*"), sf0001, out)
    assert_same(got, sf0001, ledger.STREAM_CLOSED_DAY_ADJUSTMENTS_SQL)


def test_report_follows_corrections_and_deletions(spark, sf0001, folders, tmp_path):
    landing, out = folders
    ts = read_timesheets(spark, sf0001).withColumn("deleted", F.lit(False))
    last = ts.where("timesheet_id % 7 = 0").groupBy("timesheet_id").agg(F.max("received_at").alias("received_at"))
    gone = last.withColumn("deleted", F.lit(True))
    _land(ts.where("timesheet_id % 2 = 0"), landing, 0)
    ledger.rate_from_changes_stream(spark, os.path.join(landing, "slice-*"), sf0001, out)
    _land(ts.where("timesheet_id % 2 = 1").unionByName(gone, allowMissingColumns=True), landing, 1)
    _land(ts.where("timesheet_id % 14 = 0"), landing, 2)  # delivered again, after the deletion
    got = ledger.rate_from_changes_stream(spark, os.path.join(landing, "slice-*"), sf0001, out)
    left = str(tmp_path)
    ts.drop("deleted").where("timesheet_id % 7 <> 0").write.parquet(os.path.join(left, "timesheets.parquet"))
    os.symlink(os.path.join(sf0001, "employees.parquet"), os.path.join(left, "employees.parquet"))
    want = currency.full_refresh_current(spark, left)
    assert sorted(got.select(want.columns).collect(), key=repr) == sorted(want.collect(), key=repr)


def test_a_batch_reads_earlier_sums_only_of_months_new_to_the_run(spark):
    rows = [(0, "2024-01", 1), (0, "2024-02", 2), (1, "2024-01", 3), (2, "2024-01", 4), (2, "2024-02", 5)]
    log = spark.createDataFrame(rows, "batch_id long, year_month string, shifts long")
    read = []

    def reduce(sums):
        read.append(sorted(row["shifts"] for row in sums.collect()))
        return sums.groupBy("year_month").agg(F.sum("shifts").alias("shifts"))

    kept = totals.Totals(spark, "test-totals", reduce)  # a run that starts again at batch 1
    january = kept.add(log, 1, {"2024-01"})
    assert january.agg(F.sum("shifts")).first()[0] == 4
    both = kept.add(log, 2, {"2024-01", "2024-02"}).groupBy("year_month").agg(F.sum("shifts").alias("shifts"))
    assert {row["year_month"]: row["shifts"] for row in both.collect()} == {"2024-01": 8, "2024-02": 7}
    assert read == [[1, 3], [2, 4, 5]]
