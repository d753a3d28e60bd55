"""Range bounds, and on-time rows that are delivered after their day was emitted; the punches are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from shiftcost import schemas
from shiftcost.plans import backfill, daily
from shiftcost.streaming import jobs


def punch(shift: int, day: int, received_day: int, checkout: str = "17:00:00") -> tuple:
    return shift, 1, dt.date(2024, 3, day), "09:00:00", checkout, dt.datetime(2024, 3, received_day, 1, 0)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("payroll"))
    employee = [(1, 5, 1000, dt.date(2020, 1, 1), None, 1)]
    spark.createDataFrame(
        employee, "employe_id long, branch_id long, salary long, join_date date, resign_date date, line_no long"
    ).write.parquet(f"{path}/employees.parquet")
    rows = [punch(1, 1, 2), punch(2, 2, 3), punch(3, 3, 4)]
    spark.createDataFrame(rows, schemas.TIMESHEETS_RAW).write.parquet(f"{path}/timesheets.parquet")
    return path


def test_a_null_bound_fails_before_any_work(spark, folder, tmp_path):
    for job in (backfill.backfill_fact, backfill.backfill_mtd, backfill.backfill_l30d):
        for bounds in ((None, None), ("2024-03-02", None)):
            with pytest.raises(ValueError):
                job(spark, folder, *bounds, store_dir=str(tmp_path / "store"))
    assert not (tmp_path / "store").exists()


def test_a_lone_bound_is_kept(spark, folder):
    assert daily.hours_by_branch_range(spark, folder, lo="2024-03-03").first()["shifts"] == 1
    assert daily.hours_by_branch_range(spark, folder, hi="2024-03-03").first()["shifts"] == 2


def test_an_on_time_row_delivered_late_still_counts(spark, folder, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    out = str(tmp_path / "facts")
    batches = [[punch(1, 1, 2), punch(5, 2, 3), punch(2, 4, 5)], [punch(3, 1, 2, "11:00:00"), punch(4, 1, 9)]]
    for number, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.TIMESHEETS_RAW).coalesce(1).write.mode("append").parquet(str(landing))
        facts = jobs.daily_fact_closed_stream(spark, str(landing), folder, out, with_mtd=True)
    assert sorted(row["timesheet_id"] for row in facts.where("date = '2024-03-01'").collect()) == [1, 3]
    first = jobs.closed_mtd_reports(spark, out).where("last_update = '2024-03-02'").collect()
    assert [float(row["work_hours"]) for row in first] == [10.0]
    second = jobs.closed_mtd_reports(spark, out).where("last_update = '2024-03-03'").collect()
    assert [float(row["work_hours"]) for row in second] == [18.0]
    again = spark.read.parquet(f"{out}/closed_day_facts").where("batch_id = 1").select("date").distinct()
    assert {row["date"].day for row in again.collect()} == {1, 4}  # the day between them has nothing new
    means = jobs.daily_mean_closed_stream(spark, str(landing), str(tmp_path / "means"))
    assert means.where("date = '2024-03-01'").first()["on_time_rows"] == 2


def test_spans_of_days_are_merged():
    day = [dt.date(2024, 2, 26) + dt.timedelta(days=k) for k in range(12)]
    assert jobs.merged([(day[5], day[7]), (day[0], day[1]), (day[2], day[2]), (day[6], day[6]), (day[9], day[8])]) == [
        (day[0], day[2]),
        (day[5], day[7]),
    ]
    assert jobs.month_end(day[0]) == dt.date(2024, 2, 29) and jobs.month_end(dt.date(2023, 12, 31)) == dt.date(2023, 12, 31)


def test_means_of_closed_days_keep_one_row_per_day_and_batch(spark, tmp_path):
    rows = [punch(1, 1, 2), punch(2, 1, 2, "11:00:00"), punch(3, 1, 2, None), punch(4, 5, 6)]
    spark.createDataFrame(rows, schemas.TIMESHEETS_RAW).coalesce(1).write.parquet(str(tmp_path / "landing"))
    means = jobs.daily_mean_closed_stream(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
    assert [(row["avg_work_duration_secs"], row["on_time_rows"]) for row in means.collect()] == [(5 * 3600, 3)]
    assert spark.read.parquet(str(tmp_path / "out" / "open_day_sums")).count() == 2
