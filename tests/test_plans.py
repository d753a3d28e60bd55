"""Physical plan shapes: no Python in the data path, filters at the scan,
no cross products, and a backfill whose job count does not grow with its range."""

from __future__ import annotations

import datetime as dt
import io
from contextlib import redirect_stdout

from shiftcost.operators import facts, reports
from shiftcost.plans import backfill, daily, refresh
from shiftcost.sources import store
from shiftcost.sources.tables import read_employees, read_timesheets


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_core_plans_have_no_python_and_no_cartesian(spark, sf0001):
    for df in (
        refresh.timesheet_fact_full(spark, sf0001),
        refresh.monthly_branch_rate(spark, sf0001),
        daily.daily_mtd_report(spark, sf0001, "2024-01-05"),
        backfill.mtd_range(
            read_timesheets(spark, sf0001), read_employees(spark, sf0001), dt.date(2024, 1, 1), dt.date(2024, 3, 1)
        ),
    ):
        plan = _plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan, node


def test_daily_fact_pushes_the_day_to_the_scan(spark, sf0001):
    plan = _plan(daily.daily_fact(spark, sf0001, "2024-01-05"))
    scans = [blk for blk in plan.split("\n\n") if "Scan parquet" in blk and "timesheets" in blk]
    assert scans and all("PushedFilters" in blk and "date" in blk.split("PushedFilters")[1].split("\n")[0] for blk in scans)


def test_reports_scan_the_needed_columns_once_and_join_reduced_rows(spark, sf0001):
    ts, emp = read_timesheets(spark, sf0001), read_employees(spark, sf0001)
    plan = _plan(facts.known_days(facts.employee_day_sums(ts), emp))
    scans = [blk for blk in plan.split("\n\n") if "Scan parquet" in blk and "timesheets" in blk]
    assert len(scans) == 1 and "received_at" not in scans[0].split("ReadSchema")[1]


def test_hot_badge_is_split_in_the_shift_fact(spark):
    """Half of all punches share one badge; a large register rules out a broadcast."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    old = {name: spark.conf.get(name, None) for name in options}
    made = spark.range(0, 40_000, 1, 8).selectExpr(
        "id AS timesheet_id", "IF(id % 2 = 0, 1, id % 500) AS employee_id", "date_add(DATE'2024-01-01', int(id % 28)) AS date",
        "'09:00:00' AS checkin", "'17:00:00' AS checkout", "TIMESTAMP_NTZ'2024-02-01 00:00:00' AS received_at",
    )
    emp = spark.range(500).selectExpr(
        "id AS employe_id", "id % 9 AS branch_id", "id + 1000 AS salary", "DATE'2020-01-01' AS join_date",
        "CAST(NULL AS DATE) AS resign_date", "id AS line_no",
    )
    ts = store.materialize(made, "timesheets")
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        fact = facts.timesheet_fact_full(ts, emp)
        assert len(fact.collect()) == 40_000
        assert "skew=true" in fact._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in old.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_backfill_jobs_do_not_grow_with_the_range(spark, sf0001):
    ts, emp = read_timesheets(spark, sf0001), read_employees(spark, sf0001)
    hist = facts.daily_fact_rows(ts, emp)

    def jobs_for(days: int) -> int:
        tracker = spark.sparkContext.statusTracker()
        group = f"range-{days}"
        spark.sparkContext.setJobGroup(group, group)
        start = dt.date(2023, 9, 1)
        reports.mtd_reports(hist, start, start + dt.timedelta(days=days)).write.format("noop").mode(
            "overwrite"
        ).save()
        n = len(tracker.getJobIdsForGroup(group))
        spark.sparkContext.setJobGroup("", "")
        return n

    assert jobs_for(100) <= jobs_for(5) + 1
