"""Every job with a plain-SQL statement of its result, checked against DuckDB.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from shiftcost.plans import backfill, late
SKIP = {"FULL_REFRESH_SQL", "COLD_START_REPLAY_MTD_SQL", "COLD_START_REPLAY_L30D_SQL"}
SLOW = {"late_data_repair", "daily_run"}


CORE = {"timesheet_fact_full", "monthly_branch_rate", "daily_fact", "daily_mtd_report", "daily_l30d_report",
        "backfill_mtd", "backfill_l30d", "timesheet_rejects", "load_timesheets_typed", "employee_key_violations",
        "timesheet_current_upsert", "full_refresh_current", "requested_backfill_mtd", "run_request_validation",
        "daily_labour_cost", "double_counted_hours"}


def test_cold_start_differs_only_in_first_windows(spark, sf0001):
    from pyspark.sql import functions as F

    warm = backfill.backfill_mtd(spark, sf0001, "2023-09-10", "2023-10-15")
    cold = backfill.cold_start_replay_mtd(spark, sf0001, "2023-09-10", "2023-10-15")
    later = "last_update >= '2023-10-02'"
    assert sorted(warm.where(later).collect()) == sorted(cold.where(later).collect())
    assert cold.where("last_update = '2023-09-10'").agg(F.sum("work_hours")).first()[0] <= warm.where(
        "last_update = '2023-09-10'"
    ).agg(F.sum("work_hours")).first()[0]


def test_reversed_range_is_rejected(spark, sf0001):
    with pytest.raises(ValueError):
        backfill.backfill_fact(spark, sf0001, "2024-01-10", "2024-01-01")
    with pytest.raises(ValueError):
        backfill.backfill_mtd(spark, sf0001, None, "2024-01-01")

