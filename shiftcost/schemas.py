"""Declared schemas of the raw inputs and of the stored outputs.

Inputs are always read with these schemas, never inferred, so a drifting
export fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

EMPLOYEES_RAW = T.StructType(
    [
        T.StructField("employe_id", T.LongType()),  # key spelled as in the export
        T.StructField("branch_id", T.LongType()),
        T.StructField("salary", T.LongType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("resign_date", T.DateType()),
        T.StructField("line_no", T.LongType()),
    ]
)

TIMESHEETS_RAW = T.StructType(
    [
        T.StructField("timesheet_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("checkin", T.StringType()),
        T.StructField("checkout", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

RUN_REQUESTS_RAW = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ds_start", T.StringType()),
        T.StructField("ds_end", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("requested_by", T.StringType()),
    ]
)

EMPLOYEES_TYPED = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("salary", T.LongType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("resign_date", T.DateType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("is_first", T.BooleanType()),
    ]
)

TIMESHEETS_TYPED = T.StructType(
    [
        T.StructField("timesheet_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("checkin", T.StringType()),
        T.StructField("checkout", T.StringType()),
        T.StructField("checkin_secs", T.IntegerType()),
        T.StructField("checkout_secs", T.IntegerType()),
        T.StructField("is_complete", T.BooleanType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

TIMESHEET_REJECTS = T.StructType(list(TIMESHEETS_RAW.fields) + [T.StructField("reason", T.StringType())])

# Full-refresh shift fact (one row per accepted shift of a known employee).
FACT_FULL = T.StructType(
    [
        T.StructField("timesheet_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("monthly_salary", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("checkin", T.StringType()),
        T.StructField("checkout", T.StringType()),
        T.StructField("work_duration_secs", T.DecimalType(12, 2)),
        T.StructField("work_hours", T.DecimalType(14, 2)),
    ]
)

# Daily shift fact (yesterday's shifts, left-joined to every register line).
FACT_DAILY = T.StructType(
    [
        T.StructField("timesheet_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("monthly_salary", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("year", T.LongType()),
        T.StructField("month", T.LongType()),
        T.StructField("checkin", T.StringType()),
        T.StructField("checkout", T.StringType()),
        T.StructField("work_duration_secs", T.DecimalType(12, 2)),
        T.StructField("work_hours", T.DecimalType(14, 2)),
    ]
)

MONTHLY_RATE = T.StructType(
    [
        T.StructField("year_month", T.StringType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("salary", T.LongType()),
        T.StructField("work_hours", T.DecimalType(14, 2)),
        T.StructField("salary_per_hour", T.DecimalType(22, 2)),
    ]
)

MTD_REPORT = T.StructType(
    [
        T.StructField("year", T.LongType()),
        T.StructField("month", T.LongType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("monthly_salary", T.LongType()),
        T.StructField("work_hours", T.DecimalType(14, 2)),
        T.StructField("salary_per_hour", T.DecimalType(22, 2)),
        T.StructField("last_update", T.DateType()),
    ]
)

L30D_REPORT = T.StructType(
    [
        T.StructField("date_start", T.DateType()),
        T.StructField("date_end", T.DateType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("monthly_salary", T.LongType()),
        T.StructField("l30d_work_hours", T.DecimalType(14, 2)),
        T.StructField("l30d_salary_per_hour", T.DecimalType(22, 2)),
        T.StructField("last_update", T.DateType()),
    ]
)

EMPLOYEE_DAY_SUMS = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("complete_shifts", T.LongType()),
        T.StructField("complete_secs", T.LongType()),
        T.StructField("complete_hours", T.DecimalType(24, 2)),
        T.StructField("shifts", T.LongType()),
    ]
)

FACT_DAILY_COLUMNS = [f.name for f in FACT_DAILY.fields]
FACT_FULL_COLUMNS = [f.name for f in FACT_FULL.fields]
MONTHLY_RATE_COLUMNS = [f.name for f in MONTHLY_RATE.fields]
MTD_COLUMNS = [f.name for f in MTD_REPORT.fields]
L30D_COLUMNS = [f.name for f in L30D_REPORT.fields]
