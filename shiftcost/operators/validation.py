"""Punch validation: accept, reject, parse and classify raw shift records.

All operators here are narrow (no shuffle) except the per-date summaries,
which aggregate with map-side partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost.functions import clock
from shiftcost.functions.rounding import seconds_to_hours

RAW_COLUMNS = ["timesheet_id", "employee_id", "date", "checkin", "checkout", "received_at"]


def punch_state(col: str) -> F.Column:
    """``v`` valid, ``m`` missing, ``x`` malformed; the blank test runs only on invalid text."""
    c = F.col(col)
    return (
        F.when(c.isNull(), F.lit("m"))
        .when(clock.punch_valid(c), F.lit("v"))
        .when(clock.punch_missing(c), F.lit("m"))
        .otherwise(F.lit("x"))
    )


def with_punch_flags(ts: DataFrame) -> DataFrame:
    """Add ``checkin_secs``, ``checkout_secs``, ``is_complete`` and ``is_rejected``.

    Each punch is classified once, in its own projection; the flags are then
    derived from that state, so the pattern tests are not repeated.
    """
    tested = ts.withColumns({"_in": punch_state("checkin"), "_out": punch_state("checkout")})
    return tested.withColumns(
        {
            "checkin_secs": F.when(F.col("_in") == "v", _secs("checkin")),
            "checkout_secs": F.when(F.col("_out") == "v", _secs("checkout")),
            "is_complete": (F.col("_in") == "v") & (F.col("_out") == "v"),
            "is_rejected": (F.col("_in") == "x") | (F.col("_out") == "x"),
        }
    ).drop("_in", "_out")


def _secs(col: str):
    c = F.col(col)
    return (
        F.substring(c, 1, 2).cast("int") * 3600
        + F.substring(c, 4, 2).cast("int") * 60
        + F.substring(c, 7, 2).cast("int")
    ).cast("int")


def accepted(ts: DataFrame) -> DataFrame:
    """Accepted rows (no malformed punch) with parsed punches; text kept as received."""
    return with_punch_flags(ts).where(~F.col("is_rejected")).drop("is_rejected")


def load_timesheets_typed(ts: DataFrame) -> DataFrame:
    """Typed, validated punches: one row per accepted input row.

    A missing punch is null in the text columns, whether it arrived as null or
    as blank text; an accepted punch that is not missing has its seconds.
    """
    return accepted(ts).select(
        "timesheet_id",
        "employee_id",
        "date",
        F.when(F.col("checkin_secs").isNotNull(), F.col("checkin")).alias("checkin"),
        F.when(F.col("checkout_secs").isNotNull(), F.col("checkout")).alias("checkout"),
        "checkin_secs",
        "checkout_secs",
        "is_complete",
        "received_at",
    )


def timesheet_rejects(ts: DataFrame) -> DataFrame:
    """Raw rows with a malformed punch, unchanged, with the reason.

    ``reason`` is ``checkin``, ``checkout`` or ``both``.
    """
    bad_in = clock.punch_malformed("checkin")
    bad_out = clock.punch_malformed("checkout")
    return ts.where(bad_in | bad_out).select(
        *RAW_COLUMNS,
        F.when(bad_in & bad_out, "both").when(bad_in, "checkin").otherwise("checkout").alias("reason"),
    )


def shift_duration(ts: DataFrame) -> DataFrame:
    """Worked seconds and hours of every complete shift, no imputation."""
    typed = with_punch_flags(ts).where("is_complete")
    return typed.select(
        "timesheet_id",
        "employee_id",
        "date",
        clock.shift_seconds("checkin_secs", "checkout_secs").cast("bigint").alias("work_duration_secs"),
        seconds_to_hours(clock.shift_seconds("checkin_secs", "checkout_secs")).alias("work_hours"),
        clock.is_overnight("checkin_secs", "checkout_secs").alias("overnight"),
    )


def punch_timestamps(ts: DataFrame) -> DataFrame:
    """Naive checkin / checkout timestamps of accepted rows (same calendar day)."""
    return accepted(ts).select(
        "timesheet_id",
        "date",
        clock.combine_date_time("date", "checkin_secs").alias("checkin_ts"),
        clock.combine_date_time("date", "checkout_secs").alias("checkout_ts"),
    )


def punch_class(ts: DataFrame) -> DataFrame:
    """Add ``punch_class``: rejected, complete, missing_checkin, missing_checkout or missing_both."""
    miss_in = clock.punch_missing("checkin")
    miss_out = clock.punch_missing("checkout")
    return ts.withColumn(
        "punch_class",
        F.when(clock.row_rejected(), "rejected")
        .when(clock.row_complete(), "complete")
        .when(miss_in & miss_out, "missing_both")
        .when(miss_in, "missing_checkin")
        .otherwise("missing_checkout"),
    )


def punch_completeness_by_date(ts: DataFrame) -> DataFrame:
    """Per shift date (null date included), counts of each punch class."""
    classes = ["complete", "missing_checkin", "missing_checkout", "missing_both", "rejected"]
    return (
        punch_class(ts)
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col("punch_class") == c).alias(c) for c in classes],
        )
    )


def dates_without_complete_shift(ts: DataFrame) -> DataFrame:
    """Calendar days between the first and last date with no row or no complete shift.

    The calendar is generated from the observed date range (bounded by the
    number of days, never by the number of rows) and left-joined to per-day
    counts, which are pre-aggregated map-side.
    """
    per_day = (
        ts.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(clock.row_complete()).alias("complete_rows"),
        )
    )
    span = per_day.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    joined = calendar.join(per_day, "date", "left")
    return joined.where(F.coalesce(F.col("complete_rows"), F.lit(0)) == 0).select(
        "date",
        F.when(F.col("rows").isNull(), "no_rows").otherwise("no_complete_shift").alias("issue"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )
