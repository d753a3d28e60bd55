"""Operator replay requests: validate the typed-in bounds and expand them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost.functions.dates import parse_date_bound


def _empty(name: str):
    return F.col(name).isNull() | (F.col(name) == "")


def validate_requests(req: DataFrame) -> DataFrame:
    """Classify each request before any run starts.

    status: ``missing`` (a bound null or empty), ``malformed`` (a bound not a
    real ``yyyy-M-d`` date, surrounding spaces included), ``reversed`` (end
    before start) or ``ok``.  start_date / end_date are the parsed bounds
    where valid; run_dates counts the inclusive range when ``ok``.
    """
    start = parse_date_bound("ds_start")
    end = parse_date_bound("ds_end")
    status = (
        F.when(_empty("ds_start") | _empty("ds_end"), "missing")
        .when(start.isNull() | end.isNull(), "malformed")
        .when(end < start, "reversed")
        .otherwise("ok")
    )
    out = req.select("request_id", status.alias("status"), start.alias("start_date"), end.alias("end_date"))
    return out.withColumn(
        "run_dates",
        F.when(
            F.col("status") == "ok", (F.date_diff("end_date", "start_date") + 1).cast("bigint")
        ),
    )


def date_spine(validated: DataFrame) -> DataFrame:
    """One row per (request, run date) of every ``ok`` request, inclusive."""
    ok = validated.where(F.col("status") == "ok")
    return ok.select("request_id", F.explode(F.sequence("start_date", "end_date")).alias("run_date"))
