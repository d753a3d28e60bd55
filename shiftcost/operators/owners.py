"""The employee that an unknown id was probably meant for, one typing error away.

Ids are not compared pair by pair.  Two ids of equal length differ in one digit
exactly if they are equal without it, so ids are indexed by what is left when
one digit is left out, together with its place.  The same shortened texts find
a digit too many or too few, and swapped neighbours are found by swapping them
back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcost.operators import register


def _places(last: Column) -> Column:
    """1 to ``last``; none if ``last`` is 0."""
    return F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _without(digits: Column, place: Column) -> Column:
    return F.concat(F.substring(digits, F.lit(1), place - 1), F.substring(digits, place + 1, F.length(digits)))


def _swapped(digits: Column, place: Column) -> Column:
    parts = (F.lit(1), place - 1), (place + 1, F.lit(1)), (place, F.lit(1)), (place + 2, F.length(digits))
    return F.concat(*(F.substring(digits, start, length) for start, length in parts))


def _keyed(kind: str, text: Column) -> Column:
    return F.concat(F.lit(kind), text)


def _index(ids: DataFrame, column: str, known: bool) -> DataFrame:
    """``key``s under which an id meets those one typing error away; the two sides use different ones for whole ids."""
    digits = F.col(column).cast("string")
    places, swaps = _places(F.length(digits)), _places(F.length(digits) - 1)
    replaced = F.transform(places, lambda k: F.concat(F.lit("replaced "), k.cast("string"), F.lit(" "), _without(digits, k)))
    shorter = F.transform(places, lambda k: _keyed("shorter " if known else "whole ", _without(digits, k)))
    keys = [replaced, shorter, F.array(_keyed("whole " if known else "shorter ", digits))]
    if not known:
        keys.append(F.transform(swaps, lambda k: _keyed("whole ", _swapped(digits, k))))
    return ids.select(column, F.explode(F.array_distinct(F.concat(*keys))).alias("key"))


def likely_owners(ts: DataFrame, emp: DataFrame) -> DataFrame:
    """For every employee id that the register lacks: its punches, and the employees one typing error away.

    ``likely_employe_id`` is set if there is exactly one such employee.
    """
    employees = register.all_lines(emp).select(F.col("employee_id").alias("employe_id")).where("employe_id IS NOT NULL").distinct()
    counts = ts.where("employee_id IS NOT NULL").groupBy("employee_id").agg(F.count("*").alias("shifts"))
    unknown = counts.join(employees, F.col("employee_id") == F.col("employe_id"), "left_anti")
    near = _index(unknown, "employee_id", known=False).join(_index(employees, "employe_id", known=True), "key")
    found = near.select("employee_id", "employe_id").distinct().groupBy("employee_id").agg(
        F.count("*").alias("candidates"), F.min("employe_id").alias("_only")
    )
    return unknown.join(found, "employee_id", "left").select(
        "employee_id",
        "shifts",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("_only")).alias("likely_employe_id"),
    )
