"""Employee register operators.

The register is an append-style export: a key can appear on several lines (a
raise, a transfer or a plain repeat) and ``line_no`` orders them.  The full
refresh pays each key by its *first* line; the daily job joins *every* line.

Per-key reductions use ``min``/``max`` of a struct led by ``line_no``: an
ordinary aggregate with map-side partial aggregation, so a key on very many
lines never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUE_COLUMNS = ["branch_id", "salary", "join_date", "resign_date"]


def typed_register(emp: DataFrame) -> DataFrame:
    """Rename the key and mark each key's first line (smallest ``line_no``)."""
    first = emp.groupBy("employe_id").agg(F.min("line_no").alias("_first_line"))
    return (
        emp.join(first, "employe_id", "left")
        .select(
            F.col("employe_id").alias("employee_id"),
            *VALUE_COLUMNS,
            "line_no",
            (F.col("line_no") == F.col("_first_line")).alias("is_first"),
        )
    )


def first_lines(emp: DataFrame) -> DataFrame:
    """One row per key: its line with the smallest ``line_no``.

    Columns: employee_id, branch_id, salary, join_date, resign_date, line_no.
    """
    picked = emp.groupBy("employe_id").agg(
        F.min(F.struct("line_no", *VALUE_COLUMNS)).alias("_line")
    )
    return picked.select(
        F.col("employe_id").alias("employee_id"),
        *[F.col(f"_line.{c}").alias(c) for c in VALUE_COLUMNS],
        F.col("_line.line_no").alias("line_no"),
    )


def latest_lines(emp: DataFrame) -> DataFrame:
    """One row per key: its line with the largest ``line_no``, with the line count."""
    picked = emp.groupBy("employe_id").agg(
        F.max(F.struct("line_no", *VALUE_COLUMNS)).alias("_line"),
        F.count(F.lit(1)).alias("versions"),
    )
    return picked.select(
        F.col("employe_id").alias("employee_id"),
        *[F.col(f"_line.{c}").alias(c) for c in VALUE_COLUMNS],
        F.col("_line.line_no").alias("line_no"),
        "versions",
    )


def all_lines(emp: DataFrame) -> DataFrame:
    """Every register line, key renamed, for the daily job's fan-out join."""
    return emp.select(
        F.col("employe_id").alias("employee_id"),
        "branch_id",
        F.col("salary").alias("monthly_salary"),
    )


def employee_key_violations(emp: DataFrame) -> DataFrame:
    """Keys that are null or on more than one line, with how many versions disagree."""
    version = F.struct(*VALUE_COLUMNS)
    per_key = emp.groupBy("employe_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct(version).alias("version_count"),
        F.min("line_no").alias("first_line_no"),
    )
    return per_key.where(F.col("employe_id").isNull() | (F.col("line_count") > 1)).select(
        F.col("employe_id").alias("employee_id"), "line_count", "version_count", "first_line_no"
    )


def employee_field_anomalies(emp: DataFrame) -> DataFrame:
    """One row per (line, issue) for missing or contradictory register fields."""
    checks = [
        ("null_branch", F.col("branch_id").isNull()),
        ("null_salary", F.col("salary").isNull()),
        ("null_join_date", F.col("join_date").isNull()),
        ("resign_before_join", F.col("resign_date") < F.col("join_date")),
    ]
    issues = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return emp.select(
        "line_no", F.col("employe_id").alias("employee_id"), F.explode(issues).alias("issue")
    )


def salary_changes(emp: DataFrame) -> DataFrame:
    """Consecutive lines of a key (in line order) whose branch or salary differ.

    Uses ``lag`` over lines of one key; a key's lines are few next to its
    shifts, so the per-key window partitions stay small.
    """
    w = Window.partitionBy("employe_id").orderBy("line_no")
    paired = emp.select(
        F.col("employe_id").alias("employee_id"),
        F.lag("line_no").over(w).alias("from_line"),
        F.col("line_no").alias("to_line"),
        F.lag("branch_id").over(w).alias("old_branch_id"),
        F.col("branch_id").alias("new_branch_id"),
        F.lag("salary").over(w).alias("old_salary"),
        F.col("salary").alias("new_salary"),
    )
    changed = ~(
        F.col("old_branch_id").eqNullSafe(F.col("new_branch_id"))
        & F.col("old_salary").eqNullSafe(F.col("new_salary"))
    )
    return paired.where(F.col("from_line").isNotNull() & changed)


def merge_register_lines(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of raw register lines into the stored line history.

    Lines are identified by ``line_no`` (equal numbers are copies), so merging
    the same batch twice, or an older batch after a newer one, leaves the same
    set of lines.  The keyed register is derived from it by
    :func:`latest_lines`, which is therefore idempotent as well.
    """
    merged = batch if stored is None else stored.unionByName(batch)
    return merged.dropDuplicates(["line_no"])
