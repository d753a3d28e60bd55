"""Readers for the raw inputs, always with a declared schema.

The register and the punches are read from Parquet by default; the legacy
CSV exports (quoted header, empty field as null, key spelled ``employe_id``)
are read with the same schemas.  Paths are arguments: nothing here knows
where data lives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftcost import schemas


def _path(data_dir: str, name: str, fmt: str) -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def read_table(spark: SparkSession, data_dir: str, name: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read ``<data_dir>/<name>.<fmt>`` with an explicit schema."""
    path = _path(data_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return _csv_reader(spark, schema).csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


def read_employees(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Raw employee register, one row per exported line."""
    return read_table(spark, data_dir, "employees", schemas.EMPLOYEES_RAW, fmt)


def read_timesheets(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Raw punch records, one row per received record."""
    return read_table(spark, data_dir, "timesheets", schemas.TIMESHEETS_RAW, fmt)


def read_run_requests(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Replay requests typed in by operators."""
    return read_table(spark, data_dir, "run_requests", schemas.RUN_REQUESTS_RAW, fmt)


def read_employees_csv(spark: SparkSession, path: str) -> DataFrame:
    """The register as exported to one CSV file (``employe_id`` header, empty = null).

    The export has no line numbers.  ``line_no`` is taken from the place in the
    file: it grows from line to line, with gaps where Spark splits the file.
    """
    five = T.StructType(schemas.EMPLOYEES_RAW.fields[:5])
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # row number within the split
    rows = _csv_reader(spark, five).csv(path)
    return rows.select("*", (F.col("_metadata.file_block_start") + place).alias("line_no"))


def read_timesheets_csv(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Punches as exported to CSV, which has no arrival time: ``received_at`` is null.

    Spark splits a large file over many tasks.  Set ``line_breaks`` for an
    export whose quoted text holds line breaks; then one task reads a whole
    file, and other exports with such text are rejected.
    """
    five = T.StructType(schemas.TIMESHEETS_RAW.fields[:5])
    return _csv_reader(spark, five).option("multiLine", line_breaks).csv(path).withColumn("received_at", F.lit(None).cast("timestamp_ntz"))


def import_csv_exports(spark: SparkSession, employees_csv: str, timesheets_csv: str, data_dir: str, line_breaks: bool = False) -> None:
    """Write the two exported CSV files as the Parquet tables that the jobs read from ``data_dir``.

    ``line_breaks``: whether the punches hold text with line breaks.
    """
    read_employees_csv(spark, employees_csv).write.parquet(_path(data_dir, "employees", "parquet"))
    read_timesheets_csv(spark, timesheets_csv, line_breaks).write.parquet(_path(data_dir, "timesheets", "parquet"))


def _csv_reader(spark: SparkSession, schema):
    """CSV reader with the declared schema that keeps text exactly as written.

    Surrounding spaces are part of a punch (they make it malformed), so they
    are never trimmed; an empty field, quoted or not, is null, as in the
    export convention.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
