"""Stored outputs: shared store location, per-day partitions, published tables
and CSV exports.

All jobs write below one *store root*.  On a cluster that is the shared folder
named by ``spark.checkpoint.dir`` (so lineage cuts and stored tables live on
the same durable file system); in local mode, when nothing is configured, a
fresh folder under the system temp directory is created and registered as the
checkpoint directory.

Three write patterns are used:

* **Day partitions** (``<table>/<key>=<date>/``): a daily run or a backfill
  replaces exactly the days it computed; a day that became empty is replaced
  by an empty file, so no stale rows survive a rerun.
* **Published tables**: a full refresh writes a new version next to the old
  one and then adds a commit marker; readers always load the newest committed
  version, so they never see a missing or half-written table.
* **CSV exports** in the legacy file style (see :func:`export_csv`).
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def store_root(spark: SparkSession) -> str:
    """Root folder for stored tables: the session's checkpoint directory.

    When none is configured and Spark runs in local mode, a new local folder
    is created and registered.  On a cluster a shared directory is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stored jobs")
    local = tempfile.mkdtemp(prefix="shiftcost-store-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job below the store root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(store_root(spark), "runs", f"{name}-{stamp}-{uuid.uuid4().hex[:8]}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the store root and read it back.

    Cuts the lineage like ``checkpoint()``, but in one job (a reliable
    checkpoint computes its plan twice) and in a columnar format that later
    scans can prune.  Each call writes a fresh folder.
    """
    path = os.path.join(new_run_dir(df.sparkSession, "materialized"), name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------------------
# Day partitions
# ---------------------------------------------------------------------------


def partition_path(table_dir: str, key: str, day) -> str:
    return os.path.join(table_dir, f"{key}={day}")


def replace_partitions(
    df: DataFrame,
    table_dir: str,
    key: str,
    days: Iterable[dt.date],
    present_days: Iterable[dt.date] | None = None,
    spread_by: list[str] | None = None,
) -> None:
    """Replace the partitions ``key=day`` for every day in ``days``.

    Days with rows are written in one job with dynamic partition overwrite.  A
    day without rows needs nothing, unless an earlier run stored some: that
    partition is replaced by an empty one, so a rerun never leaves stale rows
    behind.  ``present_days``
    (the distinct keys of ``df``) may be passed when already known;
    otherwise ``df`` is materialised first and they are read from it.

    Rows are range-partitioned by day before the write, so each task writes
    few files.  For large tables pass ``spread_by`` (for example the row
    key): the range then continues on those columns, so one large day is
    spread over several tasks instead of landing in one.
    """
    spark = df.sparkSession
    days = sorted(set(days))
    if present_days is None:
        # Materialise once, so finding the days with rows does not compute
        # the whole plan a second time before the write.
        df = materialize(df, "partitions")
        present_days = [r[0] for r in df.select(key).distinct().collect()]
    present = set(present_days)
    laid_out = df.repartitionByRange(key, *(spread_by or [])) if spread_by else df.repartition(key)
    ordered = laid_out.sortWithinPartitions(key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    ordered.partitionBy(key).parquet(table_dir)
    empty = df.drop(key).limit(0)
    for day in days:
        if day not in present and path_exists(spark, partition_path(table_dir, key, day)):
            empty.write.mode("overwrite").parquet(partition_path(table_dir, key, day))


def write_partition(df: DataFrame, table_dir: str, key: str, day) -> None:
    """Replace one partition ``key=day`` with ``df`` (which has no ``key`` column).

    Writing straight to the partition path clears it even when ``df`` is empty.
    """
    df.write.mode("overwrite").parquet(partition_path(table_dir, key, day))


def read_partitions(spark: SparkSession, table_dir: str, schema: T.StructType, key: str) -> DataFrame:
    """Read a day-partitioned table; an absent table reads as empty.

    ``key`` is typed as DATE by the schema, so filters on it prune partitions.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(key, T.DateType())])
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", table_dir).parquet(table_dir)


# ---------------------------------------------------------------------------
# Published (versioned) tables
# ---------------------------------------------------------------------------

_COMMITS = "_commits"


def publish(df: DataFrame, table_dir: str, sort_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of a table and commit it.

    The version is written in full first; only then is a commit marker added.
    Readers pick the newest committed version, so a reader never sees a
    missing or half-written table, and a failed write is simply never
    committed.  Returns the version folder.
    """
    spark = df.sparkSession
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:6]
    vdir = os.path.join(table_dir, f"v-{version}")
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("errorifexists").parquet(vdir)
    marker = spark.createDataFrame([(version,)], "version string")
    marker.coalesce(1).write.mode("errorifexists").text(os.path.join(table_dir, _COMMITS, version))
    return vdir


def read_published(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the newest committed version of a published table."""
    commits = spark.read.option("recursiveFileLookup", True).text(os.path.join(table_dir, _COMMITS))
    latest = commits.agg(F.max("value")).first()[0]
    if latest is None:
        raise FileNotFoundError(f"no committed version in {table_dir}")
    return spark.read.parquet(os.path.join(table_dir, f"v-{latest}"))


# ---------------------------------------------------------------------------
# CSV export
# ---------------------------------------------------------------------------


def csv_fields(df: DataFrame) -> DataFrame:
    """Format every column as one CSV field in the legacy export style.

    Integers and decimals stay bare in plain notation, dates and text are
    double-quoted with inner quotes doubled, and null becomes an empty field.
    Header names are quoted too.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType)):
            text = F.date_format(c, "yyyy-MM-dd") if isinstance(f.dataType, T.DateType) else c.cast("string")
            val = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        else:
            val = c.cast("string")
        cols.append(val.alias(f'"{f.name}"'))
    return df.select(cols)


def export_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as a CSV export folder, replacing any earlier export.

    One file with one header line, whatever its size: only the write itself
    runs in a single task.  An empty input still gets a header-only file.  Text
    is pre-quoted by :func:`csv_fields` and the writer's own quoting is off,
    which reproduces the non-numeric quoting style exactly.  Returns the
    number of rows written.
    """
    n = df.count()
    (
        csv_fields(df).repartition(1).write.mode("overwrite")
        .option("header", True)
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )
    return n


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its own file system, or on the default one if it names none."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)
