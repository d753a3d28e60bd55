"""Exactly-once sinks for ``foreachBatch`` handlers.

Every micro-batch writes its output to a folder keyed by the batch id, with
overwrite.  When a query restarts from its checkpoint, Spark replays the
batches that were not committed with the *same* ids, so a replayed batch
replaces whatever a stopped run left half-written instead of adding to it:
nothing is lost, nothing is counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shiftcost.sources import store

BATCH_KEY = "batch_id"


def batch_path(table_dir: str, batch_id: int) -> str:
    return os.path.join(table_dir, f"{BATCH_KEY}={batch_id}")


def write_batch(df: DataFrame, table_dir: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Replace this batch's slice of a batch-keyed table.

    Rows of a partition are brought together first, and large partitions are
    split.  Otherwise every task would write a small file into every partition.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(table_dir, batch_id))


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType, extra_partitions: list[T.StructField] | None = None) -> DataFrame:
    """Read a batch-keyed table (``batch_id`` column added); absent reads as empty."""
    fields = list(schema.fields) + [T.StructField(BATCH_KEY, T.LongType())] + list(extra_partitions or [])
    full = T.StructType(fields)
    if not store.path_exists(spark, table_dir):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", table_dir).parquet(table_dir)
