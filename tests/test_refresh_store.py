"""The stored full refresh: committed versions, reruns and stale rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shiftcost.plans import refresh
from shiftcost.sources import store


def _rows(df):
    return sorted(df.collect(), key=repr)


def test_rerun_publishes_identical_tables(spark, sf0001):
    root = store.new_run_dir(spark, "test-refresh")
    first = _rows(refresh.full_refresh(spark, sf0001, root))
    fact_first = _rows(store.read_published(spark, os.path.join(root, "fact_timesheets")))
    second = _rows(refresh.full_refresh(spark, sf0001, root))
    assert first == second
    assert _rows(store.read_published(spark, os.path.join(root, "fact_timesheets"))) == fact_first
    assert first == _rows(refresh.monthly_branch_rate(spark, sf0001))


def test_newest_committed_version_wins_and_uncommitted_is_ignored(spark):
    table = os.path.join(store.new_run_dir(spark, "test-publish"), "t")
    store.publish(spark.range(3).withColumn("v", F.lit("old")), table)
    store.publish(spark.range(2).withColumn("v", F.lit("new")), table)
    # A version written without its commit marker, as a failed run leaves it.
    spark.range(7).withColumn("v", F.lit("half")).write.parquet(os.path.join(table, "v-99999999999999999999-zzzzzz"))
    got = store.read_published(spark, table)
    assert sorted(r.v for r in got.collect()) == ["new", "new"]
