"""Connected components of a graph given as pairs of long node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost.sources.store import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of ``links`` (``a``, ``b``).

    Each step takes the smallest root among the neighbours, then replaces each
    root by its own root, which halves long chains.  Steps end in a written
    table, so plans stay short and no step depends on an executor's memory.
    Empty links give an empty table.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    edges = materialize(both, "component_links")
    roots = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")), "roots")
    while True:
        near = edges.join(roots, edges.b == roots.node).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        hooked = materialize(
            roots.join(near, "node").select("node", "root", F.least("root", "near").alias("next")), "hooked_roots"
        )
        parent = hooked.select(F.col("node").alias("next"), F.col("next").alias("above"))
        jumped = materialize(
            hooked.join(parent, "next").select("node", F.col("above").alias("root"), (F.col("above") != F.col("root")).alias("moved")),
            "roots",
        )
        roots = jumped.select("node", "root")
        if jumped.where("moved").isEmpty():
            return roots
