"""A Merkle manifest of a corpus, and proofs that copies of its documents are unchanged.

Every document is a leaf.  The documents of a source form a tree in the order
of their ids, and the roots of these trees form one more tree, whose root
stands for the whole corpus.  Every run of up to three neighbours has one node
above it, also a last run of one.

Trees are built and proved in blocks of neighbouring leaves.  For all leaves of
a block together, :func:`missing_nodes` lists the nodes that their proofs need
and that cannot be derived from the leaves themselves (an octopus multiproof).
These few are fetched once for the block; the nodes below them are derived from
the leaves, and each leaf's own proof is put together from both.

Edge cases: a null value is not an empty one; rows with equal ids are ordered
by their digests, so equal rows are interchangeable; null ids and the null
source come first; an empty table has no tree and gives an empty result; only
the columns named in ``COLUMNS`` are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.sources.store import materialize

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3
#: Levels of a block, unless stated otherwise; it has up to RUN ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 6
#: Name of the tree above all sources; those of sources begin with "-" (null) or "=".
TOP = ""

NODE = "tree string, size long, level int, place long, digest string"


def leaf_digest(**values: Column) -> Column:
    """Digest of a document; ``values`` replace its columns by name.  Each value is preceded by its length in bytes."""
    parts = []
    for name in COLUMNS:
        value = values.get(name, F.col(name)).cast("string")
        parts.append(F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)))
    return F.sha2(F.concat(*parts), 256)


def parent(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def height(size: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while size > 1:
        size, levels = -(-size // RUN), levels + 1
    return levels


def climb(row: list[str], levels: int) -> list[list[str]]:
    """``row`` and the rows of nodes above it."""
    rows = [row]
    for _ in range(levels):
        rows.append([parent(rows[-1][k : k + RUN]) for k in range(0, len(rows[-1]), RUN)])
    return rows


def missing_nodes(known: Iterable[int], size: int) -> list[tuple[int, int]]:
    """Level and place of the fewest nodes that, with the ``known`` leaves, give the root of a tree of ``size`` leaves."""
    known, level, missing = set(known), 0, []
    while size > 1:
        above = {k // RUN for k in known}
        missing += [(level, k) for run in sorted(above) for k in range(RUN * run, min(RUN * run + RUN, size)) if k not in known]
        known, size, level = above, -(-size // RUN), level + 1
    return missing


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Adds ``place``, from 0 by ``order`` within each ``tree``, and the tree's ``size``; no task holds a whole tree."""
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = materialize(ordered.withColumn("seat", F.monotonically_increasing_id()), "tree_leaves")
    part = F.shiftright("seat", 33).alias("part")
    tree = Window.partitionBy("tree")  # a row for each task that holds some of its leaves
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = ordered.groupBy("tree", part).agg(F.min("seat").alias("first"), F.count("*").alias("n"))
    runs = runs.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ordered.withColumn("part", part).join(runs, ["tree", "part"]).withColumn("place", F.col("seat") + F.col("shift")).drop("part", "seat", "shift")


def _block_nodes(base: int, block_levels: int, all_levels: bool) -> Callable[[pa.Table], pa.Table]:
    """Builds the nodes above one block of nodes of level ``base``."""

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        size, first = group["size"][0].as_py(), group["place"][0].as_py()
        rows = climb(group["digest"].to_pylist(), min(block_levels, height(size) - base))
        low = 1 if base else 0 if all_levels else len(rows) - 1
        found = [(base + k, first // RUN**k + i, digest) for k in range(low, len(rows)) for i, digest in enumerate(rows[k])]
        levels, places, digests = zip(*found)
        same = [[group[c][0].as_py()] * len(found) for c in ("tree", "size")]
        return pa.table([*same, pa.array(levels, pa.int32()), places, digests], ["tree", "size", "level", "place", "digest"])

    return build


def _nodes(leaves: DataFrame, block_levels: int, all_levels: bool) -> DataFrame:
    """Nodes of all trees from ``tree``, ``size``, ``place`` and ``digest``; those inside the lowest blocks only if ``all_levels``."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    row, tiers = leaves.select("tree", "size", "place", "digest"), []
    for base in range(0, max(1, height(largest)), block_levels):
        blocks = row.withColumn("block", F.floor(F.col("place") / RUN**block_levels)).groupBy("tree", "block")
        tiers.append(materialize(blocks.applyInArrow(_block_nodes(base, block_levels, all_levels), NODE), "tree_nodes"))
        top = base + block_levels
        row = tiers[-1].where((F.col("level") == top) & (F.col("size") > RUN**top)).select("tree", "size", "place", "digest")
    nodes = tiers[0]
    for tier in tiers[1:]:
        nodes = nodes.union(tier)
    return nodes


def _wanted_by(block_size: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lists the nodes that each block has to fetch, with the roots to compare with."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in batch.to_pylist():
                first, size = block["block"] * block_size, block["size"]
                own = [*missing_nodes(range(first, min(first + block_size, size)), size), (height(size), 0)]
                top = [*missing_nodes([block["source_place"]], block["sources"]), (height(block["sources"]), 0)]
                rows += [(block["tree"], block["block"], name, *node) for name, nodes in ((block["tree"], own), (TOP, top)) for node in nodes]
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["for_tree", "block", "tree", "level", "place"])

    return run


def _prover(block_levels: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Proves every leaf of a block, and finds the root that its received copy leads to."""

    def prove(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        size, sources, source_place = (leaves[c][0].as_py() for c in ("size", "sources", "source_place"))
        first = leaves["place"][0].as_py()
        digests, nodes = leaves["leaf"].to_pylist(), {(n["tree"] == TOP, n["level"], n["place"]): n["digest"] for n in fetched.to_pylist()}
        rows = climb(digests, min(block_levels, height(size)))
        above = []  # what stands left and right of the way from the block's top to the root
        for top, at, level, width in ((False, first // RUN ** (len(rows) - 1), len(rows) - 1, size), (True, source_place, 0, sources)):
            while level < height(width):
                run = at // RUN * RUN
                sides = ["".join(nodes.get((top, level, k), "") for k in side) for side in (range(run, at), range(at + 1, run + RUN))]
                above.append(sides)
                at, level = at // RUN, level + 1
        subroot, root = nodes[False, height(size), 0], nodes[True, height(sources), 0]
        proofs, folded = [], []
        for k, received in enumerate(leaves["received"].to_pylist()):
            way = []
            for row in rows[:-1]:
                run = k // RUN * RUN
                way.append(("".join(row[run:k]), "".join(row[k + 1 : run + RUN])))
                k //= RUN
            way += above
            proofs.append(parent([side for sides in way for side in sides]))
            for left, right in way:
                received = parent([left, received, right])
            folded.append(received)
        same = [pa.array([x] * len(digests), pa.string()) for x in (subroot, root)]
        return pa.table(
            [leaves["doc_id"], leaves["leaf"], *same, pa.array(proofs), pa.array(folded), pa.array([f == root for f in folded])],
            ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"],
        )

    return prove


def audit(docs: DataFrame, received_text: str = "received_text", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Checks received copies of documents against the manifest of the originals.

    ``docs`` has the columns of the originals and the text of each copy.
    Returns per document its ``leaf``, the root of its source (``subroot``) and
    of the corpus (``root``), the digest of its proof (``proof_sha256``), the
    root that the copy leads to (``folded_root``) and whether that is the
    corpus's (``verified``).
    """
    tree = F.when(F.col("source").isNull(), "-").otherwise(F.concat(F.lit("="), F.col("source").cast("string")))
    leaves = docs.select(
        tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf_digest().alias("leaf"), leaf_digest(text=F.col(received_text)).alias("received")
    )
    placed = materialize(_placed(materialize(leaves, "leaves"), "doc_id", "leaf"), "placed_leaves")
    below = _nodes(placed.withColumnRenamed("leaf", "digest"), block_levels, all_levels=False)
    roots = below.where((F.pow(F.lit(RUN), "level") >= F.col("size")) & (F.pow(F.lit(RUN), F.col("level") - 1) < F.col("size")))
    tops = roots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("source_tree"), F.col("size").alias("leaves"), "digest")
    tops = materialize(_placed(tops, "source_tree"), "source_roots")
    nodes = below.union(_nodes(tops, block_levels, all_levels=True)).select("tree", "level", "place", "digest")
    trees = tops.select(F.col("source_tree").alias("tree"), F.col("place").alias("source_place"), F.col("size").alias("sources"))
    blocks = placed.select("tree", "size", F.floor(F.col("place") / RUN**block_levels).alias("block")).distinct().join(trees, "tree")
    wanted = blocks.mapInArrow(_wanted_by(RUN**block_levels), "for_tree string, block long, tree string, level int, place long")
    fetched = materialize(wanted.join(nodes, ["tree", "level", "place"]), "fetched_nodes")
    rows = placed.join(trees, "tree").withColumn("block", F.floor(F.col("place") / RUN**block_levels))
    return (
        rows.groupBy("tree", "block")
        .cogroup(fetched.groupBy("for_tree", "block"))
        .applyInArrow(_prover(block_levels), "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    )
