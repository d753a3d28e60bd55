"""Near duplicates by SimHash, found with covering locality-sensitive hashing.

Every bit of the fingerprint gets a non-zero vector over the two-element field;
table v keeps the bits whose vector has an odd product with v.  With
``distance + 1`` dimensions, any ``distance`` bits have a common orthogonal v,
so two fingerprints within the distance agree on all the bits of some table:
no pair is missed.

Inside a table's bucket pairs are not compared one by one.  Two fingerprints
differ in at most two bits exactly if flipping at most one bit in each gives
the same value, so fingerprints are grouped by these values.  Such a group has
at most one member per free bit, however many documents a bucket holds.

Edge cases: a null text, or one without words, has fingerprint zero and is
linked like any other; equal fingerprints share one node; an empty table gives
an empty result; other columns are kept and cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost.llm.components import connected_components
from shiftcost.llm.texts import in_small_batches, numbered, slices
from shiftcost.sources.store import materialize

BITS = 64
DISTANCE = 2
SHINGLE_WORDS = 3

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of the bits of all shingle hashes; words are separated by ASCII white space."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    join, digest = b" ".join, xxhash.xxh64_intdigest
    hashes = np.array([digest(join(run), 42) for run in runs], "<u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every row of ``doc_id`` and ``text``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            bits = np.array([fingerprint(t) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return in_small_batches(docs).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits long")


def covering_masks(distance: int = DISTANCE) -> list[int]:
    """The bits that each table keeps, as unsigned masks."""
    vectors = 2 ** (distance + 1) - 1
    return [
        sum(1 << bit for bit in range(BITS) if ((bit % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)
    ]


def _signed(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct ``bits`` within two differing bits, directly or through others."""
    masks = covering_masks()
    tables = F.array(*(F.struct(F.lit(t).alias("t"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("bucket")) for t, m in enumerate(masks)))
    rows = materialize(prints.select("bits", F.inline(tables)), "simhash_tables")
    shared = materialize(
        rows.groupBy("t", "bucket").agg(F.min("bits").alias("low"), F.max("bits").alias("high")).where("low <> high").select("t", "bucket"),
        "simhash_shared_buckets",
    )
    flips = F.lit([[0] + [_signed(1 << bit) for bit in range(BITS) if not m >> bit & 1] for m in masks]).cast("array<array<long>>")
    centres = rows.join(shared, ["t", "bucket"]).select("t", "bits", F.explode(F.get(flips, F.col("t"))).alias("flip"))
    groups = (
        centres.groupBy("t", F.col("bits").bitwiseXOR(F.col("flip")).alias("centre"))
        .agg(F.min("bits").alias("a"), F.collect_set("bits").alias("members"))
        .where(F.size("members") > 1)
    )
    return groups.select("a", F.explode("members").alias("b")).where("a <> b").distinct()


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id``, the smallest id among all linked documents."""
    return _groups(docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")))


def _groups(docs: DataFrame) -> DataFrame:
    prints = materialize(with_fingerprints(docs), "fingerprints")
    distinct = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    roots = connected_components(near_links(distinct))
    rooted = distinct.join(roots, distinct.bits == roots.node, "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    rooted = materialize(rooted, "rooted_fingerprints")
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = materialize(rooted.join(materialize(groups, "simhash_groups"), "root").select("bits", "component_id"), "named_fingerprints")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id, or the first of several; null ids come last."""
    rows = numbered(docs)
    place = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id").cast("long").alias("id"), "row")
    groups = _groups(rows.select(place.alias("doc_id"), "doc.text"))
    repeats = groups.where("doc_id.row <> component_id.row").select("doc_id.row")
    return rows.join(materialize(repeats, "near_duplicates"), "row", "left_anti").select("doc.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return simhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
