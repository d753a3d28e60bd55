"""Repeated passages removed by content-defined chunks.

A gear hash rolls over the bytes of a text: it doubles with every byte and adds
the byte's table value, so only the last 32 bytes count.  A chunk ends where
the hash is the smallest within ``REACH`` bytes on either side.  Cuts thus
depend on nearby bytes alone: text inserted before a passage moves its cuts
along with it.  Of all chunks with one digest, the first (by document id, then
place) stays and the others are removed.

Edge cases: a null text is empty and has no chunks; a text shorter than the
window is one chunk; rows with equal ids are taken one after another, and those
with a null id come last; an empty table gives an empty result; only id and text are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost.llm.texts import flat_bytes, numbered, slices

REACH = 32
LONGEST = 4096
GEAR = np.frombuffer(b"".join(hashlib.sha256(bytes([b])).digest()[:4] for b in range(256)), "<u4")


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Ends of the chunks of one text, ascending; the last one is its length."""
    if not len(data):
        return np.zeros(0, np.int64)
    rolled = GEAR[data]
    for width in (1, 2, 4, 8, 16):
        before = rolled[:-width] << np.uint32(width)
        rolled = np.concatenate([rolled[:width], rolled[width:] + before])
    window = 2 * REACH + 1
    if len(data) < window:
        return np.array([len(data)])
    lowest, width = rolled, 1
    while 2 * width <= window:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    rest = window - width
    lowest = np.minimum(lowest[: len(lowest) - rest], lowest[rest:])
    cuts = np.flatnonzero(rolled[REACH : len(rolled) - REACH] == lowest) + REACH + 1
    cuts = np.append(cuts, len(data))
    cuts = cuts[np.append(True, np.diff(cuts) >= REACH)]  # a run of equal hashes ends one chunk, not one per byte
    cuts[-1] = len(data)
    sizes = np.diff(cuts, prepend=0)
    if sizes.max() <= LONGEST:
        return cuts
    return np.concatenate([np.append(np.arange(end - size + LONGEST, end, LONGEST), end) for end, size in zip(cuts, sizes)])


def chunk_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row``, ``place`` and 16-byte ``digest`` of every chunk."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = flat_bytes(batch.column("text"))
            rows, places, digests = [], [], []
            for row in range(batch.num_rows):
                own = data[offsets[row] : offsets[row + 1]]
                ends, raw, start = chunk_ends(own), own.tobytes(), 0
                for end in ends.tolist():
                    digests.append(hashlib.blake2b(raw[start:end], digest_size=16).digest())
                    start = end
                rows.append(np.full(len(ends), row))
                places.append(np.arange(len(ends)))
            rows = np.concatenate(rows) if rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows)),
                    batch.column("row").take(pa.array(rows)),
                    pa.array(np.concatenate(places) if places else rows, pa.int32()),
                    pa.array(digests, pa.binary()),
                ],
                ["doc_id", "row", "place", "digest"],
            )

    return docs.mapInArrow(run, "doc_id long, row long, place int, digest binary")


def drop_repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts without the chunks that an earlier document, or an earlier place in the same one, holds too.

    First places are found with one aggregation by digest and go back to their
    documents, so no row is ever joined on a digest that many documents share.
    """
    docs = numbered(docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))).select("doc.*", "row")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row", "place")
    firsts = chunk_digests(docs).groupBy("digest").agg(F.min(order).alias("first"))
    kept = firsts.select("first.row", "first.place").groupBy("row").agg(F.collect_list("place").alias("places"))
    joined = docs.join(kept.hint("shuffle_merge"), "row", "left").select("doc_id", "text", "places")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = flat_bytes(batch.column("text"))
            columns = {name: [] for name in ("n_bytes", "n_removed", "n_chunks", "n_removed_chunks", "text")}
            for row, places in enumerate(batch.column("places").to_pylist()):
                own = data[offsets[row] : offsets[row + 1]]
                sizes = np.diff(chunk_ends(own), prepend=0)
                stay = np.zeros(len(sizes), bool)
                stay[places or []] = True
                left = own[np.repeat(stay, sizes)]
                for name, value in zip(columns, (len(own), len(own) - len(left), len(sizes), len(sizes) - int(stay.sum()), left.tobytes().decode("utf-8", "ignore"))):
                    columns[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(v, pa.string() if name == "text" else pa.int64()) for name, v in columns.items())],
                ["doc_id", *columns],
            )

    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_chunks long, n_removed_chunks long, text string")


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the chunks that were seen before."""
    return drop_repeated_chunks(spark.read.parquet(f"{data_dir}/documents.parquet"))
