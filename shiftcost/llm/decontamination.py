"""Benchmark passages in a corpus, found through a positional inverted index.

The index is partitioned by document: each shard holds its documents' words as
sorted lists of places, one list per word.  A search takes every window of
consecutive benchmark words, starts from the words with the shortest lists of the
shard, shifts the lists by the words' offsets in the window and intersects them.
Lists that meet in one place are phrase matches.  Lists that meet within ``SLACK``
places are proximity matches: words were added, dropped or moved.  One word of a
whole window may also be replaced or lost; shorter items need all of theirs.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z
in lower case.

Edge cases: a null or empty text has no words, and an item without words
matches nothing; an item shorter than the window is one window; items that
repeat count once by id, and a null item id is skipped; rows with equal ids stay
separate; empty tables give empty or uncontaminated results; only ids and texts
are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost.llm.texts import flat_bytes, in_small_batches, numbered, powers, slices
from shiftcost.sources.store import materialize

WINDOW = 10
SLACK = 2
ITEMS_AT_ONCE = 50_000
PLACES_AT_ONCE = 1 << 17
SHARD_BYTES = 1 << 20

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_IN_WORD = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122))
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64

INDEX = "shard string, doc_ids array<long>, first_words binary, terms binary, first_places binary, places binary"


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts, and how many words come before each text."""
    data = _LOWER[data]
    inside = _IN_WORD[data]
    joined = inside[1:] & inside[:-1]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    joined[borders - 1] = False
    starts = np.flatnonzero(inside & np.append(True, ~joined)[: len(data)])
    ends = np.flatnonzero(inside & np.append(~joined, True)[: len(data)]) + 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * powers(_BASE, len(data))[: len(data)])])
    hashes = (total[ends] - total[starts]) * powers(pow(_BASE, -1, 2**64), len(data))[starts]
    hashes ^= hashes >> np.uint64(29)
    return hashes * np.uint64(0xBF58476D1CE4E5B9), np.searchsorted(starts, offsets)


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per shard of about ``SHARD_BYTES`` of text, with the lists of places of all its words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, "text", SHARD_BYTES)):
            hashes, first_words = word_hashes(*flat_bytes(batch.column("text")))
            places = np.argsort(hashes, kind="stable").astype(np.int32)
            terms, first_places = np.unique(hashes[places], return_index=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([f"{part}-{number}"]),
                    pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    *(pa.array([x.tobytes()], pa.binary()) for x in (first_words, terms, np.append(first_places, len(places)), places)),
                ],
                ["shard", "doc_ids", "first_words", "terms", "first_places", "places"],
            )

    rows = in_small_batches(docs).select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, INDEX)


def item_windows(items: list[tuple[object, str | None]]) -> dict[tuple[int, ...], set[str]]:
    """The ids of the items that hold each window of word hashes."""
    windows: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        words = word_hashes(*flat_bytes(pa.array([text or ""])))[0].tolist()
        for first in range(max(1, len(words) - WINDOW + 1) if words and item is not None else 0):
            windows.setdefault(tuple(words[first : first + WINDOW]), set()).add(str(item))
    return windows


def intersect(wanted: np.ndarray, terms: np.ndarray, first_places: np.ndarray, places: np.ndarray, first_words: np.ndarray) -> Iterator[tuple[int, int, int, bool]]:
    """Where the windows (rows of word hashes) stand in a shard: window, start, document, and whether it is the exact phrase.

    A place matches if the offset-adjusted places of all words but one in every
    ``WINDOW`` lie within ``SLACK`` of each other, in one document.  At least one
    of a window's rarest words is then there, so the search starts from those
    alone.  Many windows are searched at once: with the number of its word in
    front, every place of the shard stands in one sorted array.
    """
    if not len(terms) or not len(wanted):
        return
    length = wanted.shape[1]
    at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    known = terms[at] == wanted
    spare = length // WINDOW - (~known).sum(axis=1)
    windows = np.flatnonzero(spare >= 0)
    sizes = np.where(known, np.diff(first_places)[at], len(places) + 1)
    order = np.argsort(sizes, axis=1, kind="stable")  # rarest first, unknown words last
    listed = (np.repeat(np.arange(len(terms)), np.diff(first_places)) << 32) + places

    rarest = [(w, k) for w in windows.tolist() for k in order[w, : spare[w] + 1].tolist() if known[w, k]]
    seeds = np.array(rarest, np.int64).reshape(-1, 2)
    ends = np.cumsum(sizes[seeds[:, 0], seeds[:, 1]])
    blocks = np.split(seeds, np.flatnonzero(np.diff(ends // PLACES_AT_ONCE)) + 1)
    for block in blocks:
        count = sizes[block[:, 0], block[:, 1]]
        shift = first_places[at[block[:, 0], block[:, 1]]] - (np.cumsum(count) - count)
        found = places[np.repeat(shift, count) + np.arange(count.sum())].astype(np.int64)
        window, start = np.repeat(block[:, 0], count), found - np.repeat(block[:, 1], count)
        exact, missed = known.all(axis=1)[window], np.zeros(len(window), np.int64)
        for rank in range(length):
            k = order[window, rank]
            key = (at[window, k] << 32) + start + k
            after = np.searchsorted(listed, key)
            gap = np.minimum(np.abs(listed[np.minimum(after, len(listed) - 1)] - key), np.abs(listed[np.maximum(after - 1, 0)] - key))
            there = known[window, k]
            missed += there & (gap > SLACK)
            near = missed <= spare[window]
            exact &= gap == 0
            found, window, start, exact, missed = (x[near] for x in (found, window, start, exact, missed))
        doc = np.searchsorted(first_words, found, "right") - 1
        first, end = first_words[doc], first_words[doc + 1]
        exact &= (start >= first) & (start + length <= end)
        close = exact.copy()
        for back in range(SLACK + 1):
            together = np.zeros(len(window), np.int64)
            for k in range(length):
                word, low = at[window, k] << 32, start + k - back
                after = np.searchsorted(listed, word + np.maximum(low, first))
                place = listed[np.minimum(after, len(listed) - 1)] - word
                together += known[window, k] & (after < len(listed)) & (place <= low + SLACK) & (place < end)
            close |= together >= length - length // WINDOW
        yield from zip(*(x[close].tolist() for x in (window, start, doc, exact)))


def _search(index: DataFrame, items: list[tuple[object, str | None]]) -> DataFrame:
    windows = item_windows(items)
    by_length: dict[int, list[tuple[int, ...]]] = {}
    for window in windows:
        by_length.setdefault(len(window), []).append(window)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first_words, terms = np.frombuffer(row["first_words"], np.int64), np.frombuffer(row["terms"], np.uint64)
                first_places, places = np.frombuffer(row["first_places"], np.int64), np.frombuffer(row["places"], np.int32)
                n = len(row["doc_ids"])
                hits, exact_items, near_items = ([set() for _ in range(n)] for _ in range(3))
                for length, same in by_length.items():
                    for k, start, doc, full in intersect(np.array(same, np.uint64), terms, first_places, places, first_words):
                        near_items[doc] |= windows[same[k]]
                        if full:
                            exact_items[doc] |= windows[same[k]]
                            hits[doc].update(range(start, start + length))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["shard"]] * n),
                        pa.array(range(n), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(np.diff(first_words), pa.int64()),
                        pa.array([list(x) for x in hits], pa.list_(pa.int64())),
                        pa.array([list(x) for x in exact_items], pa.list_(pa.string())),
                        pa.array([list(x) for x in near_items], pa.list_(pa.string())),
                    ],
                    ["shard", "row", "doc_id", "n_words", "hits", "items", "near_items"],
                )

    return index.mapInArrow(
        run, "shard string, row int, doc_id long, n_words long, hits array<long>, items array<string>, near_items array<string>"
    )


def find_passages(index: DataFrame, benchmark: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """One row per indexed document with the benchmark words and items found in it.

    The benchmark is the query set: it is read in blocks of ``ITEMS_AT_ONCE``
    items, and every block is held against the whole index.
    """
    rows = benchmark.select(F.col(key), F.col(text)).toLocalIterator()
    found = [_search(index, [tuple(item) for item in block]) for block in batched(rows, ITEMS_AT_ONCE)] or [_search(index, [])]

    def together(column: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(column)))).alias(column)

    return (
        reduce(DataFrame.union, found)
        .groupBy("shard", "row")
        .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), *map(together, ("hits", "items", "near_items")))
        .select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), "items", "near_items")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window."""
    rows = numbered(docs)
    index = materialize(build_index(rows.select("row", "doc.text"), "row"), "word_index")
    found = find_passages(index, benchmark).where("n_hit > 0").select(F.col("doc_id").alias("row"))
    return rows.join(materialize(found, "contaminated"), "row", "left_anti").select("doc.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    index = materialize(build_index(spark.read.parquet(f"{data_dir}/documents.parquet")), "word_index")
    found = find_passages(index, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
