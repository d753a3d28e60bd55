"""Byte-exact removal of passages that an earlier document holds too.

Every string of ``WINDOW`` bytes that also starts in a document with a smaller
id is removed; strings are judged on the texts as given, and matches never
cross documents.

1. Each window is assigned to the smallest hash of the ``GRAM``-byte strings in
   it.  Equal windows have the same one, so they meet wherever they occur.
   Neighbouring windows with the same hash form a segment.
2. Hashes that occur in one document only are dropped.
3. Segments of the other hashes are gathered by hash, equal ones once with their
   smallest document id.  Their suffixes are sorted and intervals of suffixes
   are extended backwards through the Burrows-Wheeler transform, one byte a
   step, which finds the places where neighbours share 0, 1, 2, ... bytes.  At
   ``WINDOW`` bytes it stops: the intervals left are the equal windows.
4. The smallest id of each window goes back to the documents.

Documents travel in slices and hashes in as many buckets.  Both grow with the
square root of the input, so a slice has about ``PACKAGE`` bytes of text for each
bucket, and the rows between them grow in proportion to the text.  (Slices stop
growing at ``MOST`` bytes, about 1 TB of text; rows then hold less each, but are
never more than the hashes.)  A slice reports a hash or segment once, so the
inside of a passage that sits in a third of all documents costs one entry per
slice.  At its edges segments reach into each document's own
text and all differ.  Hashes with more than ``CROWD`` bytes of different segments
are therefore not compared in one place: their windows are gathered one by one
under the hash of all their bytes, which spreads them evenly.

Edge cases: a null text is empty; texts shorter than the window stay whole;
documents with equal ids do not remove from each other; a null id counts as
larger than all others; an empty table gives an empty result; only id and text
are read.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from shiftcost.llm.texts import flat_bytes, powers

WINDOW = 50
GRAM = 20
PACKAGE = 1 << 12
MOST = 1 << 26
BLOCK = 1 << 20
CROWD = 1 << 17

_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)
_BASE = 0xD6E8FEB86659FD93  # odd, so it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 2**64)
_LAST = np.iinfo(np.int64).max
_PACKER = zstandard.ZstdCompressor(1)
_UNPACKER = zstandard.ZstdDecompressor()


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(29))


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows, smallest hash and content hash of each segment of the texts."""
    found = [[np.zeros(0, t)] for t in (np.int64, np.int64, np.uint64, np.uint64)]
    for low in range(0, len(data) - WINDOW + 1, BLOCK):
        part = data[low : low + BLOCK + WINDOW - 1]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[part] * powers(_BASE, len(part))[:-1])])
        back = powers(_INVERSE, len(part))
        least = _mixed((total[GRAM:] - total[:-GRAM]) * back[: len(part) - GRAM + 1])
        width, wanted = 1, WINDOW - GRAM + 1
        while width < wanted:
            step = min(width, wanted - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        inside = np.ones(len(least) + 1, bool)
        inside[-1] = False
        borders = offsets[(offsets > low) & (offsets < low + len(part))] - low
        for border in borders.tolist():
            inside[max(0, border - WINDOW + 1) : border] = False
        new = inside[:-1].copy()
        new[1:] &= ~inside[:-2] | (least[1:] != least[:-1])
        starts = np.flatnonzero(new)
        breaks = np.flatnonzero(np.append(new, True) | ~inside)
        ends = breaks[np.searchsorted(breaks, starts, "right")] if len(starts) else starts
        content = _mixed((total[ends + WINDOW - 1] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))
        for column, values in zip(found, (starts + low, ends - starts, least[starts], content)):
            column.append(values)
    return tuple(np.concatenate(column) for column in found)


def window_contents(data: np.ndarray) -> np.ndarray:
    """The content hash of the window at every place, as ``segments`` gives it for a segment of one window."""
    found = [np.zeros(0, np.uint64)]
    for low in range(0, len(data) - WINDOW + 1, BLOCK):
        part = data[low : low + BLOCK + WINDOW - 1]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[part] * powers(_BASE, len(part))[:-1])])
        back = powers(_INVERSE, len(part))[: len(part) - WINDOW + 1]
        found.append(_mixed((total[WINDOW:] - total[:-WINDOW]) * back + np.uint64(1)))
    return np.concatenate(found)


def contents(texts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The content hashes of segments laid end to end, as ``segments`` gives them."""
    places = _ranges(np.zeros(len(sizes), np.int64), sizes)
    values = np.cumsum(_VALUES[texts] * powers(_BASE, int(sizes.max(initial=0)))[places])
    ends = np.cumsum(sizes) - 1
    return _mixed(np.diff(values[ends], prepend=np.uint64(0)) + (sizes - WINDOW + 1).astype(np.uint64))


def smallest_ids(texts: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For every window of the segments (laid end to end), the smallest id of the segments that hold it."""
    n, ends = len(texts) + len(sizes), np.cumsum(sizes + 1)
    data = np.full(n + 64, 255, np.uint8)  # 255 is in no UTF-8 text, so no interval spans two segments
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    own = np.ones(n, bool)
    own[ends - 1] = False
    data[:n][own] = texts
    # Suffixes in the order of their first 50 bytes or more: by 8 bytes, then by pairs of ranks.
    keys = np.zeros(n, np.uint64)
    for k in range(8):
        keys = keys << np.uint64(8) | data[k : n + k]
    order = np.argsort(keys)
    rank = np.zeros(n + 64, np.uint64)
    for depth in (8, 16, 32):
        new = np.append(True, keys[order[1:]] != keys[order[:-1]])
        rank[order] = np.cumsum(new).astype(np.uint64)
        keys = rank[:n] << np.uint64(32) | rank[depth : n + depth]
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))  # only equal neighbours can still change places
        order[tied] = order[tied][np.argsort(keys[order[tied]])]
    # The transform's rows by the byte that follows: where each row's suffix goes when its first byte is taken off.
    place = np.empty(n + 1, np.int32)
    place[order] = np.arange(n, dtype=np.int32)
    place[n] = place[n - 1]
    longer = place[order + 1]
    first = data[order]
    border = np.append(True, first[1:] != first[:-1])
    open_rows = np.flatnonzero(~border).astype(np.int32)
    above, below = longer[open_rows - 1], longer[open_rows]
    for _ in range(WINDOW - 1):
        interval = np.cumsum(border, dtype=np.int32)
        parted = interval[below] != interval[above]
        border[open_rows[parted]] = True
        open_rows, above, below = (x[~parted] for x in (open_rows, above, below))
    room = ends[owner] - 1 - np.arange(n)
    row_ids = np.where(room >= WINDOW, ids[owner], _LAST)[order]
    least = np.minimum.reduceat(row_ids, np.flatnonzero(border))[np.cumsum(border) - 1]
    out = np.empty(n, np.int64)
    out[order] = least
    return out[room >= WINDOW]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all the ranges, one after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _rows(names: list[str], rows: list[tuple]) -> pa.Table:
    kinds = [pa.int64() if name in ("slice", "bucket") else pa.binary() for name in names]
    return pa.table([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)], names)


def _by_bucket(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that occurs, with the indexes of its hashes."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    firsts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for part in np.split(order, firsts[1:]) if len(order) else []:
        yield int(bucket[part[0]]), part


def _packed(array: np.ndarray) -> bytes:
    return _PACKER.compress(array.tobytes())


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(_UNPACKER.decompress(x), kind) for x in column.to_pylist()]


def _short(hashes: np.ndarray) -> bytes:
    """The upper five bytes of each hash: a chance match only adds a comparison."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()


def _from_short(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.view("<u8")[:, 0]


def _parted(table: pa.Table, column: str) -> tuple[pa.Table, pa.Table]:
    """The rows with a value in the column, and those without."""
    return table.filter(pc.is_valid(table.column(column))), table.filter(pc.is_null(table.column(column)))


def _texts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, offsets and ids of a slice in a fixed order."""
    data, offsets = flat_bytes(table.column("text").combine_chunks())
    return data, offsets, table.column("doc_id").fill_null(_LAST).to_numpy()


def slice_count(n_bytes: int) -> int:
    """The number of slices, and of buckets, for so many bytes of text."""
    return max(math.isqrt(n_bytes // PACKAGE), n_bytes // MOST) + 1


def _blocks(groups: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Indexes of whole groups, about ``BLOCK`` bytes at a time."""
    order = np.argsort(groups, kind="stable")
    firsts = np.flatnonzero(np.diff(groups[order], prepend=-1))
    before = (np.cumsum(sizes[order]) - sizes[order])[firsts] // BLOCK
    return np.split(order, firsts[np.flatnonzero(np.diff(before)) + 1])


def removed_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", others: list[str] | None = None) -> DataFrame:
    """``doc_id``, ``text`` (binary) and ``removed`` (binary, one 0 or 1 per byte) of every document.

    The columns named in ``others`` come along in the struct ``others``.
    """
    n_bytes = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    slices = buckets = slice_count(n_bytes)
    carried = [F.struct(*(F.col(f"`{name}`") for name in others)).alias("others")] if others else []
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"), *carried)
    result = StructType([*docs.schema.fields, StructField("removed", BinaryType())])
    sliced = docs.withColumn("slice", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(slices)))

    def report(keys: tuple, table: pa.Table) -> pa.Table:
        """The hashes of a slice; for each, how often 128 bytes of different segments double, and if two documents hold it."""
        data, offsets, _ = _texts(table)
        starts, windows, hashes, content = segments(data, offsets)
        order = np.lexsort((content, hashes))
        doc = np.searchsorted(offsets, starts[order], "right")
        unique, firsts = np.unique(hashes[order], return_index=True)
        notes = np.zeros(len(firsts), np.uint8)
        if len(firsts):
            sizes = np.where(np.diff(content[order], prepend=~content[order[:1]]) != 0, windows[order] + WINDOW - 1, 0)
            doublings = np.ceil(np.log2(np.maximum(128, np.add.reduceat(sizes, firsts)) / 128)).astype(np.uint8)
            notes = 2 * doublings + (np.minimum.reduceat(doc, firsts) != np.maximum.reduceat(doc, firsts))
        return _rows(
            ["bucket", "slice", "hashes", "notes"],
            [(b, keys[0].as_py(), _short(unique[k]), notes[k].tobytes()) for b, k in _by_bucket(unique, buckets)],
        )

    def shared(table: pa.Table) -> pa.Table:
        """The hashes of a bucket that occur in more than one document and if they are crowded, for each slice that holds them."""
        own = [_from_short(x) for x in table.column("hashes").to_pylist()]
        notes = np.concatenate([np.frombuffer(x, np.uint8) for x in table.column("notes").to_pylist()])
        _, which, counts = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        counts += np.bincount(which, notes % 2, len(counts)).astype(np.int64)
        crowded = np.bincount(which, 128 * 2.0 ** (notes // 2), len(counts)) > CROWD
        borders = np.cumsum([len(x) for x in own])[:-1]
        parts = zip(table.column("slice").to_pylist(), own, np.split(counts[which] > 1, borders), np.split(crowded[which], borders))
        rows = [(s, _short(x[k] << np.uint64(24)), c[k].tobytes()) for s, x, k, c in parts if k.any()]
        return _rows(["slice", "hashes", "crowded"], rows)

    def gather(left: pa.Table, right: pa.Table) -> pa.Table:
        """The segments of a slice under shared hashes, each once with its smallest id.

        Under crowded hashes, the content hashes of their windows instead, with the smallest and the largest id.
        """
        names = ["bucket", "slice", "hashes", "sizes", "ids", "texts"]
        if not right.num_rows or not left.num_rows:
            return _rows(names, [])
        data, offsets, ids = _texts(left)
        starts, windows, hashes, content = segments(data, offsets)
        shared_hashes = np.concatenate([_from_short(x) for x in right.column("hashes").to_pylist()])
        crowded = np.concatenate([np.frombuffer(x, bool) for x in right.column("crowded").to_pylist()])
        single = np.isin(hashes >> np.uint64(24), shared_hashes[crowded])
        places = _ranges(starts[single], windows[single])
        place_owners = np.repeat(ids[np.searchsorted(offsets, starts[single], "right") - 1], windows[single])
        wanted = np.isin(hashes >> np.uint64(24), shared_hashes[~crowded])
        starts, windows, hashes, content = (x[wanted] for x in (starts, windows, hashes, content))
        owners = ids[np.searchsorted(offsets, starts, "right") - 1]
        order = np.lexsort((owners, content))
        order = order[np.append(True, np.diff(content[order]) != 0)[: len(order)]]
        sizes = windows + WINDOW - 1
        rows = []
        for bucket, k in _by_bucket(hashes[order], buckets):
            k = order[k]
            text = data[_ranges(starts[k], sizes[k])]
            rows.append((bucket, left.column("slice")[0].as_py(), _short(hashes[k]), *map(_packed, (sizes[k], owners[k], text))))
        if len(places):
            found = window_contents(data)[places]
            order = np.lexsort((place_owners, found))
            unique, firsts = np.unique(found[order], return_index=True)
            low, high = place_owners[order[firsts]], place_owners[order[np.append(firsts[1:], len(order)) - 1]]
            for bucket, k in _by_bucket(unique, buckets):
                rows.append((bucket, left.column("slice")[0].as_py(), unique[k].tobytes(), None, _packed(np.append(low[k], high[k])), None))
        return _rows(names, rows)

    def count(table: pa.Table) -> list[tuple]:
        """The smallest id of each single window, for each slice that holds it under a larger one."""
        own = [np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()]
        low, high = (np.concatenate(x) for x in zip(*(np.split(x, 2) for x in _unpacked(table.column("ids"), np.int64))))
        unique, which = np.unique(np.concatenate(own), return_inverse=True)
        least = np.full(len(unique), _LAST)
        np.minimum.at(least, which, low)
        borders = np.cumsum([len(x) for x in own])[:-1]
        parts = zip(table.column("slice").to_pylist(), own, np.split(least[which], borders), np.split(least[which] < high, borders))
        return [(s, x[k].tobytes(), None, _packed(x_least[k])) for s, x, x_least, k in parts if k.any()]

    def compare(table: pa.Table) -> pa.Table:
        """The smallest id of every window of a bucket's segments, for each slice that holds them."""
        names = ["slice", "content", "windows", "least"]
        table, single = _parted(table, "texts")
        rows = count(single) if single.num_rows else []
        if not table.num_rows:
            return _rows(names, rows)
        hashes = np.concatenate([_from_short(x) for x in table.column("hashes").to_pylist()])
        sizes = _unpacked(table.column("sizes"), np.int64)
        text = np.concatenate(_unpacked(table.column("texts"), np.uint8))
        all_sizes, all_ids = np.concatenate(sizes), np.concatenate(_unpacked(table.column("ids"), np.int64))
        every = contents(text, all_sizes)
        content = np.split(every, np.cumsum([len(x) for x in sizes])[:-1])
        order = np.lexsort((all_ids, every))
        once = order[np.append(True, np.diff(every[order]) != 0)]
        known, own_sizes = every[once], all_sizes[once]
        text_starts = np.cumsum(all_sizes) - all_sizes
        windows = own_sizes - WINDOW + 1
        least = np.repeat(all_ids[once], windows)
        _, which, alike = np.unique(hashes[once], return_inverse=True, return_counts=True)
        firsts = np.cumsum(windows) - windows
        several = np.flatnonzero(alike[which] > 1)  # a segment alone under its hash shares no window with another one
        for k in _blocks(which[several], own_sizes[several]) if len(several) else []:
            k = several[k]
            found = smallest_ids(text[_ranges(text_starts[once[k]], own_sizes[k])], own_sizes[k], all_ids[once[k]])
            least[_ranges(firsts[k], windows[k])] = found
        for s, c in zip(table.column("slice").to_pylist(), content):
            at = np.searchsorted(known, c)
            rows.append((s, c.tobytes(), _packed(windows[at]), _packed(least[_ranges(firsts[at], windows[at])])))
        return _rows(names, rows)

    def mark(left: pa.Table, right: pa.Table) -> pa.Table:
        """The removed bytes of each document of a slice."""
        data, offsets, ids = _texts(left)
        covered = np.zeros(len(data) + 1, np.int32)
        right, single = _parted(right, "windows")
        if single.num_rows:
            known = np.frombuffer(b"".join(single.column("content").to_pylist()), np.uint64)
            order = np.argsort(known)
            known, least = known[order], np.concatenate(_unpacked(single.column("least"), np.int64))[order]
            content = window_contents(data)
            likely = np.zeros(1 << 20, bool)  # most windows end at this look-up
            likely[known >> np.uint64(44)] = True
            places = np.flatnonzero(likely[content >> np.uint64(44)])
            at = np.minimum(np.searchsorted(known, content[places]), len(known) - 1)
            doc = np.searchsorted(offsets, places, "right")
            places = places[(known[at] == content[places]) & (places + WINDOW <= offsets[doc]) & (least[at] < ids[doc - 1])]
            np.add.at(covered, places, 1)
            np.add.at(covered, places + WINDOW, -1)
        if right.num_rows:
            starts, windows, _, content = segments(data, offsets)
            known = np.frombuffer(b"".join(right.column("content").to_pylist()), np.uint64)
            sizes, least = (np.concatenate(_unpacked(right.column(name), np.int64)) for name in ("windows", "least"))
            order = np.argsort(known)
            at = order[np.minimum(np.searchsorted(known, content, sorter=order), len(order) - 1)]
            hit = known[at] == content
            starts, windows, at = starts[hit], windows[hit], at[hit]
            places = _ranges(starts, windows)
            owners = np.repeat(ids[np.searchsorted(offsets, starts, "right") - 1], windows)
            places = places[least[_ranges((np.cumsum(sizes) - sizes)[at], windows)] < owners]
            np.add.at(covered, places, 1)
            np.add.at(covered, places + WINDOW, -1)
        removed = (np.cumsum(covered)[:-1] > 0).astype(np.uint8)
        marks = [removed[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        return pa.table([*(left.column(name) for name in result.names[:-1]), pa.array(marks, pa.binary())], result.names)

    by_slice = sliced.groupBy("slice")
    reports = by_slice.applyInArrow(report, "bucket long, slice long, hashes binary, notes binary")
    replies = reports.groupBy("bucket").applyInArrow(shared, "slice long, hashes binary, crowded binary")
    gathered = by_slice.cogroup(replies.groupBy("slice")).applyInArrow(
        gather, "bucket long, slice long, hashes binary, sizes binary, ids binary, texts binary"
    )
    answers = gathered.groupBy("bucket").applyInArrow(compare, "slice long, content binary, windows binary, least binary")
    return by_slice.cogroup(answers.groupBy("slice")).applyInArrow(mark, result)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents without the removed bytes; a character that loses a byte goes as a whole, an emptied document too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                np.frombuffer(t or b"", np.uint8)[np.frombuffer(r, np.uint8) == 0].tobytes().decode("utf-8", "ignore")
                for t, r in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([batch.column("others"), pa.array(texts, pa.string())], ["others", "left_text"])

    marked = removed_bytes(docs, others=[name for name in docs.columns if name not in ("text", "n_chars")])
    left = marked.mapInArrow(run, StructType([marked.schema["others"], StructField("left_text", StringType())])).where("left_text <> ''")
    new = {"text": F.col("left_text"), "n_chars": F.length("left_text").cast("long")}
    return left.select(*(new.get(name, F.col(f"others.`{name}`")).alias(name) for name in docs.columns))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes every document loses, in how many places, and the digest of what is left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, removed in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist()):
                gone = np.frombuffer(removed, np.uint8)
                kept = np.frombuffer(text or b"", np.uint8)[gone == 0].tobytes()
                spans = int((np.diff(gone, prepend=np.uint8(0)) == 1).sum())
                rows.append((len(gone), len(gone) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    marked = removed_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return marked.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
