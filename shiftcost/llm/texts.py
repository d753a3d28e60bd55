"""Texts of Arrow batches as flat byte arrays, for vectorised scans inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost.sources.store import materialize

SLICE_BYTES = 4 << 20
KEPT_POWERS = (1 << 20) + 64  # workers live on, and what they keep adds up


_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def lower_ascii(text: str) -> str:
    """The text with A to Z in lower case; other letters stay as they are."""
    return text.encode("utf-8", "surrogatepass").translate(_LOWER).decode("utf-8", "surrogatepass")


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a string column in one byte array, and the offsets of each text (null: empty)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def in_small_batches(docs: DataFrame) -> DataFrame:
    """Lets Spark hand rows to Python workers in batches of about ``SLICE_BYTES``, for the rest of the session.

    By default a batch has up to 10,000 rows, and texts of that many rows are
    held several times over between the JVM and its workers.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(SLICE_BYTES))
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return docs


def slices(batches: Iterable[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``most`` bytes of text; a longer text stands alone."""
    for batch in batches:
        sizes = np.cumsum(np.diff(flat_bytes(batch.column(text))[1]))
        first = 0
        while first < batch.num_rows:
            before = sizes[first - 1] if first else 0
            end = max(first + 1, int(np.searchsorted(sizes, before + most, "right")))
            yield batch.slice(first, end - first)
            first = end


def numbered(docs: DataFrame) -> DataFrame:
    """``doc`` (the input row) and ``row``, its own number: ids can be null or occur twice.

    Written once, as the numbers could differ each time they are computed.
    """
    return materialize(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered_documents")


def powers(base: int, n: int, known: dict[int, np.ndarray] = {}) -> np.ndarray:
    """The powers 0 to n of ``base`` modulo 2^64; those of usual lengths are computed once."""
    if n < len(known.get(base, ())):
        return known[base][: n + 1]
    powers = np.full(n + 1, base, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    if n <= KEPT_POWERS:
        known[base] = powers
    return powers
