"""Web pages as WARC archives, and an index of all captures in global order.

Records are text, so Spark's own text writer stores them: each ends in two line
breaks, which is the writer's line separator.  Of captures with one payload of
at least ``SHORTEST_REVISIT`` bytes, that with the smallest id keeps it; the
others are revisits that refer to it.

The index is merged as external sorting does it.  The captures of each archive
form a run.  Spark deals all captures over ranges of URL key, time and id and
sorts the pieces of the runs in each range; a loser tree, which compares each
capture with one loser per level, merges the pieces.  Every entry names its
archive and the record's place in it, from which ``fetch`` reads the payload.

Edge cases: a null payload is empty; a null URL leaves out its header and sorts
first; a null time becomes the time of writing; line breaks and spaces in a URL are percent-encoded; rows with
equal ids and payloads are all responses; an empty table gives an empty result;
only the named columns are read.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost.sources.store import materialize, new_run_dir

SHORTEST_REVISIT = 100
ARCHIVE_BYTES = 16 << 20
CAPTURES_PER_RANGE = 20_000
BREAK = "\r\n"

CAPTURE = "url_key string, captured_at string, page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, record_start long, archive string"
CAPTURE_COLUMNS = [part.split()[0] for part in CAPTURE.split(", ")]
CAPTURE_TYPES = [{"string": pa.string(), "long": pa.int64()}[part.split()[1]] for part in CAPTURE.split(", ")]


def write_archives(pages: DataFrame, folder: str, key: str, url: str, payload: str, captured_at: str | None = None) -> None:
    """One record per page below ``folder``, in archives of about ``ARCHIVE_BYTES``.

    ``captured_at`` names a timestamp column.
    """
    written = F.lit(f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}")
    taken = F.date_format(F.to_utc_timestamp(captured_at, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'") if captured_at else written
    rows = pages.select(
        F.col(key).cast("long").alias("page_id"),
        F.regexp_replace(url, r"[\x00-\x20]", "%20").alias("url"),
        F.coalesce(taken, written).alias("captured_at"),
        F.coalesce(F.col(payload), F.lit("")).alias("payload"),
    ).withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload").cast("long")})
    listed = materialize(rows.select("page_id", "digest", "size"), "payload_digests")
    firsts = listed.where(F.col("size") >= SHORTEST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    revisits = listed.join(firsts.where("n > 1").drop("n"), "digest").where("first_id <> page_id").select("page_id", "digest", "first_id").distinct()
    archives = (listed.agg(F.sum("size")).first()[0] or 0) // ARCHIVE_BYTES + 1
    revisit = F.col("first_id").isNotNull()
    body = F.when(revisit, "").otherwise(F.col("payload"))

    def header(name: str, value: Column) -> Column:  # null, and so left out, where the value is null
        return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(BREAK))

    record = F.concat_ws(
        "",
        F.lit(f"WARC/1.1{BREAK}"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:capture:"), F.col("page_id"), F.lit(">"))),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Date", F.col("captured_at")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        header("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:capture:"), F.col("first_id"), F.lit(">")))),
        header("X-Payload-Length", F.when(revisit, F.col("size"))),
        header("Content-Length", F.octet_length(body)),
        F.lit(BREAK),
        body,
    )
    # Payloads are shuffled once: what spreads them over the archives also brings them to their revisits.
    spread = rows.repartition(archives, "page_id", "digest").join(revisits, ["page_id", "digest"], "left")
    spread.select(record.alias("value")).write.option("lineSep", 2 * BREAK).option("compression", "gzip").text(folder)


def url_key(url: str) -> str:
    """Host labels in reverse order, then the path: pages of a site and its subdomains sort together."""
    host, slash, path = url.split("#")[0].partition("://")[2].partition("/")
    host = host.lower().split("@")[-1].removeprefix("www.")
    return ",".join(reversed(host.split(":")[0].split("."))) + ")" + slash + path


def parse_record(content: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Header fields and payload of the record that starts at ``at``, and where the next one starts."""
    end = content.index(b"\r\n\r\n", at) + 4
    fields = dict(line.split(": ", 1) for line in content[at : end - 4].decode().split(BREAK)[1:])
    size = int(fields["Content-Length"])
    return fields, content[end : end + size], end + size + 4


def parse_archive(content: bytes, archive: str) -> Iterator[tuple]:
    """The captures of an archive, in the order and with the columns of ``CAPTURE``."""
    at = 0
    while at < len(content):
        start = at
        fields, payload, at = parse_record(content, start)
        ids = [int(fields[x][13:-1]) if x in fields else None for x in ("WARC-Record-ID", "WARC-Refers-To")]
        kind, url = fields["WARC-Type"], fields.get("WARC-Target-URI")
        told = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        digest = told if kind == "revisit" else hashlib.sha256(payload).hexdigest()
        if digest != told:
            raise ValueError(f"record {ids[0]} does not match its digest")
        length = int(fields.get("X-Payload-Length", len(payload)))
        yield url_key(url) if url else None, fields["WARC-Date"], ids[0], kind, ids[1], length, digest, start, archive


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All captures below ``folder``, with the columns of ``CAPTURE``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = parse_archive(zlib.decompress(content.as_py(), 47), os.path.basename(path))
                columns = list(zip(*rows)) or [()] * len(CAPTURE_TYPES)
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, CAPTURE_TYPES)], CAPTURE_COLUMNS)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    return files.mapInArrow(run, CAPTURE)


def fetch(spark: SparkSession, folder: str, archive: str, record_start: int) -> bytes:
    """The payload of one capture, found through its index entry; only its archive is read."""
    content = spark.read.format("binaryFile").load(os.path.join(folder, archive)).first()["content"]
    return parse_record(zlib.decompress(content, 47), record_start)[1]


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """All items of sorted runs in order, by a loser tree: inner nodes hold losers, the winner leaves."""
    heads = [iter(run) for run in runs]
    n = len(runs)
    current: list[tuple | None] = [next(head, None) for head in heads]

    def beats(a: int, b: int) -> bool:
        return current[b] is None or (current[a] is not None and current[a] <= current[b])

    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if n > 1 else 0
    while n and current[winner] is not None:
        yield current[winner]
        current[winner] = next(heads[winner], None)
        node = (winner + n) // 2
        while node:
            if not beats(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2


def capture_histories(captures: DataFrame) -> DataFrame:
    """The captures with ``part`` and ``place``: ordered by both, they are sorted by URL key, time and id.

    A range holds about ``CAPTURES_PER_RANGE`` captures.  Ranges also follow
    time, id and the record's place, so the history of a URL that holds a third
    of all captures is divided as well.
    """
    order = ["url_key", "captured_at", "page_id", "archive", "record_start"]
    ranges = captures.count() // CAPTURES_PER_RANGE + 1
    pieces = captures.repartitionByRange(ranges, *order).sortWithinPartitions("archive", *order)
    at = [CAPTURE_COLUMNS.index(name) for name in order]

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                runs.setdefault(row[-1], []).append((tuple((row[k] is not None, row[k]) for k in at), row))
        rows = [row for _, row in merge_runs(list(runs.values()))]
        if rows:
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), CAPTURE_TYPES)]
            part = pa.array([TaskContext.get().partitionId()] * len(rows), pa.int32())
            yield pa.RecordBatch.from_arrays([*columns, part, pa.array(range(len(rows)), pa.int64())], [*CAPTURE_COLUMNS, "part", "place"])

    return pieces.select(CAPTURE_COLUMNS).mapInArrow(merge, f"{CAPTURE}, part int, place long")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages as WARC records, reads them back and returns the merged index."""
    folder = os.path.join(new_run_dir(spark, "warc"), "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder, "page_id", "url", "html")
    captures = materialize(read_archives(spark, folder), "captures")
    return capture_histories(captures).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at",
        "archive", "record_start", "part", "place",
    )
