"""SentencePiece encoding and decoding with one best path per text, however long the text is.

A text is cut into the pieces whose scores add up highest.  Texts of more than
``CHUNK`` characters are split, and pieces may cross the splits.  For each chunk
a matrix holds the best score from every way in (how many of its characters
belong to a piece begun before) to every way out.  These matrices combine like
products, with maximum for addition and addition for multiplication, in any
grouping.  That gives the ways in and out on the best path, and each chunk is
then traced back on its own.

The model file orders its pieces by rank; a piece of rank r counts as having
probability 1 / (r + 1), up to a constant.  Characters without a piece are
written as their UTF-8 bytes.  Spaces and the space sign change places, so that
decoding restores every text exactly.

Edge cases: a null text is treated as empty and has no pieces; rows with equal
ids are encoded one by one; an empty table gives an empty result; only id and
text are read.
"""

from __future__ import annotations

import math
import os
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost.llm.texts import in_small_batches, slices
from shiftcost.sources.store import materialize

CHUNK = 1 << 15
SIGN = "▁"

_WORDS = re.compile(f"{SIGN}+[^{SIGN}\n]*|[^{SIGN}\n]+|\n")
_NEVER = -math.inf


def swap_spaces(text: str) -> str:
    """Spaces as the sign that pieces have for them, and the sign as a space."""
    return SIGN.join(text.split(" ")) if SIGN not in text else SIGN.join(part.replace(SIGN, " ") for part in text.split(" "))


def unigram_model(pieces: list[tuple[str, float, int]]) -> bytes:
    """A SentencePiece model file with these pieces (text, score, type) that looks for the best path and leaves texts as they are."""

    def sized(tag: bytes, content: bytes) -> bytes:
        n, size = len(content), b""
        while n > 127:
            size, n = size + bytes([n & 127 | 128]), n >> 7
        return tag + size + bytes([n]) + content

    listed = b"".join(
        sized(b"\x0a", sized(b"\x0a", text.encode()) + b"\x15" + struct.pack("<f", score) + bytes([0x18, kind]))
        for text, score, kind in pieces
    )
    trainer = b"\x18\x01" + b"\x98\x02\x01"  # model type: unigram; bytes for characters without a piece
    normalizer = sized(b"\x0a", b"identity") + b"\x18\x00\x20\x00\x28\x00"  # no prefix, no trimming, no escapes
    return listed + sized(b"\x12", trainer) + sized(b"\x1a", normalizer)


class Pieces:
    """The pieces of a model, with best paths through texts and chunks."""

    def __init__(self, file: str):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_file=file)
        kinds = [
            2 if source.is_unknown(k) else 3 if source.is_control(k) else 6 if source.is_byte(k) else 5 if source.is_unused(k) else 1
            for k in range(source.vocab_size())
        ]
        pieces = [(source.id_to_piece(k), -math.log(1 - source.get_score(k)), kind) for k, kind in enumerate(kinds)]
        self.model = SentencePieceProcessor(model_proto=unigram_model(pieces))
        self.ids = {text: k for k, (text, _, kind) in enumerate(pieces) if kind == 1}
        self.scores = {text: score for text, score, kind in pieces if kind == 1}
        self.longest = max(map(len, self.ids))
        self.bytes_from = source.piece_to_id("<0x00>")
        self.raw = [text.encode() if kind == 1 else b"" for text, _, kind in pieces]
        self.raw[self.bytes_from : self.bytes_from + 256] = [bytes([b]) for b in range(256)]
        self.no_piece = min(self.scores.values()) - 10  # as the library has it
        self.by_id = np.array([score if kind == 1 else 0.0 for _, score, kind in pieces])
        for b in range(256):  # the first byte of a character carries its score
            self.by_id[self.bytes_from + b] = 0.0 if 128 <= b < 192 else self.no_piece
        if any(SIGN in piece.lstrip(SIGN) or ("\n" in piece and piece != "\n") for piece in self.ids):
            raise ValueError("pieces must not span words or lines")

    def path(self, text: str, start: int = 0, stop: int | None = None) -> tuple[list[float], list[int]]:
        """Best score from ``start`` to each place, and where its last piece begins."""
        scores, longest, n = self.scores, self.longest, len(text) if stop is None else stop
        best, back = [_NEVER] * (n + 1), [0] * (n + 1)
        best[start] = 0.0
        for i in range(start, n):
            here = best[i]
            if here == _NEVER:
                continue
            for j in range(i + 1, min(n, i + longest) + 1):
                score = scores.get(text[i:j])
                if score is None:
                    if j > i + 1:
                        continue
                    score = self.no_piece
                if here + score > best[j]:
                    best[j], back[j] = here + score, i
        return best, back

    def trace(self, text: str, start: int = 0) -> tuple[float, list[int]]:
        """Score and ids of the best path from ``start`` to the end of the text."""
        best, back = self.path(text, start)
        ids, j = [], len(text)
        while j > start:
            piece = text[back[j] : j]
            own = self.ids.get(piece)
            ids.append([own] if own is not None else [self.bytes_from + b for b in piece.encode("utf-8", "surrogatepass")])
            j = back[j]
        return best[-1], list(chain.from_iterable(reversed(ids)))

    def encode(self, text: str, start: int = 0) -> list[int]:
        """Ids of the best path from ``start`` (in the word that begins the text) to the end."""
        first = _WORDS.match(text).end() if start else 0
        while first < start:
            first = _WORDS.match(text, first).end()
        head = self.trace(text[:first], start)[1] if first > start else []
        return head + self.model.encode(text[first:], num_threads=1)

    def transfer(self, chunk: str, ahead: str) -> np.ndarray:
        """Best scores of a chunk by characters taken at its start and characters taken from ``ahead``."""
        states, n = self.longest, len(chunk)
        out = np.full((states, states), _NEVER)
        cuts = [m.end() for m in _WORDS.finditer(chunk)]
        inner = [cut for cut in cuts[:-1] if cut >= states]
        ways_in, tail, first = range(min(states, n + 1)), 0, n
        if inner:  # all paths pass the word borders between the first and the last one
            first, tail = inner[0], inner[-1]
        middle = self.by_id[self.model.encode(chunk[first:tail], num_threads=1)].sum() if inner else 0.0
        rest = self._ways_out(chunk[tail:], ahead) if inner else None
        for s in ways_in:
            if inner:
                out[s] = self.path(chunk[:first], s)[0][first] + middle + rest
            else:
                out[s] = self._ways_out(chunk, ahead, s)
        return out

    def _ways_out(self, text: str, ahead: str, start: int = 0) -> np.ndarray:
        n, out = len(text), np.full(self.longest, _NEVER)
        best, _ = self.path(text, start)
        out[0] = best[n]
        for t in range(1, min(self.longest - 1, len(ahead)) + 1):
            for i in range(max(start, n + t - self.longest), n):
                score = self.scores.get(text[i:] + ahead[:t])
                if score is not None:
                    out[t] = max(out[t], best[i] + score)
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The text that the ids were made from."""
        return swap_spaces(b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "surrogatepass"))


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Best scores through two neighbouring stretches."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def border_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at each border between chunks, first and last included, on the best path of the text."""
    if len(matrices) == 1:
        return [0, 0]
    levels = [matrices]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([combine(*below[k : k + 2]) if k + 1 < len(below) else below[k] for k in range(0, len(below), 2)])
    states = [0, 0]
    for below in reversed(levels[:-1]):  # a border between two halves: the state where their scores add up highest
        finer = [states[0]]
        for k in range(0, len(below), 2):
            if k + 1 < len(below):
                finer.append(int(np.argmax(below[k][states[k // 2]] + below[k + 1][:, states[k // 2 + 1]])))
            finer.append(states[k // 2 + 1])
        states = finer
    return states


def encode_texts(docs: DataFrame, pieces: Pieces, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every document."""
    docs = _texts(docs, key, text)
    return _encode_short(docs, pieces, decoded=False).union(_encode_giant(docs, pieces))


def _texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    return in_small_batches(docs).select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))


def _encode_short(docs: DataFrame, pieces: Pieces, decoded: bool) -> DataFrame:
    """Ids of the texts of one chunk; if ``decoded``, also the text decoded from them, by the same worker."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            ids = [np.fromiter(pieces.encode(swap_spaces(t)), np.int32) for t in batch.column("text").to_pylist()]
            columns = {"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.list_(pa.int32()))}
            if decoded:
                columns["text"] = pa.array([pieces.decode(x.tolist()) for x in ids], pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.where(F.length("text") <= CHUNK).mapInArrow(run, "doc_id long, ids array<int>" + ", text string" * decoded)


def _encode_giant(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """Ids of longer texts, chunk by chunk."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "copy", "chunk", "text", "ahead", "matrix"]
        kinds = [pa.int64(), pa.string(), pa.int32(), pa.string(), pa.string(), pa.binary()]
        for batch in slices(batches, "text", 1 << 20):
            for doc_id, t in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                t, copy = swap_spaces(t), uuid.uuid4().hex
                for k, low in enumerate(range(0, len(t), CHUNK)):
                    chunk, ahead = t[low : low + CHUNK], t[low + CHUNK : low + CHUNK + pieces.longest - 1]
                    row = (doc_id, copy, k, chunk, ahead, pieces.transfer(chunk, ahead).tobytes())
                    yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], names)

    def scan(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        shape = pieces.longest, pieces.longest
        states = border_states([np.frombuffer(m).reshape(shape) for m in table.column("matrix").to_pylist()])
        return pa.table(
            [table.column("copy"), table.column("chunk"), pa.array(states[:-1], pa.int32()), pa.array(states[1:], pa.int32())],
            ["copy", "chunk", "enter", "leave"],
        )

    def trace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [pieces.encode(row["text"] + row["ahead"][: row["leave"]], row["enter"]) for row in batch.to_pylist()]
            kept = [batch.column(name) for name in ("doc_id", "copy", "chunk")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "copy", "chunk", "ids"])

    chunks = materialize(
        docs.where(F.length("text") > CHUNK).mapInArrow(
            split, "doc_id long, copy string, chunk int, text string, ahead string, matrix binary"
        ),
        "giant_texts",
    )
    states = chunks.select("copy", "chunk", "matrix").groupBy("copy").applyInArrow(scan, "copy string, chunk int, enter int, leave int")
    traced = chunks.drop("matrix").join(states, ["copy", "chunk"]).mapInArrow(trace, "doc_id long, copy string, chunk int, ids array<int>")
    giant = traced.groupBy("copy").agg(
        F.first("doc_id").alias("doc_id"), F.flatten(F.sort_array(F.collect_list(F.struct("chunk", "ids")))["ids"]).alias("ids")
    )
    return giant.select("doc_id", "ids")


def decode_texts(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that they stand for."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [pieces.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def encode_and_decode(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """The ids of every document, how many there are, and the digest of the text decoded from them."""
    pieces = Pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = _texts(docs, "doc_id", "text")
    giant = materialize(_encode_giant(docs, pieces), "giant_ids")  # else each task would have two workers with a model
    decoded = _encode_short(docs, pieces, decoded=True).union(decode_texts(giant, pieces))
    return decoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"), F.sha2("text", 256).alias("decoded_sha256"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    return encode_and_decode(spark.read.parquet(f"{data_dir}/documents.parquet"))
