"""Token ids of a corpus in grammar-compressed shards.

Documents are encoded in the order of their ids.  About ``SHARD_IDS`` ids make a
shard, which is compressed by Re-Pair: the most frequent pairs of neighbours
become new symbols, again and again, until no pair is frequent enough to save
the bytes that its rule takes.  A shard
stores its rules (two symbols each), the remaining sequence, and how many ids
lie before each of its documents.  With the expansion lengths of the symbols,
any range of ids is decoded without the rest.

Shards are rows of a Parquet table, so Spark commits them and a lost task leaves
nothing half-written.

Edge cases: a null text is empty and has the end id only; a null document id
sorts first; rows with equal ids are stored one after another; an empty table
gives no shards; only id and text are read.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftcost.llm.texts import flat_bytes, in_small_batches, slices
from shiftcost.sources.store import materialize

END_ID = 2
SHARD_IDS = 1 << 20
RULE_BYTES = 16
KNOWN_WORDS = 500_000
WORDS_AT_ONCE = 500
CELLS = 1 << 18  # as many as 18 bits number

SHARD = "part int, number int, n_ids long, doc_ids array<long>, firsts binary, rules binary, lengths binary, sequence binary"

def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts may be cut without changing their tokens, and where they begin and end.

    Byte-level pre-tokenizers always start a new piece at a single space between
    other characters, and at a punctuation mark behind a letter.  A space next to
    a character that could be one of Unicode's other spaces is left alone.
    """
    spaces = np.flatnonzero(data == 32)
    spaces = spaces[(spaces > 2) & (spaces < len(data) - 1)]
    after, before = data[spaces + 1], data[spaces - 1]
    plain = (after > 32) & ~np.isin(after, _MAY_BE_SPACE) & (before > 32)
    plain &= (before < 128) | ((data[spaces - 2] != 0xC2) & ~np.isin(data[spaces - 3], _MAY_BE_SPACE))
    marks = np.flatnonzero(np.isin(data, _MARKS))
    marks = marks[marks > 0]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = cut[spaces[plain]] = cut[marks[_LETTER[data[marks - 1]]]] = True
    return np.flatnonzero(cut)


_MAY_BE_SPACE = np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8)  # first bytes of all spaces beyond ASCII
_MARKS = np.frombuffer(b".,;:!?", np.uint8)
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])


class Encoder:
    """A byte-level tokenizer that encodes each distinct word once while it remembers it.

    Known words are one Arrow column, and their ids one array, so that many words
    take little memory and are looked up together.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        tokens = [self.tokenizer.id_to_token(k) or "" for k in range(self.tokenizer.get_vocab_size())]
        self.n_bytes = np.array([len(token) for token in tokens])  # one character stands for one byte
        self.forget()

    def forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, words: pa.Array) -> np.ndarray:
        """Encodes words and returns their places among the known ones.

        Many go in one text where that cuts them off from each other: words that
        begin with a space, and those from a punctuation mark to a letter.
        """
        data, offsets = flat_bytes(words)
        first, last = data[offsets[:-1]], data[offsets[1:] - 1]
        second = data[np.minimum(offsets[:-1] + 1, len(data) - 1)]
        spaced = (first == 32) & (np.diff(offsets) > 1) & (second > 32) & ~np.isin(second, _MAY_BE_SPACE)
        marked = np.isin(first, _MARKS) & _LETTER[last]
        order = np.argsort(np.where(spaced, 0, np.where(marked, 1, 2)), kind="stable")
        words = words.take(pa.array(order))
        data, offsets = flat_bytes(words)
        alone = spaced.sum() + marked.sum()
        borders = np.concatenate([np.arange(0, spaced.sum(), WORDS_AT_ONCE), np.arange(spaced.sum(), alone, WORDS_AT_ONCE), np.arange(alone, len(words) + 1)])
        borders, data = offsets[borders].tolist(), data.tobytes()
        texts = [data[a:b].decode() for a, b in zip(borders, borders[1:])]
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in encoded])
        ends = np.searchsorted(np.cumsum(self.n_bytes[ids]), offsets[1:]) + 1
        places = np.empty(len(words), np.int64)
        places[order] = np.arange(len(words)) + len(self.words)
        self.words = pa.concat_arrays([self.words, words])
        self.ends = np.concatenate([self.ends, ends + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with ``END_ID`` behind it, and how many each has."""
        data, offsets = flat_bytes(texts)
        starts = word_starts(data, offsets)
        column = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
        words = column.dictionary_encode()
        if len(self.words) > KNOWN_WORDS:
            self.forget()
        places = pc.index_in(words.dictionary, self.words).fill_null(-1).to_numpy().astype(np.int64)
        if (new := places < 0).any():
            places[new] = self.learn(words.dictionary.filter(pa.array(new)))
        which = places[words.indices.to_numpy()]
        firsts = self.ends[which]
        wanted = self.ends[which + 1] - firsts
        ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(wanted)])
        ids = self.ids[np.repeat(firsts - ends[:-1], wanted) + np.arange(ends[-1])]
        borders = ends[np.searchsorted(starts, offsets)]
        return np.insert(ids, borders[1:], END_ID), np.diff(borders) + 1


@cache
def encoder_of(definition: str) -> Encoder:
    """The encoder of a worker process, which lives on from task to task; Spark runs the tasks in parallel, not the tokenizer."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition)


def _cells(pairs: np.ndarray) -> np.ndarray:
    return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)).astype(np.int32)


def _width(symbols: int) -> int:
    """Bytes of a stored symbol."""
    return 2 if symbols <= 1 << 16 else 3 if symbols <= 1 << 24 else 4


def pack(sequence: np.ndarray, symbols: int) -> bytes:
    return sequence.astype("<u4").view(np.uint8).reshape(-1, 4)[:, : _width(symbols)].tobytes()


def unpack(sequence: bytes, symbols: int) -> np.ndarray:
    stored = np.frombuffer(sequence, np.uint8).reshape(-1, _width(symbols))
    return np.pad(stored, ((0, 0), (0, 4 - _width(symbols)))).view("<u4").ravel()


def compress(ids: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """Rules (pairs of symbols, numbered from ``vocabulary``) and the sequence left.

    All pairs that pay for a rule are replaced at once, the most frequent ones
    first where they are in each other's way.
    """
    sequence, rules = ids.astype(np.uint32), np.zeros((0, 2), np.uint32)
    while len(sequence) > 1:
        least = -(-RULE_BYTES // _width(vocabulary + len(rules)))
        pairs = sequence[:-1].astype(np.uint64) << np.uint64(32) | sequence[1:]
        cells = _cells(pairs)
        often = np.bincount(cells, minlength=CELLS)[cells] >= least
        unique, counts = np.unique(pairs[often], return_counts=True)
        chosen = unique[np.argsort(-counts, kind="stable")[: int((counts >= least).sum())]]
        room = (1 << 16) - vocabulary - len(rules)
        if 0 < room < len(chosen):
            chosen = chosen[:room]  # the best pairs while symbols take two bytes; what still pays at three comes next
        holder = np.full(CELLS, -1, np.int32)
        holder[_cells(chosen)[::-1]] = np.arange(len(chosen), dtype=np.int32)[::-1]
        chosen = chosen[holder[_cells(chosen)] == np.arange(len(chosen))]  # of pairs that share a cell, the others wait a round
        if not len(chosen):
            break
        holder[_cells(chosen)] = np.arange(len(chosen), dtype=np.int32)
        which = holder[cells]
        places = np.flatnonzero((which >= 0) & (chosen[which] == pairs))
        symbols = which[places].astype(np.uint32) + np.uint32(vocabulary + len(rules))
        runs = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        offset = np.arange(len(places)) - np.repeat(runs, np.diff(np.append(runs, len(places))))
        places, symbols = places[offset % 2 == 0], symbols[offset % 2 == 0]  # pairs that overlap: every other one
        sequence[places] = symbols
        rules = np.concatenate([rules, np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)])
        sequence = np.delete(sequence, places + 1)
    return rules, sequence


def expansion_lengths(rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths = np.ones(vocabulary + len(rules), np.int64)
    for k, (a, b) in enumerate(rules.tolist(), vocabulary):
        lengths[k] = lengths[a] + lengths[b]
    return lengths[vocabulary:]


def expand(sequence: np.ndarray, rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """The ids that a sequence of symbols stands for."""
    sequence = sequence.astype(np.int64)
    while (paired := sequence >= vocabulary).any():
        pairs = rules[sequence[paired] - vocabulary]
        sequence = np.repeat(sequence, 1 + paired)
        firsts = np.flatnonzero(paired) + np.arange(len(pairs))
        sequence[firsts], sequence[firsts + 1] = pairs[:, 0], pairs[:, 1]
    return sequence.astype(np.uint32)


def read_range(shard: dict, start: int, stop: int, vocabulary: int) -> np.ndarray:
    """The ids ``start`` to ``stop`` of a shard, from the symbols that cover them."""
    rules, lengths = np.frombuffer(shard["rules"], np.uint32).reshape(-1, 2), np.frombuffer(shard["lengths"], np.int64)
    sequence = unpack(shard["sequence"], vocabulary + len(rules))
    ends = np.cumsum(np.concatenate([np.ones(vocabulary, np.int64), lengths])[sequence])
    low, high = np.searchsorted(ends, [start, stop - 1], "right")
    before = ends[low - 1] if low else 0
    return expand(sequence[low : high + 1], rules, vocabulary)[start - before : stop - before]


def write_shards(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, int]:
    """The table of shards and the size of the vocabulary."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_str(definition).get_vocab_size()

    def shard(part: int, number: int, doc_ids: list, ids: list[np.ndarray], sizes: list[np.ndarray]) -> pa.RecordBatch:
        every, sizes = np.concatenate(ids), np.concatenate(sizes)
        rules, sequence = compress(every, vocabulary)
        packed = pack(sequence, vocabulary + len(rules))
        arrays = [np.cumsum(sizes) - sizes, rules, expansion_lengths(rules, vocabulary)]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([part], pa.int32()),
                pa.array([number], pa.int32()),
                pa.array([len(every)], pa.int64()),
                pa.array([doc_ids], pa.list_(pa.int64())),
                *(pa.array([x], pa.binary()) for x in (*(x.tobytes() for x in arrays), packed)),
            ],
            ["part", "number", "n_ids", "doc_ids", "firsts", "rules", "lengths", "sequence"],
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = encoder_of(definition), TaskContext.get().partitionId(), 0
        doc_ids, ids, sizes = [], [], []
        for batch in slices(batches, "text"):
            own, own_sizes = encoder.encode(batch.column("text"))
            doc_ids += batch.column("doc_id").to_pylist()
            ids.append(own)
            sizes.append(own_sizes)
            if sum(map(len, ids)) >= SHARD_IDS:
                yield shard(part, number, doc_ids, ids, sizes)
                doc_ids, ids, sizes, number = [], [], [], number + 1
        if doc_ids:
            yield shard(part, number, doc_ids, ids, sizes)

    ordered = in_small_batches(docs).select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(run, SHARD), "token_shards"), vocabulary


def read_documents(shards: DataFrame, vocabulary: int) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before) and ``ids`` (little-endian unsigned 32-bit) of every document."""
    sizes = shards.groupBy("part", "number").agg(F.sum("n_ids").alias("n_ids"))
    parts = {row["part"]: row["n"] for row in sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()}
    before, total = {}, 0
    for part in sorted(parts):  # one entry per partition of the writing job
        before[part], total = total, total + parts[part]
    earlier = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)  # shards of one task
    starts = materialize(sizes.select("part", "number", F.sum("n_ids").over(earlier).alias("n_before")), "shard_starts")
    placed = shards.join(starts, ["part", "number"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = read_range(row, 0, row["n_ids"], vocabulary)
                firsts = np.frombuffer(row["firsts"], np.int64)
                base = before[row["part"]] + (row["n_before"] or 0)
                texts = [ids[a:b].astype("<u4").tobytes() for a, b in zip(firsts, np.append(firsts[1:], len(ids)))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(firsts + base), pa.array(texts, pa.binary())], ["doc_id", "start", "ids"]
                )

    return placed.mapInArrow(run, "doc_id long, start long, ids binary")


def token_shards(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Place, size and checksum of every document, as read back from the shards."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    read = read_documents(*write_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), file))
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
