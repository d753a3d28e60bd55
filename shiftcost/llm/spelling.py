"""Spelling variants of words, found by sorted-list dynamic programming.

Two words are near if they differ by exactly one inserted, deleted or replaced
letter.  That one edit lies in the first or in the second half, so near words
share the other half and meet in the bucket of that half.  Inside a bucket the
words are sorted, and words with a common beginning form a range whose ends
follow from the common prefixes of neighbours.  Every word is compared with
ranges instead of words: one row of the edit matrix, cut to a band of three
cells, is computed for all words of a range, carried on to its sub-ranges, and
dropped with the whole range once no cell is below two.

A word's form is its near word that occurs most often, if at least twice as
often as the word itself.  Forms have forms of their own; the last one is the
word's root.

Edge cases: a null or empty text has no words; ties between near words go to
the smallest in code-point order; repeated rows count as often as they occur;
an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcost.llm.texts import lower_ascii, slices
from shiftcost.sources.store import materialize

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS = 5
LEAST_COUNT = 3
#: A word is more often right than its variant by this factor.
MORE_OFTEN = 2
#: Words of all buckets that one task compares, about, and words compared at once.
TASK_WORDS = 60_000
BLOCK_WORDS = 4_096


def word_counts(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences over all texts; counted per run of rows before the shuffle."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            tokens, counts = Counter(), Counter()  # of stretches without white space, then of the words in them
            for value in batch.column("text").to_pylist():
                tokens.update(lower_ascii(value or "").split())
            for token, n in tokens.items():
                for word in WORD.findall(token):
                    counts[word] += n
            kept = {word: n for word, n in counts.items() if len(word) >= least_letters}
            yield pa.RecordBatch.from_pydict({"word": pa.array(kept.keys(), pa.string()), "n": pa.array(kept.values(), pa.int64())})

    found = docs.select(F.col(text).alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _in_buckets(words: DataFrame) -> DataFrame:
    """Every word in the buckets of its halves: for partners of its own length and up, and for those one letter shorter.

    ``least`` is the length of the shorter word of a pair.  ``letters`` begins
    with the shared half; on the side of second halves it is reversed.
    """

    def bucket(least: Column, backwards: bool) -> Column:
        half = F.floor(least / 2).cast("int")
        shared = least - half if backwards else half
        letters = F.reverse("word") if backwards else F.col("word")
        return F.struct(
            F.lit(backwards).alias("backwards"), least.alias("least"), F.substring(letters, F.lit(1), shared).alias("half"), letters.alias("letters")
        )

    length = F.char_length("word")
    sides = F.array(*(bucket(least, side) for least in (length, length - 1) for side in (False, True)))
    return words.select("word", "n", F.inline(sides)).where("least > 0")


def _common_prefixes(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Length of the common prefix of every word with the word before it (0 for the first)."""
    common = np.zeros(len(starts), np.int32)
    same, depth = np.arange(1, len(starts)), 0
    while len(same):
        same = same[(lengths[same] > depth) & (lengths[same - 1] > depth)]
        same = same[letters[starts[same] + depth] == letters[starts[same - 1] + depth]]
        depth += 1
        common[same] = depth
    return common


def near_pairs(words: list[str], first: np.ndarray, end: np.ndarray, shared: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of near words, each pair both ways, as arrays.

    ``words`` are sorted within their buckets; word k's bucket is
    ``first[k]:end[k]``, and all its words begin with the same ``shared[k]``
    letters and differ in length by one at most.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le") + b"\0\0\0\0", np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    common = _common_prefixes(letters, starts, lengths)
    common[first] = -1  # buckets are ranges of their own
    by_common = np.argsort(common, kind="stable")
    sorted_common = common[by_common]

    def letter(word: np.ndarray, place: np.ndarray | int) -> np.ndarray:
        """0 behind the end of a word."""
        return np.where(place < lengths[word], letters[np.minimum(starts[word] + place, len(letters) - 1)], 0)

    for shared_now in np.unique(shared):
        own = np.flatnonzero(shared == shared_now)
        for block in range(0, len(own), BLOCK_WORDS):
            word = own[block : block + BLOCK_WORDS]
            low, high, depth = first[word], end[word], int(shared_now)
            # The band: edits between the first `depth` letters of both, of the range's one letter fewer, of the word's one letter fewer.
            level, longer, shorter = np.zeros(len(word), np.int8), *(np.full(len(word), 1 if depth else 2, np.int8) for _ in range(2))
            while len(word):
                cuts = by_common[np.searchsorted(sorted_common, depth) : np.searchsorted(sorted_common, depth, "right")]
                a, b = np.searchsorted(cuts, low, "right"), np.searchsorted(cuts, high)
                parts = b - a + 1
                of = np.repeat(np.arange(len(word)), parts)
                nth = np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
                bounds = np.append(cuts, 0)
                low, high = (
                    np.where(nth == 0, low[of], bounds[np.minimum(a[of] + nth - 1, len(cuts))]),
                    np.where(nth == parts[of] - 1, high[of], bounds[np.minimum(a[of] + nth, len(cuts))]),
                )
                word, level, longer, shorter = word[of], level[of], longer[of], shorter[of]
                ours, theirs = letter(word, depth), letter(low, depth)
                before, theirs_before = letter(word, max(0, depth - 1)), letter(low, max(0, depth - 1))
                longer = np.minimum(longer + (ours != theirs_before), level + 1).astype(np.int8)
                shorter = np.minimum(shorter + (before != theirs), level + 1).astype(np.int8)
                level = np.minimum(level + (ours != theirs), np.minimum(longer, shorter) + 1).astype(np.int8)
                depth += 1
                ended = lengths[low] < depth
                more = lengths[word] - lengths[low]
                edits = np.where(more == 0, level, np.where(more > 0, longer, shorter))
                hit = ended & (edits == 1)
                if hit.any():
                    yield word[hit], low[hit]
                left = ~ended & (np.minimum(level, np.minimum(longer, shorter)) < 2)
                word, low, high, level, longer, shorter = (x[left] for x in (word, low, high, level, longer, shorter))


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of every word, by the buckets of one task: how many, and the most frequent one."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    words, letters = table.column("word").to_pylist(), table.column("letters").to_pylist()
    backwards, least, n = (table.column(c).to_numpy() for c in ("backwards", "least", "n"))
    new = np.ones(len(words), bool)
    halves = table.column("half").to_pylist()
    new[1:] = (backwards[1:] != backwards[:-1]) | (least[1:] != least[:-1]) | np.fromiter((a != b for a, b in zip(halves, halves[1:])), bool, len(words) - 1)
    firsts = np.flatnonzero(new)
    bucket = np.cumsum(new) - 1
    shared = np.where(backwards, least - least // 2, least // 2)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.empty(len(words), np.int64)
    order[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    pairs = [np.zeros((2, 0), np.int64)]
    for a, b in near_pairs(letters, firsts[bucket], np.append(firsts, len(words))[bucket + 1], shared):
        kept = np.minimum(lengths[a], lengths[b]) == least[a]
        # Pairs that share their first halves too were found there.
        kept &= [not back or words[i][:h] != words[j][:h] for i, j, back, h in zip(a, b, backwards[a], least[a] // 2)]
        pairs.append(np.stack([a[kept], b[kept]]))
    a, b = np.concatenate(pairs, axis=1)
    best = np.lexsort((order[b], -n[b], a))
    a, b = a[best], b[best]
    one, counts = np.unique(a, return_index=True, return_counts=True)[1:]
    yield pa.RecordBatch.from_pydict(
        {
            "word": pa.array([words[k] for k in a[one]], pa.string()),
            "n_near": pa.array(counts, pa.int64()),
            "near": pa.array([words[k] for k in b[one]], pa.string()),
            "near_n": pa.array(n[b[one]], pa.int64()),
        }
    )


def near_words(words: DataFrame) -> DataFrame:
    """For every word with near words: ``n_near`` of them, and ``near``, the most frequent one, with its count ``near_n``.

    ``words`` has distinct ``word`` and ``n``.  A task holds whole buckets,
    that is, words that share half of their letters.
    """
    placed = _in_buckets(words)
    tasks = max(1, 4 * words.count() // TASK_WORDS)
    sorted_lists = placed.repartition(tasks, "backwards", "least", "half").sortWithinPartitions("backwards", "least", "half", "letters")
    found = sorted_lists.mapInArrow(_compare, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` from ``word`` and ``form``; every step doubles the length of the ways followed.

    Counts at least double from word to form, so ways end, after few steps.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("above"))
        roots = materialize(
            roots.join(above, "root", "left").select("word", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved")),
            "spelling_roots",
        )
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every frequent word of the texts."""
    words = materialize(word_counts(docs, text), "word_counts")
    found = words.join(near_words(words), "word", "left")
    known = F.col("near_n") >= MORE_OFTEN * F.col("n")
    variants = materialize(
        found.select(
            "word", F.when(known, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, F.col("near_n")).alias("form_n")
        ),
        "spelling_forms",
    )
    roots = _roots(variants.where("form IS NOT NULL"))
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
