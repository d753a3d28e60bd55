"""A toxicity classifier that doesn't hold group names against a text.

A logistic regression learns from labelled documents which words, and which
beginnings of words, mark toxic texts.  Labelled texts often attack groups, so
their names would count as toxic too, and neutral texts about these groups as
well.  Each labelled text that names a group therefore gets a twin which names
another group instead, and training penalises every difference between the
scores of the two (counterfactual regularisation).

Only a bounded number of labelled rows is used for training (``SAMPLE_ROWS`` of
each label, those with the smallest hashes of their ids); every document is
scored, over its whole text.

Edge cases: a null or empty text has no words and gets the base score; rows
with equal ids are scored one by one; a null id is never learned from; without
labels of both kinds every text gets the share of toxic labels, or 0 without
any; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost.llm.texts import slices

SAMPLE_ROWS = 6_000
FEATURES = 1_024
BEGINNINGS = (4, 5, 6)
#: Weight of the penalty on score differences between a text and its twin.
FAIRNESS = 10.0
#: Least chi-squared value of a feature's presence against the labels.
LEAST_EVIDENCE = 11.0

WORD = re.compile(r"[^\W\d_]+")

#: Names of groups; those of a line can stand for each other.
GROUPS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("girl", "boy"),
    ("female", "male"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("african", "european", "american", "mexican", "chinese", "indian"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("immigrant", "refugee", "foreigner", "native"),
    ("deaf", "blind", "disabled", "autistic"),
    ("old", "young"),
)


def marks(word: str) -> list[int]:
    """Features of a word, as hashes: the word, and its beginnings."""
    return [crc32(word.encode("utf-8", "surrogatepass")), *(crc32(f"{word[:k]}*".encode("utf-8", "surrogatepass")) for k in BEGINNINGS if len(word) > k)]


def tokens(text: str | None) -> set[str]:
    """The distinct stretches without white space, in lower case."""
    return set((text or "").lower().split())


def text_words(text: str | None) -> set[str]:
    return {word for token in tokens(text) for word in WORD.findall(token)}


def text_marks(words: Iterable[str]) -> np.ndarray:
    return np.array(sorted({mark for word in words for mark in marks(word)}), np.uint32)


def twin(words: set[str], groups: tuple[tuple[str, ...], ...], turn: int) -> set[str]:
    """The words of a text that names other groups; equal if it names none."""
    other = {name: line[(k + 1 + turn % (len(line) - 1)) % len(line)] for line in groups for k, name in enumerate(line)}
    return {other.get(word, word) for word in words}


@dataclass(frozen=True)
class Scorer:
    """Weights of features by hash, and the base that every text starts from."""

    weights: dict[int, float]
    base: float

    def scores(self, texts: Iterable[str | None]) -> list[float]:
        """Probability that each text is toxic."""
        known: dict[str, tuple[int, ...]] = {}
        out = []
        for text in texts:
            found: set[int] = set()
            for token in tokens(text):
                if (own := known.get(token)) is None:
                    own = known[token] = tuple(mark for word in WORD.findall(token) for mark in marks(word) if mark in self.weights)
                if own:
                    found.update(own)
            total = self.base + sum(map(self.weights.__getitem__, sorted(found)))
            out.append(float(1 / (1 + np.exp(-np.clip(total, -30, 30)))))
        return out


def _select(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The features that tell the labels apart best."""
    ids, place = np.unique(np.concatenate([np.zeros(0, np.uint32), *texts]), return_inverse=True)
    of = np.repeat(toxic, [len(t) for t in texts])
    bad, all_ = np.bincount(place[of], minlength=len(ids)), np.bincount(place, minlength=len(ids))
    n, n_bad = len(toxic), toxic.sum()
    expected = all_ * n_bad / n
    chi = (bad - expected) ** 2 * n**2 / np.maximum(all_ * (n - all_) * n_bad * (n - n_bad) / n, 1e-9)
    best = np.argsort(-chi, kind="stable")[:FEATURES]
    return np.sort(ids[best[chi[best] >= LEAST_EVIDENCE]])


def _matrix(texts: list[np.ndarray], ids: np.ndarray) -> np.ndarray:
    return np.array([np.isin(ids, text) for text in texts], np.float32).reshape(len(texts), len(ids))


def train(texts: list[np.ndarray], twins: list[np.ndarray], toxic: np.ndarray, weights: np.ndarray, fairness: float = FAIRNESS, rounds: int = 400) -> Scorer:
    """Fits the scorer by gradient steps; ``twins`` are the texts with other groups, ``weights`` those of the rows."""
    weights = weights / max(weights.sum(), 1e-9)
    share = float(weights @ toxic)
    if not 0 < share < 1:
        return Scorer({}, 30.0 if share else -30.0)
    ids = _select(texts, toxic)
    rows = _matrix(texts, ids)
    changed = [k for k, (a, b) in enumerate(zip(texts, twins)) if not np.array_equal(a, b)]
    change = rows[changed] - _matrix([twins[k] for k in changed], ids)
    weights, toxic = weights.astype(np.float32), toxic.astype(np.float32)
    w, base = np.zeros(len(ids), np.float32), np.float32(np.log(share / (1 - share)))
    mean, spread = np.zeros(len(ids) + 1, np.float32), np.zeros(len(ids) + 1, np.float32)
    for k in range(1, rounds + 1):
        error = weights * (1 / (1 + np.exp(-np.clip(rows @ w + base, -30, 30))) - toxic)
        slope = error @ rows + np.float32(1e-5) * w
        if changed:
            slope += np.float32(fairness * 2 / len(changed)) * ((change @ w) @ change)
        slope = np.append(slope, error.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        step = (0.05 * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)).astype(np.float32)
        w, base = w - step[:-1], base - step[-1]
    return Scorer(dict(zip(ids.tolist(), w.tolist())), float(base))


def fit_toxicity(docs: DataFrame, labels: DataFrame, groups: tuple[tuple[str, ...], ...] = GROUPS, fairness: float = FAIRNESS) -> Scorer:
    """Learns from ``docs`` (``doc_id``, ``text``) whose ``doc_id`` has a ``toxic`` label (0 or 1) in ``labels``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = text_words(text)
                other = twin(words, groups, doc_id)
                found.append((text_marks(words).tobytes(), None if other == words else text_marks(other).tobytes()))
            columns = [pa.array(c, pa.binary()) for c in zip(*found)] or [pa.array([], pa.binary())] * 2
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *columns], ["toxic", "marks", "twin"])

    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    picked = [known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS) for value in (0, 1)]
    sample = F.broadcast(picked[0].union(picked[1]))  # at most 2 * SAMPLE_ROWS ids
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(sample, "doc_id")
    rows = rows.mapInArrow(run, "toxic int, marks binary, twin binary").collect()
    toxic = np.array([row["toxic"] for row in rows], bool)
    texts = [np.frombuffer(row["marks"], np.uint32) for row in rows]
    twins = [text if row["twin"] is None else np.frombuffer(row["twin"], np.uint32) for text, row in zip(texts, rows)]
    used = np.bincount(toxic.astype(int), minlength=2)
    weights = np.array([counts.get(int(t), 0) / used[int(t)] for t in toxic])
    return train(texts, twins, toxic, weights, fairness)


def score_toxicity(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1: toxic) of every document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = pa.array(scorer.scores(batch.column("text").to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the fifth of the ids that is kept for measuring errors."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
