"""A quality classifier trained without hand-made labels.

The quality rules vote on every document, and expectation-maximisation turns
their votes into the probability that a document is good.  These probabilities
label a sample, and a linear scorer learns them from hashed features of the text
alone: how often each run of three bytes occurs, and how well the text packs.
Then it scores every document.

Edge cases: a null or empty text has no features and gets the scorer's base
score; rows with equal ids are scored one by one; an empty table gives an empty
result; only id and text are read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost.llm.quality_rules import KINDS, RULES, measure
from shiftcost.llm.texts import flat_bytes, slices
from shiftcost.llm.weak_labels import fit_votes
from shiftcost.sources.store import materialize

FEATURES = 2048
PACKING_FEATURES = 64
TRAINING_ROWS = 6_000


def run_features(data: np.ndarray) -> np.ndarray:
    """The feature of every run of three bytes."""
    wide = data.astype(np.uint32)
    runs = (wide[:-2] << np.uint32(16) | wide[1:-1] << np.uint32(8) | wide[2:]) * np.uint32(0x9E3779B1)
    return (runs >> np.uint32(21)).astype(np.int32)


def packing_feature(text: bytes) -> int:
    """A number for the text's length and how far it can be compressed: repetition packs well."""
    packed = len(zlib.compress(text, 1)) / max(1, len(text))
    return 8 * min(7, int(np.log2(len(text) + 1)) // 2) + min(7, int(packed * 10))


def features(text: bytes) -> np.ndarray:
    """Shares of the runs of three bytes, then the packing feature as one of ``PACKING_FEATURES``."""
    out = np.zeros(FEATURES + PACKING_FEATURES, np.float32)
    if len(text) > 2:
        out[:FEATURES] = np.sqrt(np.bincount(run_features(np.frombuffer(text, np.uint8)), minlength=FEATURES) / (len(text) - 2))
    if text:
        out[FEATURES + packing_feature(text)] = 1
    return out


@dataclass(frozen=True)
class Scorer:
    """Weights of a logistic regression; the last one is the base."""

    weights: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each row of features is good."""
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights[:-1] + self.weights[-1], -30, 30)))


def train(rows: np.ndarray, good: np.ndarray, rounds: int = 400, rate: float = 0.05) -> Scorer:
    """Fits the scorer to probabilities by gradient steps with momentum and adapted widths."""
    rows = np.column_stack([rows, np.ones(len(rows), np.float32)])
    good = good.astype(np.float32)
    weights, mean, spread = (np.zeros(rows.shape[1], np.float32) for _ in range(3))
    for k in range(1, rounds + 1 if len(rows) else 1):
        error = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30))) - good
        slope = rows.T @ error / len(rows) + 1e-5 * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights -= rate * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
    return Scorer(weights)


def fit_classifier(docs: DataFrame, text: str = "text") -> Scorer:
    """Weighs the rules on all documents, then trains on about ``TRAINING_ROWS`` of them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [features((t or "").encode("utf-8", "surrogatepass")).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column("quality")], ["features", "quality"])

    votes = materialize(measure(docs.select(F.col(text).alias("text"))).select(*RULES), "quality_votes")
    model = fit_votes(votes, KINDS)
    share = min(1.0, TRAINING_ROWS / max(1, votes.count()))
    labelled = measure(docs.select(F.col(text).alias("text")).sample(share, seed=5)).select("doc.text", model.posterior().alias("quality"))
    sample = labelled.mapInArrow(run, "features binary, quality double").collect()
    rows = np.array([np.frombuffer(row["features"], np.float32) for row in sample], np.float32).reshape(-1, FEATURES + PACKING_FEATURES)
    return train(rows, np.array([row["quality"] for row in sample]))


def score_texts(docs: DataFrame, scorer: Scorer, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``quality`` (0 to 1) of every document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = flat_bytes(batch.column("text"))
            rows = [features(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
            quality = scorer.scores(np.array(rows).reshape(len(rows), -1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(quality, pa.float64())], ["doc_id", "quality"])

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, "doc_id long, quality double")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality of every document, and whether it is good enough to keep."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, fit_classifier(docs)).withColumn("kept", F.col("quality") >= 0.5)
