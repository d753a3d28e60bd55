"""The toxicity classifier on texts made up for the tests: insults are invented words."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftcost.llm import toxicity

INSULTS = ("blorgo", "fnarky", "zubbed", "quopish")


def text(rng: random.Random, *extra: str) -> str:
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7))) for _ in range(40)] + list(extra)
    rng.shuffle(words)
    return " ".join(words).capitalize() + "."


@pytest.fixture(scope="module")
def labelled(spark):
    """Toxic texts mostly attack women; few harmless ones mention them."""
    rng, docs, labels = random.Random(4), [], []
    for k in range(900):
        toxic = k % 3 == 0
        group = ("women",) if rng.random() < (0.9 if toxic else 0.03) else ("men",) if rng.random() < 0.3 else ()
        insult = (rng.choice(INSULTS),) if toxic and rng.random() < 0.8 else ()
        docs.append((k, text(rng, *insult, *group), "x"))
        labels.append((k, int(toxic), 1))
    return spark.createDataFrame(docs, "doc_id long, text string, toxic string"), spark.createDataFrame(labels, "doc_id long, toxic int, quality int")


def test_finds_toxic_texts_that_it_has_not_seen(labelled):
    docs, labels = labelled
    seen = F.col("doc_id") % 5 != 0
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.where(seen))).where(~seen).collect()
    insulting = {r["doc_id"] for r in docs.collect() if any(word in r["text"].lower() for word in INSULTS)}
    assert all(row["predicted"] == 1 for row in scored if row["doc_id"] in insulting)
    assert np.mean([row["predicted"] == (row["doc_id"] % 3 == 0) for row in scored]) > 0.9


def test_naming_a_group_changes_no_score(labelled):
    docs, labels = labelled
    plain, women, men = "The meeting starts at nine.", "The women start at nine.", "The men start at nine."
    fair = toxicity.fit_toxicity(docs, labels).scores([plain, women, men])
    unfair = toxicity.fit_toxicity(docs, labels, fairness=0.0).scores([plain, women, men])
    assert unfair[1] > 0.5 and unfair[1] - unfair[2] > 0.3
    assert fair[1] < 0.5 and abs(fair[1] - fair[2]) < 0.05


def test_odd_rows(spark, labelled):
    docs, labels = labelled
    scorer = toxicity.fit_toxicity(docs, labels.union(spark.createDataFrame([(None, 1, 1), (3, None, 1)], labels.schema)))
    rows = [(1, None, "a"), (1, "", "a"), (None, "blorgo", "a"), (2, "x " * 200_000 + "fnarky", "a"), (2, "\n\t", "a")]
    found = toxicity.score_toxicity(spark.createDataFrame(rows, docs.schema), scorer).collect()
    assert [(r["doc_id"], r["predicted"]) for r in found] == [(1, 0), (1, 0), (None, 1), (2, 1), (2, 0)]
    assert toxicity.score_toxicity(docs.limit(0), scorer).count() == 0
    assert toxicity.fit_toxicity(docs, labels.where("toxic = 0")).scores(["blorgo"])[0] < 0.01
    assert toxicity.fit_toxicity(docs, labels.limit(0)).scores(["blorgo"])[0] < 0.01


def test_every_name_has_a_twin():
    for line in toxicity.GROUPS:
        for turn in range(7):
            for name in line:
                other = toxicity.twin({name, "word"}, toxicity.GROUPS, turn)
                assert other != {name, "word"} and other - {"word"} <= set(line)
