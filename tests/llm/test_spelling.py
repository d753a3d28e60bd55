"""Spelling variants against a comparison of all pairs; all words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shiftcost.llm import spelling
from shiftcost.llm.texts import lower_ascii


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:k] + a[k + 1 :] == b for k in range(len(a)))


def expected(texts: list[str | None]) -> dict[str, tuple]:
    counts = Counter(w for t in texts for w in spelling.WORD.findall(lower_ascii(t or "")))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def found(frame) -> dict[str, tuple]:
    rows = frame.select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len({r["word"] for r in rows}) == len(rows)
    return {r[0]: tuple(r[1:]) for r in rows}


@pytest.mark.parametrize("seed,alphabet", [(1, "ab"), (2, "abé"), (3, "abcdefg")])
def test_equals_a_comparison_of_all_pairs(spark, seed, alphabet):
    rng = random.Random(seed)
    words = ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(700)]
    texts = [" ".join(rng.choices(words, weights=[1 / (k + 1) for k in range(700)], k=800)) for _ in range(12)]
    docs = spark.createDataFrame([(k, t, 7) for k, t in enumerate(texts)], "doc_id long, text string, n long")
    assert found(spelling.spelling_variants(docs)) == expected(texts)


def test_odd_texts_ties_and_long_words(spark):
    long = "x" * 3_000
    texts = [None, "", "1 2 3 -", "Colour colour COLOUR colour color color color colouur colouur colouur", "É" * 6 + " " + "É" * 5,
             "ÉÉÉÉÉÉ ÉÉÉÉÉ ÉÉÉÉÉÉ ÉÉÉÉÉ", f"{long} {long} {long} {long}y {long}y {long}y", "house house house mouse mouse mouse " + "louse " * 7]
    docs = spark.createDataFrame([(t,) for t in texts + texts[3:]], "text string")
    assert found(spelling.spelling_variants(docs)) == expected(texts + texts[3:])


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
