"""The manifest against a tree built level by level; all documents are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest

from shiftcost.llm import merkle

DOCS = "doc_id long, source string, lang string, n_chars long, text string, received_text string, size string"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def framed(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def prove(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and what stands left and right of each leaf's way to it."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, way in enumerate(ways):
            run = at[k] // 3 * 3
            way.append(("".join(nodes[run : at[k]]), "".join(nodes[at[k] + 1 : run + 3])))
            at[k] //= 3
        nodes = [h(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], ways


def expected(rows: list[tuple]) -> list[tuple]:
    by_source: dict = {}
    for row in rows:
        by_source.setdefault(row[1], []).append((row[0], h(*map(framed, row[:5])), h(*map(framed, (*row[:4], row[5])))))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source, leaves in by_source.items():
        leaves.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        trees[source] = prove([leaf for _, leaf, _ in leaves])
    root, tops = prove([trees[s][0] for s in sources])
    out = []
    for source, top in zip(sources, tops):
        subroot, ways = trees[source]
        for (doc_id, leaf, received), way in zip(by_source[source], ways):
            folded = received
            for left, right in way + top:
                folded = h(left, folded, right)
            out.append((doc_id, leaf, subroot, root, h(*(side for sides in way + top for side in sides)), folded, folded == root))
    return out


def ordered(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("block_levels", [1, 2, 6])
def test_equals_a_tree_built_level_by_level(spark, block_levels):
    sizes = {"large": 85, "exact": 27, "one": 1, None: 4, "": 2, "é": 3, "-": 10, **{f"s{k}": 1 for k in range(8)}}
    rows, k = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            text = None if k % 11 == 3 else "" if k % 11 == 4 else f"text {k}\nüber\n"
            received = text.replace("\n", "") if text and k % 3 == 0 else text
            rows.append(((k * 37) % 1009, source, None if k % 5 == 0 else "en", k, text, received, "other"))
            k += 1
    docs = spark.createDataFrame(rows, DOCS)
    assert ordered(merkle.audit(docs, block_levels=block_levels).collect()) == ordered(expected(rows))


def test_null_and_repeated_ids(spark):
    rows = [(i, "a", "en", 1, t, t, "") for i, t in [(None, "x"), (None, "y"), (5, "x"), (5, "x"), (5, "w"), (1, None)]]
    assert ordered(merkle.audit(spark.createDataFrame(rows, DOCS)).collect()) == ordered(expected(rows))


def test_empty_table(spark):
    assert merkle.audit(spark.createDataFrame([], DOCS)).count() == 0


def test_only_underivable_nodes_are_missing():
    assert merkle.missing_nodes(range(9), 27) == [(2, 1), (2, 2)]
    assert merkle.missing_nodes([0, 4], 10) == [(0, 1), (0, 2), (0, 3), (0, 5), (1, 2), (2, 1)]
    assert merkle.missing_nodes([0], 1) == []
