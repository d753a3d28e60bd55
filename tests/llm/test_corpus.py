"""Corpus operators against brute force on small rows, odd ones included; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiftcost.llm import (
    chunk_dedup,
    decontamination,
    licenses,
    pieces,
    quality_classifier,
    quality_rules,
    simhash,
    suffix_dedup,
    token_shards,
    warc,
)
from shiftcost.llm.components import connected_components
from shiftcost.llm.weak_labels import fit_votes

DOCS = "doc_id long, text string, n_words string, quality int"


def words(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    shared, long = words(40, 1), words(400, 2)
    return {
        1: f"{words(60, 3)} {shared} {words(30, 4)}",
        2: f"{shared} {words(70, 5)}",
        3: long,
        4: long + " end",
        5: long,
        6: None,
        7: "",
        8: " \n\t ",
        9: "wx",
        10: "aaaa " * 300,
        11: words(9000, 6),
        12: f"Released under the MIT License. {words(60, 7)} CC BY-NC 4.0",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "other", 7) for i, t in texts.items()], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_suffix_dedup_removes_exactly_the_bytes_seen_before(docs, texts, empty):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    first: dict[bytes, int] = {}
    for i, text in raw.items():
        for k in range(len(text) - 49):
            first.setdefault(text[k : k + 50], i)
    found = {row["doc_id"]: row["removed"] for row in suffix_dedup.removed_bytes(docs).collect()}
    for i, text in raw.items():
        expected = bytearray(len(text))
        for k in range(len(text) - 49):
            if first[text[k : k + 50]] < i:
                expected[k : k + 50] = b"\1" * 50
        assert found[i] == expected
    left = suffix_dedup.drop_repeated_passages(docs)
    assert left.columns == docs.columns and {row["doc_id"] for row in left.collect()}.isdisjoint({5, 6, 7})
    assert suffix_dedup.removed_bytes(empty).count() == 0


def test_passages_are_found_across_slices(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK", 50_000)
    shared = [words(60, 900 + k) for k in range(30)]
    texts = {k: " ".join([words(150, 2000 + k), shared[k % 30], words(100, 4000 + k), shared[k * 7 % 30]]) for k in range(300)}
    texts[300] = " ".join([words(60_000, 8), texts[17], words(20_000, 9), shared[3]])
    assert len(texts[300]) > sum(map(len, texts.values())) / suffix_dedup.slice_count(sum(map(len, texts.values())))
    first: dict[bytes, int] = {}
    raw = {k: text.encode() for k, text in texts.items()}
    for k, text in raw.items():
        for place in range(len(text) - 49):
            first.setdefault(text[place : place + 50], k)
    found = suffix_dedup.removed_bytes(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    for row in found.collect():
        text, expected = raw[row["doc_id"]], bytearray(len(row["text"]))
        for place in range(len(text) - 49):
            if first[text[place : place + 50]] < row["doc_id"]:
                expected[place : place + 50] = b"\1" * 50
        assert row["removed"] == expected


def test_rows_between_slices_and_buckets_grow_with_the_text():
    rows = [suffix_dedup.slice_count(size) ** 2 for size in (10**8, 10**10, 10**12)]
    assert rows[1] / rows[0] == pytest.approx(100, rel=0.05) and rows[2] / rows[1] == pytest.approx(100, rel=0.05)
    assert 10**14 / suffix_dedup.slice_count(10**14) <= suffix_dedup.MOST


def test_a_passage_in_many_documents_is_not_compared_in_one_place(spark, monkeypatch):
    shared, smallest_ids = words(40, 1), suffix_dedup.smallest_ids

    def limited(texts, sizes, ids):
        assert len(texts) < 20_000
        return smallest_ids(texts, sizes, ids)

    monkeypatch.setattr(suffix_dedup, "smallest_ids", limited)
    monkeypatch.setattr(suffix_dedup, "CROWD", 10_000, raising=False)
    texts = {k: f"{words(12, 1000 + k)} {shared} {words(12, 5000 + k // 2)}" for k in range(1500)}
    first: dict[bytes, int] = {}
    for k, text in texts.items():
        for place in range(len(text.encode()) - 49):
            first.setdefault(text.encode()[place : place + 50], k)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for row in suffix_dedup.removed_bytes(rows).collect():
        expected = bytearray(len(row["text"]))
        for place in range(len(expected) - 49):
            if first[bytes(row["text"][place : place + 50])] < row["doc_id"]:
                expected[place : place + 50] = b"\1" * 50
        assert row["removed"] == expected


def test_chunks_catch_a_moved_passage_and_leave_the_first_copy(docs, texts, empty):
    found = {row["doc_id"]: row for row in chunk_dedup.drop_repeated_chunks(docs).collect()}
    assert found[1]["text"] == texts[1] and found[3]["text"] == texts[3]
    assert found[2]["n_removed"] > 60 and found[5]["text"] == "" and found[6]["n_chunks"] == 0
    assert chunk_dedup.drop_repeated_chunks(empty).count() == 0
    data = np.frombuffer(words(2000, 8).encode(), np.uint8)
    own, moved = ({bytes(part) for part in np.split(d, chunk_dedup.chunk_ends(d))} for d in (data, np.append(data[:1], data)))
    assert len(own & moved) > 0.9 * len(own)


def test_first_chunks_stay_for_null_and_repeated_ids(spark):
    a, b, c = words(300, 1), words(200, 2), words(250, 3)
    rows = [(1, a), (2, b), (2, a), (None, b), (None, c), (None, f"{c} {b}"), (3, None), (4, "")]
    seen, expected = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):  # rows with equal ids in their order
        data, left, start = np.frombuffer((text or "").encode(), np.uint8), b"", 0
        for end in chunk_dedup.chunk_ends(data).tolist():
            chunk = data[start:end].tobytes()
            left, start = left if chunk in seen else left + chunk, end
            seen.add(chunk)
        expected.append((doc_id, len(left)))
    found = chunk_dedup.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    assert sorted(((row["doc_id"], row["n_bytes"] - row["n_removed"]) for row in found.collect()), key=str) == sorted(expected, key=str)


def test_simhash_finds_every_pair_within_two_bits(spark, docs, texts, empty):
    rng = random.Random(9)
    prints = [rng.getrandbits(64) for _ in range(60)]
    prints += [p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in prints[:40]]
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    roots = connected_components(simhash.near_links(spark.createDataFrame([(p,) for p in set(signed)], "bits long")))
    root = {row["node"]: row["root"] for row in roots.collect()}
    for k, a in enumerate(prints):
        for j in range(k):
            if (a ^ prints[j]).bit_count() <= 2 and a != prints[j]:
                assert root[signed[k]] == root[signed[j]]
    groups = {row["doc_id"]: row["component_id"] for row in simhash.simhash_groups(docs).collect()}
    assert groups[3] == groups[4] == groups[5] == 3 and groups[6] == groups[7] == groups[8] == 6 and groups[1] == 1
    assert simhash.keep_first(docs).columns == docs.columns
    assert simhash.simhash_groups(empty).count() == 0


def test_null_and_repeated_ids_lose_and_double_no_rows(spark):
    a, b, c, d, e = (words(80, 50 + k) for k in range(5))
    rows = [(None, a, "a", 1), (None, b, "b", 2), (7, c, "c", 3), (7, d, "d", 4), (8, e, "e", 5)]
    unique = spark.createDataFrame(rows, DOCS)
    assert sorted(suffix_dedup.drop_repeated_passages(unique).collect(), key=lambda row: row["quality"]) == rows
    copied = spark.createDataFrame([*rows, (None, a, "a", 1), (7, c, "c", 3), (None, e, "e", 6)], DOCS)
    assert sorted(simhash.keep_first(copied).collect(), key=lambda row: row["quality"]) == rows
    benchmark = spark.createDataFrame([("x", a), ("y", c)], "item_id string, text string")
    kept = decontamination.drop_contaminated(unique, benchmark).collect()
    assert sorted(kept, key=lambda row: row["quality"]) == [rows[1], rows[3], rows[4]]


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 99)], "a long, b long")
    assert {row["root"] for row in connected_components(links).collect()} == {0, 99}


def test_decontamination_matches_exact_and_close_phrases(spark, docs, texts, empty):
    passage = texts[3].split()
    moved = [*passage[50:55], "zz", *passage[55:60]]
    items = [("a", " ".join(passage[5:25]).upper().replace("É", "é")), ("b", " ".join(moved)), ("c", None), (None, "wx"), ("d", "wx")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    index = decontamination.build_index(docs)
    found = {row["doc_id"]: row for row in decontamination.find_passages(index, benchmark).collect()}
    assert found[3]["n_hit"] == 20 and found[3]["items"] == ["a"]
    assert found[9]["items"] == ["d"] and found[1]["n_hit"] == 0 and found[6]["n_words"] == 0
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert {row["doc_id"] for row in kept.collect()} == set(texts) - {3, 4, 5, 9}
    assert decontamination.find_passages(index, benchmark.limit(0)).where("n_hit > 0").isEmpty()
    assert decontamination.find_passages(decontamination.build_index(empty), benchmark).count() == 0
    assert found[3]["near_items"] == ["a", "b"]


def test_overlap_equals_a_search_of_every_place(spark):
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(12)] + ["é", "7"]
    passage = [rng.choice(vocabulary) for _ in range(14)]
    lost, swapped, grown = [*passage[:6], *passage[7:]], [*passage[:6], "new", *passage[7:]], [*passage[:6], "new", *passage[6:]]
    docs = {k: [rng.choice(vocabulary) for _ in range(rng.randint(0, 300))] for k in range(60)}
    docs |= {100: ["x", *lost, "x"], 101: ["x", *swapped], 102: grown, 103: passage[:7], 104: passage[7:], 105: passage, 106: ["w1"] * 40}
    items = {"p": passage, "q": ["w1"] * 10, "r": ["w1", "w2", "w3"], "s": [], "t": docs[5][:30]}
    rows = spark.createDataFrame([(k, " ".join(text)) for k, text in docs.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, ", ".join(text).upper().replace("É", "é")) for k, text in items.items()], "item_id string, text string")
    found = {r["doc_id"]: r for r in decontamination.find_passages(decontamination.build_index(rows.coalesce(2)), benchmark).collect()}
    for k, text in docs.items():
        hit, exact, near = set(), set(), set()
        for item, wanted in items.items():
            for at in range(max(1, len(wanted) - 9) if wanted else 0):
                window = wanted[at : at + 10]
                for start in range(-2, len(text)):
                    if start >= 0 and text[start : start + len(window)] == window:
                        hit |= set(range(start, start + len(window)))
                        exact.add(item)
                    close = sum(word in text[max(0, start + j) : max(0, start + j + 3)] for j, word in enumerate(window))
                    if close >= len(window) - len(window) // 10:
                        near.add(item)
        assert (found[k]["n_words"], found[k]["n_hit"], found[k]["items"]) == (len(text), len(hit), sorted(exact))
        assert found[k]["near_items"] == sorted(near), k
    assert all("p" in found[k]["near_items"] for k in (100, 101, 102, 105))
    assert not {"p"} & {*found[103]["near_items"], *found[104]["near_items"]}


def test_quality_rules_reject_each_kind_of_junk(spark, empty):
    good = [(k, words(90, k), "x", 1) for k in range(60)]
    noisy = [(100 + k, words(90, k).replace(" ", "### "), "x", 0) for k in range(6)]
    loud = [(200 + k, words(90, k).upper().replace(" ", "!! "), "x", 0) for k in range(6)]
    rows = spark.createDataFrame([*good, *noisy, *loud, (300, None, "x", 0), (301, "ab cd ef " * 40, "x", 0)], DOCS)
    kept = quality_rules.keep_good(rows)
    assert kept.columns == rows.columns and {row["doc_id"] for row in kept.collect()} == set(range(60))
    repeated = quality_rules.measure(rows).where("doc.doc_id = 301").first()
    assert repeated["n_repeat_words"] == repeated["n_words"] == 120
    assert quality_rules.keep_good(empty).count() == 0


@pytest.mark.parametrize("n_odd", [10, 50, 200])
def test_one_rule_alone_does_not_reject_a_document(spark, n_odd):
    votes = [(1,) * 8] * (900 - n_odd) + [(-1, *(1,) * 7)] * n_odd + [(-1, 1, 1, 1, 1, 1, -1, 1)] * 100
    rows = spark.createDataFrame(votes, ", ".join(f"{rule} int" for rule in quality_rules.RULES))
    model = fit_votes(rows, quality_rules.KINDS)
    quality = {tuple(row)[:-1]: row["quality"] for row in rows.distinct().withColumn("quality", model.posterior()).collect()}
    assert quality[votes[0]] > 0.9 and quality[votes[900 - n_odd]] > 0.5 and quality[votes[-1]] < 0.1


def test_clean_tables_are_kept(spark):
    plain = [(k, words(90, k), "x", 1) for k in range(95)]
    tables = [(100 + k, words(90, 100 + k).replace(" ", " | ", 40), "x", 1) for k in range(5)]
    kept = quality_rules.keep_good(spark.createDataFrame([*plain, *tables], DOCS))
    assert kept.count() == 100


def test_clean_text_of_other_scripts_and_numbers_is_kept(spark):
    rng = random.Random(4)
    plain = [(k, words(90, k), "x", 1) for k in range(900)]
    unspaced = [(1000 + k, " ".join("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(20)) for _ in range(60)), "x", 1) for k in range(50)]
    numbers = [(2000 + k, " ".join(str(rng.randrange(100)) for _ in range(90)), "x", 1) for k in range(50)]
    junk = [(3000 + k, words(90, k).upper().replace(" ", "!! ### "), "x", 0) for k in range(50)]
    kept = quality_rules.keep_good(spark.createDataFrame([*plain, *unspaced, *numbers, *junk], DOCS)).select("doc_id").collect()
    counts = np.bincount([row["doc_id"] // 1000 for row in kept], minlength=4)
    assert counts.tolist() == [900, 50, 50, 0]


def test_classifier_agrees_with_labels_it_has_not_seen(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet")).select("doc_id", "quality").toPandas()
    scorer = quality_classifier.fit_classifier(docs.where("doc_id % 2 = 0"))
    held_out = quality_classifier.score_texts(docs.where("doc_id % 2 = 1"), scorer).toPandas().merge(labels, on="doc_id")
    rated_good = held_out[held_out.quality_y == 1]
    assert ((rated_good.quality_x >= 0.5) == 1).mean() > 0.8
    assert (held_out[held_out.quality_y == 0].quality_x < 0.5).mean() > 0.8


def test_license_scan_places_and_suppression(docs, empty):
    found = {row["doc_id"]: row for row in licenses.scan_licenses(docs).collect()}
    row = found[12]
    assert (row["n_base"], row["first_word"], row["last_word"]) == (2, 1, row["n_words"] - 5)
    assert row["labels"] == row["base_labels"] == "cc-by-nc,mit" and row["score"] == 1.0
    assert found[6]["labels"] == "" and found[6]["first_word"] is None and len(licenses.signature_rules()) > 200
    assert licenses.scan_licenses(empty).count() == 0


def test_licenses_that_share_a_word_are_all_found(spark):
    texts = {
        "Licensed under the GPL, 3-clause BSD and ISC": "bsd-3-clause,gpl-3",
        "Apache License, 2-clause BSD": "apache-2,bsd-2-clause",
        "under the GNU Affero General Public License 3 or later": "agpl-3",
        "CC BY-NC-SA, then CC BY-NC-SA and CC BY": "cc-by,cc-by-nc,cc-by-nc-sa",
    }
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    assert {row["doc_id"]: row["labels"] for row in licenses.scan_licenses(rows, key="text").collect()} == texts


def test_license_texts_and_short_identifiers_are_found(spark):
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:": "bsd",
        "SPDX-License-Identifier: MIT": "mit",
        "// SPDX-License-Identifier: ISC\nint x;": "isc",
        "GNU GPL version 3": "gpl-3",
        "the mit of old, isc and zlib": "",
    }
    rules = [(m, label) for label, _, text in licenses.TEXTS for m in matches(re._parser.parse(text))]
    texts |= dict(reversed(rules))  # of two licenses with one sentence, the stronger
    texts |= {f"SPDX-License-Identifier: {name.replace(' ', '-')}": label for name, label in licenses.IDENTIFIERS.items()}
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    assert {row["doc_id"]: row["labels"] for row in licenses.scan_licenses(rows, key="text").collect()} == texts


def matches(tree) -> list[str]:
    """Texts that a parsed pattern matches: each alternative once, optional parts with and without."""
    out = [""]
    for kind, value in tree:
        match str(kind):
            case "LITERAL":
                parts = [chr(value)]
            case "IN":
                parts = [chr(code) for _, code in value]
            case "BRANCH":
                parts = [text for branch in value[1] for text in matches(branch)]
            case "SUBPATTERN":
                parts = matches(value[3])
            case "MAX_REPEAT":
                parts = ["", *matches(value[2])]
        out = [a + b for a in out for b in parts]
    return out


def test_each_license_name_is_found_when_it_stands_alone(spark):
    names = [text for _, _, name in licenses.LICENSES for text in matches(re._parser.parse(name))]
    rows = spark.createDataFrame([(name,) for name in [*names, "SPDX-License-Identifier: 0BSD"]], "text string")
    found = licenses.scan_licenses(rows, key="text").where("labels = ''")
    assert [row["doc_id"] for row in found.collect()] == []


def test_archives_return_every_page(spark, tmp_path):
    page = "<p>" + words(40, 10) + "</p>\r\n\r\n"
    rows = [(1, "http://b.example/x y", page), (2, None, page), (3, "http://a.b.example/", "short"), (4, "http://b.example/", "short"), (5, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), "page_id", "url", "html")
    captures = warc.read_archives(spark, str(tmp_path / "a"))
    found = {row["page_id"]: row for row in warc.capture_histories(captures).collect()}
    assert {i: (found[i]["record_type"], found[i]["refers_to"]) for i in found} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("response", None), 5: ("response", None)
    }
    assert all(found[i]["payload_digest"] == hashlib.sha256((html or "").encode()).hexdigest() for i, _, html in rows)
    for i, _, html in rows:
        kept = found[found[i]["refers_to"] or i]
        assert warc.fetch(spark, str(tmp_path / "a"), kept["archive"], kept["record_start"]) == (html or "").encode()
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", found[i]["captured_at"])
    runs = [sorted((random.Random(k).randrange(99), k, j) for j in range(k)) for k in range(7)]
    assert list(warc.merge_runs(runs)) == sorted(item for run in runs for item in run)
    assert list(warc.merge_runs([])) == []


def test_histories_are_in_global_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "CAPTURES_PER_RANGE", 150)
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 900)
    rng = random.Random(4)
    urls = ["http://hot.example/", None, "http://a.example/é", "http://www.b.example/z?q=1"]
    rows = [(k % 900, rng.choice([urls[0], *urls]), f"page {k % 900}", f"2024-01-0{rng.randint(1, 9)} 10:00:00") for k in range(1_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, at string").withColumn("at", F.to_timestamp("at"))
    warc.write_archives(pages, str(tmp_path / "b"), "page_id", "url", "html", "at")
    found = warc.capture_histories(warc.read_archives(spark, str(tmp_path / "b"))).orderBy("part", "place").collect()
    keys = [(r["url_key"] or "", r["captured_at"], r["page_id"]) for r in found]
    assert len({r["part"] for r in found}) > 3 and len({r["archive"] for r in found}) > 3
    assert keys == sorted((warc.url_key(url.replace(" ", "%20")) if url else "", f"{at[:10]}T{at[11:]}Z", i) for i, url, _, at in rows)
    none = warc.capture_histories(warc.read_archives(spark, str(tmp_path / "b")).where("page_id < 0"))
    assert none.count() == 0


def test_many_known_words_are_not_encoded_again(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_shards.Encoder(file.read())
    texts = pa.array([" ".join(f"w{k}" for k in range(120_000)), "One.\nTwo, three\n\nfour .Five"])
    first = [x.tolist() for x in encoder.encode(texts)]
    assert first[0][:-1][-first[1][1] + 1 :] == encoder.tokenizer.encode(texts[1].as_py(), add_special_tokens=False).ids
    monkeypatch.setattr(encoder, "tokenizer", None)
    assert [x.tolist() for x in encoder.encode(texts)] == first


def test_token_shards_return_the_tokenizer_ids(docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(file), 0
    shards, vocabulary = token_shards.write_shards(docs, file)
    found = {row["doc_id"]: row for row in token_shards.read_documents(shards, vocabulary).collect()}
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_shards.END_ID]
        assert found[i]["start"] == start and np.frombuffer(found[i]["ids"], "<u4").tolist() == ids
        start += len(ids)
    ids = np.array([1, 2, 3, 1, 2, 3, 3, 3, 3] * 50)
    rules, sequence = token_shards.compress(ids, 10)
    shard = {"rules": rules.tobytes(), "lengths": token_shards.expansion_lengths(rules, 10).tobytes(), "sequence": token_shards.pack(sequence, 10 + len(rules))}
    assert len(sequence) < 150 and token_shards.read_range(shard, 100, 333, 10).tolist() == ids[100:333].tolist()


def test_pieces_split_texts_on_one_best_path(docs, texts, empty, monkeypatch):
    model = pieces.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    monkeypatch.setattr(pieces, "CHUNK", 700)
    found = {row["doc_id"]: row for row in pieces.decode_texts(pieces.encode_texts(docs, model), model).collect()}
    for i, text in texts.items():
        best, _ = model.trace(pieces.swap_spaces(text or ""))
        assert found[i]["text"] == (text or "")
        assert model.by_id[found[i]["ids"]].sum() == pytest.approx(best, rel=1e-5)
    assert model.decode(model.encode(pieces.swap_spaces("a ▁ b\n 日本"))) == "a ▁ b\n 日本"
    assert pieces.encode_texts(empty, model).count() == 0


@pytest.mark.parametrize("vocabulary", [300, 65_530, 70_000, 16_777_210])
def test_pairs_are_replaced_until_none_pays_for_its_rule(vocabulary):
    rng = np.random.default_rng(3)
    phrases = [rng.integers(vocabulary - 300, vocabulary, rng.integers(2, 9)) for _ in range(60)]
    ids = np.concatenate([phrases[k] for k in rng.integers(0, 60, 4_000)]).astype(np.uint32)
    rules, sequence = token_shards.compress(ids, vocabulary)
    symbols = vocabulary + len(rules)
    assert len(rules) > 50 and len(sequence) < len(ids) / 3
    assert (token_shards.expand(token_shards.unpack(token_shards.pack(sequence, symbols), symbols), rules, vocabulary) == ids).all()
    pairs, counts = np.unique(np.stack([sequence[:-1], sequence[1:]]), axis=1, return_counts=True)
    least = -(-token_shards.RULE_BYTES // (2 if symbols <= 1 << 16 else 3 if symbols <= 1 << 24 else 4))
    assert counts[pairs[0] != pairs[1]].max() < least
