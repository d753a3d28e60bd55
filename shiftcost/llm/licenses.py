"""License scans: ordered signature rules over the words of a text.

A rule is a regular expression over the lower-case words of a text, joined by
single spaces: a telling sentence of a license's own text, an SPDX identifier, or
a name in one of the ways licenses are named.  Rules run in order of priority, and only where the text holds
their keyword.  A match that lies wholly within one of a stronger rule ("gpl 3"
within "licensed under the gpl 3") is suppressed; matches that only overlap all
count.

Edge cases: a null or empty text has no words and no labels; rows with equal
ids are scanned one by one; an empty table gives an empty result; only the id
and the text are read, so other columns cannot clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that always count, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Label, keyword (in every text that a rule of the license matches), name as a pattern over words.
LICENSES = [
    ("agpl-3", "affero", r"(?:gnu )?affero general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("agpl-3", "agpl", r"(?:gnu )?agpl(?: ?version| ?v)? ?3(?: 0)?"),
    ("lgpl-3", "lesser", r"(?:gnu )?lesser general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public licen[cs]e(?: version| v)? ?2 1"),
    ("lgpl-2", "library general", r"(?:gnu )?library general public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("lgpl-3", "lgpl", r"(?:gnu )?lgpl(?: ?version| ?v)? ?3(?: 0)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl(?: ?version| ?v)? ?2 1"),
    ("gpl-3", "general public", r"(?:gnu )?general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("gpl-2", "general public", r"(?:gnu )?general public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl(?: ?version| ?v)? ?3(?: 0)?"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl(?: ?version| ?v)? ?2(?: 0)?"),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[cs]e"),
    ("apache-2", "apache", r"apache(?: software)?(?: licen[cs]e)?(?: version| v)? 2(?: 0)?"),
    ("apache-1.1", "apache", r"apache(?: software)? licen[cs]e(?: version| v)? 1 1"),
    ("apache", "apache", r"apache(?: software)? licen[cs]e"),
    ("mit", "mit licen", r"mit licen[cs]e"),
    ("mit", "mit x11", r"mit x11(?: licen[cs]e)?"),
    ("mit", "expat", r"expat licen[cs]e"),
    ("bsd-4-clause", "bsd", r"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)"),
    ("bsd-3-clause", "bsd", r"(?:bsd (?:3|three) clause|(?:3|three) clause bsd|new bsd|revised bsd|modified bsd)"),
    ("bsd-2-clause", "bsd", r"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)"),
    ("bsd-2-clause", "freebsd", r"freebsd"),
    ("0bsd", "0bsd", r"0bsd"),
    ("0bsd", "bsd", r"zero clause bsd"),
    ("bsd", "bsd", r"bsd(?: style)? licen[cs]e"),
    ("mpl-2", "mozilla", r"mozilla public licen[cs]e(?: version| v)? 2(?: 0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[cs]e(?: version| v)? 1 1"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e"),
    ("mpl-2", "mpl", r"mpl ?v?2(?: 0)?"),
    ("epl-2", "eclipse", r"eclipse public licen[cs]e(?: version| v)? 2(?: 0)?"),
    ("epl-1", "eclipse", r"eclipse public licen[cs]e(?: version| v)? 1(?: 0)?"),
    ("cddl-1", "cddl", r"cddl(?: version| v)? ?1(?: [01])?"),
    ("cddl-1", "common development", r"common development and distribution licen[cs]e"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("bsl-1", "boost", r"boost software licen[cs]e"),
    ("artistic-2", "artistic", r"artistic licen[cs]e(?: version| v)? 2(?: 0)?"),
    ("artistic-1", "artistic", r"artistic licen[cs]e"),
    ("psf-2", "python", r"python software foundation licen[cs]e"),
    ("ofl-1.1", "open font", r"(?:sil )?open font licen[cs]e"),
    ("odbl-1", "open database", r"open database licen[cs]e"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("cc-by-nc-nd", "nc nd", r"cc by nc nd"),
    ("cc-by-nc-sa", "nc sa", r"cc by nc sa"),
    ("cc-by-nc", "by nc", r"cc by nc"),
    ("cc-by-nd", "by nd", r"cc by nd"),
    ("cc-by-sa", "by sa", r"cc by sa"),
    ("cc0", "cc0", r"cc0"),
    ("cc-by", "cc by", r"cc by"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike"),
    ("cc-by", "creative commons", r"creative commons attribution"),
    ("public-domain", "public domain", r"(?:dedicated to|released into|placed in) the public domain"),
]

_GNU_NOTICE = r"free software you can redistribute it and or modify it under the terms of the gnu {} as published by the free software foundation either version {} of the licen[cs]e"

#: Label, keyword and telling sentence of license texts and notices, which often stand without the license's name.
TEXTS = [
    ("mit", "person obtaining", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("bsl-1", "organization obtaining", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("isc", "with or without fee", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("0bsd", "with or without fee", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software must display"),
    ("bsd-3-clause", "endorse or promote", r"may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd", "source and binary forms", r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("agpl-3", "affero", _GNU_NOTICE.format("affero general public licen[cs]e", "3")),
    ("lgpl-3", "lesser", _GNU_NOTICE.format("lesser general public licen[cs]e", "3")),
    ("lgpl-2.1", "lesser", _GNU_NOTICE.format("lesser general public licen[cs]e", "2 1")),
    ("gpl-3", "general public", _GNU_NOTICE.format("general public licen[cs]e", "3")),
    ("gpl-2", "general public", _GNU_NOTICE.format("general public licen[cs]e", "2")),
    ("mpl-2", "source code form", r"this source code form is subject to the terms of the mozilla public licen[cs]e v 2 0"),
    ("zlib", "authors be held liable", r"in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "free and unencumbered", r"this is free and unencumbered software released into the public domain"),
]

#: SPDX identifiers too short or too common to count anywhere else, and their labels.
IDENTIFIERS = {
    "mit": "mit",
    "isc": "isc",
    "zlib": "zlib",
    "x11": "x11",
    "ncsa": "ncsa",
    "curl": "curl",
    "postgresql": "postgresql",
    "bsl 1 0": "bsl-1",
    "eupl 1 2": "eupl-1.2",
    "epl 2 0": "epl-2",
    "ofl 1 1": "ofl-1.1",
    "artistic 2 0": "artistic-2",
    "odbl 1 0": "odbl-1",
    "psf 2 0": "psf-2",
    "ms pl": "ms-pl",
}

#: How a license is named, strongest first: words before and after its name, and how sure a match is.
FORMS = [
    (r"(?:licen[cs]ed|released|distributed|published|available|provided|covered) (?:under|by|with) (?:the )?(?:terms of )?(?:the )?", r"(?: licen[cs]e)?", 1.0),
    (r"(?:under|subject to) (?:the )?(?:terms (?:and conditions )?of )?(?:the )?", r"(?: licen[cs]e)?", 0.9),
    (r"(?:spdx )?licen[cs]e(?: identifier)? (?:is )?(?:the )?", r"(?: licen[cs]e)?(?: only| or later)?", 0.8),
    (r"", r"(?: international| generic| unported| or later| or any later version)?", 0.5),
]

_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def signature_rules() -> list[tuple[str, str, str, float]]:
    """(label, keyword, pattern, confidence) of every rule, by priority."""
    texts = [(label, keyword, f"(?<= ){sentence}(?= )", 1.0) for label, keyword, sentence in TEXTS]
    identifiers = [
        (label, "spdx", f"(?<= )spdx licen[cs]e identifier {name}(?= )", 1.0) for name, label in IDENTIFIERS.items()
    ]
    names = [
        (label, keyword, f"(?<= ){before}{name}{after}(?= )", sure)
        for before, after, sure in FORMS
        for label, keyword, name in LICENSES
    ]
    return texts + identifiers + names


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, word count, phrase places, labels and the score of the surest match."""
    t = F.coalesce(F.col(text), F.lit(""))
    keywords = sorted({keyword.replace(" ", _GAP) for _, keyword, _, _ in signature_rules()})
    gate = F.lit(f"(?i)(?<![a-z0-9])(?:{'|'.join(keywords)})")
    words = docs.select(
        F.col(key).alias("doc_id"),
        F.size(F.array_remove(F.split(t, _GAP), "")).cast("long").alias("n_words"),
        F.when(
            F.regexp_like(t, gate),
            F.concat(F.lit(" "), F.lower(F.regexp_replace(t, _GAP, " ")), F.lit(" ")),
        ).alias("line"),
    ).withColumn("line", F.regexp_replace("line", "  +", " "))
    places = {phrase: F.split(F.col("line"), f"(?<= ){phrase}(?= )", -1) for phrase in PHRASES}
    found = words.select("*", *(parts.alias(f"parts_{k}") for k, parts in enumerate(places.values())))
    return found.select("doc_id", "n_words", *_phrase_columns(), _signatures().alias("found")).select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("found.labels", F.array().cast("array<string>")))), ",").alias("labels"),
        F.greatest(F.when(F.size("base") > 0, 1.0).otherwise(0.0), F.coalesce("found.score", F.lit(0.0))).alias("score"),
    )


def _phrase_columns() -> list[Column]:
    """Places of the fixed phrases, read off the parts of the text between them."""

    def n_words(part: Column) -> Column:  # each part starts with the space that ends the word before it
        return (F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))).cast("long") - 1

    parts = [F.col(f"parts_{k}") for k in range(len(PHRASES))]
    has = [F.size(p) > 1 for p in parts]
    firsts = [F.when(h, n_words(F.get(p, F.lit(0)))) for h, p in zip(has, parts)]
    lasts = [
        F.when(h, F.col("n_words") - n_words(F.element_at(p, -1)) - len(phrase.split()))
        for h, p, phrase in zip(has, parts, PHRASES)
    ]
    labels = F.array(*(F.when(h, label) for h, label in zip(has, PHRASES.values())))
    return [
        sum((F.when(h, F.size(p) - 1).otherwise(0) for h, p in zip(has, parts)), F.lit(0)).cast("long").alias("n_base"),
        F.least(*firsts).alias("first_word"),
        F.greatest(*lasts).alias("last_word"),
        F.array_sort(F.array_distinct(F.array_compact(labels))).alias("base"),
    ]


def _signatures() -> Column:
    """Labels and best confidence over all rules, without matches that lie within those of stronger rules."""
    rules = F.array(
        *(
            F.struct(F.lit(label).alias("label"), F.lit(keyword).alias("keyword"), F.lit(pattern).alias("pattern"), F.lit(sure).alias("sure"))
            for label, keyword, pattern, sure in signature_rules()
        )
    )
    no_spans = F.array().cast("array<struct<first:int,end:int>>")
    start = F.struct(F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"), no_spans.alias("spans"))

    def spans(pattern: Column) -> Column:
        """First character and end of each match, from the lengths of the matches and of the text between them."""
        between = F.transform(F.split(F.col("line"), pattern, -1), F.length)
        lengths = F.transform(F.regexp_extract_all(F.col("line"), pattern, F.lit(0)), F.length)

        def add(done: Column, pair: Column) -> Column:
            first = done["end"] + pair["between"]
            end = first + pair["length"]
            span = F.struct(first.alias("first"), end.alias("end"))
            return F.struct(end.alias("end"), F.concat(done["spans"], F.array(span)).alias("spans"))

        pairs = F.zip_with(between, lengths, lambda x, y: F.struct(x.alias("between"), y.alias("length")))
        matched = F.filter(pairs, lambda pair: pair["length"].isNotNull())  # the text after the last match has no pair
        return F.aggregate(matched, F.struct(F.lit(0).alias("end"), no_spans.alias("spans")), add, lambda done: done["spans"])

    def scan(seen: Column, rule: Column) -> Column:
        def within_stronger(span: Column) -> Column:
            return F.exists(seen["spans"], lambda other: (other["first"] <= span["first"]) & (span["end"] <= other["end"]))

        def add(new: Column) -> Column:
            return F.when(
                F.size(new) > 0,
                F.struct(
                    F.array_union(seen["labels"], F.array(rule["label"])).alias("labels"),
                    F.greatest(seen["score"], rule["sure"]).alias("score"),
                    F.concat(seen["spans"], new).alias("spans"),
                ),
            ).otherwise(seen)

        hit = F.col("line").contains(rule["keyword"]) & F.regexp_like(F.col("line"), rule["pattern"])
        new = F.filter(spans(rule["pattern"]), lambda span: ~within_stronger(span))
        return F.when(hit, F.get(F.transform(F.array(new), add), F.lit(0))).otherwise(seen)

    return F.when(F.col("line").isNotNull(), F.aggregate(rules, start, scan))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in every document."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
