"""Licence statements in texts, found by a positional index of rare words.

Fixed phrases name a licence wherever their words stand together. Longer
statements are templates: the words of the templates that are rarest in the
corpus are looked up in each text, every occurrence votes for the place where
its template would start, and templates whose rare words agree on a place are
verified by their mandatory phrase at exactly that place. Titles of licences are
templates that are all phrase. Identifier lines are read by their own grammar.

All of it runs as DataFrame functions. Only document frequencies of the
templates' own words, a fixed number of rows, reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambio.llm.exact_copies import ascii_lower

#: Phrases and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, statement, and the phrase in it that must be there.
TEMPLATES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("gpl", "licensed under the gnu general public license version", "general public license"),
    ("lgpl", "licensed under the gnu lesser general public license version", "lesser general public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    *((label, title, title) for label, title in [
        ("mit", "mit license"), ("apache", "apache license"), ("apache", "apache 2 0"), ("lgpl", "lesser general public license"),
        ("cc-by", "creative commons attribution"), ("cc-by-nc", "cc by nc"), ("cc-by-nc", "creative commons attribution noncommercial"),
        ("cc-by-sa", "cc by sa"), ("cc-by-sa", "creative commons attribution sharealike"), ("bsd", "bsd license"),
        ("bsd", "bsd 2 clause"), ("bsd", "bsd 3 clause"), ("mpl", "mozilla public license")]),
]
#: Rare words looked up for each template. As many as its mandatory phrase has, or all but one if it has more, must agree on a place.
RARE_WORDS = 4

_ID = r"[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?"
#: What an identifier line may hold after the colon, taken in one go however long it is.
_LINE = r"""(?i:SPDX-License-Identifier)["']?[ \t]*+[:=][ \t]*+["']?([A-Za-z0-9.+() \t-]*+)"""
_OPERATORS = ["OR", "AND", "WITH"]
#: Identifiers that say that there is no licence, or that none was looked for.
_NO_LICENCE = ["none", "noassertion"]

_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spaced_words(text: Column) -> Column:
    """The lower-cased words of a text, each between single spaces; one space if there are none."""
    return F.regexp_replace(F.concat(F.lit(" "), ascii_lower(text), F.lit(" ")), _GAP, " ")


def document_frequencies(texts: DataFrame) -> dict[str, int]:
    """In how many rows of ``texts`` (spaced) each word of the templates occurs."""
    words = sorted({w for _, statement, _ in TEMPLATES for w in statement.split()})
    known = F.array(*map(F.lit, words))
    found = texts.select(F.explode(F.array_intersect(F.split("spaced", " "), known)).alias("word"))
    return dict.fromkeys(words, 0) | {r["word"]: r["n"] for r in found.groupBy("word").agg(F.count("*").alias("n")).collect()}


def identified(text: Column) -> Column:
    """Labels of the licences in a text's identifier lines: their identifiers in lower case without versions.

    A line holds identifiers joined by operators; what follows them is other text, and an exception after WITH is no licence.
    """
    def labels(words: Column) -> Column:
        other = F.filter(F.transform(words, lambda w, i: F.when((i % 2 == 1) & ~w.isin(_OPERATORS), i)), lambda i: i.isNotNull())
        expression = F.slice(words, F.lit(1), F.coalesce(F.get(other, F.lit(0)), F.size(words)))
        names = F.filter(expression, lambda w, i: (i % 2 == 0) & ~F.coalesce(F.get(words, i - 1) == "WITH", F.lit(False)))
        return F.filter(F.transform(names, lambda n: F.regexp_replace(ascii_lower(n), r"(-[0-9].*|\+)$", "")),
                        lambda n: ~n.isin(_NO_LICENCE))

    words = F.transform(F.regexp_extract_all(text, F.lit(_LINE), F.lit(1)), lambda line: F.regexp_extract_all(line, F.lit(_ID), F.lit(0)))
    return F.flatten(F.transform(words, labels))


def _places(words: Column, phrase: str) -> Column:
    """All positions where the phrase's words stand in a row."""
    parts = phrase.split()
    starts = F.transform(words, lambda w, i: F.when(w == parts[0], i))
    follow = lambda i: reduce(lambda a, b: a & b, (F.get(words, i + k).eqNullSafe(p) for k, p in enumerate(parts)))
    return F.filter(F.filter(starts, lambda i: i.isNotNull()), follow)


def find_licences(docs: DataFrame) -> DataFrame:
    """Licences named in every row of ``docs`` (doc_id, text); null texts count as empty.

    Returns doc_id, n_words; n_base, the places of fixed phrases, first_word and
    last_word, where the first and last of them start (null without any);
    base_labels and labels, those of phrases and all, sorted and joined by
    commas; and score: 1 with a phrase or an identifier line, else the largest share of a verified
    template's rare words that agree, 0 without any.
    """
    texts = docs.select("doc_id", "text", spaced_words(F.col("text")).alias("spaced"))
    seen = document_frequencies(texts)

    postings, rules = [], []
    for k, (label, statement, phrase) in enumerate(TEMPLATES):
        parts = statement.split()
        rare = sorted(range(len(parts)), key=lambda i: (seen[parts[i]], -len(parts[i]), i))[:RARE_WORDS]
        postings += [(parts[i], k, i) for i in rare]
        at = next(i for i in range(len(parts)) if parts[i:i + len(phrase.split())] == phrase.split())
        rules.append((label, phrase.split(), at, len(rare)))
    needed = F.array(*(F.lit(min(len(phrase), RARE_WORDS - 1)) for _, phrase, _, _ in rules))
    by_word = {w: [(k, i) for v, k, i in postings if v == w] for w in sorted({p[0] for p in postings})}
    index = F.create_map(*(x for w, v in by_word.items() for x in (
        F.lit(w), F.array(*(F.struct(F.lit(k).alias("template"), F.lit(i).alias("offset")) for k, i in v)))))
    phrases = {f" {p} " for p in [*PHRASES, *(p for _, _, p in TEMPLATES)]}
    shortest = sorted(p for p in phrases if not any(q in p for q in phrases - {p}))
    suspect = reduce(lambda a, b: a | b, (F.col("spaced").contains(p) for p in shortest))

    words = F.filter(F.split("spaced", " "), lambda w: w != "")
    rows = texts.select("doc_id", (F.char_length("spaced") - F.char_length(F.replace("spaced", F.lit(" "), F.lit("")))
                                   - 1).cast("bigint").alias("n_words"), F.when(suspect, words).alias("words"),
                        F.when(F.col("spaced").contains(" spdx license identifier "), identified(F.col("text"))).alias("identified"))

    hits = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("w"), i.alias("i"))),
                    lambda x: x["w"].isin(list(by_word)))
    votes = F.array_sort(F.flatten(F.transform(hits, lambda x: F.transform(F.element_at(index, x["w"]), lambda p: F.struct(
        p["template"].alias("template"), (x["i"] - p["offset"]).alias("start"))))))
    rows = rows.withColumn("votes", F.when(F.col("words").isNotNull(), votes))
    # votes are sorted, so equal ones stand next to each other
    agreed = F.filter(F.transform("votes", lambda v, i: F.struct(
        v["template"].alias("template"), v["start"].alias("start"),
        reduce(lambda case, n: case.when(F.get(F.col("votes"), i + n - 1) == v, n), range(RARE_WORDS - 1, 1, -1),
               F.when(F.get(F.col("votes"), i + RARE_WORDS - 1) == v, RARE_WORDS)).otherwise(1).alias("n"))),
        lambda v: v["n"] >= F.get(needed, v["template"]))
    rows = rows.withColumn("agreed", agreed)

    def verified(v: Column) -> Column:
        case = F.when(F.lit(False), F.lit(None).cast("string"))
        for k, (label, phrase, at, _) in enumerate(rules):
            here = reduce(lambda a, b: a & b, (F.get(F.col("words"), v["start"] + at + i).eqNullSafe(p)
                                               for i, p in enumerate(phrase)))
            case = case.when((v["template"] == k) & here, F.lit(label))
        return case

    shares = F.array(*(F.lit(float(n)) for _, _, _, n in rules))
    found = F.filter(F.transform("agreed", lambda v: F.struct(
        verified(v).alias("label"), (v["n"] / F.get(shares, v["template"])).alias("share"))), lambda x: x["label"].isNotNull())
    places = [_places(F.col("words"), p) for p in PHRASES]
    none = F.array().cast("array<struct<label:string,share:double>>")
    named = F.transform("identified", lambda x: F.struct(x.alias("label"), F.lit(1.0).alias("share")))
    rows = rows.select("doc_id", "n_words", F.concat(F.coalesce(found, none), F.coalesce(named, none)).alias("found"),
                       *(F.coalesce(p, F.array().cast("array<int>")).alias(f"p{k}") for k, p in enumerate(places)))
    own = [f"p{k}" for k in range(len(places))]
    base = F.filter(F.array(*(F.when(F.size(p) > 0, F.lit(label)) for p, label in zip(own, PHRASES.values()))), lambda x: x.isNotNull())
    every = F.concat(*own)
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return rows.select(
        "doc_id", "n_words", F.size(every).cast("bigint").alias("n_base"), F.array_min(every).cast("bigint").alias("first_word"),
        F.array_max(every).cast("bigint").alias("last_word"), listed(base).alias("base_labels"),
        listed(F.concat(base, F.transform("found", lambda x: x["label"]))).alias("labels"),
        F.when(F.size(every) > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("found", lambda x: x["share"])), F.lit(0.0)))
        .alias("score"))
