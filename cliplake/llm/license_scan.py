"""Licence notices in text blocks.

A block is a run of words as long as a notice, with some room for words put in
between, so line breaks don't matter. It matches the notice when it contains
enough of its distinct words. The search is an exact set-similarity join: the
notices' words are ordered by how many documents of the corpus hold them,
rarest first, and a block that contains a share ``c`` of a notice of ``n``
words must hold one of its ``n - ceil(c * n) + 1`` rarest (prefix). Only the
surroundings of such words, as long as the notice (length), are compared, and
words further away don't count (position).

Everything is DataFrame operations; only rare notice words are ever exploded.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliplake.llm.columns import let

# Phrases that name a licence, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Terms that restrict a Creative Commons licence, as written in its name.
CC_TERMS = {"nc": ("NonCommercial", "Non-Commercial"), "sa": ("ShareAlike", "Share-Alike"), "nd": ("NoDerivatives", "No-Derivatives")}


def _cc_notices() -> tuple[tuple[str, str], ...]:
    """Long and short names of the licences; those with terms also without a version."""
    out = []
    for terms in ((), ("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd")):
        label = "-".join(("cc-by", *terms))
        names = [" ".join(("Creative Commons Attribution", *(CC_TERMS[t][k] for t in terms))) for k in range(2 if terms else 1)]
        names += [f"{label} 4.0", f"{label} 3.0", *([label] if terms else [])]
        out += [(label, name) for name in names]
    return tuple(out)


# Wording of common public licence notices, and their labels.
NOTICES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    *_cc_notices(),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
)

# Everything but 0-9, letters and non-ASCII characters separates words. Texts
# keep their case; ASCII letters are compared without it.
BEYOND = 4  # words after a block in which a more specific name may go on
LETTER = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _tokens(text: str) -> list[str]:
    return list(dict.fromkeys(w for w in re.split(SEPARATORS, text.lower()) if w))


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _word_set(text: Column) -> Column:
    """Distinct lower-case words of a text."""
    return F.array_distinct(F.split(F.lower(F.regexp_replace(text, SEPARATORS, " ")), " "))


def _words(lines: Column) -> Column:
    """Lower-case words of some lines, in order."""
    return F.array_remove(F.split(F.lower(F.regexp_replace(F.array_join(lines, " "), SEPARATORS, " ")), " "), "")


def phrase_places(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and the places where a licence phrase stands:
    ``n_base``, ``first_word``, ``last_word`` (NULL without one) and ``named``,
    the labels found."""
    alternatives = "|".join(PHRASES)
    places = rf"(?i)(?<= )(?=(?:{alternatives}) )"
    spaced = F.concat(
        F.lit(" "), F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SEPARATORS, " ")), F.lit(" ")
    )
    words = docs.withColumn("_spaced", spaced).withColumn(
        "_parts", F.when(F.lower("_spaced").contains(" license "), F.split("_spaced", places))
    )
    n_words = F.when(F.col("_spaced") == "  ", 0).otherwise(_spaces(F.col("_spaced")) - 1).cast("long")
    found = F.size("_parts") > 1
    label = lambda phrase, name: F.when(F.rlike("_spaced", F.lit(f"(?i) {phrase} ")), F.lit(name))
    return words.select(
        *docs.columns,
        n_words.alias("n_words"),
        F.when(found, F.size("_parts") - 1).otherwise(0).cast("long").alias("n_base"),
        F.when(found, _spaces(F.get("_parts", F.lit(0))) - 1).alias("first_word"),
        F.when(found, n_words - _spaces(F.element_at("_parts", -1))).alias("last_word"),
        F.when(found, F.array_compact(F.array(*[label(p, n) for p, n in PHRASES.items()])))
        .otherwise(F.array().cast("array<string>"))
        .alias("named"),
    )


def rarest_first(docs: DataFrame, notices, text: str = "text") -> list[list[str]]:
    """Each notice's words, ordered by how many documents hold them.

    Counts cover all documents. Only words of the notices are counted, so the
    counts sent to the driver are as many as those words at most.
    """
    vocabulary = sorted({w for _, notice in notices for w in _tokens(notice)})
    held = docs.select(
        F.explode(F.array_intersect(_word_set(F.col(text)), F.array(*map(F.lit, vocabulary)))).alias("word")
    )
    counts = {r["word"]: r["n"] for r in held.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [sorted(_tokens(notice), key=lambda w: (counts.get(w, 0), w)) for _, notice in notices]


def _barred(words: set[str], notices: list[set[str]]) -> list[str]:
    """Words that turn a notice into a more specific one."""
    return sorted(set().union(*(other - words for other in notices if words < other)))


def matching_blocks(
    docs: DataFrame, text: str = "text", notices=NOTICES, containment: float = 0.9
) -> DataFrame:
    """The (text, block, notice) where the block holds at least ``containment``
    of the notice's distinct words.

    A notice whose words are all part of another one, as "Creative Commons
    Attribution" is of the non-commercial licence's name, doesn't match where one
    of the other's further words stands close by. Texts are named by two 64-bit
    hashes (``text_key``), so copies of a text, whatever their number, are matched
    alike. Columns: ``text_key``, ``block`` (the words around the match),
    ``label``, ``containment``.
    """
    ordered = rarest_first(docs, notices, text)
    sets = [set(words) for words in ordered]
    needs = [math.ceil(containment * len(words) - 1e-9) for words in ordered]
    lengths = [math.ceil(len(re.split(SEPARATORS, notice)) / containment - 1e-9) for _, notice in notices]
    index = docs.sparkSession.createDataFrame(
        [
            (word, notices[n][0], needs[n], words, lengths[n], _barred(sets[n], sets))
            for n, words in enumerate(ordered)
            for word in words[: len(words) - needs[n] + 1]
        ],
        "word string, label string, needed int, words array<string>, length int, barred array<string>",
    )
    rare = sorted({word for n, words in enumerate(ordered) for word in words[: len(words) - needs[n] + 1]})
    holds_rare = F.lit(f"(?i)(?<!{LETTER})(?:{'|'.join(rare)})(?!{LETTER})")
    # Every line with a word takes at least one of a block's, so no block spans more lines than this.
    reach = max(lengths) + BEYOND
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(LETTER)))

    def around(line: Column, i: Column) -> Column:
        before = F.slice("lines", F.greatest(i + 1 - reach, F.lit(1)), F.least(i, F.lit(reach)))
        found = F.struct(F.array(line).alias("line"), before.alias("before"), F.slice("lines", i + 2, F.lit(reach)).alias("after"))
        return F.when(F.rlike(line, holds_rare), found)

    def surroundings(words: Column, first: Column, last: Column) -> Column:
        """The line's rare words (from ``first`` to ``last``), each with the words around it."""

        def near(word: Column, i: Column) -> Column:
            start = F.greatest(i - reach, F.lit(0))
            found = F.struct(word.alias("word"), (i - start + 1).alias("at"), F.slice(words, start + 1, F.lit(2 * reach + 1)).alias("near"))
            return F.when((i >= first) & (i < last) & word.isin(rare), found)

        return F.array_compact(F.transform(words, near))

    before, line, after = _words(F.col("before")), _words(F.col("line")), _words(F.col("after"))
    places = let(
        F.struct(F.slice(before, F.greatest(F.size(before) - reach + 1, F.lit(1)), F.lit(reach)).alias("before"), line.alias("line"), after.alias("after")),
        lambda s: let(
            F.concat(s["before"], s["line"], F.slice(s["after"], 1, reach)),
            lambda words: surroundings(words, F.size(s["before"]), F.size(s["before"]) + F.size(s["line"])),
        ),
    )
    start = F.greatest(F.col("at") - F.col("length") + 1, F.lit(1))
    block = F.slice("near", start, F.col("at") + F.col("length") - start)
    held = lambda words: F.size(F.array_intersect(words, "words"))
    best = F.array_max(
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.size("block") - F.col("length") + 1, F.lit(1))),
            lambda k: held(F.slice("block", k, F.col("length"))),
        )
    )
    return (
        docs.where(F.rlike(F.col(text), holds_rare))
        .select(text_key(F.col(text)).alias("text_key"), lines.alias("lines"))
        .select("text_key", F.inline(F.array_compact(F.transform("lines", around))))
        .select("text_key", F.inline(places))
        .join(F.broadcast(index), "word")
        .withColumn("block", block)
        .where(held("block") >= F.col("needed"))
        .where(~F.arrays_overlap(F.slice("near", start, F.col("at") + F.col("length") + BEYOND - start), "barred"))
        .withColumn("shared", best)
        .where("shared >= needed")
        .select("text_key", F.array_join("block", " ").alias("block"), "label", (F.col("shared") / F.size("words")).alias("containment"))
    )


def text_key(text: Column) -> Column:
    return F.struct(F.xxhash64(F.lit(1), text).alias("a"), F.xxhash64(F.lit(2), text).alias("b"))


def scan_licenses(docs: DataFrame, text: str = "text", notices=NOTICES, containment: float = 0.9) -> DataFrame:
    """``docs`` with licence phrases, licence labels and a score.

    ``labels`` joins those of phrases and of matched notices; ``score`` is the
    largest share of a notice that a block holds, 1 where a phrase stands and 0
    without a match. NULL and empty texts have no words and no label; repeated
    rows are labelled alike and all returned. Input columns named like a result
    are replaced.
    """
    results = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    named = {c: f"in_{i}" for i, c in enumerate(docs.columns) if c == text or c not in results}
    docs = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in named.items()])
    text = named[text]
    matches = (
        matching_blocks(docs, text, notices, containment)
        .groupBy("text_key")
        .agg(F.collect_set("label").alias("matched"), F.max("containment").alias("best"))
    )
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return (
        phrase_places(docs, text)
        .withColumn("text_key", text_key(F.col(text)))
        .join(matches, "text_key", "left")
        .select(
            *[F.col(n).alias(c) for c, n in named.items()],
            "n_words",
            "n_base",
            "first_word",
            "last_word",
            joined(F.col("named")).alias("base_labels"),
            joined(F.concat("named", F.coalesce("matched", F.array().cast("array<string>")))).alias("labels"),
            F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
        )
    )


def document_licenses(spark, folder: str) -> DataFrame:
    """Which licences do documents name? Places and labels for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs).drop("text")
