"""Line-first quality rules.

Every line of a text is judged by itself: symbols, navigation separators,
shouting, boilerplate phrases, an end that is cut off, and, for long lines of
prose, repetition of an earlier line. Failed lines are removed. A document that loses too much of its text this way, or that is
very short or repeats itself, is rejected as a whole.

All of it is column expressions: one pass over the table, no shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliplake.llm.columns import let, replacing

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
# Phrases of page furniture, in lower case; they fail a line only where they make up much of it.
BOILERPLATE = (
    "accept all cookies",
    "all rights reserved",
    "click here to subscribe",
    "enable javascript",
    "privacy policy",
    "sign in to continue",
    "skip to content",
    "terms of use",
)
PHRASES = "(?i)" + "|".join(BOILERPLATE)
# Marks between the entries of a menu or breadcrumb; within words and at a line's ends they mean other things.
BETWEEN = r"(?<=[^\x20\x09-\x0D])[\x20\x09]+[>/\x{B7}\x{2022}\x{203A}\x{BB}\x{2192}][\x20\x09]+(?=[^\x20\x09-\x0D])"
JUNK = r"[#*$%&<>|]|!!|\.\.\.|\x{2026}|[\x20\x09][/\x{B7}\x{2022}\x{203A}\x{BB}\x{2192}][\x20\x09]"
# Teasers of other pages break off. A text's own line may do so too, but is longer.
CUT_OFF = r"(?:\.\.\.|\x{2026})[\x20\x09-\x0D]*$"
TEASER = 20
# Only such lines are removed as copies: eight words or more and not indented. Code and verse repeat shorter ones.
PROSE = r"^[^\x20\x09-\x0D]+(?:[\x20\x09]+[^\x20\x09-\x0D]+){7}"
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def _covered(hashes: Column) -> Column:
    """How many words the windows that occur more than once cover together."""

    def positions(ordered: Column) -> Column:
        same = F.filter(
            ordered,
            lambda x, i: (x["h"] == F.get(ordered, i - 1)["h"]).eqNullSafe(True)
            | (x["h"] == F.get(ordered, i + 1)["h"]).eqNullSafe(True),
        )
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def total(at: Column) -> Column:
        own = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(own, F.lit(0), lambda a, b: a + b)

    pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return let(let(F.sort_array(pairs), positions), total)


def _windows(words: Column) -> Column:
    """A hash of every run of five words."""
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)]))
    return F.slice(hashes, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))


def _count(text: Column, part: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))) / len(part)


def line_fails(line: Column) -> Column:
    """True for a line that reads as symbols, navigation, shouting, boilerplate or a teaser."""
    words = _count(line, " ") + 1
    symbols = F.regexp_count(line, F.lit(r"[#*$%&<>]{3}"))
    phrases = F.regexp_count(line, F.lit(PHRASES))
    # A closing quotation mark is no separator.
    between = F.regexp_count(line, F.lit(BETWEEN)) - _count(line, "\u00ab") - _count(line, "\u2039")
    return (
        (symbols * 5 > words)
        | (_count(line, "|") * 5 > words)
        | (between * 5 > words)
        | (_count(line, "!!") * 5 > words)
        | (phrases * 12 > words)
        | ((words < TEASER) & F.rlike(line, F.lit(CUT_OFF)))
    )


def judge_lines(docs: DataFrame, text: str = "text", most_lost: float = 0.5) -> DataFrame:
    """``docs`` with the measures of each text, ``clean_text`` and ``kept``.

    ``clean_text`` is the text without its failed lines and without later copies
    of a long line that isn't indented; a text without either is unchanged. ``kept`` is false if the document has fewer than 10
    words, if over 20 % of its words stand in repeated five-word windows, if a
    fifth of its words stutter (equal the next two), or if over ``most_lost``
    of its characters are in removed lines. NULL and empty texts have no words
    and are rejected; repeated rows are judged alike. Input columns named like
    a result are replaced.
    """
    docs = replacing(docs, *(c for c in (*MEASURES, "clean_text") if c != text))
    # Each step's arrays are columns of their own, so the next one's lambdas
    # index them without computing them again.
    source = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), source.alias("source"), F.lower(source).alias("lower"))
    words = rows.select(
        "*",
        F.array_remove(F.split("source", SPACE), "").alias("words"),
        F.filter(F.split("source", "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]"))).alias("lines"),
        # A text without any of these has no failed line; plain tests are the cheapest way to know.
        reduce(or_, [F.col("lower").contains(p) for p in BOILERPLATE], F.rlike("source", F.lit(JUNK))).alias("suspect"),
    )
    measured = words.select(
        "row",
        "source",
        "lines",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("suspect"), F.filter("lines", line_fails)).otherwise(F.array().cast("array<string>")).alias("failed"),
        F.size(
            F.filter("words", lambda w, i: (w == F.get("words", i + 1)) & (w == F.get("words", i + 2)))
        ).alias("stutters"),
        _windows(F.col("words")).alias("windows"),
    )
    # Lines that may repeat carry their number while copies are dropped, so all of them stay.
    marked = F.transform(
        F.split("source", "\n"), lambda line, i: F.when(F.rlike(line, F.lit(PROSE)), line).otherwise(F.concat(i.cast("string"), F.lit("\n"), line))
    )
    own = F.transform(F.array_distinct(marked), lambda line: F.substring_index(line, "\n", -1))
    clean = F.array_join(F.filter(own, lambda line: ~F.array_contains("failed", line)), "\n")
    changed = (F.size("failed") > 0) | (F.col("n_dup_lines") > 0)
    judged = measured.select(
        "*",
        F.when(F.size(F.array_distinct("windows")) == F.size("windows"), 0)
        .otherwise(_covered(F.col("windows")))
        .cast("long")
        .alias("n_repeat_words"),
        F.when(changed, clean).otherwise(F.col("source")).alias("clean_text"),
    )
    base_failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    lost = F.length("source") - F.length("clean_text")
    good = (lost <= F.length("source") * most_lost) & (F.col("stutters") * 5 <= F.col("n_words"))
    results = F.struct(
        "n_words",
        "word_chars",
        F.regexp_count("source", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & good).alias("kept"),
        "clean_text",
    )
    # Results come out of a generator: a caller's filter on them can't be moved
    # below it, where the optimizer would copy the arrays into every lambda.
    return judged.select("row", F.inline(F.array(results))).select("row.*", *MEASURES, "clean_text")


def document_quality(spark, folder: str) -> DataFrame:
    """Which documents read as prose? Measures and verdict for every document."""
    judged = judge_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return judged.select("doc_id", *MEASURES)
