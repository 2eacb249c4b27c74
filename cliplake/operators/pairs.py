"""Postings of word pairs, so that phrases don't read the long lists of frequent words.

A phrase such as "of the" needs few rows, but both its words are in most of them.
This index lists where two neighbouring words stand if at least one of them is
frequent. Its rows are postings whose term is both words joined by a space, which
no single term holds; a pair's positions are those of its first word.

Scale notes: pairs are filtered before the shuffle, and one row has fewer pairs
than tokens. Each frequent word is in a given share of all rows, so there are no
more of them than the tokens of an average row divided by that share. Which words
count as frequent only decides what is read, never what a search finds; the set
is kept while rows are added, and renewed when a store is compacted.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliplake.operators.index import field_tokens
from cliplake.schema import POSTING_COLUMNS

# A word is frequent if more than this share of all rows hold it.
FREQUENT = 0.01


def frequent_words(terms: DataFrame, n_docs: int, share: float = FREQUENT) -> DataFrame:
    """(term) of the terms that more than ``share`` of ``n_docs`` rows hold."""
    return terms.where(F.col("docs") > share * n_docs).select("term")


def pair_build(history: DataFrame, words: DataFrame) -> DataFrame:
    """Postings of all neighbouring words of which at least one is in ``words``
    (``term``, distinct)."""
    rows = field_tokens(history).withColumn("after", F.expr("slice(t, 2, size(t))"))
    pairs = rows.select("id", "doc_len", "field", F.posexplode(F.arrays_zip("t", "after")).alias("pos", "pair"))
    pairs = pairs.select("id", "doc_len", "field", "pos", F.col("pair.t").alias("first"), F.col("pair.after").alias("second"))
    pairs = pairs.where("second IS NOT NULL")
    for side in ("first", "second"):
        pairs = pairs.join(words.select(F.col("term").alias(side), F.lit(True).alias(f"{side}_frequent")), side, "left")
    pairs = pairs.where("first_frequent OR second_frequent").withColumn("term", F.concat_ws(" ", "first", "second"))
    postings = pairs.groupBy("term", "id", "field").agg(
        F.count(F.lit(1)).cast("int").alias("tf"),
        F.sort_array(F.collect_list("pos")).alias("positions"),
        F.max("doc_len").alias("doc_len"),
    )
    return postings.select(*POSTING_COLUMNS)


@dataclass(frozen=True)
class Pairs:
    """The pair postings, and which words of a query are frequent."""

    postings: DataFrame
    frequent: frozenset[str]


def pairs_for(postings: DataFrame, words: DataFrame, tokens: Iterable[str]) -> Pairs:
    """The pair index for a query of ``tokens``."""
    found = words.where(F.col("term").isin(sorted(set(tokens)))).collect()
    return Pairs(postings, frozenset(r["term"] for r in found))


def cover(tokens: tuple[str, ...], prefix: bool, frequent: frozenset[str]) -> list[tuple[int, int]]:
    """(start, length) of the single words and pairs to look up for a phrase.
    Together they cover all its tokens. With ``prefix``, the last token is only the
    start of a word, so its pairs are complete only after a frequent word."""
    last = len(tokens) - 1

    def listed(i: int) -> bool:
        if not 0 <= i < last:
            return False
        return tokens[i] in frequent or (tokens[i + 1] in frequent and not (prefix and i + 1 == last))

    parts, i = [], 0
    while i <= last:
        if listed(i):
            parts.append((i, 2))
            i += 2
        else:
            parts.append((i - 1, 2) if listed(i - 1) else (i, 1))
            i += 1
    return parts
