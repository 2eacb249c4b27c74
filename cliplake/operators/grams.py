"""Substring search through an index of three-character strings ("grams").

Every field of a history row is listed under each gram it holds. A row can only
match a pattern if one of its fields holds all grams of the pattern, so a search
reads the lists of the pattern's rarest grams, and tests only the rows that are
in all of them. Grams are folded like the match itself: A-Z equal a-z, nothing
else does. Patterns without three characters in a row have no gram.

Scale notes: lists are sorted by gram within each file, so a filter on ``gram``
skips row groups. The number of rows per gram is kept beside the lists; it tells
which grams are rare, and whether a scan of the history is cheaper.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliplake.functions.text import ascii_lower
from cliplake.schema import FIELDS

SIZE = 3
# So many of a pattern's grams are looked up, the rarest ones. More of them rarely drop further rows.
LOOKED_UP = 4
# A list that holds more than this share of all rows isn't worth reading.
COMMON = 0.2
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_WILD = "[%_]"


def grams_of(text: Column) -> Column:
    """The distinct grams of a text. Invalid bytes are replaced as in a match."""
    chars = F.split(F.make_valid_utf8(ascii_lower(text)), "")

    def runs(c: Column) -> Column:
        first = F.slice(c, F.lit(1), F.greatest(F.size(c) - (SIZE - 1), F.lit(0)))
        return F.transform(first, lambda x, i: F.concat(x, F.get(c, i + 1), F.get(c, i + 2)))

    # As a lambda's variable, the array of characters is made once per text.
    return F.array_distinct(F.transform(F.array(chars), runs)[0])


def gram_build(history: DataFrame) -> DataFrame:
    """(gram, field, id): which fields of which rows hold a gram."""
    fields = F.array(*[F.struct(F.lit(f).alias("field"), grams_of(F.col(f)).alias("grams")) for f in FIELDS])
    return history.select("id", F.inline(fields)).select(F.explode("grams").alias("gram"), "field", "id")


def gram_layout(grams: DataFrame) -> DataFrame:
    """Sorted by gram within each partition, so lookups skip row groups."""
    return grams.sortWithinPartitions("gram", "field", "id")


def gram_counts(grams: DataFrame) -> DataFrame:
    """(gram, n): the length of each gram's list."""
    return grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))


def pattern_grams(pattern: str) -> set[str]:
    """The grams that every match of ``pattern`` holds; '%' and '_' are wildcards."""
    parts = re.split(_WILD, pattern.translate(_LOWER))
    return {part[i : i + SIZE] for part in parts for i in range(len(part) - SIZE + 1)}


def may_match(grams: DataFrame, counts: DataFrame, pattern: str, n_docs: int) -> DataFrame | None:
    """(id) of the rows that may match ``pattern``, or None if only a scan can
    tell: the pattern has no gram, or only common ones."""
    wanted = pattern_grams(pattern)
    if not wanted:
        return None
    found = counts.where(F.col("gram").isin(sorted(wanted))).groupBy("gram").agg(F.sum("n").alias("n")).collect()
    if len(found) < len(wanted):
        return grams.select("id").limit(0)
    rarest = sorted((r["n"], r["gram"]) for r in found)
    chosen = [gram for n, gram in rarest[:LOOKED_UP] if n <= COMMON * n_docs]
    if not chosen:
        return None
    held = grams.where(F.col("gram").isin(chosen)).groupBy("id", "field").agg(F.count(F.lit(1)).alias("n"))
    return held.where(F.col("n") == len(chosen)).select("id").distinct()


def may_match_any(grams: DataFrame, counts: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, id) for the rows that may match each of ``patterns`` (``pattern``,
    distinct), all with at least one gram."""
    parts = F.transform(F.split("pattern", _WILD), grams_of)
    wanted = patterns.select("pattern", F.explode(F.array_distinct(F.flatten(parts))).alias("gram"))
    totals = counts.join(F.broadcast(wanted.select("gram").distinct()), "gram", "left_semi").groupBy("gram").agg(F.sum("n").alias("n"))
    # A pattern's grams are no more than its characters. One that no row holds sorts first and finds nothing.
    ranked = wanted.join(totals, "gram", "left").groupBy("pattern").agg(F.sort_array(F.collect_list(F.struct("n", "gram"))).alias("all"))
    chosen = ranked.select("pattern", F.slice("all", 1, LOOKED_UP).alias("some"))
    chosen = chosen.select("pattern", F.size("some").alias("wanted"), F.explode("some.gram").alias("gram"))
    held = grams.join(chosen, "gram").groupBy("pattern", "id", "field").agg(F.count(F.lit(1)).alias("n"), F.max("wanted").alias("wanted"))
    return held.where("n = wanted").select("pattern", "id").distinct()
