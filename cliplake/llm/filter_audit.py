"""How filters of a corpus interact: what each one removes in any order.

Every text is read once and turned into a row of filter flags. Whether a text
repeats is settled without shuffling most rows: a counting Bloom filter, merged
from all tasks, clears the texts that are certainly unique, and only the rest
is grouped for the smallest id per text. All counts of the report are sums over
combinations of flags, so no order of filters is ever run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cliplake.sources.fs import Scratch, dropping_shuffles

SPACE = r"[\x20\x09-\x0D]+"
# The Bloom filter has 16 to 32 cells a text, and at most 2**30 (a broadcast of
# 128 MB). Beyond 60 million texts it clears fewer and fewer of them: results
# stay the same, but more rows of some 50 bytes are shuffled.
CELLS_PER_TEXT = 16
MOST_BITS = 30
COUNTS = ("n", "good", "toxic")


def prose_rules() -> dict[str, Column]:
    """Conditions under which a text fails: short, repetitive, shouting, or with symbols."""
    text, words = F.col("text"), F.col("words")
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 3,
        "D": F.rlike(text, F.lit("[#$%&*|]")),
    }


def _cells(bits: int) -> list[Column]:
    """The two cells of a text in a filter of 2**bits cells."""
    hashed = F.xxhash64("digest")
    return [F.shiftrightunsigned(hashed, 64 - bits), hashed.bitwiseAND((1 << bits) - 1)]


def _maybe_repeated(flags: DataFrame) -> DataFrame:
    """The rows whose text may occur more than once. A text with a cell that only
    it has counted up is certainly unique."""
    spark = flags.sparkSession
    bits = min(MOST_BITS, max(10, (flags.count() * CELLS_PER_TEXT).bit_length()))
    counted = flags.select(F.explode(F.array(*_cells(bits))).alias("cell")).groupBy("cell").count().where("count > 1")
    bit = F.expr("shiftleft(1L, cast(cell & 63 as int))")
    words = counted.groupBy(F.shiftright("cell", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    crowded = np.zeros(1 << (bits - 6), np.int64)
    crowded[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    sketch, names = spark.sparkContext.broadcast(crowded), flags.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (batch.column(name).to_numpy() for name in ("_cell_1", "_cell_2"))
            both = (sketch.value[first >> 6] >> (first & 63)) & (sketch.value[second >> 6] >> (second & 63)) & 1
            yield batch.filter(pa.array(both.astype(bool))).select(names)

    one, two = _cells(bits)
    return flags.select("*", one.alias("_cell_1"), two.alias("_cell_2")).mapInArrow(keep, flags.schema)


def _signed(rows: DataFrame, sign: int, extra: int = 0) -> DataFrame:
    """Counts per part and combination of flags, to be added or taken away."""
    sums = [F.count(F.lit(1)), F.sum("good"), F.sum("toxic")]
    return rows.groupBy("part", F.col("mask").bitwiseOR(extra).alias("mask")).agg(*[(s * sign).alias(c) for s, c in zip(sums, COUNTS)])


def _report(masks: DataFrame, names: str) -> DataFrame:
    """The report from counts per part and combination of failed filters."""
    size = len(names)
    # What a filter removes depends only on which filters ran before, not on their order.
    cases = [(own, earlier) for own in range(size) for earlier in range(1 << size) if not earlier >> own & 1]
    case = F.explode(F.array(*[F.struct(F.lit(o).alias("own"), F.lit(e).alias("earlier")) for o, e in cases]))
    fails = F.expr("shiftright(mask, own) & 1") == 1
    before = F.col("mask").bitwiseAND(F.col("earlier")) != 0
    total = lambda condition, column="n": F.sum(F.when(condition, F.col(column)).otherwise(0))
    effects = (
        masks.select("*", case.alias("case")).select(*masks.columns, "case.*").groupBy("part", "own", "earlier").agg(
            total(~fails & ~before).alias("kept"),
            total(fails & ~before).alias("removed"),
            total(fails & before).alias("redundant"),
            total(F.col("mask") == F.expr("shiftleft(1, own)")).alias("unique_fails"),
            total(fails & ~before, "good").alias("good_lost"),
            total(fails & ~before, "toxic").alias("toxic_lost"),
        )
    )
    steps = [
        ("".join(names[i] for i in order), step + 1, own, sum(1 << i for i in order[:step]))
        for order in permutations(range(size))
        for step, own in enumerate(order)
    ]
    steps = masks.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, earlier int")
    n_earlier = F.bit_count("earlier")
    orders = F.element_at(F.array(*[F.lit(factorial(k) * factorial(size - 1 - k)) for k in range(size)]), n_earlier + 1)
    shares = effects.groupBy("part", "own").agg(F.sum(F.col("removed") * orders).alias("shapley"))
    return effects.join(shares, ["part", "own"]).join(F.broadcast(steps), ["own", "earlier"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def audit_filters(docs: DataFrame, labels: DataFrame, rules: dict[str, Column] | None = None, repeats: str = "E", part: str = "lang") -> DataFrame:
    """What every filter removes at every step of every order, per value of ``part``.

    ``rules`` maps a letter to the condition under which a document fails, over
    the columns ``text`` and ``words``; the filter ``repeats`` fails documents
    whose text a smaller ``doc_id`` holds too. ``labels`` (doc_id, quality,
    toxic) may lack documents. Texts are compared by their SHA-256.

    A NULL text is empty, a NULL part the empty string. Of rows that repeat the
    smallest id of a text, one passes; rows without an id come last. Very long
    texts are read whole. No documents give no rows. Other columns are ignored.
    """
    rules = prose_rules() if rules is None else rules
    scratch = Scratch(docs.sparkSession, "audit")
    whole = docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    words = whole.select("*", F.array_remove(F.split("text", SPACE), "").alias("words"))
    mask = sum((F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(rules.values())), F.lit(0))
    judged = words.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest"))
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    flags = scratch.write(judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "flags")
    maybe = scratch.write(_maybe_repeated(flags), "maybe")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "part", "mask", "good", "toxic"))
    firsts = maybe.groupBy("digest").agg(first.alias("first")).select("first.*")
    # All rows pass as unique; those that may repeat move to the failed ones, and the first of each text moves back.
    fail = 1 << len(rules)
    parts = [_signed(flags, 1), _signed(maybe, -1), _signed(maybe, 1, fail), _signed(firsts, 1), _signed(firsts, -1, fail)]
    masks = parts[0]
    for more in parts[1:]:
        masks = masks.unionByName(more)
    masks = scratch.write(masks.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS]), "masks")
    return _report(masks, "".join(rules) + repeats)


def document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Which filter removes what, alone and after the others?"""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    with dropping_shuffles(spark):
        return audit_filters(docs, labels)
