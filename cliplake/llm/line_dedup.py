"""Removal of lines that many documents share, such as notices and menus.

The lines of all texts are taken apart, and each is known by a 128-bit hash of
its trimmed, lower-case form. Hashes that enough documents hold lose their
lines everywhere but in one document, and every changed text is put together
again from the positions of the lines that are left.

All of it is DataFrame functions. Texts are read twice; between the two, only
positions and hashes are shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cliplake.llm.columns import let, replacing
from cliplake.sources.fs import Scratch, dropping_shuffles

BLANKS = " \t\n\v\f\r"
# Hashes that hold more than this part of all lines are joined by broadcast: there are fewer than 1 / HOT of them.
HOT = 0.001
RESULTS = ("n_lines", "n_dropped", "clean_text")


def _ascii_lower(text: Column) -> Column:
    """A-Z in lower case. Only texts with other letters need the slower way."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _long_lines(rows: DataFrame, min_chars: int) -> DataFrame:
    """(id, same, pos, high, low): the place and the hash of every line of ``min_chars`` characters or more."""
    lines = rows.select("id", "same", F.posexplode(F.split(_ascii_lower(F.col("text")), "\n")).alias("pos", "line"))
    keys = lines.select("id", "same", "pos", F.btrim("line", F.lit(BLANKS)).alias("key"))
    return keys.where(F.length("key") >= min_chars).select(
        "id", "same", "pos", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low")
    )


def _dropped(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """(id, same, gone): the positions of the lines that each text loses. A line
    that a large share of all texts holds does not meet in one task."""
    total = shared.agg(F.sum("n_lines")).first()[0] or 0
    hot = F.col("n_lines") > total * HOT
    on = ["high", "low"]
    found = lines.join(F.broadcast(shared.where(hot)), on).unionByName(lines.join(shared.where(~hot), on))
    lost = found.where(F.col("id").isNull() | (F.col("id") != F.col("keeper")))
    return lost.groupBy("id", "same").agg(F.collect_set("pos").alias("gone"))


def drop_shared_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and ``clean_text``.

    Lines are equal if they differ only in the case of A-Z and in white space at
    their ends. One of at least ``min_chars`` characters that stands in at least
    ``min_docs`` documents stays only in the document with the largest id, there
    as often as it stands. Shorter lines always stay. A NULL or empty text is
    one empty line. Rows that repeat an id are one document. Rows without an id
    don't count as documents, but lose the lines that others share. Input
    columns named like a result are replaced.
    """
    docs = replacing(docs, *(c for c in RESULTS if c not in (id, text)))
    whole = F.coalesce(F.col(text), F.lit(""))
    # Rows may repeat an id with another text, so a text is found again by both.
    rows = docs.select(F.struct("*").alias("row"), F.col(id).alias("id"), F.xxhash64(whole).alias("same"), whole.alias("text"))
    scratch = Scratch(docs.sparkSession, "lines")
    lines = scratch.write(_long_lines(rows, min_chars), "lines")
    held = lines.groupBy("high", "low").agg(
        F.countDistinct("id").alias("n_docs"), F.max("id").alias("keeper"), F.count(F.lit(1)).alias("n_lines")
    )
    shared = scratch.write(held.where(F.col("n_docs") >= min_docs).drop("n_docs"), "shared")
    gone = scratch.write(_dropped(lines, shared), "gone").toDF("gone_id", "gone_same", "gone")
    both = rows.join(gone, (F.col("same") == F.col("gone_same")) & F.col("id").eqNullSafe(F.col("gone_id")), "left")
    n_lines = F.size(F.split("text", "\n"))
    left = let(
        F.split("text", "\n"),
        lambda parts: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "gone"), lambda i: F.get(parts, i)), "\n"
        ),
    )
    results = F.struct(
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(left).alias("clean_text"),
    )
    return both.select("row", results.alias("results")).select("row.*", "results.*")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What does each document keep once lines that many documents share are gone?"""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    with dropping_shuffles(spark):
        clean = drop_shared_lines(docs)
    return clean.select("doc_id", "n_lines", "n_dropped", F.sha2("clean_text", 256).alias("kept_sha256"))
