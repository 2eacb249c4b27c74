"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a key that holds a
third of the rows makes one task do a third of the work. ``join_lookup``
finds such keys first (a grouped count, combined map-side), joins their rows
against a broadcast of only their lookup rows, and shuffle-joins the rest.
The broadcast holds at most ``1 / share`` lookup rows, since at most that many
keys can each hold ``share`` of the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.01


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Non-NULL keys holding at least ``share`` of the rows of ``df``
    (at most 1 / share of them)."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return []
    threshold = max(2, math.ceil(total * share))
    return [r[0] for r in counts.where(F.col("_n") >= threshold).select(key).collect()]


def join_lookup(big: DataFrame, lookup: DataFrame, key: str, how: str = "left", share: float = HOT_SHARE) -> DataFrame:
    """``big.join(lookup, key, how)`` for a ``lookup`` unique on ``key``, with
    hot keys of ``big`` joined against a broadcast of their lookup rows."""
    hot = hot_keys(big, key, share)
    if not hot:
        return big.join(lookup, key, how)
    is_hot = F.col(key).isin(hot)
    cold = F.col(key).isNull() | ~is_hot
    hot_rows = big.where(is_hot).join(F.broadcast(lookup.where(is_hot)), key, how)
    cold_rows = big.where(cold).join(lookup.where(cold), key, how)
    return hot_rows.unionByName(cold_rows)


def join_salted(big: DataFrame, lookup: DataFrame, key: str, spread: str, share: float = HOT_SHARE, salts: int = 32) -> DataFrame:
    """``big.join(lookup, key, "left")`` for a ``lookup`` unique on ``key`` whose
    rows may be too large to broadcast. Rows of hot keys are dealt over ``salts``
    groups by the column ``spread``, and their lookup rows are copied to each."""
    hot = hot_keys(big, key, share)
    if not hot:
        return big.join(lookup, key, "left")
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    salted = big.withColumn("_salt", F.when(is_hot, F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int")).otherwise(0))
    copies = F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0))))
    return salted.join(lookup.withColumn("_salt", copies), [key, "_salt"], "left").drop("_salt")


# Largest number of keys broadcast to probe a big table map-side.
BROADCAST_KEYS = 2_000_000


def anti_join_small(small: DataFrame, big: DataFrame, on: list[str], small_rows: int, limit: int = BROADCAST_KEYS) -> DataFrame:
    """Rows of ``small`` without a match in ``big`` on ``on``.

    A left anti-join can only broadcast its right side, so a small left side
    would make Spark shuffle all of ``big``. When ``small`` has at most
    ``limit`` rows (checked by the caller's count), its keys are broadcast and
    ``big`` is probed map-side for the matching keys; only those few matches
    take part in the final anti-join. Above the limit, a shuffle anti-join.
    """
    if small_rows > limit:
        return small.join(big, on, "left_anti")
    keys = small.select(on[0])
    present = big.join(F.broadcast(keys), on[0], "left_semi")
    return small.join(present, on, "left_anti")
