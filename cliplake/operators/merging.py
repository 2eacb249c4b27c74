"""Merging an older history into the one in use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliplake.operators.ordering import number_rows


def merged_rows(history: DataFrame, older: DataFrame, start: int) -> tuple[DataFrame, DataFrame]:
    """(kept, added) rows, both with ``old_ids``, the ids that ``older`` has for
    the same fingerprint.

    ``kept`` is ``history`` with the earliest time of each content in either
    history. ``added`` are the first rows of the fingerprints that only
    ``older`` has, numbered after ``start`` by (time, old id)."""
    rest = [c for c in older.columns if c not in ("id", "time", "hash")]
    contents = older.groupBy("hash").agg(
        F.min(F.struct("time", "id", *rest)).alias("first"), F.sort_array(F.collect_set("id")).alias("old_ids")
    )
    known = contents.select("hash", F.col("first.time").alias("_time"), "old_ids")
    kept = history.join(known, "hash", "left").select(
        *[F.least("time", "_time").alias("time") if c == "time" else F.col(c) for c in history.columns],
        F.coalesce("old_ids", F.array().cast("array<bigint>")).alias("old_ids"),
    )
    new = contents.join(history.select("hash"), "hash", "left_anti").select("hash", "first.*", "old_ids")
    numbered = number_rows(new.withColumnRenamed("id", "old_id"), ["time", "old_id"], start)
    return kept, numbered.select(*history.columns, "old_ids")
