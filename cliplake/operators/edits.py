"""Edits of stored history rows made outside ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliplake.schema import FIELDS


def last_values(edits: DataFrame) -> DataFrame:
    """One row per edited id: the last non-NULL value of each field by
    (edited_at, edit_id), NULL for a field that no edit sets."""
    last = [
        F.max(F.when(F.col(f).isNotNull(), F.struct("edited_at", "edit_id", f)))[f].alias(f"new_{f}") for f in FIELDS
    ]
    return edits.where(F.col("clip_id").isNotNull()).groupBy(F.col("clip_id").alias("id")).agg(*last)


def apply_values(history: DataFrame, values: DataFrame) -> DataFrame:
    """The history with the values of ``last_values`` in place. Nothing else
    changes: ``hash`` still names the content first captured."""
    edited = history.join(values, "id", "left")
    return edited.select(*[F.coalesce(f"new_{c}", c).alias(c) if c in FIELDS else F.col(c) for c in history.columns])
