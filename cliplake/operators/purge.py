"""Deletion: survivors, deleted rows, blob cascade and counts.

Each operator returns DataFrames; the purge job in ``plans`` writes them to a
new location (never over the table it reads). A blob is removed only when no
surviving row still refers to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliplake.operators.restore import rows_of


def requested_ids(requests: DataFrame) -> DataFrame:
    """Distinct non-NULL clip ids named by deletion requests, as ``id``."""
    return requests.where(F.col("clip_id").isNotNull()).select(F.col("clip_id").alias("id")).distinct()


def split_history(history: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(survivors, deleted): the history without and with the given ids.
    Unknown and repeated ids are ignored, so the two partition the history.
    A short id list reaches the scan of the deleted rows as a filter."""
    ids = ids.select("id").where(F.col("id").isNotNull()).distinct()
    return history.join(ids, "id", "left_anti"), rows_of(history, ids)


def deleted_count(deleted: DataFrame) -> DataFrame:
    """One row: the number of deleted rows."""
    return deleted.agg(F.count(F.lit(1)).cast("long").alias("deleted"))


def blob_cascade(deleted: DataFrame, survivors: DataFrame, blobs: DataFrame) -> DataFrame:
    """(blob_hash) of stored blobs used by deleted rows and by no survivor."""
    used_by_deleted = deleted.where(F.col("blob_hash") != "0").select("blob_hash").distinct()
    still_used = survivors.where(F.col("blob_hash") != "0").select("blob_hash").distinct()
    orphaned = used_by_deleted.join(still_used, "blob_hash", "left_anti")
    return blobs.select("blob_hash").join(orphaned, "blob_hash", "left_semi")


def surviving_blobs(blobs: DataFrame, removed: DataFrame) -> DataFrame:
    return blobs.join(removed.select("blob_hash"), "blob_hash", "left_anti")
