"""Lookups and payload restore over the history and the blob store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliplake.operators.skew import join_salted

# Up to this many hit ids are pushed into the history scan as an IN filter.
PUSHED_IDS = 10_000
# Up to this many image hashes are pushed into the scan of the blob store.
PUSHED_BLOBS = 1_000


def rows_of(history: DataFrame, hits: DataFrame) -> DataFrame:
    """The history rows whose ids appear in ``hits``. A limited hit list
    (checked count) becomes an id filter that reaches the Parquet scan, so
    only the row groups holding those ids are read."""
    ids = hits.select("id").distinct()
    if ids.count() <= PUSHED_IDS:
        return history.where(F.col("id").isin([r[0] for r in ids.collect()]))
    return history.join(ids, "id", "left_semi")


def get_by_id(history: DataFrame, i: int) -> DataFrame:
    """The row with id i, or no row. Files written in id order let Parquet
    skip row groups for this filter."""
    return history.where(F.col("id") == F.lit(i).cast("long"))


def get_by_ids(history: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose id is in ``ids`` (column ``id``); unknown ids add nothing.
    A short id list (checked count) is pushed into the scan as a filter."""
    return rows_of(history, ids.select("id").where(F.col("id").isNotNull()))


def payload_restore(history: DataFrame, blobs: DataFrame) -> DataFrame:
    """(id, mime, payload, missing_blob): image bytes from the blob store for
    rows with a blob path, otherwise the bytes of the text."""
    has_path = F.coalesce(F.col("blob_path"), F.lit("")) != ""
    images = history.where(has_path).select("id", "mime", "blob_hash")
    texts = history.where(~has_path).select(
        "id", "mime", F.col("text").cast("binary").alias("payload"), F.lit(False).alias("missing_blob")
    )
    stored = blobs.select("blob_hash", "content")
    few = images.select("blob_hash").distinct().limit(PUSHED_BLOBS + 1).collect()
    if len(few) <= PUSHED_BLOBS:
        stored = stored.where(F.col("blob_hash").isin([r[0] for r in few]))
    # Many rows may share one image, which may be large.
    found = join_salted(images, stored, "blob_hash", "id").select(
        "id", "mime", F.col("content").alias("payload"), F.col("content").isNull().alias("missing_blob")
    )
    return texts.unionByName(found)


def blob_orphans(history: DataFrame, blobs: DataFrame) -> DataFrame:
    """(blob_hash, bytes) of stored blobs no history row refers to."""
    used = history.select(F.coalesce("blob_hash", F.lit("0")).alias("blob_hash")).distinct()
    sizes = blobs.select("blob_hash", F.octet_length("content").cast("long").alias("bytes"))
    return sizes.join(used, "blob_hash", "left_anti")


def missing_blobs(history: DataFrame, blobs: DataFrame) -> DataFrame:
    """(id, blob_hash, mime) of rows with a blob path but no stored blob."""
    images = history.where(F.coalesce(F.col("blob_path"), F.lit("")) != "")
    return images.join(blobs.select("blob_hash"), "blob_hash", "left_anti").select("id", "blob_hash", "mime")
