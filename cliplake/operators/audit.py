"""Faults of a stored history, its blob store and its index, as (fault, item)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliplake.functions import hashing as H
from cliplake.operators import restore as RS
from cliplake.schema import POSTING_COLUMNS


def _faults(rows: DataFrame, fault: str | Column, item: str) -> DataFrame:
    fault = F.lit(fault) if isinstance(fault, str) else fault
    return rows.select(fault.alias("fault"), F.col(item).cast("string").alias("item"))


def content_faults(history: DataFrame, blobs: DataFrame) -> DataFrame:
    """``hash``: a row's fingerprint is not that of its content (edited rows
    included); ``path``: its blob path does not follow from its blob hash;
    ``missing``: its image is not stored; ``content``: a blob's key is not that
    of its bytes; ``orphan``: no row refers to a blob."""
    fingerprint = H.clip_hash(*[F.col(c) for c in ("mime", "text", "metadata", "url")])
    path = F.when(F.col("blob_hash") == "0", "").otherwise(F.concat(F.lit("blob/"), "blob_hash"))
    own = F.array(F.when(F.col("hash") != fingerprint, "hash"), F.when(F.col("blob_path") != path, "path"))
    wrong_key = blobs.where(~F.col("blob_hash").eqNullSafe(H.blob_hash(F.col("content"))))
    return (
        _faults(history, F.explode(F.array_compact(own)), "id")
        .unionByName(_faults(RS.missing_blobs(history, blobs), "missing", "id"))
        .unionByName(_faults(wrong_key, "content", "blob_hash"))
        .unionByName(_faults(RS.blob_orphans(history, blobs), "orphan", "blob_hash"))
        .distinct()
    )


def index_faults(postings: DataFrame, expected: DataFrame) -> DataFrame:
    """``postings``: ids whose postings are not the expected ones. Equal postings
    of both sides cancel out in one grouped sum."""
    sides = postings.select(*POSTING_COLUMNS, F.lit(1).alias("n")).unionByName(
        expected.select(*POSTING_COLUMNS, F.lit(-1).alias("n"))
    )
    return _faults(sides.groupBy(*POSTING_COLUMNS).agg(F.sum("n").alias("n")).where("n <> 0"), "postings", "id").distinct()
