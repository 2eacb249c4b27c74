"""From normalized captures to new history rows and new blobs.

Identity: under ``compat`` (the default) a capture's fingerprint covers mime,
text, metadata and url concatenated without separators, so different images
with equal mime, caption and URL collapse into one row (their bytes are still
stored). Under ``strict`` the fields are length-prefixed and the image hash is
included, so only identical content collapses.

Scale notes: the first copy per fingerprint is found with a grouped min over
(ts, offer_id, fields), which Spark combines map-side, so a fingerprint that
holds a large share of all captures is reduced before the shuffle instead of
landing in one task. The history is read through its ``hash`` column only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliplake.functions import hashing as H
from cliplake.operators.ordering import number_rows
from cliplake.operators.skew import anti_join_small, join_lookup
from cliplake.sources.fs import materialize

COMPAT = "compat"
STRICT = "strict"

FIELDS = ["mime", "text", "metadata", "url"]


def blob_ref(blob: Column) -> tuple[Column, Column]:
    """(blob_hash, blob_path) of image bytes: '0' and '' when there are none."""
    bh = F.when(blob.isNotNull(), H.blob_hash(blob))
    return (
        F.coalesce(bh, F.lit("0")),
        F.when(bh.isNotNull(), F.concat(F.lit("blob/"), bh)).otherwise(F.lit("")),
    )


def fingerprint(captures: DataFrame, identity: str = COMPAT) -> DataFrame:
    """Add blob_hash, blob_path and hash to normalized captures."""
    bh, bp = blob_ref(F.col("blob"))
    out = captures.withColumn("blob_hash", bh).withColumn("blob_path", bp)
    if identity == COMPAT:
        h = H.clip_hash(*[F.col(c) for c in FIELDS])
    elif identity == STRICT:
        h = H.strict_key(*[F.col(c) for c in FIELDS], F.col("blob_hash"))
    else:
        raise ValueError(f"unknown identity {identity!r}")
    return out.withColumn("hash", h)


def first_per_hash(fingerprinted: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per hash: the capture earliest by (ts, offer_id), with the
    columns in ``carry`` taken from that capture."""
    carry = carry or []
    first = F.min(F.struct("ts", "offer_id", *carry)).alias("_first")
    return fingerprinted.groupBy("hash").agg(first).select(
        "hash", "_first.ts", "_first.offer_id", *[f"_first.{c}" for c in carry]
    )


def usage_per_hash(fingerprinted: DataFrame) -> DataFrame:
    """Captures per fingerprint: their number (``captures``), the first one's
    ``ts`` and ``offer_id``, and ``last_seen``."""
    first = F.min(F.struct("ts", "offer_id")).alias("_first")
    usage = fingerprinted.groupBy("hash").agg(first, F.count(F.lit(1)).alias("captures"), F.max("ts").alias("last_seen"))
    return usage.select("hash", "_first.ts", "_first.offer_id", "captures", "last_seen")


def stored_keys(history: DataFrame, identity: str = COMPAT) -> DataFrame:
    """The identity keys of stored rows, named ``hash``."""
    if identity == COMPAT:
        return history.select("hash")
    key = H.strict_key(*[F.col(c) for c in FIELDS], F.col("blob_hash"))
    return history.select(key.alias("hash"), *FIELDS, "blob_hash")


def drop_stored(
    candidates: DataFrame, history: DataFrame, identity: str = COMPAT, candidate_rows: int | None = None
) -> DataFrame:
    """Candidates whose identity is not in the history.

    With ``candidate_rows`` known and small, the history is probed map-side
    against a broadcast of the candidates' keys instead of being shuffled."""
    keys = stored_keys(history, identity)
    # Strict identity compares the fields too, not only the 64-bit key.
    on = ["hash"] if identity == COMPAT else ["hash", *FIELDS, "blob_hash"]
    if candidate_rows is None:
        return candidates.join(keys, on, "left_anti")
    return anti_join_small(candidates, keys, on, candidate_rows)


def insert_if_absent(
    fingerprinted: DataFrame,
    history: DataFrame,
    identity: str = COMPAT,
    stored: Callable[[list[str]], DataFrame] | None = None,
    few: int = 0,
) -> DataFrame:
    """First capture of each identity that the history does not hold yet.

    ``stored`` may look up the history rows with one of up to ``few``
    fingerprints. A small batch then reads only the files that may hold one.

    The first copies are materialized and counted, so the history check can
    broadcast them when they are few (the usual incremental ingest)."""
    carry = FIELDS + ["blob_hash", "blob_path"]
    firsts = materialize(first_per_hash(fingerprinted, carry))
    count = firsts.count()
    if stored is not None and identity == COMPAT and count <= few:
        history = stored([r["hash"] for r in firsts.select("hash").collect()])
    return drop_stored(firsts, history, identity, count)


def next_id(history: DataFrame, issued: int | None = None) -> int:
    """The largest id ever issued: max of the history's ids and ``issued``.

    With ``issued`` known (from the statistics), only rows above it are
    looked at (rows an interrupted run appended before updating the
    statistics); the id filter skips older row groups through Parquet
    statistics instead of scanning every id."""
    rows = history if issued is None else history.where(F.col("id") > F.lit(int(issued)))
    top = rows.agg(F.max("id")).first()[0]
    return max(int(top or 0), int(issued or 0))


def assign_ids(new_rows: DataFrame, start: int) -> DataFrame:
    """Number new rows start+1, start+2, ... in arrival order (ts, offer_id)."""
    return number_rows(new_rows, ["ts", "offer_id"], start, "id")


def as_history_rows(numbered: DataFrame) -> DataFrame:
    """New rows in the history's column layout."""
    return numbered.select(
        "id",
        F.col("ts").alias("time"),
        "hash",
        "text",
        "mime",
        "metadata",
        "url",
        "blob_path",
        "blob_hash",
    )


def new_blobs(fingerprinted: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct image contents not yet in the blob store, keyed by blob_hash.

    Every accepted image counts, including captures that duplicate another
    capture or a stored row. Only hashes are compared and kept in between; the
    bytes are read once it is clear which are new, and pooled images that recur
    are combined map-side before the shuffle."""
    images = fingerprinted.where(F.col("blob").isNotNull()).select("blob_hash", F.col("blob").alias("content"))
    hashes = materialize(images.select("blob_hash").distinct())
    fresh = materialize(anti_join_small(hashes, stored.select("blob_hash"), ["blob_hash"], hashes.count()))
    return images.join(fresh, "blob_hash", "left_semi").groupBy("blob_hash").agg(F.first("content").alias("content"))


def resolve(
    fingerprinted: DataFrame, history: DataFrame, created: DataFrame
) -> DataFrame:
    """For every capture, the row it resolves to: the stored duplicate
    (is_new false) or the row created for its hash (is_new only for the
    capture that created it)."""
    stored = history.select("hash", "id", "time", F.lit(None).cast("long").alias("_creator"))
    made = created.select("hash", "id", "time", F.col("offer_id").alias("_creator"))
    targets = stored.unionByName(made)
    caps = fingerprinted.select("offer_id", "hash")
    # One fingerprint may hold a large share of all captures.
    joined = join_lookup(caps, targets, "hash", "left")
    return joined.select(
        "offer_id",
        "hash",
        "id",
        "time",
        F.coalesce(F.col("_creator") == F.col("offer_id"), F.lit(False)).alias("is_new"),
    )
