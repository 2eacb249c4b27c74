"""From offered formats to normalized captures.

A capture (offer) is available in several formats, each with its own bytes.
Long-form input has one row per (offer_id, mime); whole offers carry a
``parts`` map. Exact repeated rows of an offer count once.

Scale notes: every operator here groups by ``offer_id`` once. Operators that
only need format names read ``offer_id``, ``ts`` and ``mime`` (the payload
column is pruned from the scan) and aggregate fixed-width flags, which Spark
combines map-side before the shuffle. Operators that need payloads drop every
format the normalizer cannot use before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliplake.functions import mime as M
from cliplake.functions.text import payload_text, url_trim

NORMALIZED_COLUMNS = ["offer_id", "ts", "mime", "text", "metadata", "url", "blob"]


def _pick(has: Callable[[str], Column], choices: tuple[str, ...]) -> Column:
    return F.coalesce(*[F.when(has(m), F.lit(m)) for m in choices])


def _choices(has: Callable[[str], Column]) -> tuple[Column, Column, Column]:
    primary = _pick(has, M.PRIMARY_MIMES)
    url = _pick(has, M.URL_MIMES)
    meta = F.when(M.is_image(primary), _pick(has, M.METADATA_MIMES))
    return primary, url, meta


def _flag(m: str) -> str:
    return "has_" + "".join(c if c.isalnum() else "_" for c in m)


def offered_formats(parts: DataFrame) -> DataFrame:
    """Per offer: ts and one boolean per usable format telling whether it was
    offered (a failed read still counts). Payloads are not read."""
    aggs = [F.min("ts").alias("ts")] + [
        F.max(F.col("mime") == F.lit(m)).alias(_flag(m)) for m in M.USED_MIMES
    ]
    return parts.select("offer_id", "ts", "mime").groupBy("offer_id").agg(*aggs)


def format_choice(parts: DataFrame) -> DataFrame:
    """Per distinct offer (rejected ones included): ts, primary_mime, url_mime
    and metadata_mime, each NULL when nothing suitable was offered."""
    flags = offered_formats(parts)
    primary, url, meta = _choices(lambda m: F.col(_flag(m)))
    return flags.select(
        "offer_id",
        "ts",
        primary.alias("primary_mime"),
        url.alias("url_mime"),
        meta.alias("metadata_mime"),
    )


def mime_primary(parts: DataFrame) -> DataFrame:
    return format_choice(parts).select("offer_id", "primary_mime")


def mime_url(parts: DataFrame) -> DataFrame:
    return format_choice(parts).select("offer_id", "url_mime")


def mime_metadata(parts: DataFrame) -> DataFrame:
    return format_choice(parts).select("offer_id", "metadata_mime")


def offer_reject(parts: DataFrame) -> DataFrame:
    """Offers with neither a primary nor a URL format: offer_id, ts and the
    distinct offered formats sorted by code point. They never become rows."""
    usable = F.array(*[F.lit(m) for m in M.PRIMARY_MIMES + M.URL_MIMES])
    per_offer = (
        parts.select("offer_id", "ts", "mime")
        .groupBy("offer_id")
        .agg(F.min("ts").alias("ts"), F.array_sort(F.collect_set("mime")).alias("mimes"))
    )
    return per_offer.where(~F.arrays_overlap("mimes", usable))


def offer_collect(parts: DataFrame, only: tuple[str, ...] | None = None) -> DataFrame:
    """Long-form parts to one row per offer: offer_id, ts and a map from each
    offered format to its bytes (NULL value = failed read).

    ``only`` keeps just those formats; the filter runs before the shuffle.
    """
    if only is not None:
        parts = parts.where(F.col("mime").isin(*only))
    # A set, not a list: repeated copies of a part collapse in the map-side
    # partial aggregation, however many there are, before the one shuffle.
    entries = F.collect_set(F.struct("mime", "payload"))
    return parts.groupBy("offer_id").agg(
        F.min("ts").alias("ts"), F.map_from_entries(entries).alias("parts")
    )


def normalize(offers: DataFrame) -> DataFrame:
    """Whole offers (offer_id, ts, parts map) to normalized captures.

    Rejected offers are dropped. mime is the primary format, or text/plain for
    a URL-only offer. Images fill ``blob`` (NULL when empty or failed) and
    ``metadata``; other formats fill ``text``, raw bytes kept. ``url`` is the
    trimmed URL payload. A failed read leaves its field '' and no other format
    is tried. A missing ``ts`` takes the job's start time.
    """
    parts = F.col("parts")
    primary, url, meta = _choices(lambda m: F.map_contains_key(parts, F.lit(m)))
    chosen = offers.select(
        "offer_id",
        "ts",
        "parts",
        primary.alias("_primary"),
        url.alias("_url"),
        meta.alias("_meta"),
    ).where(F.col("_primary").isNotNull() | F.col("_url").isNotNull())
    image = F.coalesce(M.is_image(F.col("_primary")), F.lit(False))

    def payload(mime_col: str) -> Column:
        return F.try_element_at(parts, F.col(mime_col))

    blob = payload("_primary")
    return chosen.select(
        "offer_id",
        F.coalesce("ts", F.current_timestamp()).alias("ts"),
        F.coalesce("_primary", F.lit("text/plain")).alias("mime"),
        F.when(image, F.lit("")).otherwise(F.coalesce(payload_text(payload("_primary")), F.lit(""))).alias(
            "text"
        ),
        F.when(image, F.coalesce(payload_text(payload("_meta")), F.lit(""))).otherwise(F.lit("")).alias(
            "metadata"
        ),
        F.when(F.col("_url").isNotNull(), url_trim(payload("_url"))).otherwise(F.lit("")).alias("url"),
        F.when(image & (F.octet_length(blob) > 0), blob).alias("blob"),
    )


def normalize_parts(parts: DataFrame) -> DataFrame:
    """Long-form parts to normalized captures (offer_collect, then normalize).

    Formats the normalizer never reads are dropped before the shuffle."""
    return normalize(offer_collect(parts, only=M.USED_MIMES))


def offer_prune(offers: DataFrame) -> DataFrame:
    """Accepted offers with only their chosen formats left in ``parts``."""
    parts = F.col("parts")
    primary, url, meta = _choices(lambda m: F.map_contains_key(parts, F.lit(m)))
    keep = F.array_compact(F.array(primary, url, meta))
    return (
        offers.select("offer_id", "ts", "parts", keep.alias("_keep"))
        .where(F.size("_keep") > 0)
        .select("offer_id", "ts", F.map_filter("parts", lambda k, v: F.array_contains(F.col("_keep"), k)).alias("parts"))
    )


def capture_time(parts: DataFrame) -> DataFrame:
    """Accepted offers stamped with their capture time."""
    choice = format_choice(parts)
    accepted = choice.where(F.col("primary_mime").isNotNull() | F.col("url_mime").isNotNull())
    return accepted.select("offer_id", F.coalesce("ts", F.current_timestamp()).alias("time"))


def mime_category(parts: DataFrame) -> DataFrame:
    """Each distinct offered format with its category and image test."""
    mimes = parts.select("mime").distinct()
    return mimes.select("mime", M.category(F.col("mime")).alias("category"), M.is_image(F.col("mime")).alias("is_image"))


def distinct_parts(parts: DataFrame, keep: Column) -> DataFrame:
    """One row per (offer_id, mime) among the parts matching ``keep``."""
    return parts.where(keep).dropDuplicates(["offer_id", "mime"])


def payload_texts(parts: DataFrame) -> DataFrame:
    """Text formats' payloads as strings, with a UTF-8 validity flag."""
    rows = distinct_parts(parts, F.col("mime").startswith("text/"))
    text = payload_text(F.col("payload"))
    return rows.select("offer_id", "mime", text.alias("text"), F.is_valid_utf8(text).alias("valid_utf8"))


def url_payloads(parts: DataFrame) -> DataFrame:
    """URL formats' payloads with surrounding whitespace stripped."""
    rows = distinct_parts(parts, F.col("mime").isin(*M.URL_MIMES))
    return rows.select("offer_id", "mime", url_trim(F.col("payload")).alias("url"))
