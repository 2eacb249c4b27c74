"""A history row as a JSON object with a fixed key order.

Keys, in order: id, time, hash, text, mime, metadata, then url and blob_path
when not '', and blob_hash when not '0'. Fingerprints are written as exact
unsigned decimal numbers; time is RFC 3339 in UTC with a 'Z' suffix and
fractional seconds only when they are not zero, without trailing zeros.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cliplake.functions.hashing import hex_to_decimal

_DAY_US = 86_400_000_000


def rfc3339_utc(ts: Column) -> Column:
    """RFC 3339 text of a timestamp in UTC, independent of the session time zone."""
    us = F.unix_micros(ts)
    sod = F.pmod(us, F.lit(_DAY_US))
    day = ((us - sod) / F.lit(_DAY_US)).cast("int")
    date = F.date_from_unix_date(day).cast("string")
    hh = (sod / F.lit(3_600_000_000)).cast("long")
    mm = F.pmod((sod / F.lit(60_000_000)).cast("long"), F.lit(60))
    ss = F.pmod((sod / F.lit(1_000_000)).cast("long"), F.lit(60))
    frac = F.pmod(sod, F.lit(1_000_000))
    frac_txt = F.when(frac == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", ""))
    )
    return F.format_string("%sT%02d:%02d:%02d%sZ", date, hh, mm, ss, frac_txt)


def clip_json(
    id: Column,
    time: Column,
    hash: Column,
    text: Column,
    mime: Column,
    metadata: Column,
    url: Column,
    blob_path: Column,
    blob_hash: Column,
) -> Column:
    """JSON object of one history row (to_json drops the NULL, i.e. omitted, keys)."""
    obj = F.struct(
        id.alias("id"),
        rfc3339_utc(time).alias("time"),
        hex_to_decimal(hash).alias("hash"),
        F.coalesce(text, F.lit("")).alias("text"),
        F.coalesce(mime, F.lit("")).alias("mime"),
        F.coalesce(metadata, F.lit("")).alias("metadata"),
        F.nullif(url, F.lit("")).alias("url"),
        F.nullif(blob_path, F.lit("")).alias("blob_path"),
        F.when(F.coalesce(blob_hash, F.lit("0")) != "0", hex_to_decimal(blob_hash, "blob hash")).alias(
            "blob_hash"
        ),
    )
    return F.to_json(obj)


def json_array(items: Column) -> Column:
    """'[a,b,...]' from an array of JSON texts; '[]' when empty or NULL."""
    return F.concat(F.lit("["), F.coalesce(F.array_join(items, ","), F.lit("")), F.lit("]"))
