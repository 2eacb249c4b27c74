"""64-bit content fingerprints (XXH64 with seed 0) and their text forms.

Spark's ``xxhash64(a, b, ...)`` starts from seed 42 and uses the hash of each
argument as the seed for the next. ``ZERO_SEED`` is a long whose hash under seed
42 is 0, so ``xxhash64(ZERO_SEED, x)`` is the standard seed-0 XXH64 of ``x``:
no Python UDF is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A long that Spark's xxhash64 (seed 42) maps to 0.
ZERO_SEED = -365884300664092260

_HEX64 = r"^0*[0-9a-fA-F]{1,16}\z"


def xxh64(value: Column) -> Column:
    """Seed-0 XXH64 of a string's UTF-8 bytes or of a binary value, as a long."""
    return F.xxhash64(F.lit(ZERO_SEED), value)


def to_hex(h: Column) -> Column:
    """Lower-case hex of the unsigned 64-bit value, without leading zeros."""
    return F.lower(F.hex(h))


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def clip_hash(mime: Column, text: Column, metadata: Column, url: Column) -> Column:
    """Fingerprint of a capture: mime, text, metadata and url concatenated
    without separators. Image bytes are not part of it, so bare images of one
    type share a fingerprint."""
    return to_hex(xxh64(F.concat(_text(mime), _text(text), _text(metadata), _text(url))))


def strict_key(
    mime: Column, text: Column, metadata: Column, url: Column, blob_hash: Column
) -> Column:
    """Fingerprint under strict identity: each field is length-prefixed, so
    differently split fields differ, and the image's own hash is included."""
    parts = []
    for c in (mime, text, metadata, url):
        c = _text(c)
        parts += [F.octet_length(c).cast("string"), F.lit(":"), c]
    parts += [F.coalesce(blob_hash, F.lit("0"))]
    return to_hex(xxh64(F.concat(*parts)))


def blob_hash(content: Column) -> Column:
    """Hex fingerprint of image bytes, the blob store's key."""
    return to_hex(xxh64(content))


def _checked_hex(h: Column, what: str) -> Column:
    return F.when(h.rlike(_HEX64), h).otherwise(
        F.raise_error(F.concat(F.lit(f"not a 64-bit hexadecimal {what}: "), F.coalesce(h, F.lit("NULL"))))
    )


def hex_to_long(h: Column, what: str = "fingerprint") -> Column:
    """Hex text to the long with the same 64 bits (values from 2^63 are
    negative). Input that is not a hex number below 2^64 fails the job."""
    return F.conv(_checked_hex(h, what), 16, -10).cast("long")


def hex_to_decimal(h: Column, what: str = "fingerprint") -> Column:
    """Hex text to its exact unsigned value as decimal(20,0)."""
    return F.conv(_checked_hex(h, what), 16, 10).cast("decimal(20,0)")


def blob_hash_to_long(h: Column) -> Column:
    """As hex_to_long, where NULL (no image) reads as 0."""
    return hex_to_long(F.coalesce(h, F.lit("0")), "blob hash")
