"""Format (MIME type) choice for a capture offered in several formats.

Matching is exact and case-sensitive, and the order in which a source offered
its formats does not matter: each list below is a priority order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Image formats a capture may be stored as, best first.
IMAGE_MIMES = ("image/png", "image/jpeg", "image/webp", "image/gif")
# Text formats, best first; any listed image beats any listed text.
TEXT_MIMES = ("text/plain;charset=utf-8", "text/plain", "text/html")
# Formats carrying the source URL of a capture, best first.
URL_MIMES = ("chromium/x-source-url", "text/x-moz-url")
# Formats whose text becomes the caption of an image capture, best first.
METADATA_MIMES = ("text/plain", "text/html")

PRIMARY_MIMES = IMAGE_MIMES + TEXT_MIMES
# Every format the normalizer can read; others never reach a stored row.
USED_MIMES = tuple(dict.fromkeys(PRIMARY_MIMES + URL_MIMES + METADATA_MIMES))


def category(mime: Column) -> Column:
    """Text before the first '/', or the whole value when there is none."""
    return F.substring_index(mime, "/", 1)


def is_image(mime: Column) -> Column:
    """True when the category is exactly 'image' (case-sensitive)."""
    return category(mime) == F.lit("image")
