"""Text handling: whitespace, previews, URL trimming and search-token folding.

Whitespace is Unicode White_Space, which Java's ``(?U)\\s`` matches: tab, LF,
VT, FF, CR, space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
U+202F, U+205F and U+3000.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

WS_RUN = r"(?U)\s+"
_LEAD_WS = r"(?U)^\s*"
_TRAIL_WS = r"(?U)\s*\z"

# A token is a maximal run of letters, numbers or private-use characters.
TOKEN = r"[\p{L}\p{N}\p{Co}]+"
# Combining diacritical marks, dropped so decomposed accents fold like composed ones.
_COMBINING = "[̀-ͯ]"

PREVIEW_BYTES = 100


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def simplify(s: Column) -> Column:
    """Each run of whitespace becomes one space; leading and trailing spaces go."""
    return F.trim(F.regexp_replace(_text(s), WS_RUN, " "))


def fallback(*cols: Column) -> Column:
    """First value that is not '' (NULL reads as ''); whitespace counts as a value."""
    return F.coalesce(*[F.nullif(_text(c), F.lit("")) for c in cols], F.lit(""))


def _is_continuation(b: Column, pos: int) -> Column:
    """Whether byte ``pos`` (1-based) of binary ``b`` is a UTF-8 continuation byte."""
    return F.substring(F.hex(F.substring(b, pos, 1)), 1, 1).isin("8", "9", "A", "B")


def cut_utf8(s: Column, max_bytes: int = PREVIEW_BYTES) -> Column:
    """At most ``max_bytes`` bytes of ``s``, never ending inside a character.

    When the first dropped byte continues a character, the cut moves back to
    that character's first byte (UTF-8 characters span at most four bytes).
    """
    b = s.cast("binary")
    n = max_bytes
    keep = (
        F.when(~_is_continuation(b, n + 1), F.lit(n))
        .when(~_is_continuation(b, n), F.lit(n - 1))
        .when(~_is_continuation(b, n - 1), F.lit(n - 2))
        .otherwise(F.lit(n - 3))
    )
    size = F.when(F.octet_length(b) <= n, F.octet_length(b)).otherwise(keep)
    return F.substring(b, 1, size).cast("string")


def preview(text: Column, blob_path: Column, metadata: Column) -> Column:
    """One-line preview: the first non-empty of text, blob path and caption,
    simplified and cut to 100 bytes. An image shows its path, not its caption."""
    return cut_utf8(simplify(fallback(text, blob_path, metadata)))


def payload_text(payload: Column) -> Column:
    """Payload bytes as a string, byte for byte, invalid UTF-8 included."""
    return payload.cast("string")


def url_trim(payload: Column) -> Column:
    """Strip leading and trailing whitespace from URL bytes, keeping every
    other byte (invalid UTF-8 and UTF-16 included). NULL gives ''.

    The whitespace runs are measured on the string form but cut from the
    bytes, so bytes that are not valid UTF-8 pass through unchanged.
    """
    s = payload.cast("string")
    lead = F.octet_length(F.regexp_extract(s, _LEAD_WS, 0))
    trail = F.octet_length(F.regexp_extract(s, _TRAIL_WS, 0))
    size = F.greatest(F.octet_length(payload) - lead - trail, F.lit(0))
    return F.coalesce(F.substring(payload, lead + 1, size).cast("string"), F.lit(""))


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Latin letters with diacritics and their base letters, derived from the
    Unicode canonical decompositions (e.g. 'é' -> 'e'); 'ß', 'ø' and other
    letters without a decomposition keep their form."""
    src, dst = [], []
    for lo, hi in ((0x00C0, 0x024F), (0x1E00, 0x1EFF)):
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            d = unicodedata.normalize("NFD", ch)
            if (
                len(d) > 1
                and d[0].isascii()
                and d[0].isalpha()
                and all(unicodedata.combining(c) for c in d[1:])
            ):
                src.append(ch)
                dst.append(d[0].lower())
    return "".join(src), "".join(dst)


def fold(s: Column) -> Column:
    """Lower-case and strip Latin diacritics, composed or decomposed."""
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(F.lower(_text(s)), src, dst), _COMBINING, "")


def tokens(s: Column) -> Column:
    """Search tokens of a field: folded runs of letters, numbers or private-use
    characters. '_', '.', '/', punctuation and emoji separate tokens."""
    return F.regexp_extract_all(fold(s), F.lit(TOKEN), F.lit(0))


def ascii_lower(s: Column) -> Column:
    """Fold A-Z to a-z and leave every other character as it is."""
    return F.translate(_text(s), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def like_pattern(q: Column) -> Column:
    """'%q%' for LIKE, where '%' and '_' in q stay wildcards and a backslash
    is matched literally (LIKE's escape character is doubled)."""
    return F.concat(F.lit("%"), F.replace(ascii_lower(q), F.lit("\\"), F.lit("\\\\")), F.lit("%"))
