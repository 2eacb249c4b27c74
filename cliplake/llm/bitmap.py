"""Bitmaps of bounded size that tell a scan which rows can matter.

A bitmap lets every member through and drops nearly all other rows while it is
sparse. Whatever passes by chance is dropped by the join or grouping after the
scan, so results never depend on it. Each member sets several bits, and a row
passes if all of its own are set.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliplake.llm import tokens as T
from cliplake.sources import fs

BITS = 27  # log2 of a bitmap's size for up to TEXT bytes of text
MOST_BITS = 30  # 128 MB
TEXT = 2 << 30
_SHIFTS = (0, 17, 34)  # parts of a hash that each choose a bit


def bits_for(size: int) -> int:
    """log2 of the size of a bitmap for what ``size`` bytes of text hold: it doubles with the text."""
    return min(MOST_BITS, BITS + max(0, -(-size // TEXT) - 1).bit_length())


def of(df: DataFrame, column: str, bits: int = BITS):
    """A broadcast bitmap of 64-bit hashes; 2**bits bits whatever the number of rows."""
    chosen = F.array(*[F.shiftrightunsigned(F.shiftleft(column, n), 64 - bits) for n in _SHIFTS])
    words = df.select(F.explode(chosen).alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
    words = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits"))
    with fs.dropping_shuffles(df.sparkSession):
        got = words.select("*").toArrow()
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[got.column("word").to_numpy()] = got.column("bits").to_numpy()
    return df.sparkSession.sparkContext.broadcast(bitmap)


def spots(positions: np.ndarray) -> np.ndarray:
    """Hashes of positions, for a bitmap."""
    return T.mix(positions.astype(T.U64)).view(np.int64)


def has(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` may be members."""
    unused = T.U64(64 - (len(bitmap).bit_length() + 5))
    hashes = hashes.view(T.U64)
    passed = np.ones(len(hashes), bool)
    left = slice(None)
    for n in _SHIFTS:
        bit = (hashes[left] << T.U64(n) >> unused).astype(np.int64)
        passed[left] = bitmap[bit >> 6] >> (bit & 63) & 1
        left = np.flatnonzero(passed)
    return passed
