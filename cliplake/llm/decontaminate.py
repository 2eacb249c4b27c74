"""Benchmark decontamination.

Every run of ten words of a benchmark item is a window (an item of fewer words
is one window). Tasks hold the windows of the benchmark in memory, scan every
word run of their documents against them, and compare the words of each hit.
The benchmark reaches them in blocks of bounded size, so its size decides how
often the documents are scanned, not how much memory a task needs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliplake.llm import tokens as T
from cliplake.sources import fs

WINDOW = 10
BLOCK_BYTES = 4 << 20
FILTER_BITS = 22
_SPANS = "array<struct<first:int,last:int,begin:int,end:int>>"
_SPAN = pa.list_(pa.struct([(name, pa.int32()) for name in ("first", "last", "begin", "end")]))


def _run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on, rows not regarded."""
    n = len(hashes) - length + 1
    total = np.zeros(max(n, 0), T.U64)
    for k in range(length):
        total += hashes[k : k + len(total)] * T.U64(pow(0xD6E8FEB86659FD93, k + 1, 2**64))
    return T.mix(total)


class Windows:
    """Windows of one block of the benchmark, found by their hash."""

    def __init__(self, items: tuple[tuple[str | None, str], ...], length: int):
        w = T.words(pa.array([text for _, text in items], pa.string()), T.NOT_ALPHANUMERIC)
        self.by_length: dict[int, dict[int, tuple[list[bytes], set[str]]]] = defaultdict(dict)
        for (name, _), first, last in zip(items, w.first[:-1], w.first[1:]):
            size = min(length, last - first)
            for at, h in enumerate(_run_hashes(w.hashes[first:last], size) if size else (), first):
                words = span_words(w, at, at + size)
                known = self.by_length[size].setdefault(int(h), (words, set()))
                if name is not None and known[0] == words:
                    known[1].add(name)
        self.filters = {}
        for size, windows in self.by_length.items():
            present = np.zeros(1 << FILTER_BITS, bool)
            present[np.fromiter(windows, T.U64, len(windows)) >> T.U64(64 - FILTER_BITS)] = True
            self.filters[size] = present

    def hits(self, w: T.Words) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, length, item ids) of every window found in the texts."""
        row_end = np.repeat(w.first[1:], w.counts)
        for size, windows in self.by_length.items():
            h = _run_hashes(w.hashes, size)
            maybe = np.flatnonzero(self.filters[size][h >> T.U64(64 - FILTER_BITS)])
            for at in maybe[maybe + size <= row_end[maybe]]:
                if (known := windows.get(int(h[at]))) and known[0] == span_words(w, at, at + size):
                    yield int(at), size, known[1]


def span_words(w: T.Words, first: int, last: int) -> list[bytes]:
    return [w.data[a:b].tobytes() for a, b in zip(w.starts[first:last], w.ends[first:last])]


@lru_cache(maxsize=1)
def _windows(block: tuple, length: int) -> Windows:
    return Windows(block, length)


def _merged(spans: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Spans (first word, last word, begin, end) with overlapping ones united."""
    out: list[tuple[int, int, int, int]] = []
    for span in sorted(spans):
        if out and span[0] <= out[-1][1]:
            old = out[-1]
            out[-1] = (old[0], max(old[1], span[1]), old[2], max(old[3], span[3]))
        else:
            out.append(span)
    return out


def _scan(block, text: str, length: int):
    """A task that adds one block's hits to those of earlier blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _windows(block.value, length)
        for batch in batches:
            for rows in T.slices(batch, text):
                w = T.words(rows.column(text), T.NOT_ALPHANUMERIC)
                spans = [[tuple(s.values()) for s in old] for old in rows.column("hit_spans").to_pylist()]
                items = [set(old) for old in rows.column("hit_items").to_pylist()]
                row_of = w.rows
                for at, size, names in windows.hits(w):
                    row = row_of[at]
                    zero, base = int(w.first[row]), int(w.offsets[row])
                    spans[row].append(
                        (at - zero, at - zero + size - 1, int(w.starts[at]) - base, int(w.ends[at + size - 1]) - base)
                    )
                    items[row] |= names
                new = {
                    "n_words": pa.array(w.counts, pa.int64()),
                    "hit_spans": pa.array(
                        [[dict(zip(("first", "last", "begin", "end"), s)) for s in _merged(x)] for x in spans], _SPAN
                    ),
                    "hit_items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                }
                yield pa.RecordBatch.from_arrays(
                    [new.get(name, rows.column(i)) for i, name in enumerate(rows.schema.names)], rows.schema.names
                )

    return run


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` and ``hit_items``.

    ``hit_spans`` are the stretches of words inside any window of the
    benchmark, as first and last word and as UTF-8 bytes; ``hit_items`` the ids
    of the items found, as strings. A NULL or empty text has no words and no
    hit; an item without words has no window; the windows of items without an
    id are found but not named. Repeated items count once, repeated documents
    each. Input columns named like a result are replaced.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where(
        F.col("text").isNotNull()
    )
    size = items.agg(F.sum(F.octet_length("text") + 50)).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    results = ("n_words", "hit_spans", "hit_items")
    found = docs.drop(*results).select(
        "*",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(_SPANS).alias("hit_spans"),
        F.array().cast("array<string>").alias("hit_items"),
    )
    spark = docs.sparkSession
    for k in range(blocks):
        if k:  # one scan at a time: each holds a block in memory
            path = fs.run_folder(spark, "leaks")
            found.write.parquet(path)
            found = spark.read.parquet(path)
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).distinct()
        block = spark.sparkContext.broadcast(tuple(tuple(r) for r in part.collect()))
        found = found.mapInArrow(_scan(block, text, window), found.schema)
    return found


def remove_leaks(found: DataFrame, text: str = "text") -> DataFrame:
    """The documents of ``find_leaks`` with the hit stretches cut out of their text."""
    zero = F.array(F.lit(0)).cast("array<int>")
    begins = F.concat(zero, F.transform("hit_spans", lambda s: s["end"].cast("int")))
    ends = F.concat(F.transform("hit_spans", lambda s: s["begin"].cast("int")), F.array(F.octet_length(text)))
    left = F.zip_with(begins, ends, lambda a, b: F.substring(F.col(text).cast("binary"), a + 1, b - a).cast("string"))
    return found.withColumn(text, F.when(F.size("hit_spans") > 0, F.array_join(left, "")).otherwise(F.col(text)))


def document_leaks(spark, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items?"""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )
