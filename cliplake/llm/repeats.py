"""Repeated passages, found by depth-limited radix passes over suffixes.

A suffix matters only up to the threshold length: two suffixes that agree so
far begin with the same repeated window. Suffixes are therefore ordered by a few
digits, most significant first, and after each pass only groups with more than
one member go on:

1. by an anchor, the 32-byte string with the least hash in the window, which
   equal windows share. Suffixes next to each other mostly have one anchor in
   common and travel as one run;
2. by the whole text of the run. All but the first of equal runs are repeats;
3. by the anchor and half of what is left of a window, on either side of it.
   Equal windows share one of the two. Common phrases are anchors of much text
   that goes on differently, and end here;
4. by the window itself, for first runs that share such a half but not their text.

The corpus is scanned once per pass, and only digits are shuffled. A bitmap of
bounded size tells each scan which groups have gone on; what it lets through by
chance is dropped by the next grouping.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cliplake.llm import bitmap
from cliplake.llm import tokens as T
from cliplake.llm.columns import unused
from cliplake.sources import fs

LENGTH = 100
ANCHOR = 32
RESULTS = "n_bytes long, removed array<struct<begin:int,end:int>>, kept_bytes binary"


@dataclass
class Runs:
    """Runs of windows with one anchor: text row, first window's place in the
    text and in the slice, windows, anchor's place in the slice and hash, and text's hash."""

    row: np.ndarray
    start: np.ndarray
    place: np.ndarray
    count: np.ndarray
    core: np.ndarray
    anchor: np.ndarray
    text: np.ndarray
    spans: T.SpanHash


def find_runs(column: pa.Array, length: int) -> Runs:
    data, offsets = T.string_buffers(column)
    spans = T.SpanHash(data)
    n = len(data) - length + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return Runs(*[none] * 7, spans)
    strings = spans.runs(ANCHOR)
    # Least hash in every window, the leftmost of equal ones, by doubling the reach.
    least, reach, width = (strings ^ strings >> T.U64(32)) * T.U64(0x9E3779B97F4A7C15), 1, length - ANCHOR + 1
    least &= T.U64(0xFFFFFFFF00000000)
    least |= np.arange(len(strings), dtype=T.U64)
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:n], least[width - reach : width - reach + n])
    anchor = (least & T.U64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(n, bool)
    for end in offsets[1:]:  # no window reaches into the next text
        inside[max(0, end - length + 1) : end] = False
    whole = np.flatnonzero(inside)
    if not len(whole):
        none = np.zeros(0, np.int64)
        return Runs(*[none] * 7, spans)
    turns = (np.diff(anchor[whole]) != 0) | (np.diff(whole) != 1)
    first = np.concatenate([[0], np.flatnonzero(turns) + 1])
    count = np.diff(np.append(first, len(whole)))
    place = whole[first]
    row = np.searchsorted(offsets, place, "right") - 1
    return Runs(
        row,
        place - offsets[row],
        place,
        count,
        anchor[place],
        T.mix(strings[anchor[place]]).view(np.int64),
        spans(place, place + count - 1 + length).view(np.int64),
        spans,
    )


def _halves(r: Runs, keep: np.ndarray, length: int) -> list[pa.Array]:
    """Hashes of the anchor with half of a window's other bytes before it, and with
    as many after it; NULL where no window of the run reaches so far."""
    half = (length - ANCHOR + 1) // 2
    core, first = r.core[keep], r.place[keep]
    last = first + r.count[keep] - 1 + length
    out = []
    for begin in (core - half, core):
        end = begin + half + ANCHOR
        inside = (begin >= first) & (end <= last)
        hashes = r.spans(np.where(inside, begin, 0), np.where(inside, end, 0)).view(np.int64)
        out.append(pa.array(hashes, mask=~inside))
    return out


def _scan(docs: DataFrame, schema: str, emit, length: int) -> DataFrame:
    """``emit(runs, positions)`` for all texts, where ``positions(rows, starts)`` are global."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in T.slices(batch, "text"):
                base = rows.column("base").to_numpy()
                columns = emit(find_runs(rows.column("text"), length), lambda row, start: base[row] + start)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return docs.select("base", "text").mapInArrow(run, schema)


def _later(df: DataFrame, key: str, stored) -> DataFrame:
    """Rows of ``df`` whose ``key`` stands at an earlier position too.

    The first positions are written before the join: Spark splits a frequent
    key over many tasks only if both sides come straight from a shuffle.
    """
    first = df.groupBy(key).agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last").drop("last")
    return df.join(stored(first, f"first-{key}"), key).where("at > first").drop("first")


def find_repeats(docs: DataFrame, scratch: fs.Scratch, length: int = LENGTH) -> DataFrame:
    """Stretches of repeated text (``base``, ``begin``, ``end``), for ``docs`` with
    ``base``, ``text``. The result reads tables in ``scratch``."""
    stored = scratch.write
    longest, total = docs.select(F.max(F.octet_length("text")), F.sum(F.octet_length("text"))).first()
    position = F.lit((1 << max(1, int(longest or 0).bit_length())) - 1)
    bits = bitmap.bits_for(total or 0)

    anchors = _scan(docs, "anchor long", lambda r, at: [r.anchor], length)
    repeated = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    some = bitmap.of(repeated, "anchor", bits)

    def runs(r: Runs, at):
        keep = bitmap.has(some.value, r.anchor)
        where = at(r.row[keep], r.start[keep])
        return [r.text[keep], where, bitmap.spots(where), r.count[keep], *_halves(r, keep, length)]

    found = stored(_scan(docs, "text long, at long, spot long, n long, before long, after long", runs, length), "runs")
    some.destroy()
    equal = _later(found, "text", stored).select("at", (F.col("n") + (length - 1)).alias("size"))

    firsts = found.groupBy("text").agg(F.min_by("spot", "at").alias("spot"), F.min("before").alias("before"), F.min("after").alias("after"))
    halves = stored(firsts.select("spot", F.explode(F.array("before", "after")).alias("half")).where("half IS NOT NULL"), "halves")
    mixed = halves.groupBy("half").agg(F.min("spot").alias("low"), F.max("spot").alias("high")).where("low <> high")
    unlike = bitmap.of(halves.join(stored(mixed.select("half"), "mixed"), "half"), "spot", bits)

    def windows(r: Runs, at, known=None):
        keep = np.flatnonzero(bitmap.has(unlike.value, bitmap.spots(at(r.row, r.start))))
        counts = r.count[keep]
        step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        place = np.repeat(r.place[keep], counts) + step
        hashes = r.spans(place, place + length).view(np.int64)
        where = at(np.repeat(r.row[keep], counts), np.repeat(r.start[keep], counts) + step)
        passed = bitmap.has(known.value, hashes) if known else slice(None)
        return [hashes[passed], where[passed]]

    schema = "window long, at long"
    twice = _scan(docs, schema, windows, length).groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    known = bitmap.of(twice, "window", bits)
    again = stored(_scan(docs, schema, lambda r, at: windows(r, at, known), length), "windows")
    unlike.destroy()
    known.destroy()
    single = _later(again, "window", stored).select("at", F.lit(length).cast("long").alias("size"))
    begin = F.col("at").bitwiseAND(position)
    return equal.unionByName(single).select(
        (F.col("at") - begin).alias("base"), begin.cast("int").alias("begin"), (begin + F.col("size")).cast("int").alias("end")
    )


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """``docs`` with ``n_bytes``, ``removed`` and ``kept_bytes``.

    A byte is removed if a string of ``length`` bytes around it also starts
    earlier: in a document with a smaller id, or before it in the same one.
    ``removed`` holds the maximal stretches as (``begin``, ``end``) in UTF-8
    bytes, ``kept_bytes`` the rest. NULL and empty texts have no bytes; texts
    shorter than ``length`` are never changed. Rows that share an id are at the
    same place, so equal ones don't remove each other; rows without an id come
    after all others. Input columns named like a result are replaced.
    """
    docs = docs.drop(*StructType.fromDDL(RESULTS).names)
    own = F.coalesce(F.col(text), F.lit(""))
    low, high, most = docs.agg(F.min(doc_id), F.max(doc_id), F.max(F.octet_length(text))).first()
    low, high, bits = low or 0, high or 0, max(1, int(most or 0).bit_length())
    if (high - low + 2) << bits >= 1 << 63:
        raise ValueError("document ids span too wide a range; number the documents consecutively first")
    base = (F.coalesce(F.col(doc_id), F.lit(high + 1)) - low) * (1 << bits)
    placed = docs.select(base.cast("long").alias("base"), own.alias("text"))
    base_name, hash_name, spans_name = unused(docs, "base", "hashed", "stretches")
    scratch = fs.Scratch(docs.sparkSession, "repeats")
    # A stretch travels as one number, as there are many to a text: its begin, then its end.
    packed = F.shiftleft(F.col("begin").cast("long"), 32).bitwiseOR(F.col("end").cast("long"))
    stretches = find_repeats(placed, scratch, length).groupBy("base").agg(F.sort_array(F.collect_list(packed)).alias(spans_name))
    stretches = scratch.write(stretches.withColumnRenamed("base", base_name), "stretches")
    scratch.keep_only("stretches")
    # Only texts that lose something need to meet their stretches.
    touched = bitmap.of(stretches.select(F.xxhash64(base_name).alias("h")), "h")
    rows = docs.withColumns({base_name: base.cast("long"), hash_name: F.xxhash64(base.cast("long"))})

    @F.arrow_udf("boolean")
    def loses(hashes: pa.Array) -> pa.Array:
        return pa.array(bitmap.has(touched.value, hashes.to_numpy(zero_copy_only=False)))

    # A shuffle between the two Python steps: a task then never needs two Python workers at once.
    losing = rows.where(loses(hash_name)).join(stretches.hint("merge"), base_name, "left").drop(base_name, hash_name)
    own = F.coalesce(F.col(text), F.lit(""))
    added = StructType.fromDDL(RESULTS)
    whole = [F.octet_length(own), F.array(), own.cast("binary")]
    others = rows.where(~loses(hash_name)).drop(base_name, hash_name)
    others = others.select("*", *[c.cast(f.dataType).alias(f.name) for c, f in zip(whole, added.fields)])
    return _cut(losing, text, spans_name).unionByName(others)


def _merged(stretches: Iterable[int], size: int) -> list[tuple[int, int]]:
    """Sorted stretches with those that touch united. Texts that share an id share
    their stretches, so one may lie outside a text of ``size`` bytes."""
    merged, first, last = [], 0, -1
    for packed in stretches:
        begin, end = packed >> 32, packed & 0xFFFFFFFF
        if begin <= last:
            if end > last:
                last = end
        elif end <= size:
            if last >= 0:
                merged.append((first, last))
            first, last = begin, end
    return [*merged, (first, last)] if last >= 0 else merged


def _cut(rows: DataFrame, text: str, spans_name: str) -> DataFrame:
    """``rows`` without ``spans_name``, whose stretches are cut out of the text, and with the results."""
    span = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.slices(batch, text):
                sizes, removed, kept = [], [], []
                for value, stretches in zip(part.column(text).to_pylist(), part.column(spans_name).to_pylist()):
                    raw = (value or "").encode()
                    merged = _merged(stretches or (), len(raw))
                    edges = [0, *(x for s in merged for x in s), len(raw)]
                    sizes.append(len(raw))
                    removed.append(merged)
                    kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                names = [n for n in part.schema.names if n != spans_name]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(n) for n in names), pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())],
                    [*names, "n_bytes", "removed", "kept_bytes"],
                )

    return rows.mapInArrow(run, StructType([*rows.drop(spans_name).schema.fields, *StructType.fromDDL(RESULTS).fields]))


def document_repeats(spark, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and what is left without it?"""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return cut.select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
