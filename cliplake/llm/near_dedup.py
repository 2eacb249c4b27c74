"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its five-word runs. Its signature has 40 MinHash
components in 8 chunks of 5. Two signatures that differ in at most 15
components must agree in all but one component of some chunk, so each chunk is
indexed once for every single component left out. At a similarity of 0.85 a
pair stays within that distance, or is found beyond it, but for less than one
in a million; at 0.8, about one in 40,000 is missed.

Equal sets are joined to one class first. Documents that share an index entry
are first compared with a few of its members: with the one that shares most
entries, then, while parts remain apart, with the nearest signatures among
members drawn anew in each round. This joins most of a large group cheaply.

Documents whose entries are still apart then go through an exact join. Each
set's shingles are put in one order, rare ones first. Two sets similar enough
share a shingle so early that enough others can follow it in both, so only
the first shingles of each set are joined. Every link is confirmed on the full
sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliplake.llm import bitmap, graph
from cliplake.llm import tokens as T
from cliplake.sources import fs

SHINGLE = 5
CHUNKS, CHUNK = 8, 5
ROUNDS = 4
DRAWN = 6
COUNTERS = 22  # log2 of the counters that tell rare shingles from frequent ones
_MULTIPLIERS = np.random.default_rng(11).integers(1, 2**63, CHUNKS * CHUNK, dtype=np.uint64) * T.U64(2) + T.U64(1)


def _sets(column: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    h, first = T.sequences(T.words(column, T.WHITE_SPACE), SHINGLE)
    return [np.unique(h[a:b]) for a, b in zip(first[:-1], first[1:])]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "spot", "n_shingles", "set_a", "set_b", "signature", "keys"]
    for batch in batches:
        for rows in T.slices(batch, "text"):
            sets = _sets(rows.column("text"))
            sizes = np.array([len(s) for s in sets])
            some = np.flatnonzero(sizes)
            codes = np.zeros((2, len(sets)), np.int64)
            signature, keys = np.zeros((len(sets), CHUNKS * CHUNK // 8), np.int64), np.zeros((len(sets), CHUNKS * CHUNK), np.int64)
            if len(some):
                h = np.concatenate([sets[i] for i in some])
                first = np.concatenate([[0], np.cumsum(sizes[some])[:-1]])
                codes[0, some] = np.add.reduceat(T.mix(h), first).view(np.int64)
                codes[1, some] = np.add.reduceat(T.mix(h ^ _MULTIPLIERS[0]), first).view(np.int64)
                least = T.mix(np.stack([np.minimum.reduceat(h * m, first) for m in _MULTIPLIERS], 1))
                signature[some] = np.ascontiguousarray((least & T.U64(255)).astype(np.uint8)).view(np.int64)
                for chunk in range(CHUNKS):
                    own = least[:, chunk * CHUNK : (chunk + 1) * CHUNK] * _MULTIPLIERS[:CHUNK]
                    total = own.sum(1, dtype=T.U64)
                    for out in range(CHUNK):
                        place = chunk * CHUNK + out
                        keys[some, place] = T.mix((total - own[:, out]) ^ _MULTIPLIERS[place]).view(np.int64)
            ids = rows.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False)
            flat = lambda m: pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * m.shape[1], pa.int32()), pa.array(m.ravel()))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(bitmap.spots(ids)), pa.array(sizes), pa.array(codes[0]), pa.array(codes[1]), flat(signature), flat(keys)], names
            )


def _full_sets(wanted):
    """A task that makes the full sets of the texts whose ids may be ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False)
            some = batch.filter(pa.array(bitmap.has(wanted.value, bitmap.spots(ids))))
            for rows in T.slices(some, "text"):
                sets = pa.array([s.tobytes() for s in _sets(rows.column("text"))], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), sets], ["id", "shingles"])

    return run


def _similar(percent: int):
    """A task that keeps pairs whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = np.frombuffer(x.as_py(), T.U64), np.frombuffer(y.as_py(), T.U64)
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _counters(shingles: np.ndarray) -> np.ndarray:
    return (T.mix(shingles) >> T.U64(64 - COUNTERS)).astype(np.int64)


def _frequencies(sets: DataFrame):
    """Broadcast counts of the shingles of all ``sets``. Shingles may share a
    counter: any order that is the same for all sets gives the same links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << COUNTERS, np.int64)
        for batch in batches:
            for x in batch.column("shingles"):
                np.add.at(table, _counters(np.frombuffer(x.as_py(), T.U64)), 1)
        used = np.flatnonzero(table)
        for at in range(0, len(used), 100_000):
            part = used[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(table[part])], ["counter", "n"])

    counted = sets.select("shingles").mapInArrow(run, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    with fs.dropping_shuffles(sets.sparkSession):
        got = counted.toArrow()
    table = np.zeros(1 << COUNTERS, np.int64)
    table[got.column("counter").to_numpy()] = got.column("n").to_numpy()
    return sets.sparkSession.sparkContext.broadcast(table)


def _first_shingles(frequencies, percent: int):
    """A task that gives the shingles of each set, rarest first, at which a
    similar set can first meet it. ``leads`` marks those at which a set of the
    same size or a larger one can."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for x in batch.column("shingles"):
                x = np.frombuffer(x.as_py(), T.U64)
                order = np.lexsort((x, frequencies.value[_counters(x)]))
                out.append(x[order[: len(x) + percent * -len(x) // 100 + 1]])
            sizes = np.array([len(x.as_py()) // 8 for x in batch.column("shingles")], np.int64)
            counts = np.array([len(x) for x in out], np.int64)
            row = np.repeat(np.arange(len(out)), counts)
            place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            size = sizes[row]
            leads = (size - place) * (100 + percent) >= 2 * percent * size
            shingles = np.concatenate([*out, np.zeros(0, T.U64)]).view(np.int64)
            columns = [shingles, batch.column("id").to_numpy()[row], batch.column("component").to_numpy()[row], size, size - place, leads]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "id", "component", "size", "left", "leads"])

    return run


def _pairs_apart(sets: DataFrame, percent: int, stored) -> DataFrame:
    """All pairs (``a``, ``b``) of ``sets`` (``id``, ``component``, ``shingles``)
    in different components that can be similar enough."""
    first = sets.mapInArrow(
        _first_shingles(_frequencies(sets), percent), "shingle long, id long, component long, size long, left long, leads boolean"
    )
    first = stored(first, "first-shingles")
    apart = first.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    first = stored(first.join(apart.select("shingle"), "shingle"), "shared-shingles")
    x, y = first.where("leads").alias("x"), first.alias("y")
    # No more shingles can be shared than are left from the first shared one on.
    enough = F.least("x.left", "y.left") * (100 + percent) >= (F.col("x.size") + F.col("y.size")) * percent
    smaller = F.struct("x.size", "x.id") < F.struct("y.size", "y.id")
    met = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & smaller & enough)
    return met.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that are linked."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_similar(percent), "a long, b long")


def _distance(x: Column, y: Column) -> Column:
    return reduce(lambda total, k: total + F.bit_count(x[k].bitwiseXOR(y[k])), range(CHUNKS * CHUNK // 8), F.lit(0))


def link_near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked if their shingle sets overlap in at least ``percent``
    of their union. ``component_id`` is the smallest id reachable over links,
    and ``kept`` marks the document with that id. Fewer than five words are one
    shingle. A text without words is linked with nothing, and so is a row
    without an id, whose ``component_id`` is NULL and which is kept. Rows that
    share an id count as one document with several texts.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    scratch = fs.Scratch(docs.sparkSession, "near-copies")
    stored = scratch.write
    signed = docs.mapInArrow(
        _signatures, "doc_id long, spot long, n_shingles long, set_a long, set_b long, signature array<long>, keys array<long>"
    )
    signed = stored(signed, "signatures")
    filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id"))

    # One member per class stands in the index; entries of a single document are dropped.
    members = filled.join(classes, ["set_a", "set_b"]).where("doc_id = id")
    entries = members.select(F.explode("keys").alias("key"), "id").distinct()
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    entries = stored(entries.join(shared, "key"), "entries")
    rank = stored(entries.groupBy("id").agg(F.sum("size").alias("rank")), "rank")
    signatures = members.groupBy("id").agg(F.min("signature").alias("signature"), F.min("spot").alias("spot")).join(rank, "id")
    signatures = stored(signatures, "members")
    # Texts are read again rather than shuffled; only sets that may meet another one are kept.
    wanted = bitmap.of(signatures, "spot")
    sets = docs.mapInArrow(_full_sets(wanted), "id long, shingles binary").join(rank, "id", "left_semi")
    sets = stored(sets.groupBy("id").agg(F.max("shingles").alias("shingles")), "sets")

    ranked = entries.join(rank, "id")
    centre = ranked.groupBy("key").agg(F.max(F.struct("rank", "id"))["id"].alias("b"))
    pairs = ranked.join(centre, "key").where("id <> b").select(F.col("id").alias("a"), "b").distinct()
    links = stored(_confirm(pairs, sets, percent), "links")
    parts = stored(graph.merge(rank.select("id", F.col("id").alias("component")), links), "first-parts")
    for turn in range(ROUNDS):
        own = signatures.join(parts, "id")
        open_entries = entries.join(own, "id")
        drawn = [F.min(F.struct(F.xxhash64("id", F.lit(turn * DRAWN + k)).alias("h"), "id", "component", "signature")) for k in range(DRAWN)]
        apart = (
            open_entries.groupBy("key")
            .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.array(*drawn).alias("drawn"))
            .where("low <> high")
        )
        nearest = (
            open_entries.join(apart.select("key", F.posexplode("drawn").alias("draw", "other")), "key")
            .where("component <> other.component")
            .groupBy("id", "draw")
            .agg(F.min(F.struct(_distance(F.col("signature"), F.col("other.signature")).alias("d"), F.col("other.id").alias("b")))["b"].alias("b"))
        )
        links = stored(_confirm(nearest.select(F.col("id").alias("a"), "b").distinct(), sets, percent), f"links-{turn}")
        if links.isEmpty():
            break
        parts = stored(graph.merge(parts, links), f"parts-{turn}")
    placed = entries.join(parts, "id")
    apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    unsettled = placed.join(apart, "key").select("id", "component").distinct()
    pairs = stored(_pairs_apart(stored(sets.join(unsettled, "id"), "unsettled"), percent, stored), "pairs")
    parts = stored(graph.merge(parts, stored(_confirm(pairs, sets, percent), "last-links")), "parts")
    # Rows of one class are linked through its member, and rows of one id through the id.
    same = filled.join(classes, ["set_a", "set_b"]).where("doc_id <> id").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    found = graph.components(parts.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(same))
    scratch.keep_only("signatures")
    joined = signed.select("doc_id", "n_shingles").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return joined.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def near_copies(spark, folder: str) -> DataFrame:
    """Which documents are near copies of each other, and which one stays?"""
    return link_near_copies(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
