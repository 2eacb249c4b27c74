"""Compression of vectors to short codes, one byte for each of four parts.

Components become integers, so every step is exact. The distinct parts of all
vectors are kept once, in lexicographic order, with the number of vectors that
hold them. That order is a trie: parts with a common beginning stand together
and share the distances that it has to the entries of the codebook. Each round
walks it, gives every part to its nearest entry and moves the entries to the
means of their parts, of which only sums leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliplake.sources.fs import Scratch, dropping_shuffles

PARTS = 4
SCALE = 1024
MOST = 1 << 27  # of a scaled component's size, so that squared distances fit 64 bits
LEAVES = 512  # parts whose distances are held at once; they fit a processor's cache


def _scaled(column: pa.Array, dims: int) -> np.ndarray:
    """The vectors of a batch as integers, a row each."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(values * SCALE), -MOST, MOST).astype(np.int64).reshape(-1, dims)


def _to_keys(parts: np.ndarray) -> np.ndarray:
    """Rows as byte strings that sort like the rows."""
    return np.ascontiguousarray((parts + 2**31).astype(">u4")).view(f"V{4 * parts.shape[1]}").ravel()


def _of_keys(keys: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), ">u4").reshape(-1, width).astype(np.int64) - 2**31


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance; ties go to the
    first entry. ``parts`` are sorted, so they are the leaves of a trie.

    The trie is walked depth first, ``LEAVES`` leaves at a time. A node adds one
    component's squared differences to the sums of its parent, once for all
    leaves below it; ``path`` carries the nodes that the next leaves are under.
    """
    count, width = parts.shape
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.int32 if 4 * int(largest) ** 2 * width < 2**31 else np.int64
    parts, entries = parts.astype(kind), entries.astype(kind)
    differs = np.ones((count, width), bool)
    differs[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)
    best, distance = np.zeros(count, np.int64), np.zeros(count, np.int64)
    path = np.zeros((width, len(entries)), kind)
    for start in range(0, count, LEAVES):
        block, new = parts[start : start + LEAVES], differs[start : start + LEAVES]
        sums, parent = np.zeros((1, len(entries)), kind), np.zeros(len(block), np.int64)
        for depth in range(width):
            rows = np.flatnonzero(new[:, depth])
            squares = block[rows, depth, None] - entries[None, :, depth]
            squares *= squares
            squares += sums[parent[rows]]
            carried = not new[0, depth]
            sums = np.concatenate([path[depth : depth + 1], squares]) if carried else squares
            parent = np.cumsum(new[:, depth]) - (0 if carried else 1)
            path[depth] = sums[-1]
        leaf = sums.argmin(axis=1)
        best[start : start + LEAVES] = leaf[parent]
        distance[start : start + LEAVES] = sums[np.arange(len(sums)), leaf][parent]
    return best, distance


def _distinct_parts(vectors: DataFrame, dims: int) -> DataFrame:
    """(part, key, n): the distinct parts in order, with the number of vectors that hold each."""
    width = dims // PARTS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _scaled(batch.column("vector"), dims)
            for part in range(PARTS):
                keys, n = np.unique(_to_keys(whole[:, part * width : (part + 1) * width]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), part, np.int32)), pa.array([k.tobytes() for k in keys], pa.binary()), pa.array(n)],
                    ["part", "key", "n"],
                )

    cut_up = vectors.select("vector").mapInArrow(cut, "part int, key binary, n long")
    merged = cut_up.groupBy("part", "key").agg(F.sum("n").alias("n"))
    return merged.sortWithinPartitions("part", "key")


def _moved(parts: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after each entry moved to the mean of the parts nearest to it."""
    width = books.shape[2]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*books.shape[:2], width + 1), np.int64)
        for batch in batches:
            position, n = batch.column("part").to_numpy(), batch.column("n").to_numpy()
            rows = _of_keys(batch.column("key"), width)
            for part in np.unique(position):
                own = position == part
                best, _ = nearest(rows[own], books[part])
                weighted = np.column_stack([rows[own], np.ones(own.sum(), np.int64)]) * n[own, None]
                np.add.at(sums[part], best, weighted)
        part, entry = np.nonzero(sums[:, :, width])
        for slot in range(width + 1):
            columns = [part.astype(np.int32), entry.astype(np.int32), np.full(len(part), slot, np.int32), sums[part, entry, slot]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "entry", "slot", "total"])

    sums = parts.mapInArrow(assign, "part int, entry int, slot int, total long")
    found = sums.groupBy("part", "entry", "slot").agg(F.sum("total").alias("total")).toArrow()
    part, entry, slot, total = (found.column(c).to_numpy() for c in ("part", "entry", "slot", "total"))
    whole = np.zeros((*books.shape[:2], width + 1), np.int64)
    whole[part, entry, slot] = total
    count = whole[:, :, width:]
    return np.where(count > 0, whole[:, :, :width] // np.maximum(count, 1), books)


def _encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` without their components, with ``code`` and ``error``."""
    width, others = books.shape[2], [f for f in vectors.schema.fields if f.name != "vector"]
    digits = np.array([f"{i:02x}" for i in range(books.shape[1])], dtype=object)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _scaled(batch.column("vector"), PARTS * width)
            code, error = np.full(len(whole), "", dtype=object), np.zeros(len(whole), np.int64)
            for part, book in enumerate(books):
                rows = whole[:, part * width : (part + 1) * width]
                _, first, back = np.unique(_to_keys(rows), return_index=True, return_inverse=True)
                best, distance = nearest(rows[first], book)
                code, error = code + digits[best[back]], error + distance[back]
            kept = [batch.column(f.name) for f in others]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(code, pa.string()), pa.array(error)], [*(f.name for f in others), "code", "error"])

    schema = vectors.select(*[f.name for f in others], F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return vectors.mapInArrow(encode, schema)


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, separated by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(
    vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = (), entries: int = 256, rounds: int = 4
) -> tuple[DataFrame, np.ndarray]:
    """(codes, codebooks): ``id``, the columns ``keep``, ``code`` and ``error`` of
    every vector, and the codebooks as an array of parts, entries and components.

    A component x counts as the integer floor(1024 * x). The parts of the
    ``entries`` (up to 256) vectors with the smallest ids are the first
    codebooks; entries that no part is nearest to stay as they are. ``code``
    has two hexadecimal digits a part, ``error`` is the squared distance
    between the vector and its entries.

    Vectors that are NULL or hold NULL, NaN or infinite components are left
    out, also those whose length differs from that of the smallest id, or
    isn't a multiple of four. Components beyond 131072 count as that. Of rows
    that repeat an id, all are encoded; rows without one come last among the
    first entries. Without any vector, both results are empty.
    """
    spark = vectors.sparkSession
    columns = [F.col(id).alias("id"), *[F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)]]
    finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    usable = vectors.select(*columns, F.col(vector).alias("vector")).where(finite & (F.size("vector") > 0) & (F.size("vector") % PARTS == 0))
    order = [F.col("id").asc_nulls_last(), F.col("vector")]
    names = [id, *keep, "code", "error"]
    first = usable.orderBy(*order).select("vector").first()
    if first is None:
        empty = usable.drop("vector").withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")})
        return empty.toDF(*names), np.zeros((PARTS, 0, 0), np.int64)
    dims = len(first[0])
    usable = usable.where(F.size("vector") == dims)
    start = usable.orderBy(*order).select("vector").limit(entries).toArrow().column("vector").combine_chunks()
    books = _scaled(start, dims).reshape(-1, PARTS, dims // PARTS).swapaxes(0, 1).copy()
    scratch = Scratch(spark, "vectors")
    parts = scratch.write(_distinct_parts(usable, dims), "parts")
    with dropping_shuffles(spark):
        for _ in range(rounds):
            books = _moved(parts, books)
    return scratch.write(_encode(usable, books), "codes").toDF(*names), books


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector, and how much is lost per vector and per label."""
    codes, books = compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), keep=("label",))
    # One row a label: Spark broadcasts it unless there are very many labels.
    lost = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    joined = codes.join(lost, F.col("label").eqNullSafe(F.col("of")), "left")
    return joined.select("vec_id", "code", "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256"))
