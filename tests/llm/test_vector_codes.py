"""Vector codes against plain integer arithmetic. All vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cliplake.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(dims=8, count=700):
    draw = random.Random(3)
    pool = [[draw.choice([-0.5, 0.25, draw.gauss(0, 0.3)]) for _ in range(dims)] for _ in range(count // 2)]
    rows = [(i * 3 - 100, [float(np.float32(x)) for x in draw.choice(pool)], draw.choice([0, 1, None])) for i in range(count)]
    rows += [(-500, None, 1), (-501, [None] * dims, 1), (-502, [float("nan")] + [0.0] * (dims - 1), 1), (-503, [float("inf")] * dims, 0)]
    draw.shuffle(rows)
    return rows


def brute_force(rows, entries=256, rounds=4):
    kept = sorted((i, v) for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 4
    cut = {i: [tuple(math.floor(1024 * x) for x in v[p * width : (p + 1) * width]) for p in range(4)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(4)]

    def closest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            held = {}
            for own in cut.values():
                held.setdefault(closest(own[p], book)[1], []).append(own[p])
            books[p] = [tuple(sum(c) // len(held[k]) for c in zip(*held[k])) if k in held else e for k, e in enumerate(book)]
    codes = {i: [closest(own[p], books[p]) for p in range(4)] for i, own in cut.items()}
    return {i: ("".join(f"{k:02x}" for _, k in c), sum(d for d, _ in c)) for i, c in codes.items()}, books


@pytest.mark.parametrize("entries, leaves", [(256, 2048), (9, 7)])
def test_codes_match_plain_arithmetic(spark, monkeypatch, entries, leaves):
    monkeypatch.setattr(vector_codes, "LEAVES", leaves)
    rows = vectors(count=300 if entries == 256 else 700)
    frame = spark.createDataFrame(rows, SCHEMA).withColumns({n: F.lit("own") for n in ("id", "vector", "code", "part", "key")})
    codes, books = vector_codes.compress_vectors(frame.repartition(5), entries=entries)
    expected, expected_books = brute_force(rows, entries)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == expected
    assert books.tolist() == [[list(e) for e in book] for book in expected_books]


def test_trie_distances_are_exact_for_large_components():
    draw = np.random.default_rng(1)
    for size in (3, 2**27):
        parts = np.unique(draw.integers(-size, size, (5000, 3)), axis=0)
        entries = draw.integers(-size, size, (6, 3))
        best, distance = vector_codes.nearest(parts, entries)
        all_distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        assert (best == all_distances.argmin(axis=1)).all() and (distance == all_distances.min(axis=1)).all()


def test_odd_vectors(spark):
    rows = [(1, [0.0] * 4, None), (1, [0.0] * 4, None), (None, [1e30] * 4, 2), (3, [0.0] * 8, 2), (4, [], 2), (0, [1.0], 2)]
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), keep=("label",))
    # The first two are equal and share the first entry of each codebook.
    assert sorted(tuple(r) for r in codes.na.fill(-1).collect()) == [(-1, 2, "02020202", 0), (1, -1, "00000000", 0), (1, -1, "00000000", 0)]
    assert books.shape == (4, 3, 1)
    empty, books = vector_codes.compress_vectors(spark.createDataFrame(rows[:1], SCHEMA).limit(0))
    assert empty.columns == ["vec_id", "code", "error"] and empty.count() == 0 and books.size == 0


def test_errors_per_label(spark, tmp_path):
    rows = vectors()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, _ = brute_force(rows)
    lost = {}
    for i, _, label in rows:
        lost[label] = lost.get(label, 0) + expected.get(i, ("", 0))[1]
    found = vector_codes.vector_codes(spark, str(tmp_path)).collect()
    labels = {i: label for i, _, label in rows}
    assert len(found) == len(expected) and len({r.codebooks_sha256 for r in found}) == 1
    assert all(r.label_error == lost[labels[r.vec_id]] for r in found)
