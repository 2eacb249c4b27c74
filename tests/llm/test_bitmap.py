"""Bitmaps let all members pass and hardly anything else."""

import numpy as np
from pyspark.sql import functions as F

from cliplake.llm import bitmap


def test_few_others_pass_a_bitmap_of_many_members(spark):
    hashes = spark.range(4_000_000).select(F.xxhash64("id").alias("h"))
    members = bitmap.of(hashes, "h").value
    assert bitmap.has(members, hashes.limit(100_000).toArrow().column("h").to_numpy()).all()
    others = np.random.default_rng(1).integers(-(1 << 63), (1 << 63) - 1, 1_000_000)
    assert bitmap.has(members, others).mean() < 0.005


def test_bitmaps_grow_with_the_text(spark):
    assert [bitmap.bits_for(n << 30) for n in (0, 2, 3, 4, 6, 8, 9, 1000)] == [27, 27, 28, 28, 29, 29, 30, 30]
    members = bitmap.of(spark.createDataFrame([(-1,), (5 << 40,)], "h long"), "h", 28).value
    assert len(members) == 1 << 22
    assert bitmap.has(members, np.array([-1, 5 << 40, 77 << 50])).tolist() == [True, True, False]
