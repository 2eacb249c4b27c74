"""Balanced joins on a key that holds most rows."""

from pyspark.sql import functions as F

from cliplake.operators.skew import hot_keys, join_lookup


def test_join_lookup_equals_plain_join(spark):
    # Key 0 holds 80% of the rows; key NULL and keys without a lookup row occur too.
    big = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 8, F.lit(0)).when(F.col("id") % 10 == 8, F.lit(None)).otherwise(F.col("id") % 50).alias("k"),
        F.col("id").alias("row"),
    )
    lookup = spark.range(0, 40).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    assert hot_keys(big, "k") == [0] or 0 in hot_keys(big, "k")
    for how in ("left", "inner"):
        got = join_lookup(big, lookup, "k", how)
        exp = big.join(lookup, "k", how)
        assert got.count() == exp.count()
        assert got.exceptAll(exp.select(*got.columns)).count() == 0


def test_no_hot_key_is_a_plain_join(spark):
    big = spark.range(0, 1000).select((F.col("id") % 500).alias("k"))
    lookup = spark.range(0, 500).select(F.col("id").alias("k"))
    assert hot_keys(big, "k", 0.01) == []
    assert join_lookup(big, lookup, "k", "inner").count() == 1000


def test_anti_join_small_both_ways(spark):
    from cliplake.operators.skew import anti_join_small

    small = spark.range(0, 100).select((F.col("id") * 3).alias("k"), F.col("id").alias("v"))
    big = spark.range(0, 10000).select((F.col("id") * 2).alias("k"))
    expected = small.join(big, "k", "left_anti")
    for limit in (10, 1000):
        got = anti_join_small(small, big, ["k"], small.count(), limit)
        assert sorted(got.collect()) == sorted(expected.collect())
    plan = anti_join_small(small, big, ["k"], 100, 1000)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
