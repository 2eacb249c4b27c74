"""Lookups of a few rows skip files, and give the same rows as a full read."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cliplake import schema as S
from cliplake.operators import index as IX
from cliplake.operators import restore as RS
from cliplake.operators import search as SE
from cliplake.operators.skew import join_salted
from cliplake.plans import jobs
from cliplake.sources.store import new_store

T0 = dt.datetime(2026, 3, 1)


def rows_read(df):
    """(result rows, rows that the Parquet scan gave)."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = df.collect()
        return found, df._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()
    finally:
        df.sparkSession.conf.unset("spark.sql.adaptive.enabled")


@pytest.fixture(scope="module")
def store(spark):
    store = new_store(spark, "lookups")
    parts = [(i, T0 + dt.timedelta(minutes=i % 900), "text/plain", f"text {i} of many".encode()) for i in range(1500)]
    parts += [(i, T0 + dt.timedelta(days=2), "image/png", b"image %d" % (i % 5)) for i in range(2000, 2020)]
    parts += [(i, T0 + dt.timedelta(days=2), "text/plain", b"caption %d" % i) for i in range(2000, 2020)]
    jobs.ingest_parts(store, spark.createDataFrame(parts, S.OFFER_PARTS))
    return store


def test_unknown_keys_read_no_rows(store):
    total = store.clips().count()
    hashes = [r.hash for r in store.clips().select("hash").limit(3).collect()]
    found, read = rows_read(store.clips_with("hash", hashes))
    assert sorted(r.hash for r in found) == sorted(hashes) and 0 < read <= total
    assert rows_read(store.clips_with("hash", [f"{i:x}" for i in range(50)])) == ([], 0)
    assert rows_read(store.clips_with("id", [-5, 10**9])) == ([], 0)


def test_few_payloads_equal_a_full_restore(store):
    everything = {r.id: (r.payload, r.missing_blob) for r in RS.payload_restore(store.clips(), store.blobs()).collect()}
    ids = [r.id for r in store.clips().where("mime = 'image/png'").limit(4).collect()] + [1, 2, 10**9]
    some = {r.id: (r.payload, r.missing_blob) for r in jobs.restore_payloads(store, ids).collect()}
    assert len(some) == 6 and some == {i: everything[i] for i in some}


def test_newest_rows_with_and_without_the_last_id(store):
    last = store.stats()["max_id"]
    for n in (1, 40, 160, None, -1, 0, 5000):
        assert SE.recent(store.clips(), n, last).collect() == SE.recent(store.clips(), n).collect()


def test_salted_join_equals_a_plain_one(spark):
    big = spark.range(2000).select(F.when(F.col("id") % 3 > 0, 7).when(F.col("id") % 9 > 0, F.col("id")).alias("k"), "id")
    lookup = spark.range(0, 500).select(F.col("id").cast("int").alias("k"), F.repeat(F.lit("x"), 50).alias("content"))
    got, plain = join_salted(big, lookup, "k", "id"), big.join(lookup, "k", "left")
    assert got.columns == plain.columns and got.exceptAll(plain).isEmpty() and got.count() == plain.count()


def test_dictionary_follows_purges_edits_and_merging(spark, store):
    purged = jobs.purge(store, spark.createDataFrame([(3,), (4,)], "id long")).store
    edited = jobs.apply_edits(purged, spark.createDataFrame([(1, T0, 5, "wholly new", None, None)], S.CLIP_EDITS))
    merged = jobs.compact(edited)
    jobs.ingest_parts(merged, spark.createDataFrame([(9000, T0, "text/plain", b"text again")], S.OFFER_PARTS))
    jobs.ingest_parts(merged, spark.createDataFrame([(9000, T0, "text/plain", b"text again")], S.OFFER_PARTS))
    for one in (store, purged, edited, merged):
        kept, true = one.terms(), IX.term_dictionary(one.postings())
        assert kept.exceptAll(true).isEmpty() and true.exceptAll(kept).isEmpty()
