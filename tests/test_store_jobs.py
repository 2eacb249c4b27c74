"""History store jobs: ingest scenarios, reruns, purge, cascade and wipe."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cliplake import schema as S
from cliplake.operators import index as IX
from cliplake.operators import ingest as IN
from cliplake.operators.ordering import number_rows, rank_within_groups
from cliplake.plans import folder_jobs as FJ
from cliplake.plans import jobs
from cliplake.sources.store import new_store

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


def parts(spark, offers):
    """offers: list of (offer_id, minutes, {mime: bytes})."""
    rows = [(oid, T0 + dt.timedelta(minutes=m), mime, payload) for oid, m, p in offers for mime, payload in p.items()]
    return spark.createDataFrame(rows, S.OFFER_PARTS)


def ids_by_text(store):
    return {r.text: (r.id, r.time) for r in store.clips().collect()}


def test_first_copy_wins_and_ids_are_consecutive(spark):
    store = new_store(spark, "t-xyx")
    jobs.ingest_parts(store, parts(spark, [(10, 0, {"text/plain": b"x"}), (11, 1, {"text/plain": b"y"}), (12, 2, {"text/plain": b"x"})]))
    got = ids_by_text(store)
    assert got == {"x": (1, T0), "y": (2, T0 + dt.timedelta(minutes=1))}
    again = jobs.ingest_parts(store, parts(spark, [(12, 2, {"text/plain": b"x"}), (13, 3, {"text/plain": b"z"})]))
    assert [(r.id, r.text) for r in again.new_rows.collect()] == [(3, "z")]
    assert store.stats()["max_id"] == 3 and store.stats()["n_docs"] == 3


def test_rerun_adds_nothing_twice(spark):
    store = new_store(spark, "t-rerun")
    batch = parts(spark, [(1, 0, {"image/png": b"A"}), (2, 1, {"text/plain": b"hello world"})])
    jobs.ingest_parts(store, batch)
    before = (store.clips().count(), store.blobs().count(), store.postings().count(), store.stats())
    jobs.ingest_parts(store, batch)
    after = (store.clips().count(), store.blobs().count(), store.postings().count(), store.stats())
    assert before == after


def test_bare_images_compat_and_strict(spark):
    batch = [(1, 0, {"image/png": b"A"}), (2, 1, {"image/png": b"B"})]
    compat = new_store(spark, "t-compat")
    jobs.ingest_parts(compat, parts(spark, batch))
    assert compat.clips().count() == 1 and compat.blobs().count() == 2
    assert compat.clips().first().blob_hash == "13099d40d095b684"
    strict = new_store(spark, "t-strict")
    jobs.ingest_parts(strict, parts(spark, batch), IN.STRICT)
    assert strict.clips().count() == 2 and strict.blobs().count() == 2


def test_delete_keeps_shared_blob_and_allows_recapture(spark):
    store = new_store(spark, "t-delete")
    jobs.ingest_parts(
        store,
        parts(spark, [(1, 0, {"image/png": b"A", "text/plain": b"one"}), (2, 1, {"image/png": b"A", "text/plain": b"two"}), (3, 2, {"text/plain": b"x"})]),
    )
    rows = {r.metadata or r.text: r.id for r in store.clips().collect()}
    ids = spark.createDataFrame([(rows["one"],), (rows["one"],), (999,)], "id long")
    res = jobs.purge(store, ids)
    assert res.deleted == 1
    assert res.removed_blobs.count() == 0
    assert res.store.blobs().count() == 1
    res2 = jobs.purge(res.store, spark.createDataFrame([(rows["two"],), (rows["x"],)], "id long"))
    assert [r.blob_hash for r in res2.removed_blobs.collect()] == ["13099d40d095b684"]
    new = jobs.ingest_parts(res2.store, parts(spark, [(4, 3, {"text/plain": b"x"})])).new_rows.collect()
    assert [(r.text, r.id) for r in new] == [("x", 4)]


def test_purged_index_equals_rebuild(spark):
    store = new_store(spark, "t-index")
    texts = [b"alpha beta", b"beta gamma", b"Caf\xc3\xa9 delta", b"gamma"]
    jobs.ingest_parts(store, parts(spark, [(i, i, {"text/plain": t}) for i, t in enumerate(texts)]))
    jobs.ingest_parts(store, parts(spark, [(9, 9, {"text/plain": b"epsilon alpha"})]))
    res = jobs.purge(store, spark.createDataFrame([(2,)], "id long"))
    kept = res.store.postings().select(*S.POSTINGS.fieldNames())
    rebuilt = IX.index_build(res.store.clips())
    assert kept.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(kept).count() == 0
    st = res.store.stats()
    assert st["n_docs"] == 4 and st["n_tokens"] == rebuilt.agg(F.sum("tf")).first()[0] and st["max_id"] == 5


def test_wipe_keeps_schema_and_max_id(spark):
    store = new_store(spark, "t-wipe")
    jobs.ingest_parts(store, parts(spark, [(1, 0, {"image/png": b"A"}), (2, 1, {"text/plain": b"q"})]))
    out, count = jobs.wipe(store)
    assert count == 2
    assert out.clips().count() == 0 and out.blobs().count() == 0 and out.postings().count() == 0
    assert out.clips().columns == S.CLIP_COLUMNS
    assert out.stats()["max_id"] == 2
    new = jobs.ingest_parts(out, parts(spark, [(3, 2, {"text/plain": b"q"})])).new_rows.collect()
    assert [r.id for r in new] == [3]


def test_number_rows_matches_a_global_window(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 97).alias("a"), (F.col("id") * 7919 % 5000).alias("b"), F.col("id").alias("k")
    )
    numbered = number_rows(df, ["a", "b"], 100, "n", partitions=7)
    expected = df.withColumn("n", F.row_number().over(Window.orderBy("a", "b")) + 100)
    assert numbered.select("k", "n").exceptAll(expected.select("k", "n")).count() == 0


def test_rank_within_groups_matches_window(spark):
    # One group holds most rows, as a hot query would.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 8, F.lit(0)).otherwise(F.col("id") % 5).alias("g"),
        (F.col("id") * 31 % 3000).alias("v"),
    )
    ranked = rank_within_groups(df, ["g"], [F.col("v").desc()], partitions=6)
    expected = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc())))
    assert ranked.exceptAll(expected).count() == 0


def test_ids_continue_after_rows_an_interrupted_run_appended(spark):
    store = new_store(spark, "t-interrupted")
    jobs.ingest_parts(store, parts(spark, [(1, 0, {"text/plain": b"one"}), (2, 1, {"text/plain": b"two"})]))
    assert store.stats()["max_id"] == 2
    # A run that stopped after appending row 3 but before updating the statistics.
    row = [(3, T0 + dt.timedelta(minutes=2), "f00d", "three", "text/plain", "", "", "", "0")]
    store.append("clips", spark.createDataFrame(row, S.CLIPS))
    assert store.stats()["max_id"] == 2
    new = jobs.ingest_parts(store, parts(spark, [(4, 3, {"text/plain": b"four"})])).new_rows.collect()
    assert [(r.id, r.text) for r in new] == [(4, "four")]
    assert store.stats()["max_id"] == 4
    assert sorted(r.id for r in store.clips().collect()) == [1, 2, 3, 4]


def test_cut_off_statistics_write_forgets_no_issued_id(spark):
    store = new_store(spark, "cut-off")
    store.put_stats(2, 5, 2, 2)
    store.put_stats(0, 0, 2, 2)
    # What a write that was cut off leaves behind: a temporary folder, no row.
    spark.range(1).write.parquet(f"{store.path('stats')}/_temporary/0")
    assert store.stats() == {"n_docs": 0, "n_tokens": 0, "max_id": 2, "indexed_id": 2}


def test_search_never_builds_an_index(spark):
    store = new_store(spark, "unindexed")
    with pytest.raises(ValueError, match="no index"):
        FJ.search_store(store, "word")
    assert store.stats() is None
