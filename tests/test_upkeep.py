"""Edits, audit, term dictionary, capture counts and replaced copies of a store."""

from pathlib import Path

import pytest
import xxhash
from pyspark.sql import functions as F

from cliplake.operators import index as IX
from cliplake.plans import folder_jobs as FJ
from cliplake.plans import jobs
from cliplake.sources import store as ST
from cliplake.sources import tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_last_edit_of_each_field_stands(spark, folder):
    expected = {r.id: r.asDict() for r in FJ.history_scan(spark, folder).collect()}
    edits = tables.clip_edits(spark, tables.in_folder(folder, "clip_edits")).collect()
    for e in sorted(edits, key=lambda e: (e.edited_at, e.edit_id)):
        for field in ("text", "metadata", "url"):
            if e.clip_id in expected and e[field] is not None:
                expected[e.clip_id][field] = e[field]
    assert {r.id: r.asDict() for r in FJ.apply_edits(spark, folder).collect()} == expected


def test_edited_index_equals_a_rebuild(spark, folder):
    store = FJ._edited_store(spark, folder)
    assert same(store.postings(), IX.index_build(store.clips()))
    true = IX.corpus_stats(store.clips(), store.postings())
    assert {k: store.stats()[k] for k in true} == true
    again = jobs.apply_edits(store, tables.clip_edits(spark, tables.in_folder(folder, "clip_edits")))
    assert same(again.clips(), store.clips())


def test_search_sees_an_edit(spark, folder):
    before = {r.id: r.text for r in FJ.history_scan(spark, folder).collect()}
    edited = FJ.apply_edits(spark, folder).where("text rlike '[a-z]{5}'").collect()
    words = {w for r in edited for w in r.text.split() if r.text != before[r.id] and w.isascii() and w.isalpha()}
    word = max(words, key=lambda w: (len(w), w))
    holders = {r.id for r in edited if word.lower() in r.text.lower()}
    assert holders & {r.id for r in FJ.sync_search(spark, folder, word, -1).collect()}


def test_dictionary_counts_rows_and_follows_the_index(spark, folder):
    rows = {}
    for p in FJ.index_build(spark, folder).select("term", "id", "field").collect():
        rows.setdefault(p.term, []).append((p.id, p.field))
    count = lambda held, field: sum(f == field for _, f in held)
    expected = {
        (t, len({i for i, _ in held}), count(held, "text"), count(held, "metadata"), count(held, "url"))
        for t, held in rows.items()
    }
    assert {tuple(r) for r in FJ.term_dictionary(spark, folder).collect()} == expected
    store = FJ.indexed_store(spark, folder)
    jobs.term_dictionary(store)
    jobs.ingest_parts(store, FJ._parts(spark, folder))
    assert same(jobs.term_dictionary(store), IX.term_dictionary(store.postings()))


def test_audit_names_each_fault(spark):
    digest = lambda value: format(xxhash.xxh64(value, seed=0).intdigest(), "x")
    used, lost, orphan = digest(b"used"), digest(b"lost"), digest(b"orphan")
    image = lambda i, key, path: (i, None, digest("image/png"), "", "image/png", "", "", path, key)
    store = ST.new_store(spark, "audit")
    store.append("clips", spark.createDataFrame(
        [
            (1, None, digest("text/plainsound"), "sound", "text/plain", None, None, None, None),
            (2, None, "abc", "edited", "text/plain", "", "", "", "0"),
            image(3, used, f"blob/{used}"), image(4, used, "elsewhere"), image(5, lost, f"blob/{lost}"),
        ],
        tables.S.CLIPS,
    ))
    store.append("blobs", spark.createDataFrame([(used, b"damaged"), (orphan, b"orphan")], tables.S.BLOBS))
    expected = {("hash", "2"), ("path", "4"), ("missing", "5"), ("content", used), ("orphan", orphan)}
    assert {tuple(r) for r in jobs.audit(store).collect()} == expected
    jobs.rebuild_index(store)
    assert {tuple(r) for r in jobs.audit(store).collect()} == expected
    store.append("postings", store.postings().where("id = 1"))
    assert {tuple(r) for r in jobs.audit(store).collect()} == expected | {("postings", "1"), ("statistics", "n_tokens")}


def test_usage_counts_every_capture_of_a_row(spark, folder):
    times = FJ._captures(spark, folder).select("offer_id", "ts")
    expected = FJ.insert_resolve(spark, folder).join(times, "offer_id").groupBy("hash").agg(
        F.min("id"), F.count(F.lit(1)), F.min("ts"), F.max("ts")
    )
    assert sorted(map(tuple, FJ.capture_usage(spark, folder).collect())) == sorted(map(tuple, expected.collect()))


def test_replaced_copies_stay_readable(spark, folder):
    rows = FJ.stale_locations(spark, folder).collect()
    assert {"history", "postings"} <= {r.table_name for r in rows}
    assert len({r.location for r in rows}) == len(rows)
    assert all(spark.read.parquet(r.location).columns for r in rows)


def test_merged_store_holds_the_same_rows(spark, folder):
    store = FJ.indexed_store(spark, folder)
    jobs.ingest_parts(store, FJ._parts(spark, folder))
    merged = jobs.compact(store)
    for table in ("clips", "blobs", "postings"):
        assert same(merged.read(table), store.read(table))
        assert len(merged.files(table)) <= len(store.files(table))
    assert merged.stats() == store.stats()


def test_import_sets_bad_lines_aside(spark):
    # Made-up lines.
    good = '{"blob_hash":18446744073709551615,"id":7,"time":"2026-01-02T03:04:05.123456789+02:00","hash":255,"text":"a\\u003cb","blob_path":"/x/blob/f"}'
    bad = ["", "[1]", "no json", '{"id":8}', '{"id":9,"time":"yesterday","hash":1}', good.replace("255", "-1"), good[:-1]]
    store = ST.new_store(spark, "import")
    lines = spark.createDataFrame([(line,) for line in [good, good, *bad]], "line string")
    for _ in range(2):
        jobs.import_lines(store, lines)
        (row,) = store.clips().withColumn("time", F.unix_micros("time")).collect()
        assert tuple(row) == (7, 1767315845123456, "ff", "a<b", "", "", "", "blob/f", "f" * 16)
        assert sorted(r.line for r in store.read("bad_lines").collect()) == sorted(bad)
    assert store.stats()["n_docs"] == 1


def test_nothing_deleted_is_left_outside_the_listed_places(spark, folder):
    root = Path(spark.conf.get("spark.checkpoint.dir")) / "cliplake"
    places = lambda: {p for name in ("clips", "postings", "grams") for p in root.glob(f"*/{name}")}
    FJ.shared_index(spark, folder)
    before = places()
    listed = {r.location for r in FJ.stale_locations(spark, folder).collect()}
    new = places() - before
    gone = {r.id for r in FJ.history_scan(spark, folder).collect()} - {r.id for r in FJ.delete_ids(spark, folder).collect()}
    assert gone and len(new) >= 2 and not {str(p) for p in new} & listed
    for place in new:
        assert not gone & {r.id for r in spark.read.parquet(str(place)).select("id").collect()}
