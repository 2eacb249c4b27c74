"""The index for substring search finds the same rows as a scan."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cliplake import schema as S
from cliplake.operators import grams as GR
from cliplake.operators import search as SE
from cliplake.plans import folder_jobs as FJ
from cliplake.plans import jobs
from cliplake.sources.store import new_store

T0 = dt.datetime(2026, 3, 1)
TEXTS = ["Example.ORG/En", "example.org", "ÉCOLE école", "100% a_b\\c", "ab", "", "a😀bc😀", "xaby " * 3000, "line\nbreak\ttab", "needle"]
PATTERNS = ["example", "ORG/e", "école", "COLE", "%", "_", "ab", "a_b", "x%by", "😀bc", "b\\c", "e\nb", "nosuchtext", "", "nee%dle", "100%", "aby xab", "mp_e.o"]


@pytest.fixture(scope="module")
def store(spark):
    store = new_store(spark, "grams")
    rows = [(i + 1, T0, f"h{i}", t, "text/plain", None if i % 2 else "Caption", f"https://example.org/{i}" if i < 3 else None, None, None) for i, t in enumerate(TEXTS)]
    store.append("clips", spark.createDataFrame(rows, S.CLIPS))
    jobs.ensure_grams(store)
    return store


def indexed(store, q):
    return sorted(r.id for r in SE.search_like(jobs.rows_that_may_hold(store, q), q).collect())


def scanned(store, q):
    return sorted(r.id for r in SE.search_like(store.clips(), q).collect())


def test_indexed_search_equals_a_scan(store, monkeypatch):
    monkeypatch.setattr(GR, "COMMON", 1.0)
    assert {q: indexed(store, q) for q in PATTERNS} == {q: scanned(store, q) for q in PATTERNS}


def test_common_and_short_patterns_are_scanned(store):
    lists, counts = store.read("grams"), store.read("gram_counts")
    n_docs = store.stats()["n_docs"]
    assert GR.may_match(lists, counts, "ab", n_docs) is None
    assert GR.may_match(lists, counts, "exa", n_docs) is None
    assert GR.may_match(lists, counts, "nosuchtext", n_docs).isEmpty()
    assert [r.id for r in GR.may_match(lists, counts, "needle", n_docs).collect()] == [10]


def test_invalid_bytes_do_not_hide_text(spark):
    raw = spark.createDataFrame([(bytearray(b"\xf0needle\xff\x00n\x00e"),)], "b binary").select(F.lit(1).alias("id"), F.col("b").cast("string").alias("text"))
    history = raw.withColumns({"metadata": F.lit(""), "url": F.lit("")})
    held = {r.gram for r in GR.gram_build(history).collect()}
    assert GR.pattern_grams("needle") <= held


def test_index_follows_ingest_edits_purge_and_merging(spark, store):
    parts = [(100, T0 + dt.timedelta(days=1), "text/plain", b"freshly captured needle")]
    grown = new_store(spark, "grams-grown", {t: store.present(t) for t in ("clips", "postings", "stats", "grams", "gram_counts")})
    jobs.ingest_parts(grown, spark.createDataFrame(parts, S.OFFER_PARTS))
    assert indexed(grown, "needle") == [10, 11]
    edit = spark.createDataFrame([(1, T0, 10, "thread", None, None)], S.CLIP_EDITS)
    edited = jobs.apply_edits(grown, edit)
    assert indexed(edited, "needle") == [11] and indexed(edited, "thread") == [10]
    purged = jobs.purge(jobs.compact(edited), spark.createDataFrame([(11,)], "id long")).store
    assert indexed(purged, "needle") == [] and purged.read("gram_counts").where("gram = 'nee'").isEmpty()
    for one in (grown, edited, purged):
        expected = {tuple(r) for r in GR.gram_build(one.clips()).collect()}
        assert {tuple(r) for r in one.read("grams").select("gram", "field", "id").collect()} == expected


def test_selective_search_reads_few_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = FJ.search_like(spark, folder)
    plan = found._jdf.queryExecution().toString()
    assert "In(id, [" in plan or "EqualTo(id," in plan
    assert sorted(r.id for r in found.collect()) == sorted(r.id for r in SE.search_like(FJ.history_scan(spark, folder), FJ.DEFAULT_LIKE).collect())
