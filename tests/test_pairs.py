"""Phrases looked up through word pairs are those that the postings alone give."""

import datetime as dt

import pytest

from cliplake import schema as S
from cliplake.operators import index as IX
from cliplake.operators import pairs as PA
from cliplake.operators import search as SE
from cliplake.plans import folder_jobs as FJ
from cliplake.plans import jobs
from cliplake.sources.store import new_store

T0 = dt.datetime(2026, 3, 1)
TEXTS = ["the end of the day", "of the of the of the", "the the the", "day of", "", "the", "end. Of! THE (trial)", "rare word of trust", "of " * 2000 + "the", None]
PHRASES = [["of", "the"], ["the", "the"], ["of", "the", "of"], ["end", "of", "the"], ["rare", "word"], ["rare", "word", "of"], ["the", "end"], ["of", "tr"], ["the", "tr"], ["word", "of", "tr"], ["the"], ["o"], ["no", "such"], ["of", "the", "of", "the", "o"]]


def rows_of(texts, start=1):
    return [(i, T0, f"h{i}", t, "text/plain", "The end" if i % 3 == 0 else None, "https://of.the/day", None, None) for i, t in enumerate(texts, start)]


@pytest.fixture(scope="module")
def store(spark):
    store = new_store(spark, "pairs")
    store.append("clips", spark.createDataFrame(rows_of(TEXTS), S.CLIPS))
    # In so few rows, only words in more than every second one count as frequent.
    jobs.ensure_pairs(store, 0.5)
    return store


def by_pairs(store, toks, prefix):
    return sorted(map(tuple, jobs.phrase_rows(store, toks, prefix).collect()))


def by_hand(store, toks, prefix):
    """Test every position of every field."""
    found = []
    for row in IX.field_tokens(store.clips()).collect():
        n = 0
        for i in range(len(row.t) - len(toks) + 1):
            run = row.t[i : i + len(toks)]
            n += run[:-1] == toks[:-1] and (run[-1].startswith(toks[-1]) if prefix else run[-1] == toks[-1])
        if n:
            found.append((row.id, row.field, n))
    return sorted(found)


def test_phrases_equal_a_test_of_every_position(store):
    words = {r.term for r in store.read("pair_words").collect()}
    assert {"of", "the"} <= words and "rare" not in words
    for prefix in (False, True):
        assert {" ".join(p): by_pairs(store, p, prefix) for p in PHRASES} == {" ".join(p): by_hand(store, p, prefix) for p in PHRASES}


def test_lists_of_frequent_words_are_not_read():
    frequent = frozenset({"of", "the"})
    assert PA.cover(("of", "the"), False, frequent) == [(0, 2)]
    assert PA.cover(("of", "tr"), True, frequent) == [(0, 2)]
    assert PA.cover(("rare", "th"), True, frequent) == [(0, 1), (1, 1)]
    assert PA.cover(("rare", "the"), True, frequent) == [(0, 1), (1, 1)]
    assert PA.cover(("rare", "the"), False, frequent) == [(0, 2)]
    assert PA.cover(("rare", "word", "of"), False, frequent) == [(0, 1), (1, 2)]
    assert PA.cover(("of", "the", "of"), False, frequent) == [(0, 2), (1, 2)]
    assert PA.cover(("of",), False, frequent) == [(0, 1)]


def test_pairs_follow_ingest_edits_purge_merging_and_rebuild(spark, store):
    older = spark.createDataFrame(rows_of(["one of the older"], 50), S.CLIPS)
    merged = jobs.merge(store, older, store.blobs())
    parts = [(100, T0 + dt.timedelta(days=1), "text/plain", b"all of the new")]
    jobs.ingest_parts(merged, spark.createDataFrame(parts, S.OFFER_PARTS))
    edited = jobs.apply_edits(merged, spark.createDataFrame([(1, T0, 1, "out of the way", None, None)], S.CLIP_EDITS))
    purged = jobs.purge(edited, spark.createDataFrame([(2,)], "id long")).store
    compacted = jobs.compact(purged)
    for one in (merged, edited, purged, compacted):
        expected = {(r.term, r.id, r.field, tuple(r.positions)) for r in PA.pair_build(one.clips(), one.read("pair_words")).collect()}
        assert {(r.term, r.id, r.field, tuple(r.positions)) for r in one.read("pairs").collect()} == expected
        assert by_pairs(one, ["of", "the"], False) == by_hand(one, ["of", "the"], False)
    jobs.rebuild_index(merged)
    assert by_pairs(merged, ["of", "the"], True) == by_hand(merged, ["of", "the"], True)
    assert jobs.audit(merged).where("fault IN ('postings', 'statistics')").isEmpty()


def test_a_phrase_with_a_frequent_word_reads_pairs_only(store):
    plan = jobs.phrase_rows(store, ["of", "the"])._jdf.queryExecution().toString()
    assert "EqualTo(term,of the)" in plan and f"{store.path('postings')}" not in plan


def test_an_extended_store_indexes_only_what_it_is_given(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    store = FJ.growing_store(spark, folder, "grown")
    assert not store.files("postings") == [] and not store.made & {store.path("postings")}
    start = jobs.ingest_parts(store, FJ._parts(spark, folder)).start_id
    assert spark.read.parquet(store.path("postings")).where(f"id <= {start}").isEmpty()
    assert jobs.audit(store).where("fault IN ('postings', 'statistics')").isEmpty()
    terms = {tuple(r) for r in store.terms().collect()}
    assert terms == {tuple(r) for r in IX.term_dictionary(store.postings()).collect()}


def test_a_phrase_over_given_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    expected = SE.search_phrase(FJ._postings(spark, folder), ["brobouzea", "tr"], True)
    found = sorted(map(tuple, FJ.search_phrase(spark, folder).collect()))
    assert found and found == sorted(map(tuple, expected.collect()))
