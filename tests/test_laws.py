"""Laws of the ingest jobs, checked on the whole sf0.01 tables."""

import pytest
import xxhash
from pyspark.sql import functions as F

from cliplake import schema as S
from cliplake.operators import index as IX
from cliplake.plans import folder_jobs as FJ


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_ids_run_consecutively_after_the_largest_stored_id(spark, folder):
    top = FJ.history_scan(spark, folder).agg(F.max("id")).first()[0]
    rows = FJ.assign_ids(spark, folder).collect()
    assert sorted(r.id for r in rows) == list(range(top + 1, top + 1 + len(rows)))
    by_id = sorted(rows, key=lambda r: r.id)
    firsts = {r.hash: (r.ts, r.offer_id) for r in FJ.dedup_first(spark, folder).collect()}
    order = [firsts[r.hash] for r in by_id]
    assert order == sorted(order)


def test_dedup_first_matches_brute_force(spark, folder):
    # Rows holding invalid UTF-8 reach Python with replacement characters, so
    # their bytes cannot be rehashed here; they are left out of the check.
    caps = [c for c in FJ.offer_normalize(spark, folder).collect() if "\ufffd" not in c.text + c.metadata + c.url]
    best = {}
    for c in caps:
        h = format(xxhash.xxh64((c.mime + c.text + c.metadata + c.url).encode()).intdigest(), "x")
        if h not in best or (c.ts, c.offer_id) < best[h]:
            best[h] = (c.ts, c.offer_id)
    got = {r.hash: (r.ts, r.offer_id) for r in FJ.dedup_first(spark, folder).collect()}
    assert len(best) > 1000
    assert {h: got.get(h) for h in best} == best


def test_resolution_is_consistent_with_ingest(spark, folder):
    resolved = FJ.insert_resolve(spark, folder).collect()
    stored = {r.hash: r.id for r in FJ.history_scan(spark, folder).collect()}
    new = FJ.assign_ids(spark, folder).collect()
    created = {r.hash: (r.id, r.offer_id) for r in new}
    assert all(r.id is not None for r in resolved)
    assert sum(r.is_new for r in resolved) == len(new)
    for r in resolved:
        if r.hash in stored:
            assert (r.id, r.is_new) == (stored[r.hash], False)
        else:
            assert r.id == created[r.hash][0]
            assert r.is_new == (r.offer_id == created[r.hash][1])


def test_strict_identities_include_compat_identities(spark, folder):
    cols = ["mime", "text", "metadata", "url"]
    strict = FJ.strict_ingest(spark, folder).select(*cols)
    compat = FJ.batch_ingest(spark, folder).select(*cols)
    assert compat.distinct().exceptAll(strict.distinct()).count() == 0
    assert strict.count() >= compat.count()


def test_appended_postings_complete_the_index(spark, folder):
    appended = FJ.index_append(spark, folder)
    history = FJ.history_scan(spark, folder)
    new_rows = FJ.batch_ingest(spark, folder).select(*S.CLIP_COLUMNS)
    grown = IX.index_build(history.unionByName(new_rows))
    combined = IX.index_build(history).unionByName(appended.select(*S.POSTING_COLUMNS))
    assert combined.exceptAll(grown).count() == 0
    assert grown.exceptAll(combined).count() == 0


def test_delete_matching_removes_exactly_the_search_hits(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    hits = sorted(r.id for r in FJ.search(spark, folder, "BEGIN KEY", 10_000).collect())
    deleted = sorted(r.id for r in FJ.delete_matching(spark, folder).collect())
    assert hits and deleted == hits
    texts = {r.id: r.text for r in FJ.history_scan(spark, folder).collect()}
    assert all("BEGIN" in texts[i] for i in deleted)


def test_strict_hashes_are_unique_and_new(spark, folder):
    out = FJ.strict_ingest(spark, folder).collect()
    stored = {r.hash for r in FJ.history_scan(spark, folder).collect()}
    hashes = [r.hash for r in out]
    assert len(hashes) == len(set(hashes))
    assert not set(hashes) & stored
    assert all(h == format(int(h, 16), "x") for h in hashes)
