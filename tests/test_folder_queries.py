"""Folder jobs against plain Python over the same rows."""

import json

import pytest

from cliplake.functions import mime as M
from cliplake.operators import index as IX
from cliplake.plans import folder_jobs as FJ
from cliplake.sources import tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_simple_export_has_id_type_and_preview(spark, folder):
    mimes = {r.id: r.mime for r in FJ.history_scan(spark, folder).collect()}
    previews = {r.id: r.preview for r in FJ.preview(spark, folder).collect()}
    lines = {r.id: r.line for r in FJ.export_simple(spark, folder).collect()}
    assert lines == {i: f"{i}\t{mimes[i]}\t{previews[i]}" for i in mimes}


def test_payload_text_keeps_bytes(spark, folder):
    found = FJ.payload_text(spark, folder)
    parts = tables.offer_parts(spark, tables.in_folder(folder, "offer_parts")).collect()
    texts = {(p.offer_id, p.mime): bytes(p.payload) for p in parts if p.payload is not None and p.mime in M.TEXT_MIMES}
    got = {(r.offer_id, r.mime): bytes(r.raw) for r in found.selectExpr("offer_id", "mime", "cast(text as binary) raw").collect() if r.raw is not None}
    assert texts and {k: got[k] for k in texts} == texts


def test_search_as_json_has_the_hits_in_order(spark, folder):
    hits = [r.id for r in FJ.search(spark, folder).orderBy("rank").collect()]
    (row,) = FJ.search_json(spark, folder).collect()
    assert hits and [clip["id"] for clip in json.loads(row[0])] == hits


def test_deleted_content_may_be_captured_again(spark, folder):
    new = FJ.purge_then_ingest(spark, folder).collect()
    left = {r.hash for r in FJ.delete_ids(spark, folder).collect()}
    history = {r.hash: r.id for r in FJ.history_scan(spark, folder).collect()}
    first = {r.hash for r in FJ.dedup_first(spark, folder).collect()}
    assert {r.hash for r in new} == first - left
    assert sorted(r.id for r in new) == list(range(max(history.values()) + 1, max(history.values()) + 1 + len(new)))


def test_streamed_rows_are_indexed(spark, folder):
    found = FJ.stream_index(spark, folder)
    rows = FJ.stream_ingest(spark, folder)
    expected = IX.index_build(rows).join(rows.select("id", "hash"), "id").select("term", "field", "tf", "positions", "doc_len", "hash")
    got = found.select(expected.columns)
    assert got.count() > 0 and got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
