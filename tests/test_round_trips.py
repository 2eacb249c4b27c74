"""Jobs without reference SQL, checked by exact round trips and by brute-force
Python versions over the whole tables."""

import datetime as dt
import json
import re

import pytest
import xxhash

from cliplake.plans import folder_jobs as FJ

WS = "[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def history(spark, folder):
    return {r.id: r for r in FJ.history_scan(spark, folder).collect()}


def rfc3339(t: dt.datetime) -> str:
    base = t.strftime("%Y-%m-%dT%H:%M:%S")
    frac = f"{t.microsecond:06d}".rstrip("0")
    return base + ("." + frac if frac else "") + "Z"


def test_jsonl_parses_back_to_the_history(spark, folder):
    rows = history(spark, folder)
    lines = {r.id: r.line for r in FJ.export_jsonl(spark, folder).collect()}
    assert set(lines) == set(rows)
    for i, line in lines.items():
        obj = json.loads(line)
        r = rows[i]
        expected = {"id": r.id, "time": rfc3339(r.time), "hash": int(r.hash, 16), "text": r.text, "mime": r.mime, "metadata": r.metadata}
        if r.url:
            expected["url"] = r.url
        if r.blob_path:
            expected["blob_path"] = r.blob_path
        if r.blob_hash != "0":
            expected["blob_hash"] = int(r.blob_hash, 16)
        if "�" in obj["text"] or "�" in obj.get("url", ""):
            continue
        assert list(obj) == list(expected)
        assert obj == expected


def test_hex_forms_round_trip(spark, folder):
    rows = history(spark, folder)
    for r in FJ.hash_to_hex(spark, folder).collect():
        assert r.hex == rows[r.id].hash
    for r in FJ.hash_from_hex(spark, folder).collect():
        h = rows[r.id]
        assert r.hash_decimal == int(h.hash, 16)
        assert r.hash_value % (1 << 64) == int(h.hash, 16)
        assert r.blob_hash_value % (1 << 64) == int(h.blob_hash or "0", 16)


def python_preview(text, blob_path, metadata):
    s = next((v for v in (text, blob_path, metadata) if v), "")
    s = re.sub(WS, " ", s).strip(" ")
    b = s.encode("utf-8", "surrogatepass")[:100]
    return b.decode("utf-8", "ignore") if len(b) < 100 else b[:100].decode("utf-8", "ignore")


def test_preview_and_simplify_match_python(spark, folder):
    rows = history(spark, folder)
    for r in FJ.simplify(spark, folder).collect():
        t = rows[r.id].text
        if "�" not in t:
            assert r.simple_text == re.sub(WS, " ", t).strip(" ")
    for r in FJ.preview(spark, folder).collect():
        h = rows[r.id]
        if "�" in h.text:
            continue
        exp = python_preview(h.text, h.blob_path, h.metadata)
        assert r.preview == exp
        assert len(r.preview.encode()) <= 100


def test_restored_payloads_equal_the_captured_primary_payload(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    store = FJ.seeded_from(spark, folder, "restore")
    from cliplake.operators import restore as RS
    from cliplake.plans import jobs

    result = jobs.ingest_parts(store, FJ._parts(spark, folder))
    new = {r.id: r for r in result.new_rows.collect()}
    restored = {r.id: r for r in RS.payload_restore(store.clips(), store.blobs()).collect() if r.id in new}
    parts = {}
    for p in FJ._parts(spark, folder).collect():
        parts[(p.offer_id, p.mime)] = p.payload
    winners = {r.hash: r.offer_id for r in FJ.dedup_first(spark, folder).collect()}
    for i, row in new.items():
        payload = parts.get((winners[row.hash], row.mime))
        got = restored[i]
        assert not got.missing_blob
        expected = b"" if payload is None else bytes(payload)
        assert bytes(got.payload) == expected
        if row.blob_path:
            assert format(xxhash.xxh64(expected).intdigest(), "x") == row.blob_hash


def test_export_json_and_hits_join_attach_the_right_rows(spark, folder):
    rows = history(spark, folder)
    newest = sorted(rows.values(), key=lambda r: (r.time, r.id), reverse=True)[:40]
    arr = json.loads(FJ.export_json(spark, folder).first().json)
    assert [o["id"] for o in arr] == [r.id for r in newest]
    assert all(o["hash"] == int(rows[o["id"]].hash, 16) for o in arr)
    hits = FJ.search(spark, folder).orderBy("rank").collect()
    joined = FJ.hits_join(spark, folder).orderBy("rank").collect()
    assert [(h.rank, h.id, h.match_mode) for h in hits] == [(j.rank, j.id, j.match_mode) for j in joined]
    assert all(j.text == rows[j.id].text and j.hash == rows[j.id].hash for j in joined)
