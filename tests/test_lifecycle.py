"""Timeline, trimming, merging and leftover secrets against plain Python."""

import datetime as dt
import re

import pytest

from cliplake.operators import leftovers as LO
from cliplake.operators import timeline as TL
from cliplake.plans import folder_jobs as FJ
from cliplake.plans import jobs
from cliplake.sources import tables
from cliplake.sources.store import seeded_from

CLIPS = "id long, time timestamp, hash string, text string, mime string, metadata string, url string, blob_path string, blob_hash string"
FIELDS = ("text", "metadata", "url")


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def day(n):
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=n)


def clip(i, at, text, blob="0"):
    return (i, day(at), f"h{i}", text, "text/plain", "", "", "", blob)


def test_timeline_of_late_and_repeated_changes(spark):
    """Made-up rows, edits and requests, in no order of time."""
    history = spark.createDataFrame([clip(1, 0, "a"), clip(2, 0, "b"), clip(3, 5, "c"), clip(4, 0, "d")], CLIPS)
    edits = spark.createDataFrame(
        [(3, day(9), 1, "a3", None, None), (1, day(2), 1, "a2", None, "u"), (2, day(2), 1, "late", None, None), (4, day(4), 1, "a3", None, "u")]
        + [(5, day(3), 1, "a3", None, None), (6, day(1), 3, "c2", None, None), (7, day(8), 2, "gone", None, None), (8, day(1), 99, "x", "", "")]
        + [(9, day(1), None, "x", "", "")],
        "edit_id long, edited_at timestamp, clip_id long, text string, metadata string, url string",
    )
    requests = spark.createDataFrame([(1, day(7), 2, None), (2, day(6), 2, None), (3, day(-1), 4, None), (4, day(1), None, None)], "request_id long, requested_at timestamp, clip_id long, reason string")
    captures = spark.createDataFrame(
        [(o, day(at), "text/plain", t, "", "", None, h, "0", "") for o, at, t, h in [(1, 5, "b", "h2"), (2, 8, "b", "h2"), (3, 9, "b", "h2"), (4, 1, "a", "h1"), (5, 2, "n", "new"), (6, 3, "d", "h4")]],
        "offer_id long, ts timestamp, mime string, text string, metadata string, url string, blob binary, hash string, blob_hash string, blob_path string",
    )
    found = TL.timeline(history, edits, requests, captures, 4).collect()
    assert sorted((r.id, r.valid_from, r.valid_to, r.text, r.url) for r in found) == [
        (1, day(0), day(2), "a", ""),
        (1, day(2), day(3), "late", "u"),
        (1, day(3), None, "a3", "u"),
        (2, day(0), day(6), "b", ""),
        (3, day(5), None, "c2", ""),
        (5, day(2), None, "n", ""),
        (6, day(3), None, "d", ""),
        (7, day(8), None, "b", ""),
    ]


def test_what_lasts_equals_the_edited_and_purged_history(spark, folder):
    stored = {r.id for r in FJ.history_scan(spark, folder).collect()}
    lasting = {tuple(r[c] for c in ("id", *FIELDS)) for r in FJ.history_timeline(spark, folder).where("valid_to IS NULL").collect() if r.id in stored}
    left = {r.id for r in FJ.delete_ids(spark, folder).collect()}
    assert lasting == {tuple(r[c] for c in ("id", *FIELDS)) for r in FJ.apply_edits(spark, folder).collect() if r.id in left}


def test_trimming_keeps_the_newest_rows(spark, folder):
    store = seeded_from(spark, folder, "t-trim")
    rows = store.clips().selectExpr("id", "time", "blob_hash", *[f"octet_length({f}) AS {f}" for f in FIELDS]).collect()
    images = {r.blob_hash: r.n for r in store.blobs().selectExpr("blob_hash", "octet_length(content) AS n").collect()}
    seen, total, totals = set(), 0, []
    for r in sorted(rows, key=lambda r: (r.time, r.id), reverse=True):
        size = r.text + r.metadata + r.url + (0 if r.blob_hash in seen else images.get(r.blob_hash, 0))
        seen.add(r.blob_hash)
        total += size
        totals.append((r.id, size, total))
    trimmed, kept = jobs.trim(store)
    expected = [t for t in totals if t[2] <= total // 2]
    assert expected and sorted(map(tuple, kept.select("id", "bytes", "total").collect())) == sorted(expected)
    assert {r.id for r in trimmed.clips().collect()} == {t[0] for t in expected}
    assert jobs.audit(trimmed).where("fault IN ('postings', 'statistics')").isEmpty()
    assert jobs.trim(trimmed, expected[-1][2])[1].count() == len(expected)


def test_merging_twice_changes_nothing(spark, folder):
    older, blobs = FJ.history_scan(spark, folder), tables.blobs(spark, tables.in_folder(folder, "blobs"))
    store = jobs.new_store(spark, "t-merge")
    jobs.ingest_parts(store, tables.offer_parts(spark, tables.in_folder(folder, "offer_parts")))
    used = {r.hash: r for r in store.clips().collect()}
    merged = jobs.merge(store, older, blobs)
    rows = {r.hash: r for r in merged.clips().join(merged.read("old_ids"), "id").collect()}
    old = {r.hash: r for r in older.collect()}
    assert rows.keys() == used.keys() | old.keys()
    for h, r in rows.items():
        assert r.time == min(s[h].time for s in (used, old) if h in s)
        assert r.old_ids == ([old[h].id] if h in old else [])
        assert (r.id, r.text) == (used[h].id, used[h].text) if h in used else r.text == old[h].text
    added = sorted((r.time, r.old_ids[0], r.id) for h, r in rows.items() if h not in used)
    assert [i for *_, i in added] == list(range(len(used) + 1, len(rows) + 1))
    assert jobs.audit(merged).where("fault IN ('postings', 'statistics')").isEmpty()
    assert merged.blobs().count() == merged.blobs().select("blob_hash").distinct().count()
    again = jobs.merge(merged, older, blobs)
    assert again.clips().exceptAll(merged.clips()).isEmpty() and again.clips().count() == len(rows)


def test_secrets_are_found_inside_other_texts(spark):
    """Made-up secrets; short ones, and some that begin alike."""
    head = "-----BEGIN KEY-----"
    texts = {1: f"{head} abc\n def", 2: f"{head} abc  def", 3: f"{head} xyz123", 4: "pw", 5: " ", 6: "Café geheim 7", 7: "kept", 8: None}
    history = spark.createDataFrame([clip(i, 0, t) for i, t in texts.items()], CLIPS)
    requests = spark.createDataFrame([(i, "secret") for i in (1, 1, 2, 3, 4, 5, 6, 8, None, 70)] + [(7, "user")], "clip_id long, reason string")
    rows = {10: f"see {head}\tabc def!", 11: "PW", 12: "xpwx", 13: f"{head} xyz123 pw", 14: "café geheim 7", 15: "A Café geheim 77", 16: "kept", 17: "", 18: f"{head} abc"}
    secrets = LO.deleted_secrets(history, requests)
    plain = lambda t: re.sub(r"\s+", " ", t or "").strip(" ")
    known = {}
    for i in (1, 2, 3, 4, 6):
        known.setdefault(plain(texts[i]), i)
    assert {r.secret: r.clip_id for r in secrets.collect()} == known
    held = {i: [c for s, c in known.items() if s in plain(t)] for i, t in rows.items()}
    found = LO.holders(spark.createDataFrame([clip(i, 1, t) for i, t in rows.items()], CLIPS), secrets).collect()
    assert {r.id: (r.secrets, r.clip_id) for r in found} == {i: (len(c), min(c)) for i, c in held.items() if c}
    assert LO.holders(history, secrets.limit(0)).isEmpty()
