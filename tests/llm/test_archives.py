"""Web archives of odd pages. All pages are made up for the tests."""

import base64
import gzip
import hashlib
import os

from pyspark.sql import functions as F

from cliplake.llm import warc

PAGES = "page_id long, url string, payload string"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_copies_outlying_ids_and_pages_without_id(spark, tmp_path):
    html = [None, "", "common", "é" * 4000, "x" * 300_000]
    rows = [(i, f"http://a.example/{i}", html[i % 5]) for i in range(200)]
    rows += [(2**62, "http://far.example/", "common"), (-(2**62), "http://first.example/", "far"), (7, None, "common"), (7, None, "twice"), (7, None, "twice")]
    rows += [(None, f"http://none.example/{i}", "common") for i in range(40)]
    pages = spark.createDataFrame(rows, PAGES).withColumns({c: F.lit(1) for c in ("shard", "digest", "refers_to", "size")}).repartition(6)
    root = f"file://{tmp_path}/archive"
    manifest = warc.write_archive(pages, root, shard_bytes=2_000_000).collect()
    shards = {r.file.split("-")[1] for r in manifest}
    assert len(shards) > 4 and max(r.records for r in manifest) < 120
    first = {}
    for i, _, text in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    expected = []
    for i, _, text in rows:
        to = first[text or ""] if i is not None and first[text or ""] < i else None
        expected.append((i, len((text or "").encode()), digest(text), "response" if to is None else "revisit", to))
    found = [tuple(r) for r in warc.read_archive(spark, root).drop("url").collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    names = [f"{tmp_path}/archive/{r.file}" for r in manifest]
    ids = [line for n in names for line in gzip.open(n).read().split(b"\r\n") if line.startswith(b"WARC-Record-ID")]
    # Only rows that repeat a page id share a record id.
    assert len(ids) == len(rows) and len(set(ids)) == len(rows) - 3
    assert all(os.path.exists(n) for n in names)


def test_no_pages(spark, tmp_path):
    root = f"file://{tmp_path}/archive"
    assert warc.write_archive(spark.createDataFrame([], PAGES), root).count() == 0
    assert warc.read_archive(spark, root).count() == 0
