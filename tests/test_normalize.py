"""Normalization of hand-made offers: format choice, payloads and rejects."""

import datetime as dt

from cliplake import schema as S
from cliplake.operators import offers as OF

TS = dt.datetime(2026, 1, 1, 12, 0, 0)


def offers(spark, rows):
    return spark.createDataFrame([(i, TS, parts) for i, parts in enumerate(rows)], S.OFFERS)


def normalized(spark, rows):
    out = {r["offer_id"]: r for r in OF.normalize(offers(spark, rows)).collect()}
    return [out.get(i) for i in range(len(rows))]


def test_format_cases(spark):
    rows = [
        {"text/plain": b"a", "text/plain;charset=utf-8": b"b"},
        {"text/html": b"<b>x</b>"},
        {"image/gif": b"B", "image/png": b"A", "text/plain": b"cap", "text/html": b"h"},
        {"image/png": b"A", "text/html": b"h"},
        {"image/png": b"A", "text/plain;charset=utf-8": b"cap"},
        {"image/svg+xml": b"s", "text/plain": b"t"},
        {"chromium/x-source-url": b" u\n", "text/x-moz-url": b"v"},
        {"image/png": None, "image/jpeg": b"B"},
        {"text/plain": b""},
        {"text/plain": b"\xff\xfea"},
        {"application/pdf": b"PDF"},
        {"TEXT/PLAIN": b"x"},
        {},
    ]
    got = normalized(spark, rows)
    as_tuple = [None if r is None else (r.mime, r.text, r.metadata, r.url, None if r.blob is None else bytes(r.blob)) for r in got]
    assert as_tuple[0] == ("text/plain;charset=utf-8", "b", "", "", None)
    assert as_tuple[1] == ("text/html", "<b>x</b>", "", "", None)
    assert as_tuple[2] == ("image/png", "", "cap", "", b"A")
    assert as_tuple[3] == ("image/png", "", "h", "", b"A")
    assert as_tuple[4] == ("image/png", "", "", "", b"A")
    assert as_tuple[5] == ("text/plain", "t", "", "", None)
    assert as_tuple[6] == ("text/plain", "", "", "u", None)
    assert as_tuple[7] == ("image/png", "", "", "", None)
    assert as_tuple[8] == ("text/plain", "", "", "", None)
    assert as_tuple[9][0] == "text/plain" and got[9].text.encode("utf-8", "surrogateescape") is not None
    assert as_tuple[10:] == [None, None, None]


def test_invalid_utf8_bytes_are_kept(spark):
    df = OF.normalize(offers(spark, [{"text/plain": b"\xff\xfea"}]))
    raw = df.selectExpr("hex(cast(text as binary))").first()[0]
    assert raw == "FFFE61"


def test_parts_and_rejects_partition_offers(spark):
    rows = [
        (1, TS, "text/plain", b"x"),
        (1, TS, "text/plain", b"x"),
        (1, TS, "UTF8_STRING", b"x"),
        (2, TS, "application/pdf", b"p"),
        (2, TS, "TEXT/PLAIN", b"p"),
        (3, TS, "text/x-moz-url", None),
    ]
    parts = spark.createDataFrame(rows, S.OFFER_PARTS)
    accepted = {r.offer_id for r in OF.normalize_parts(parts).collect()}
    rejected = {r.offer_id: list(r.mimes) for r in OF.offer_reject(parts).collect()}
    assert accepted == {1, 3}
    assert rejected == {2: ["TEXT/PLAIN", "application/pdf"]}
    collected = {r.offer_id: r.parts for r in OF.offer_collect(parts).collect()}
    assert collected[1] == {"text/plain": bytearray(b"x"), "UTF8_STRING": bytearray(b"x")}
    assert collected[3] == {"text/x-moz-url": None}
    pruned = {r.offer_id: r.parts for r in OF.offer_prune(OF.offer_collect(parts)).collect()}
    assert pruned == {1: {"text/plain": bytearray(b"x")}, 3: {"text/x-moz-url": None}}
