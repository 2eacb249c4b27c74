"""Column functions: fingerprints, text handling and token folding."""

import pytest
import xxhash
from pyspark.sql import functions as F

from cliplake.functions import hashing as H
from cliplake.functions import text as TX
from cliplake.functions.json import clip_json
from cliplake.sources.export import custom_lines


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_zero_seed_hashes_to_zero(spark):
    assert spark.range(1).select(F.xxhash64(F.lit(H.ZERO_SEED))).first()[0] == 0


def test_fingerprint_vectors(spark):
    vectors = {
        "text/plainhello": "783ce2eedadc145b",
        "text/plain;charset=utf-8hello": "c1a42e91a06063b9",
        "text/plain31": "7db7d495f6aa303",
        "text/plainabc": "c4876db512a21147",
        "image/png": "a7d127349cc39f09",
        "A": "13099d40d095b684",
        "B": "6d69e28f063257f9",
    }
    for text, hx in vectors.items():
        assert one(spark, lambda c: H.to_hex(H.xxh64(c)), text) == hx
        assert format(xxhash.xxh64(text.encode()).intdigest(), "x") == hx


def test_hash_matches_xxhash_on_bytes(spark):
    samples = [b"", b"\x00", bytes(range(256)), b"x" * 100_003, "é中🙂".encode()]
    df = spark.createDataFrame([(s,) for s in samples], "v binary")
    got = [r[0] for r in df.select(H.blob_hash(F.col("v"))).collect()]
    assert got == [format(xxhash.xxh64(s).intdigest(), "x") for s in samples]


def test_clip_hash_has_no_separators(spark):
    df = spark.createDataFrame([("text/plain", "ab", "", "c"), ("text/plain", "a", "", "bc")], "m string, t string, d string, u string")
    hashes = [r[0] for r in df.select(H.clip_hash(F.col("m"), F.col("t"), F.col("d"), F.col("u"))).collect()]
    assert hashes == ["c4876db512a21147", "c4876db512a21147"]
    strict = [r[0] for r in df.select(H.strict_key(F.col("m"), F.col("t"), F.col("d"), F.col("u"), F.lit("0"))).collect()]
    assert strict[0] != strict[1]


def test_hex_round_trip(spark):
    df = spark.createDataFrame([("c1a42e91a06063b9",), ("7db7d495f6aa303",), ("0",), ("00FF",)], "v string")
    rows = df.select(H.hex_to_long(F.col("v")).alias("l"), H.hex_to_decimal(F.col("v")).alias("d")).collect()
    assert rows[0]["d"] == 13953328748496446393
    assert rows[0]["l"] == 13953328748496446393 - (1 << 64)
    assert rows[2]["l"] == 0 and rows[3]["d"] == 255
    back = df.select(H.to_hex(H.hex_to_long(F.col("v")))).collect()
    assert [r[0] for r in back] == ["c1a42e91a06063b9", "7db7d495f6aa303", "0", "ff"]


def test_bad_hex_fails(spark):
    import pytest

    df = spark.createDataFrame([("xyz",)], "v string")
    with pytest.raises(Exception):
        df.select(H.hex_to_long(F.col("v"))).collect()


def test_simplify_and_preview(spark):
    assert one(spark, TX.simplify, " a\t\nb ") == "a b"
    assert one(spark, TX.simplify, "a　  b​c") == "a b​c"
    df = spark.createDataFrame([(" ", "", "m"), ("a" * 99 + "é", "", ""), ("", "blob/1", "cap")], "t string, p string, m string")
    got = [r[0] for r in df.select(TX.preview(F.col("t"), F.col("p"), F.col("m"))).collect()]
    assert got == ["", "a" * 99, "blob/1"]


def test_utf8_cut_never_splits(spark):
    for s in ["é" * 60, "中" * 40, "🙂" * 30, "a" + "🙂" * 30, "ab" + "🙂" * 30, "abc" + "🙂" * 30]:
        cut = one(spark, TX.cut_utf8, s)
        assert s.startswith(cut)
        assert len(cut.encode()) <= 100 and len(cut.encode()) > 96


def test_fallback(spark):
    df = spark.createDataFrame([("", " ", "u"), (None, None, None), ("m", "t", "")], "a string, b string, c string")
    got = [r[0] for r in df.select(TX.fallback(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [" ", "", "m"]


def test_url_trim_keeps_inner_and_invalid_bytes(spark):
    cases = [
        (b" https://a.test/x \r\n", b"https://a.test/x"),
        (b"\t\xc2\xa0u v\xe3\x80\x80", b"u v"),
        (b" \xff\xfeh\x00t\x00 ", b"\xff\xfeh\x00t\x00"),
        (b"   ", b""),
        (None, b""),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "v binary")
    got = [r[0] for r in df.select(TX.url_trim(F.col("v")).cast("binary")).collect()]
    assert [bytes(g) for g in got] == [c[1] for c in cases]


def test_tokens_fold_case_and_accents(spark):
    df = spark.createDataFrame(
        [("Café Über",), ("Café straße",), ("foo_bar a.b/c 100%",), ("ÉCOLE-été 🙂x",)], "v string"
    )
    got = [list(r[0]) for r in df.select(TX.tokens(F.col("v"))).collect()]
    assert got == [["cafe", "uber"], ["cafe", "straße"], ["foo", "bar", "a", "b", "c", "100"], ["ecole", "ete", "x"]]


def test_clip_json_layout(spark):
    import datetime as dt
    import json

    row = (7, dt.datetime(2026, 1, 2, 3, 4, 5, 120000), "c1a42e91a06063b9", "hi <b>&", "text/plain", "", "", "", "0")
    df = spark.createDataFrame([row], "id long, time timestamp, hash string, text string, mime string, metadata string, url string, blob_path string, blob_hash string")
    text = df.select(clip_json(*[F.col(c) for c in df.columns])).first()[0]
    obj = json.loads(text)
    assert list(obj) == ["id", "time", "hash", "text", "mime", "metadata"]
    assert obj["hash"] == 13953328748496446393 and obj["time"] == "2026-01-02T03:04:05.12Z"
    row2 = (8, dt.datetime(2026, 1, 2, 3, 4, 5), "1", "", "image/png", "cap", "u", "blob/ff", "ff")
    obj2 = json.loads(spark.createDataFrame([row2], df.schema).select(clip_json(*[F.col(c) for c in df.columns])).first()[0])
    assert list(obj2) == ["id", "time", "hash", "text", "mime", "metadata", "url", "blob_path", "blob_hash"]
    assert obj2["time"] == "2026-01-02T03:04:05Z" and obj2["blob_hash"] == 255


def test_hex_with_a_trailing_newline_fails(spark):
    with pytest.raises(Exception, match="not a 64-bit hexadecimal"):
        spark.createDataFrame([("ff\n",)], "h string").select(H.hex_to_decimal(F.col("h"))).collect()


def test_custom_lines_keep_other_percent_signs(spark):
    rows = spark.createDataFrame([(1, "x")], "id long, text string")
    assert custom_lines(rows, "50% of %s%n", [F.col("text")]).collect() == [(1, "50% of x%n")]
