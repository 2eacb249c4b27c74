"""Shared lines against a brute-force version. All rows are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cliplake.llm import line_dedup

BLANKS = " \t\n\v\f\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
NOTICE = "All rights reserved by Example Press"


def rows():
    draw = random.Random(4)
    pool = [f"line {n} of the pool, with {'many ' * (n % 4)}words" for n in range(30)] + ["short", "", "  ", "ÀÉÎ" * 7, "àéî" * 7]
    texts = ["\n".join(draw.choices(pool, k=draw.randint(1, 8))) for _ in range(60)]
    texts += [f"{NOTICE}\n own {i}" for i in range(40)] + [f"\t{NOTICE.upper()} \n{NOTICE}\n{NOTICE}\r"]
    texts += [None, "", "\n", "\n\n" + "long line " * 20_000, "\n".join(f"{NOTICE} {n % 7}" for n in range(5000))]
    texts += ["x" * 19, "x" * 19, "x" * 19, "😀" * 20, "😀" * 20, "😀" * 20]
    return list(enumerate(texts))


def brute_force(docs):
    keys = {i: [line.strip(BLANKS).translate(LOWER) for line in (text or "").split("\n")] for i, text in docs}
    held = defaultdict(set)
    for i, own in keys.items():
        for key in own:
            held[key].add(i)
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        left = [l for l, k in zip(lines, keys[i]) if len(k) < 20 or len(held[k]) < 3 or max(held[k]) == i]
        out.append((i, len(lines), len(lines) - len(left), "\n".join(left)))
    return out


@pytest.mark.parametrize("hot", [line_dedup.HOT, 2.0])
def test_shared_lines_match_brute_force(spark, monkeypatch, hot):
    monkeypatch.setattr(line_dedup, "HOT", hot)
    docs = spark.createDataFrame(rows(), "doc_id long, text string").repartition(5)
    found = line_dedup.drop_shared_lines(docs).orderBy("doc_id").collect()
    assert [tuple(r)[:1] + tuple(r)[2:] for r in found] == brute_force(rows())


def test_odd_rows_and_clashing_columns(spark):
    shared = f"{NOTICE}\nrest"
    data = [("a", shared), ("a", shared), ("b", shared), ("c", shared), ("c", "other\n" + shared), (None, shared), (None, None)]
    names = ["id", "same", "pos", "gone", "row", "keeper", "high", "n_lines"]
    docs = spark.createDataFrame(data, "doc_id string, text string").withColumns({n: F.lit("own") for n in names})
    found = line_dedup.drop_shared_lines(docs)
    assert found.columns == ["doc_id", "text", *names[:-1], "n_lines", "n_dropped", "clean_text"]
    assert all(r.id == r.gone == r.high == "own" for r in found.collect())
    left = sorted((str(r.doc_id), r.n_lines, r.clean_text) for r in found.collect())
    assert left == sorted(
        [("a", 2, "rest"), ("a", 2, "rest"), ("b", 2, "rest"), ("c", 2, shared), ("c", 3, "other\n" + shared), ("None", 2, "rest"), ("None", 1, "")]
    )
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0


def test_documents_of_a_folder(spark, data_dir):
    found = line_dedup.document_lines(spark, f"{data_dir}/sf0.001").collect()
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    expected = {i: (n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, n, gone, text in brute_force([tuple(d) for d in docs])}
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected
