"""The filter report against filters run one after the other. All rows are made up for the tests."""

import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from cliplake.llm import filter_audit

WORD = re.compile("[^\x20\x09-\x0d]+")
DOCS = "doc_id long, lang string, text string"
LABELS = "doc_id long, quality int, toxic int"


def tables():
    draw = random.Random(8)
    texts = [None, "", " ", "A b", "word " * 300, "one 😀 # two", "Ü" * 50_000 + " x"]
    texts += [" ".join(draw.choices(["W%d" % n for n in range(draw.choice([50, 400]))], k=draw.choice([150, 260]))) for _ in range(25)]
    texts += [" ".join(f"{mark}w{n}" for n in range(250)) for mark in ("", "", "#", "Q", "é")]
    docs = [(i, draw.choice(["en", "de", None, ""]), draw.choice(texts)) for i in draw.sample(range(1000), 150)]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i, *_ in docs[::2]] + [(5000, 1, 1)]
    return docs, labels


def brute_force(docs, labels):
    first, marks = {}, {i: (q == 1, t == 1) for i, q, t in labels}
    for i, _, text in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    fails = {}
    for i, lang, text in docs:
        text = text or ""
        words = WORD.findall(text)
        conditions = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < i,
        }
        fails.setdefault(lang or "", []).append(({c for c, bad in conditions.items() if bad}, *marks.get(i, (False, False))))
    out, shares = {}, {}
    for part, rows in fails.items():
        for order in permutations("ABCDE"):
            left = rows
            for step, own in enumerate(order, 1):
                gone = [r for r in left if own in r[0]]
                left = [r for r in left if own not in r[0]]
                failing = [r for r in rows if own in r[0]]
                alone = sum(r[0] == {own} for r in rows)
                out[part, "".join(order), step] = (len(left), len(gone), len(failing) - len(gone), alone, sum(r[1] for r in gone), sum(r[2] for r in gone))
                shares[part, own] = shares.get((part, own), 0) + len(gone)
    return {(p, o, s): (*v, shares[p, o[s - 1]]) for (p, o, s), v in out.items()}


@pytest.mark.parametrize("bits", [filter_audit.MOST_BITS, 6])
def test_report_matches_filters_run_in_order(spark, monkeypatch, bits):
    monkeypatch.setattr(filter_audit, "MOST_BITS", bits)
    docs, labels = tables()
    frame = spark.createDataFrame(docs, DOCS).withColumns({n: F.lit(7) for n in ("part", "mask", "digest", "good", "words", "n")})
    found = filter_audit.audit_filters(frame.repartition(4), spark.createDataFrame(labels, LABELS)).collect()
    expected = brute_force(docs, labels)
    assert len(found) == len(expected) == 3 * 600
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected


def test_report_on_repeated_rows_and_empty_tables(spark):
    docs, labels = spark.createDataFrame([(1, "en", "a"), (1, "en", "a"), (None, "en", "a"), (None, None, None)], DOCS), spark.createDataFrame([], LABELS)
    last = filter_audit.audit_filters(docs, labels).where("filter_order = 'EABCD' AND step = 1").collect()
    assert {r.part: (r.kept, r.removed) for r in last} == {"en": (1, 2), "": (1, 0)}
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
