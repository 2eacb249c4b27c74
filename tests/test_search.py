"""Search on a small hand-made corpus: ranked scores, fallback and operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cliplake import schema as S
from cliplake.operators import index as IX
from cliplake.operators import search as SE

ROWS = [
    (1, "alpha beta", "", ""),
    (2, "alphabet soup", "", ""),
    (3, "", "alpha logo", "https://img.test/a"),
    (4, "beta notes", "", "https://alpha.test/x"),
    (5, "Café Über", "", ""),
    (6, "100% foo_bar", "", ""),
    # Made up for the test: looks like the start of a private key block.
    (7, "BEGIN RSA PRIVATE KEY", "", ""),
    (8, "betalpha", "", ""),
    (9, "gamma", "", ""),
    (10, "", "", ""),
]


@pytest.fixture(scope="module")
def corpus(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [(i, t0 + dt.timedelta(minutes=i), f"h{i}", t, "text/plain", m, u, "", "0") for i, t, m, u in ROWS]
    history = spark.createDataFrame(rows, S.CLIPS).cache()
    postings = IX.index_build(history).cache()
    n_tokens = postings.agg(F.sum("tf")).first()[0]
    return history, postings, len(ROWS), n_tokens


def run(spark, corpus, q, n=40):
    history, postings, n_docs, n_tokens = corpus
    rows = SE.search(spark, history, postings, n_docs, n_tokens, q, n).orderBy("rank").collect()
    return [(r.id, None if r.score is None else round(r.score, 6), r.match_mode) for r in rows]


def test_corpus_size(corpus):
    assert corpus[3] == 27


@pytest.mark.parametrize(
    "q, expected",
    [
        ("alpha", [(3, 1.475701), (4, 1.475701), (1, 0.411353), (2, 0.411353)]),
        ("alpha bet", [(4, 2.754831), (1, 1.705127)]),
        ("cafe", [(5, 2.064823)]),
        ("CAFÉ", [(5, 2.064823)]),
        ("begin key", [(7, 3.084166)]),
    ],
)
def test_ranked(spark, corpus, q, expected):
    got = run(spark, corpus, q)
    assert [(i, s) for i, s, _ in got] == expected
    assert {m for _, _, m in got} == {"ranked"}


@pytest.mark.parametrize(
    "q, ids",
    [
        ("alph beta", []),
        ("lpha", [1, 2, 3, 4, 8]),
        ("alpha.test", [4]),
        ("g_mma", [9]),
        ("%", list(range(1, 11))),
        ('"alpha beta"', []),
        ('alpha"', []),
        ("alpha OR gamma", []),
    ],
)
def test_substring_fallback(spark, corpus, q, ids):
    got = run(spark, corpus, q)
    assert [i for i, _, _ in got] == ids
    assert all(s is None and m == "substring" for _, s, m in got)


def test_limits_and_recent(spark, corpus):
    assert run(spark, corpus, "alpha", 0) == []
    assert [i for i, _, _ in run(spark, corpus, "alpha", 1)] == [3]
    assert [i for i, _, _ in run(spark, corpus, "%", -1)] == list(range(1, 11))
    recent = run(spark, corpus, "  ", 3)
    assert [(i, m) for i, _, m in recent] == [(10, "recent"), (9, "recent"), (8, "recent")]


def test_positional_operators(spark, corpus):
    _, postings, _, _ = corpus

    def ids(df):
        return sorted(r.id for r in df.collect())

    assert ids(SE.search_prefix(postings, "alph")) == [1, 2, 3, 4]
    assert ids(SE.search_prefix(postings, "alph", "url")) == [4]
    assert ids(SE.search_all_terms(postings, SE.query_phrases([["alpha"], ["bet"]]))) == [1, 4]
    assert sorted((r.id, r.field, r.occurrences) for r in SE.search_phrase(postings, ["alpha", "beta"]).collect()) == [(1, "text", 1)]
    assert sorted((r.id, r.field) for r in SE.search_phrase(postings, ["foo", "b"], True).collect()) == [(6, "text")]
    assert ids(SE.search_boolean(postings, "alpha", "beta", "AND")) == [1, 4]
    assert ids(SE.search_boolean(postings, "alpha", "gamma", "OR")) == [1, 3, 4, 9]
    assert ids(SE.search_boolean(postings, "alpha", "beta", "NOT")) == [3]
    assert sorted((r.id, r.field) for r in SE.search_anchored(postings, "alpha").collect()) == [(1, "text"), (3, "metadata")]
    assert ids(SE.search_near(postings, "begin", "key", 1)) == []
    assert ids(SE.search_near(postings, "begin", "key", 2)) == [7]
    assert ids(SE.search_near(postings, "key", "begin", 2)) == [7]


def test_rank_bm25_phrases(spark, corpus):
    _, postings, n_docs, n_tokens = corpus
    scores = SE.rank_bm25(postings, [SE.Phrase(("alpha",), field="metadata")], n_docs, n_tokens)
    assert [r.id for r in scores.collect()] == [3]
    top = SE.top_ranked(SE.rank_bm25(postings, [SE.Phrase(("alpha",), prefix=True)], n_docs, n_tokens), 2)
    assert [r.id for r in top.orderBy("rank").collect()] == [1, 2]
