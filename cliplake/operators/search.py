"""Search over the history: ranked word/prefix search, positional operators and
the substring fallback.

Ranked search expands the query q into three arms: A, every phrase in any
field; M, A with the first phrase limited to metadata; U, likewise url. Each
word of q is a phrase of its tokens; the last token of the last word is a
prefix. A row matching A scores A's BM25 sum plus M's and U's sums for the
arms it also matches. When q is not a plain word list (punctuation, quotes,
operators) or finds nothing, search falls back to a substring match.

Scale notes: term filters (equality and prefix) push down to the Parquet scan
of the postings; only candidate postings are shuffled, grouped by id. When
every word is one token, one grouped aggregation (combined map-side) yields
all phrase and arm frequencies; otherwise phrase positions are intersected
per (id, field) and the per-phrase document counts (one row per phrase) are
broadcast. Top-n runs as a per-partition top-n and a merge.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cliplake.functions.text import ascii_lower, like_pattern, tokens
from cliplake.operators.ordering import TOP_N_IN_MEMORY, top_n
from cliplake.operators.pairs import Pairs, cover
from cliplake.operators.restore import rows_of
from cliplake.schema import DEFAULT_LIMIT
from cliplake.sources.fs import materialize

# Unicode White_Space: query words are split on runs of these.
WHITE_SPACE = "".join(
    chr(c)
    for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
_SPLIT = re.compile("[" + re.escape(WHITE_SPACE) + "]+")
# A plain query word: ASCII letters, digits, '_' or any non-ASCII character.
_PLAIN = re.compile(r"^[A-Za-z0-9_\x80-\U0010FFFF]+$")
# Words the ranked path treats as operators, so such queries fall back.
OPERATOR_WORDS = ("AND", "OR", "NOT")

K1 = 1.2
B = 0.75
IDF_FLOOR = 1e-6
NEAR_DEFAULT = 10
# The newest rows are first sought among so many ids per row wanted.
LOOKED_BACK = 10

RANKED = "ranked"
SUBSTRING = "substring"
RECENT = "recent"


@dataclass(frozen=True)
class Phrase:
    """Folded tokens that must stand at consecutive positions in one field.
    ``prefix``: the last token matches any token starting with it.
    ``field``: limit to one field (None: any field)."""

    tokens: tuple[str, ...]
    prefix: bool = False
    field: str | None = None


def split_words(q: str | None) -> list[str]:
    """Words of a query, split on Unicode White_Space."""
    return [w for w in _SPLIT.split(q or "") if w]


def is_plain(words: list[str]) -> bool:
    """Whether the ranked path can run on these words."""
    return bool(words) and all(_PLAIN.match(w) and w not in OPERATOR_WORDS for w in words)


def fold_words(spark: SparkSession, words: list[str]) -> list[list[str]]:
    """Tokens of each word, folded exactly as the index folds text.

    The projection over a local relation is evaluated by the optimizer, so no
    cluster job runs."""
    if not words:
        return []
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "i int, w string")
    rows = df.select("i", tokens(F.col("w")).alias("t")).collect()
    by_i = {r["i"]: list(r["t"]) for r in rows}
    return [by_i[i] for i in range(len(words))]


def _term_match(token: str, prefix: bool) -> Column:
    return F.col("term").startswith(token) if prefix else F.col("term") == F.lit(token)


def _minus(k: int):
    return lambda x: x - F.lit(k)


def phrase_hits(postings: DataFrame, phrase: Phrase, pairs: Pairs | None = None) -> DataFrame:
    """(id, field, occ, doc_len): occurrences of the phrase per row and field.
    With an index of word ``pairs``, the lists of frequent words are not read."""
    k = len(phrase.tokens)
    if k == 0:
        raise ValueError("a phrase needs at least one token")
    sides = []
    for start, size in cover(phrase.tokens, phrase.prefix, pairs.frequent if pairs else frozenset()):
        is_prefix = phrase.prefix and start + size == k
        p = pairs.postings if size > 1 else postings
        if phrase.field is not None:
            p = p.where(F.col("field") == F.lit(phrase.field))
        sides.append((start, is_prefix, p.where(_term_match(" ".join(phrase.tokens[start : start + size]), is_prefix))))
    if len(sides) == 1:
        return (
            sides[0][2]
            .groupBy("id", "field")
            .agg(F.sum("tf").cast("long").alias("occ"), F.max("doc_len").alias("doc_len"))
        )
    joined, starts = None, None
    for i, (start, is_prefix, found) in enumerate(sides):
        rows = found.select("id", "field", "doc_len", F.transform("positions", _minus(start)).alias(f"_p{i}"))
        if is_prefix:
            rows = rows.groupBy("id", "field").agg(
                F.max("doc_len").alias("doc_len"), F.flatten(F.collect_list(f"_p{i}")).alias(f"_p{i}")
            )
        joined = rows if joined is None else joined.join(rows.drop("doc_len"), ["id", "field"])
        starts = F.col("_p0") if starts is None else F.array_intersect(starts, F.col(f"_p{i}"))
    return joined.select("id", "field", F.size(starts).cast("long").alias("occ"), "doc_len").where(F.col("occ") > 0)


def _per_row(hits: DataFrame) -> DataFrame:
    return hits.groupBy("id").agg(F.sum("occ").alias("f"), F.max("doc_len").alias("doc_len"))


def bm25_part(f: Column, n: Column, doc_len: Column, n_docs: int, avg_len: float) -> Column:
    """BM25 contribution of one phrase: IDF (floored at 1e-6) times the
    saturated, length-normalized frequency (k1 = 1.2, b = 0.75)."""
    idf = F.log((F.lit(float(n_docs)) - n + 0.5) / (n + 0.5))
    idf = F.when(idf <= 0, F.lit(IDF_FLOOR)).otherwise(idf)
    norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * doc_len / F.lit(avg_len))
    return idf * f * (K1 + 1) / (f + norm)


def _keyed_parts(keyed: DataFrame, n_docs: int, n_tokens: int) -> DataFrame:
    """Add BM25 ``part`` to (key, id, f, doc_len) rows; n counts rows per key."""
    avg_len = n_tokens / n_docs if n_docs else 1.0
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    return keyed.join(F.broadcast(counts), "key").withColumn(
        "part", bm25_part(F.col("f"), F.col("n"), F.col("doc_len"), n_docs, avg_len or 1.0)
    )


def rank_bm25(postings: DataFrame, phrases: list[Phrase], n_docs: int, n_tokens: int) -> DataFrame:
    """(id, score): BM25 over the phrases, one row per id holding any of them."""
    keyed = None
    for i, ph in enumerate(phrases):
        part = _per_row(phrase_hits(postings, ph)).withColumn("key", F.lit(i))
        keyed = part if keyed is None else keyed.unionByName(part)
    scored = _keyed_parts(keyed, n_docs, n_tokens)
    return scored.groupBy("id").agg(F.sum("part").alias("score"))


def query_phrases(folded: list[list[str]]) -> list[Phrase]:
    """One phrase per word; the last token of the last word is a prefix."""
    last = len(folded) - 1
    return [Phrase(tuple(t), prefix=(i == last)) for i, t in enumerate(folded)]


def ranked_scores(postings: DataFrame, phrases: list[Phrase], n_docs: int, n_tokens: int) -> DataFrame:
    """(id, score) of rows matching arm A, with the M and U arm boosts."""
    if all(len(p.tokens) == 1 for p in phrases):
        return _single_token_scores(postings, phrases, n_docs, n_tokens)
    first = phrase_hits(postings, phrases[0])
    keyed = _per_row(first).withColumn("key", F.lit("a0"))
    for field, key in (("metadata", "m"), ("url", "u")):
        limited = first.where(F.col("field") == field).select("id", F.col("occ").alias("f"), "doc_len")
        keyed = keyed.unionByName(limited.withColumn("key", F.lit(key)))
    for i, ph in enumerate(phrases[1:], start=1):
        keyed = keyed.unionByName(_per_row(phrase_hits(postings, ph)).withColumn("key", F.lit(f"a{i}")))
    scored = _keyed_parts(keyed, n_docs, n_tokens)
    is_any = F.col("key").startswith("a")
    per_id = scored.groupBy("id").agg(
        F.count(F.when(is_any, F.lit(1))).alias("_arms"),
        F.sum(F.when(is_any, F.col("part"))).alias("_a"),
        F.coalesce(F.sum(F.when(is_any & (F.col("key") != "a0"), F.col("part"))), F.lit(0.0)).alias("_rest"),
        F.sum(F.when(F.col("key") == "m", F.col("part"))).alias("_m"),
        F.sum(F.when(F.col("key") == "u", F.col("part"))).alias("_u"),
    )
    return _combine_arms(per_id, len(phrases))


def _combine_arms(per_id: DataFrame, k: int) -> DataFrame:
    boost_m = F.when(F.col("_m").isNotNull(), F.col("_m") + F.col("_rest")).otherwise(F.lit(0.0))
    boost_u = F.when(F.col("_u").isNotNull(), F.col("_u") + F.col("_rest")).otherwise(F.lit(0.0))
    return per_id.where(F.col("_arms") == k).select("id", (F.col("_a") + boost_m + boost_u).alias("score"))


def _single_token_scores(postings: DataFrame, phrases: list[Phrase], n_docs: int, n_tokens: int) -> DataFrame:
    """ranked_scores when every phrase is one token: a single grouped
    aggregation by id (combined map-side) yields every phrase and arm
    frequency, the per-key document counts are read from it once, and the
    scores follow without another shuffle."""
    matches = [_term_match(p.tokens[0], p.prefix) for p in phrases]
    any_match = matches[0]
    for m in matches[1:]:
        any_match = any_match | m
    cand = postings.where(any_match).select("id", "field", "term", "tf", "doc_len")
    sums = [F.sum(F.when(m, F.col("tf"))).alias(f"_f{i}") for i, m in enumerate(matches)]
    for field, key in (("metadata", "_fm"), ("url", "_fu")):
        sums.append(F.sum(F.when(matches[0] & (F.col("field") == field), F.col("tf"))).alias(key))
    per_id = materialize(cand.groupBy("id").agg(*sums, F.max("doc_len").alias("doc_len")))
    keys = [f"_f{i}" for i in range(len(phrases))] + ["_fm", "_fu"]
    counts = per_id.agg(*[F.count(k).alias(k) for k in keys]).first()
    avg_len = n_tokens / n_docs if n_docs else 1.0

    def part(key: str) -> Column:
        return bm25_part(F.col(key), F.lit(float(counts[key])), F.col("doc_len"), n_docs, avg_len or 1.0)

    a_parts = [F.coalesce(part(f"_f{i}"), F.lit(0.0)) for i in range(len(phrases))]
    rest = sum(a_parts[1:], F.lit(0.0))
    arms = sum((F.col(f"_f{i}").isNotNull().cast("int") for i in range(len(phrases))), F.lit(0))
    scored = per_id.select(
        "id",
        arms.alias("_arms"),
        sum(a_parts, F.lit(0.0)).alias("_a"),
        rest.alias("_rest"),
        part("_fm").alias("_m"),
        part("_fu").alias("_u"),
    )
    return _combine_arms(scored, len(phrases))


def top_ranked(scores: DataFrame, n: int | None = DEFAULT_LIMIT) -> DataFrame:
    """(rank, id, score): best n by score (rounded to 12 places) desc, id asc."""
    order = [F.round("score", 12).desc(), F.col("id").asc()]
    return top_n(scores, order, n).select("rank", "id", "score")


def search_like(history: DataFrame, q: str) -> DataFrame:
    """(id) of rows where text, metadata or url, each alone, matches '%q%'.

    '%' and '_' in q stay wildcards; A-Z equal a-z, nothing else is folded."""
    pattern = like_pattern(F.lit(q))
    hit = None
    for f in ("text", "metadata", "url"):
        one = F.like(ascii_lower(F.col(f)), pattern)
        hit = one if hit is None else (hit | one)
    return history.where(hit).select("id")


def like_limit(history: DataFrame, q: str, n: int | None = DEFAULT_LIMIT) -> DataFrame:
    """(rank, id): the first n substring hits in id order."""
    return top_n(search_like(history, q), [F.col("id").asc()], n).select("rank", "id")


def recent(history: DataFrame, n: int | None = DEFAULT_LIMIT, last_id: int | None = None) -> DataFrame:
    """(rank, id, time): the n newest rows, equal times broken by larger id.

    With the largest id known, the latest rows are looked at first: none of the n
    newest rows is older than the n-th newest of them, and that bound lets the
    scan skip older files."""
    size = DEFAULT_LIMIT if n is None else n
    if last_id is not None and 0 < size <= TOP_N_IN_MEMORY:
        latest = history.where(F.col("id") > last_id - LOOKED_BACK * size).select("time")
        times = latest.orderBy(F.col("time").desc()).limit(size).collect()
        if len(times) == size and times[-1][0] is not None:
            history = history.where(F.col("time") >= F.lit(times[-1][0]))
    return top_n(history, [F.col("time").desc(), F.col("id").desc()], n).select("rank", "id", "time")


def _result(df: DataFrame, mode: str, with_score: bool) -> DataFrame:
    score = F.col("score") if with_score else F.lit(None).cast("double")
    return df.select(F.col("rank").cast("int"), "id", score.alias("score"), F.lit(mode).alias("match_mode"))


def search(
    spark: SparkSession,
    history: DataFrame,
    postings: DataFrame,
    n_docs: int,
    n_tokens: int,
    q: str | None,
    n: int | None = DEFAULT_LIMIT,
    holding: Callable[[str], DataFrame] | None = None,
    last_id: int | None = None,
) -> DataFrame:
    """(rank, id, score, match_mode) for one query.

    Empty query: the newest rows ('recent'). Plain words with ranked hits:
    BM25 order ('ranked'). Otherwise: substring hits in id order
    ('substring'), with the words joined by single spaces. ``holding`` may
    give the history rows that can hold a text; without it, all are tested.
    ``last_id`` is the largest id, if known."""
    words = split_words(q)
    if not words:
        return _result(recent(history, n, last_id), RECENT, False)
    if is_plain(words):
        folded = fold_words(spark, words)
        if all(folded):
            scores = ranked_scores(postings, query_phrases(folded), n_docs, n_tokens)
            # The kept hits are computed once; with limit 0 both paths are empty.
            best = materialize(_result(top_ranked(scores, n), RANKED, True))
            if not best.isEmpty():
                return best
    text = " ".join(words)
    return _result(like_limit(holding(text) if holding else history, text, n), SUBSTRING, False)


def hits_join(history: DataFrame, hits: DataFrame) -> DataFrame:
    """Hits (rank, id, score, match_mode) with their full history rows."""
    hits = materialize(hits)
    return hits.join(rows_of(history, hits), "id").select("rank", "score", "match_mode", *history.columns)


def search_prefix(postings: DataFrame, token: str, field: str | None = None) -> DataFrame:
    """(id) of rows with a token starting with ``token`` (in ``field`` if given)."""
    p = postings.where(F.col("term").startswith(token))
    if field is not None:
        p = p.where(F.col("field") == field)
    return p.select("id").distinct()


def search_all_terms(postings: DataFrame, phrases: list[Phrase]) -> DataFrame:
    """(id) of rows holding every phrase, in any fields and order."""
    ids = None
    for ph in phrases:
        one = phrase_hits(postings, ph).select("id").distinct()
        ids = one if ids is None else ids.join(one, "id", "left_semi")
    return ids


def search_phrase(postings: DataFrame, toks: list[str], prefix: bool = False, pairs: Pairs | None = None) -> DataFrame:
    """(id, field, occurrences) where the tokens stand at consecutive positions."""
    hits = phrase_hits(postings, Phrase(tuple(toks), prefix), pairs)
    return hits.select("id", "field", F.col("occ").cast("int").alias("occurrences"))


def search_boolean(postings: DataFrame, a: str, b: str, op: str) -> DataFrame:
    """(id) for a AND b, a OR b, or a NOT b over whole-token matches."""
    ids_a = postings.where(F.col("term") == a).select("id").distinct()
    ids_b = postings.where(F.col("term") == b).select("id").distinct()
    if op == "AND":
        return ids_a.join(ids_b, "id", "left_semi")
    if op == "OR":
        return ids_a.unionByName(ids_b).distinct()
    if op == "NOT":
        return ids_a.join(ids_b, "id", "left_anti")
    raise ValueError(f"unknown operator {op!r}")


def search_anchored(postings: DataFrame, token: str, prefix: bool = False) -> DataFrame:
    """(id, field) where the field's first token is ``token`` (or starts with it)."""
    p = postings.where(_term_match(token, prefix) & F.array_contains("positions", 0))
    return p.select("id", "field").distinct()


def search_near(postings: DataFrame, a: str, b: str, n: int = NEAR_DEFAULT) -> DataFrame:
    """(id) with a and b in one field and at most n tokens between them."""
    pa = postings.where(F.col("term") == a).select("id", "field", F.col("positions").alias("_pa"))
    pb = postings.where(F.col("term") == b).select("id", "field", F.col("positions").alias("_pb"))
    close = F.exists("_pa", lambda i: F.exists("_pb", lambda j: F.abs(i - j) - 1 <= n))
    return pa.join(pb, ["id", "field"]).where(close).select("id").distinct()

