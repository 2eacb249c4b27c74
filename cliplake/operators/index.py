"""Positional inverted index over the text, metadata and url of history rows.

Each (term, id, field) that occurs gets one posting: tf, the ascending 0-based
token positions within the field, and doc_len, the row's token count over all
three fields. Rows without tokens get no postings.

Scale notes: building the index is one shuffle, grouped by (term, id, field)
with map-side partial aggregation. Written files are sorted by term within
each file, so a prefix or equality filter on ``term`` skips row groups through
Parquet statistics. (A global range partitioning by term would need a
sampling pass over the whole tokenized history, so it is not used.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliplake.functions.text import tokens
from cliplake.schema import FIELDS, POSTING_COLUMNS


def field_tokens(history: DataFrame) -> DataFrame:
    """(id, doc_len, field, t): the tokens of each field of each history row."""
    toks = history.select("id", *[tokens(F.col(f)).alias(f"_t_{f}") for f in FIELDS])
    doc_len = sum((F.size(f"_t_{f}") for f in FIELDS), F.lit(0)).cast("int")
    per_field = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_t_{f}").alias("t")) for f in FIELDS])
    return toks.select("id", doc_len.alias("doc_len"), F.inline(per_field))


def index_build(history: DataFrame) -> DataFrame:
    """Postings of every history row (id, text, metadata, url).

    Each field's tokens are exploded with their positions and grouped by
    (term, id, field). All tokens of one posting come from one row, so the
    map-side partial aggregation already completes most postings and the
    shuffle carries postings rather than tokens."""
    rows = field_tokens(history).select("id", "doc_len", "field", F.posexplode("t").alias("pos", "term"))
    postings = rows.groupBy("term", "id", "field").agg(
        F.count(F.lit(1)).cast("int").alias("tf"),
        F.sort_array(F.collect_list("pos")).alias("positions"),
        F.max("doc_len").alias("doc_len"),
    )
    return postings.select(*POSTING_COLUMNS)


def index_layout(postings: DataFrame) -> DataFrame:
    """Sort postings by term within each partition (no extra shuffle), so
    prefix and equality scans skip row groups."""
    return postings.sortWithinPartitions("term", "id", "field")


def corpus_stats(history: DataFrame, postings: DataFrame) -> dict[str, int]:
    """Corpus statistics as scalars: n_docs (rows, token-less ones included),
    n_tokens (sum of tf over all postings) and max_id."""
    docs = history.agg(F.count(F.lit(1)), F.max("id")).first()
    toks = postings.agg(F.sum("tf")).first()[0]
    return {"n_docs": int(docs[0]), "n_tokens": int(toks or 0), "max_id": int(docs[1] or 0)}


def stats_frame(spark, n_docs: int, n_tokens: int, max_id: int, indexed_id: int | None = None) -> DataFrame:
    """The one-row statistics table."""
    from cliplake.schema import STATS

    row = (int(n_docs), int(n_tokens), int(max_id), int(max_id if indexed_id is None else indexed_id))
    return spark.createDataFrame([row], STATS)


def index_delete(postings: DataFrame, ids: DataFrame) -> DataFrame:
    """Postings without those of the given ids (a DataFrame with ``id``)."""
    return postings.join(ids.select("id").where(F.col("id").isNotNull()).distinct(), "id", "left_anti").select(
        *POSTING_COLUMNS
    )


def index_update(postings: DataFrame, changed: DataFrame) -> DataFrame:
    """Postings with the rows in ``changed`` (history rows edited in place)
    re-indexed from their new content."""
    kept = index_delete(postings, changed.select("id"))
    return kept.unionByName(index_build(changed))


def without_terms(terms: DataFrame, removed: DataFrame) -> DataFrame:
    """``terms`` after the postings ``removed`` of whole rows are gone."""
    less = term_dictionary(removed)
    counts = [c for c in terms.columns if c != "term"]
    both = terms.unionByName(less.select("term", *[(-F.col(c)).alias(c) for c in counts]))
    return both.groupBy("term").agg(*[F.sum(c).alias(c) for c in counts]).where("docs > 0")


def term_dictionary(postings: DataFrame) -> DataFrame:
    """Every term with the number of rows that hold it, in any field (``docs``)
    and in each one. Both groupings combine map-side, so a term that most rows
    hold does not fill one task."""
    held = [F.max((F.col("field") == f).cast("long")).alias(f"{f}_docs") for f in FIELDS]
    rows = postings.groupBy("term", "id").agg(*held)
    return rows.groupBy("term").agg(
        F.count(F.lit(1)).alias("docs"), *[F.sum(f"{f}_docs").alias(f"{f}_docs") for f in FIELDS]
    )
