"""Every job of the engine as a function of (spark, folder).

``folder`` holds the input tables as ``<name>.parquet``: offer_parts (captures
as long-form parts), offers (whole captures, read as a stream), clips (the
stored history), blobs (stored image bytes), delete_requests,
search_queries and clip_edits. Inputs are never modified: jobs that write (ingest, index
upkeep, purge, export) create a new history store under the shared work folder
named by ``spark.checkpoint.dir``, seeded with the folder's history and blob
store, and return what they wrote.

Optional keyword parameters (query text, limits, ids) have defaults so each
job runs as is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cliplake.functions import hashing as H
from cliplake.functions import json as J
from cliplake.functions import mime as M
from cliplake.functions import text as TX
from cliplake.operators import index as IX
from cliplake.operators import ingest as IN
from cliplake.operators import leftovers as LO
from cliplake.operators import offers as OF
from cliplake.operators import purge as PG
from cliplake.operators import restore as RS
from cliplake.operators import search as SE
from cliplake.operators import timeline as TL
from cliplake.plans import jobs
from cliplake.sources import export as EX
from cliplake.sources import fs, tables
from cliplake.sources.fs import materialize
from cliplake.sources.store import HistoryStore, new_store, seeded_from

_NORMALIZED = T.StructType(
    [
        T.StructField("offer_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("mime", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("metadata", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("blob", T.BinaryType()),
    ]
)

_MATCHES = T.StructType(
    [T.StructField("query_id", T.LongType()), T.StructField("offer_id", T.LongType()), T.StructField("ts", T.TimestampType())]
)

DEFAULT_QUERY = "sujokegi tr"
DEFAULT_LIKE = "example.org/en"
DEFAULT_PURGE_QUERY = "BEGIN KEY"
PURGE_LIMIT = 10_000


def _parts(spark: SparkSession, folder: str) -> DataFrame:
    return tables.offer_parts(spark, tables.in_folder(folder, "offer_parts"))


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return tables.history_scan(spark, tables.in_folder(folder, "clips"))


def _blobs(spark: SparkSession, folder: str) -> DataFrame:
    return tables.blobs(spark, tables.in_folder(folder, "blobs"))


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return tables.delete_requests(spark, tables.in_folder(folder, "delete_requests"))


def _captures(spark: SparkSession, folder: str, identity: str = IN.COMPAT) -> DataFrame:
    return IN.fingerprint(OF.normalize_parts(_parts(spark, folder)), identity)


def indexed_store(spark: SparkSession, folder: str, name: str = "indexed") -> HistoryStore:
    """A new store over the folder's history with its index built and written.
    For jobs that drop the index again."""
    store = seeded_from(spark, folder, name)
    jobs.ensure_index(store)
    return store


_SHARED: dict[tuple, HistoryStore] = {}


def shared_index(spark: SparkSession, folder: str) -> HistoryStore:
    """An indexed store over the folder's history for read-only jobs, built
    once per session and reused while the folder's history and blob files are
    unchanged."""
    key = (
        id(spark._jsparkSession),
        fs.work_root(spark),
        folder,
        fs.signature(spark, tables.in_folder(folder, "clips")),
        fs.signature(spark, tables.in_folder(folder, "blobs")),
    )
    store = _SHARED.get(key)
    if store is None or not fs.has_parquet(spark, store.path("postings")):
        store = indexed_store(spark, folder, "shared-index")
        _SHARED[key] = store
    return store


def growing_store(spark: SparkSession, folder: str, name: str) -> HistoryStore:
    """A new store that begins with the folder's history and its shared index. For
    jobs that add rows; only what they add is written and indexed."""
    return jobs.extend(shared_index(spark, folder), name)


def _drop_tables(store: HistoryStore) -> None:
    """Delete the tables that this run wrote for a store."""
    for table in ("postings", "terms", "grams", "gram_counts", "pairs", "pair_words", "clips", "blobs", "stats"):
        p = store.path(table)
        if p in store.made:
            store.drop_own(p)


# ---- normalization ------------------------------------------------------


def offer_collect(spark: SparkSession, folder: str) -> DataFrame:
    """One row per capture: its offered formats as a map to their bytes."""
    return OF.offer_collect(_parts(spark, folder))


def mime_primary(spark: SparkSession, folder: str) -> DataFrame:
    """Each capture's primary format: best offered image, else best text."""
    return OF.mime_primary(_parts(spark, folder))


def mime_url(spark: SparkSession, folder: str) -> DataFrame:
    """Each capture's source-URL format."""
    return OF.mime_url(_parts(spark, folder))


def mime_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Each image capture's caption format."""
    return OF.mime_metadata(_parts(spark, folder))


def offer_reject(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine offers without a usable format; returns the quarantine table."""
    store = new_store(spark, "quarantine")
    store.append("rejects", OF.offer_reject(_parts(spark, folder)))
    return store.rejects()


def offer_prune(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted captures with only their chosen formats kept."""
    return OF.offer_prune(OF.offer_collect(_parts(spark, folder), only=M.USED_MIMES))


def offer_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted captures as flat records: type, text or image bytes, caption, URL."""
    return OF.normalize_parts(_parts(spark, folder)).select(*OF.NORMALIZED_COLUMNS)


def capture_time(spark: SparkSession, folder: str) -> DataFrame:
    """Capture time of every accepted capture."""
    return OF.capture_time(_parts(spark, folder))


def mime_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each offered format with its category and whether it is an image."""
    return OF.mime_category(_parts(spark, folder))


def payload_text(spark: SparkSession, folder: str) -> DataFrame:
    """Text-format payloads as strings, with a UTF-8 validity flag."""
    return OF.payload_texts(_parts(spark, folder))


def url_trim(spark: SparkSession, folder: str) -> DataFrame:
    """URL-format payloads with surrounding whitespace stripped."""
    return OF.url_payloads(_parts(spark, folder))


# ---- fingerprints and ingest -------------------------------------------


def blob_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every offered image payload (supported image types)."""
    parts = _parts(spark, folder)
    keep = F.col("mime").isin(*M.IMAGE_MIMES) & (F.octet_length("payload") > 0)
    rows = OF.distinct_parts(parts, keep)
    return rows.select("offer_id", "mime", H.blob_hash(F.col("payload")).alias("blob_hash"))


def clip_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Content fingerprint of every accepted capture."""
    return _captures(spark, folder).select("offer_id", "hash")


def blob_externalize(spark: SparkSession, folder: str) -> DataFrame:
    """Blob store reference (hash and path) of every accepted capture."""
    return _captures(spark, folder).select("offer_id", "blob_path", "blob_hash")


def dedup_first(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest capture of each fingerprint."""
    return IN.first_per_hash(_captures(spark, folder)).select("hash", "offer_id", "ts")


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """First captures of fingerprints the history does not hold yet."""
    new = IN.insert_if_absent(_captures(spark, folder), _history(spark, folder))
    return new.select("hash", "offer_id", "ts", "mime", "text", "metadata", "url")


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids for the new history rows, consecutive after the largest stored id."""
    history = _history(spark, folder)
    new = IN.insert_if_absent(_captures(spark, folder), history).select("hash", "ts", "offer_id")
    return IN.assign_ids(new, IN.next_id(history)).select("id", "hash", "offer_id")


def insert_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """For every accepted capture, the history row it resolves to."""
    history = _history(spark, folder)
    captures = _captures(spark, folder)
    new = IN.insert_if_absent(captures, history).select("hash", "ts", "offer_id")
    created = IN.assign_ids(new, IN.next_id(history)).withColumnRenamed("ts", "time")
    return IN.resolve(captures, history, created)


def capture_usage(spark: SparkSession, folder: str) -> DataFrame:
    """How often and when each content was captured, with its history row."""
    history = _history(spark, folder)
    usage = materialize(IN.usage_per_hash(_captures(spark, folder)))
    new = usage.join(history.select("hash"), "hash", "left_anti").select("hash", "ts", "offer_id")
    created = IN.assign_ids(new, IN.next_id(history)).select("hash", "id")
    ids = history.groupBy("hash").agg(F.min("id").alias("id")).unionByName(created)
    return usage.join(ids, "hash").select("hash", "id", "captures", F.col("ts").alias("first_seen"), "last_seen")


def blob_store(spark: SparkSession, folder: str) -> DataFrame:
    """Append new distinct image contents to the blob store; returns them."""
    store = seeded_from(spark, folder, "blobs")
    fresh = IN.new_blobs(_captures(spark, folder), store.blobs())
    store.append("blobs", fresh)
    return store.read("blobs").join(_blobs(spark, folder).select("blob_hash"), "blob_hash", "left_anti")


def batch_ingest(spark: SparkSession, folder: str, identity: str = IN.COMPAT) -> DataFrame:
    """Ingest offer_parts into the history; returns the new history rows."""
    store = growing_store(spark, folder, "ingest")
    return jobs.ingest_parts(store, _parts(spark, folder), identity).new_rows


def compact_store(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest offer_parts, then merge the store's small files; returns each
    table's rows and its files before and after."""
    store = seeded_from(spark, folder, "ingest")
    jobs.ingest_parts(store, _parts(spark, folder))
    merged = jobs.compact(store)
    names = {"history": "clips", "postings": "postings", "blobs": "blobs"}
    rows = [(n, merged.read(t).count(), len(store.files(t)), len(merged.files(t))) for n, t in names.items()]
    return spark.createDataFrame(rows, "table_name string, rows long, files_before long, files_after long")


def merge_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the folder's history, as that of an older machine, into a store that
    began with offer_parts; returns the merged history with each row's old ids."""
    store = new_store(spark, "in-use")
    jobs.ingest_parts(store, _parts(spark, folder))
    merged = jobs.merge(store, _history(spark, folder), _blobs(spark, folder))
    return merged.clips().join(merged.read("old_ids"), "id")


def trim_history(spark: SparkSession, folder: str, budget: int | None = None) -> DataFrame:
    """Ingest offer_parts, then drop the oldest rows beyond a size budget in
    bytes (default: half the store); returns the kept rows' sizes."""
    store = growing_store(spark, folder, "growing")
    jobs.ingest_parts(store, _parts(spark, folder))
    return jobs.trim(store, budget)[1]


def strict_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Batch ingest where only identical content (image bytes included) collapses."""
    return batch_ingest(spark, folder, IN.STRICT)


def index_append(spark: SparkSession, folder: str) -> DataFrame:
    """Postings appended for the rows a batch ingest adds."""
    store = growing_store(spark, folder, "append")
    result = jobs.ingest_parts(store, _parts(spark, folder))
    return store.postings().where(F.col("id") > result.start_id)


def ingest_and_search(
    spark: SparkSession, folder: str, q: str = "brobouzea", n: int | None = 40
) -> DataFrame:
    """Ingest offer_parts, then answer q over the grown history."""
    store = growing_store(spark, folder, "ingest-search")
    jobs.ingest_parts(store, _parts(spark, folder))
    return search_store(store, q, n)


# ---- history reads and exports -----------------------------------------


def history_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history with defaults filled."""
    return _history(spark, folder)


def history_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """How the history stood at every moment: each version of each row, from
    captures, edits and deletions in the order in which they happened."""
    history = _history(spark, folder)
    edits = tables.clip_edits(spark, tables.in_folder(folder, "clip_edits"))
    return TL.timeline(history, edits, _requests(spark, folder), _captures(spark, folder), IN.next_id(history))


def _json_of(history: DataFrame) -> Column:
    return J.clip_json(*[F.col(c) for c in ("id", "time", "hash", "text", "mime", "metadata", "url", "blob_path", "blob_hash")])


def clip_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each history row as a JSON object."""
    history = _history(spark, folder)
    return history.select("id", _json_of(history).alias("json"))


def export_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history as JSON Lines; returns (id, line)."""
    history = _history(spark, folder)
    lines = history.select("id", _json_of(history).alias("line"))
    return EX.write_lines(lines, fs.run_folder(spark, "export-jsonl"))


def export_json(spark: SparkSession, folder: str, n: int = 40) -> DataFrame:
    """The newest n history rows as one JSON array in recency order."""
    history = _history(spark, folder)
    newest = materialize(SE.recent(history, n))
    latest = newest.join(RS.rows_of(history, newest), ["id", "time"])
    return EX.json_array(latest.select("rank", _json_of(latest).alias("json")))


def export_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Write id, mime and preview as tab-separated lines; returns (id, line)."""
    history = _history(spark, folder)
    return EX.write_lines(EX.simple_lines(history), fs.run_folder(spark, "export-simple"))


def export_custom(
    spark: SparkSession,
    folder: str,
    fmt: str = "%s|%s|%s",
    columns: list[Column] | None = None,
) -> DataFrame:
    """Write each row through a format string; returns (id, line)."""
    history = _history(spark, folder)
    if columns is None:
        columns = [F.col("id"), F.col("mime"), TX.simplify(TX.fallback(F.col("metadata"), F.col("text"), F.col("url")))]
    lines = EX.custom_lines(history, fmt, columns)
    return EX.write_lines(lines, fs.run_folder(spark, "export-custom"))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """A one-line preview of at most 100 bytes per history row."""
    h = _history(spark, folder)
    return h.select("id", TX.preview(F.col("text"), F.col("blob_path"), F.col("metadata")).alias("preview"))


def simplify(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's text with whitespace runs collapsed and trimmed."""
    h = _history(spark, folder)
    return h.select("id", TX.simplify(F.col("text")).alias("simple_text"))


def fallback_text(spark: SparkSession, folder: str) -> DataFrame:
    """The first non-empty of caption, text and URL per history row."""
    h = _history(spark, folder)
    return h.select("id", TX.fallback(F.col("metadata"), F.col("text"), F.col("url")).alias("value"))


def hash_to_hex(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints written back in their stored hex form."""
    h = _history(spark, folder)
    return h.select("id", H.to_hex(H.hex_to_long(F.col("hash"))).alias("hex"))


def hash_from_hex(spark: SparkSession, folder: str) -> DataFrame:
    """Stored hex fingerprints as 64-bit values and exact unsigned decimals."""
    h = _history(spark, folder)
    return h.select(
        "id",
        H.hex_to_long(F.col("hash")).alias("hash_value"),
        H.blob_hash_to_long(F.col("blob_hash")).alias("blob_hash_value"),
        H.hex_to_decimal(F.col("hash")).alias("hash_decimal"),
    )


def get_by_id(spark: SparkSession, folder: str, i: int = 12) -> DataFrame:
    """The history row with id i, if any."""
    return RS.get_by_id(_history(spark, folder), i)


def get_by_ids(spark: SparkSession, folder: str) -> DataFrame:
    """History rows named by the deletion requests."""
    return RS.get_by_ids(_history(spark, folder), PG.requested_ids(_requests(spark, folder)))


def get_by_hash(spark: SparkSession, folder: str, h: str = "a7d127349cc39f09") -> DataFrame:
    """The history row with fingerprint h, if any."""
    return tables.history_with(spark, tables.in_folder(folder, "clips"), "hash", [h])


def payload_restore(spark: SparkSession, folder: str) -> DataFrame:
    """The original payload of every history row."""
    return RS.payload_restore(_history(spark, folder), _blobs(spark, folder))


def blob_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Stored blobs that no history row refers to."""
    return RS.blob_orphans(_history(spark, folder), _blobs(spark, folder))


def missing_blobs(spark: SparkSession, folder: str) -> DataFrame:
    """History rows whose image bytes are not in the blob store."""
    return RS.missing_blobs(_history(spark, folder), _blobs(spark, folder))


# ---- index ----------------------------------------------------------------


def index_build(spark: SparkSession, folder: str) -> DataFrame:
    """Positional postings of the whole history."""
    return IX.index_build(_history(spark, folder))


def index_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the postings with a full rebuild; returns the new statistics."""
    store = seeded_from(spark, folder, "rebuild")
    jobs.rebuild_index(store)
    return store.read("stats").select("n_docs", "n_tokens", "max_id")


def _edited_store(spark: SparkSession, folder: str) -> HistoryStore:
    edits = tables.clip_edits(spark, tables.in_folder(folder, "clip_edits"))
    return jobs.apply_edits(shared_index(spark, folder), edits)


def index_update(spark: SparkSession, folder: str) -> DataFrame:
    """The postings after indexing the edited history rows again."""
    return _edited_store(spark, folder).postings()


def apply_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the edits made outside ingest to history and index; returns the edited history."""
    return _edited_store(spark, folder).clips()


def sync_search(spark: SparkSession, folder: str, q: str | None = DEFAULT_QUERY, n: int | None = 40) -> DataFrame:
    """Bring history and index up to date with the edits, then answer q."""
    return search_store(_edited_store(spark, folder), q, n)


def term_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct index terms with the number of rows that hold them."""
    return jobs.term_dictionary(shared_index(spark, folder))


def store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Damage and broken references in history, blob store and index."""
    return jobs.audit(shared_index(spark, folder))


def index_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Postings left after removing those of the requested ids."""
    store = shared_index(spark, folder)
    result = jobs.purge(store, PG.requested_ids(_requests(spark, folder)), "index-deleted")
    return result.store.postings()


# ---- search -------------------------------------------------------------


def search_store(store: HistoryStore, q: str | None, n: int | None = 40) -> DataFrame:
    """Answer q over a store's history and index. A search never writes: a
    store without an index must be indexed first."""
    st = store.stats()
    if st is None:
        raise ValueError(f"{store.root} has no index; run rebuild_index first")
    holding = lambda text: jobs.rows_that_may_hold(store, text)
    return SE.search(store.spark, store.clips(), store.postings(), st["n_docs"], st["n_tokens"], q, n, holding, st["max_id"])


def search(spark: SparkSession, folder: str, q: str | None = DEFAULT_QUERY, n: int | None = 40) -> DataFrame:
    """Answer one query: newest rows, ranked hits, or substring hits."""
    return search_store(shared_index(spark, folder), q, n)


def search_json(spark: SparkSession, folder: str, q: str | None = DEFAULT_QUERY) -> DataFrame:
    """A query's hits as one JSON array in rank order."""
    store = shared_index(spark, folder)
    history = store.clips()
    hits = SE.hits_join(history, search_store(store, q, 40))
    return EX.json_array(hits.select("rank", _json_of(hits).alias("json")))


def hits_join(spark: SparkSession, folder: str, q: str | None = DEFAULT_QUERY) -> DataFrame:
    """A query's hits with their full history rows."""
    store = shared_index(spark, folder)
    return SE.hits_join(store.clips(), search_store(store, q, 40))


def rank_bm25(spark: SparkSession, folder: str, phrases: list[SE.Phrase] | None = None) -> DataFrame:
    """BM25 scores of history rows for a list of phrases."""
    store = shared_index(spark, folder)
    st = store.stats()
    phrases = phrases or [SE.Phrase(("brobouzea",)), SE.Phrase(("tash",), prefix=True)]
    return SE.rank_bm25(store.postings(), phrases, st["n_docs"], st["n_tokens"])


def top_ranked(spark: SparkSession, folder: str, n: int | None = 40) -> DataFrame:
    """The best n rows by BM25 score."""
    return SE.top_ranked(rank_bm25(spark, folder), n)


def recent(spark: SparkSession, folder: str, n: int | None = 40) -> DataFrame:
    """The n newest history rows."""
    return SE.recent(_history(spark, folder), n)


def _substring_index(spark: SparkSession, folder: str) -> HistoryStore:
    store = shared_index(spark, folder)
    jobs.ensure_grams(store)
    return store


def search_like(spark: SparkSession, folder: str, q: str = DEFAULT_LIKE) -> DataFrame:
    """Rows whose text, caption or URL contains q (SQL wildcards kept)."""
    return SE.search_like(jobs.rows_that_may_hold(_substring_index(spark, folder), q), q)


def like_limit(spark: SparkSession, folder: str, q: str = DEFAULT_LIKE, n: int | None = 40) -> DataFrame:
    """The first n substring hits in id order."""
    return SE.like_limit(jobs.rows_that_may_hold(_substring_index(spark, folder), q), q, n)


def _postings(spark: SparkSession, folder: str) -> DataFrame:
    return shared_index(spark, folder).postings()


def search_prefix(spark: SparkSession, folder: str, q: str = "giobra") -> DataFrame:
    """Rows with a token starting with the word's token, in any field."""
    (tok,) = SE.fold_words(spark, [q])[0]
    return SE.search_prefix(_postings(spark, folder), tok)


def search_field(spark: SparkSession, folder: str, q: str = "example", field: str = "url") -> DataFrame:
    """Rows with a token starting with the word's token in one field."""
    (tok,) = SE.fold_words(spark, [q])[0]
    return SE.search_prefix(_postings(spark, folder), tok, field)


def search_all_terms(spark: SparkSession, folder: str, words: list[str] | None = None) -> DataFrame:
    """Rows holding every word, the last one as a prefix."""
    words = words or ["brobouzea", "tas"]
    phrases = SE.query_phrases(SE.fold_words(spark, words))
    return SE.search_all_terms(_postings(spark, folder), phrases)


def search_phrase(
    spark: SparkSession, folder: str, toks: list[str] | None = None, prefix: bool = True
) -> DataFrame:
    """Rows and fields where the tokens stand next to each other."""
    store = shared_index(spark, folder)
    jobs.ensure_pairs(store)
    return jobs.phrase_rows(store, toks or ["brobouzea", "tr"], prefix)


def search_boolean(
    spark: SparkSession, folder: str, a: str = "brobouzea", b: str = "tash", op: str = "NOT"
) -> DataFrame:
    """Rows from combining two words' hits with AND, OR or NOT."""
    return SE.search_boolean(_postings(spark, folder), a, b, op)


def search_anchored(spark: SparkSession, folder: str, t: str = "brobouzea", prefix: bool = False) -> DataFrame:
    """Rows and fields whose first token is the given token."""
    return SE.search_anchored(_postings(spark, folder), t, prefix)


def search_near(spark: SparkSession, folder: str, a: str = "brobouzea", b: str = "tash", n: int = 10) -> DataFrame:
    """Rows where two tokens occur within n tokens of each other in one field."""
    return SE.search_near(_postings(spark, folder), a, b, n)


# ---- deletion -------------------------------------------------------------


def delete_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the requested rows; returns the surviving history."""
    store = shared_index(spark, folder)
    result = jobs.purge(store, PG.requested_ids(_requests(spark, folder)), "deleted")
    return result.store.clips()


def stale_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the requested rows; returns the tables this replaces, which still
    hold deleted content. They stay readable until their owner removes them."""
    store = shared_index(spark, folder)
    jobs.purge(store, PG.requested_ids(_requests(spark, folder)), "deleted")
    stores = [store, *[s for k, s in _SHARED.items() if k[2] == folder]]
    names = {"clips": "history", "postings": "postings", "blobs": "blobs", "grams": "grams", "gram_counts": "grams", "pairs": "pairs", "pair_words": "pairs"}
    found = {path: name for s in stores for table, name in names.items() for path in s.present(table)}
    found |= {f"{s.path('terms')}/{part}": "terms" for s in stores for part in fs.children(spark, s.path("terms"))}
    return spark.createDataFrame([(n, p) for p, n in found.items()], "table_name string, location string")


def deleted_count(spark: SparkSession, folder: str) -> DataFrame:
    """How many history rows the deletion requests remove."""
    history = _history(spark, folder)
    _, deleted = PG.split_history(history, PG.requested_ids(_requests(spark, folder)))
    return PG.deleted_count(deleted)


def blob_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the requested rows; returns the blobs the delete removed."""
    store = shared_index(spark, folder)
    result = jobs.purge(store, PG.requested_ids(_requests(spark, folder)), "cascaded")
    return result.removed_blobs


def delete_matching(
    spark: SparkSession, folder: str, q: str = DEFAULT_PURGE_QUERY, n: int = PURGE_LIMIT
) -> DataFrame:
    """Purge what a search finds from history, index and blob store.

    Every pre-purge index of the folder that this session built is removed
    afterwards, the shared one included, because it holds the purged words. The
    input history file is read-only and is left to its owner to replace."""
    store = indexed_store(spark, folder, "purge-search")
    hits = fs.materialize(search_store(store, q, n).select("id"))
    result = jobs.purge(store, hits, "purged")
    _drop_tables(store)
    for key in [k for k in _SHARED if k[2] == folder]:
        _drop_tables(_SHARED.pop(key))
    return result.deleted_ids


def wipe(spark: SparkSession, folder: str) -> DataFrame:
    """Empty history, index and blob store; returns the number of rows removed."""
    store = seeded_from(spark, folder, "wipe")
    _, count = jobs.wipe(store)
    return spark.createDataFrame([(count,)], "deleted bigint")


def _purged_and_grown(spark: SparkSession, folder: str) -> tuple[HistoryStore, DataFrame]:
    store = shared_index(spark, folder)
    purged = jobs.purge(store, PG.requested_ids(_requests(spark, folder)), "purged-ingest")
    return purged.store, jobs.ingest_parts(purged.store, _parts(spark, folder)).new_rows


def purge_then_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Apply deletion requests, then ingest offer_parts; returns new rows."""
    return _purged_and_grown(spark, folder)[1]


def secret_leftovers(spark: SparkSession, folder: str) -> DataFrame:
    """Apply deletion requests and ingest offer_parts; returns the history rows
    that still hold, or hold again, a text deleted as secret."""
    store, _ = _purged_and_grown(spark, folder)
    secrets = fs.materialize(LO.deleted_secrets(_history(spark, folder), _requests(spark, folder)))
    return LO.holders(store.clips(), secrets)


# ---- streaming --------------------------------------------------------------


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the offers stream until drained; returns the captures."""
    from cliplake.streaming import offers as ST

    base = fs.run_folder(spark, "stream-normalize")
    sink, ckpt = f"{base}/captures", f"{base}/_checkpoint"
    _drain(ST.start_normalize(spark, tables.in_folder(folder, "offers"), sink, ckpt, available_now=True))
    return ST.read_batches(spark, sink, _NORMALIZED)


def stream_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Match the offers stream against the logged queries until drained; returns
    which captures each query found."""
    from cliplake.streaming import offers as ST
    from cliplake.streaming import watch as WA

    base = fs.run_folder(spark, "stream-watch")
    queries = tables.search_queries(spark, tables.in_folder(folder, "search_queries"))
    sink, ckpt = f"{base}/matches", f"{base}/_checkpoint"
    _drain(WA.start_watch(spark, tables.in_folder(folder, "offers"), queries, sink, ckpt, available_now=True))
    return ST.read_batches(spark, sink, _MATCHES)


def stream_ingest_store(spark: SparkSession, folder: str) -> tuple[HistoryStore, int]:
    """Drain the offers stream into a store seeded with the folder's history.
    Returns the store and the largest id issued before the stream."""
    from cliplake.streaming import offers as ST

    store = growing_store(spark, folder, "stream")
    start = store.stats()["max_id"]
    ckpt = store.path("_checkpoint")
    store.made.add(ckpt)
    _drain(ST.start_ingest(store, tables.in_folder(folder, "offers"), ckpt, available_now=True))
    return store, start


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """New history rows stored by the offers stream."""
    store, start = stream_ingest_store(spark, folder)
    return store.clips().where(F.col("id") > start)


def stream_index(spark: SparkSession, folder: str) -> DataFrame:
    """Postings of the rows the offers stream stored, with their hashes."""
    store, start = stream_ingest_store(spark, folder)
    new = store.clips().where(F.col("id") > start).select("id", "hash")
    postings = store.postings().where(F.col("id") > start).join(new, "id")
    return postings.select("term", "id", "field", "tf", "positions", "doc_len", "hash")


def batch_search(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every logged search query; one row per (query, result row)."""
    from cliplake.plans.batch_search import batch_search as answer_all

    store = _substring_index(spark, folder)
    st = store.stats()
    grams = store.read("grams"), store.read("gram_counts")
    queries = tables.search_queries(spark, tables.in_folder(folder, "search_queries"))
    return answer_all(spark, store.clips(), store.postings(), st["n_docs"], st["n_tokens"], queries, grams, store.terms())
