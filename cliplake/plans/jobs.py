"""Jobs that maintain a history store: ingest, index upkeep, purge and wipe.

Write order within a job is blobs, rejects, clips, postings, stats. Each
append is anti-joined against its own target, and postings are derived from
history rows above the index watermark (``stats.indexed_id``) rather than
from the batch, so rerunning a job after a failure adds nothing twice and
fills any gap the failed run left.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliplake.operators import audit as AU
from cliplake.operators import edits as ED
from cliplake.operators import grams as GR
from cliplake.operators import index as IX
from cliplake.operators import ingest as IN
from cliplake.operators import merging as ME
from cliplake.operators import offers as OF
from cliplake.operators import pairs as PA
from cliplake.operators import purge as PG
from cliplake.operators import restore as RS
from cliplake.operators import retention as RT
from cliplake.operators import search as SE
from cliplake.operators.skew import BROADCAST_KEYS, anti_join_small
from cliplake.sources import imports
from cliplake.sources.fs import Scratch, materialize
from cliplake.sources.store import FEW_VALUES, HistoryStore, new_store

# Merged files hold about this many bytes.
FILE_BYTES = 128 << 20


def _replace(store: HistoryStore, table: str, rows: DataFrame) -> None:
    """Write a table anew, in place of all its rows, also those read from elsewhere."""
    store._mark(table)
    rows.write.mode("overwrite").parquet(store.path(table))
    store.seed.pop(table, None)


def rebuild_index(store: HistoryStore) -> dict[str, int]:
    """Replace the store's postings with an index of its whole history and
    write fresh statistics. Returns the statistics."""
    old = store.stats() or {}
    history = store.clips()
    _replace(store, "postings", IX.index_layout(IX.index_build(history)))
    st = IX.corpus_stats(history, store.postings())
    max_id = max(st["max_id"], old.get("max_id", 0))
    store.put_terms(IX.term_dictionary(store.postings()), whole=True)
    if store.present("grams"):
        _replace_grams(store)
    if store.present("pair_words"):
        _replace_pairs(store)
    store.put_stats(st["n_docs"], st["n_tokens"], max_id, st["max_id"])
    return store.stats()


def _replace_grams(store: HistoryStore) -> None:
    _replace(store, "grams", GR.gram_layout(GR.gram_build(store.clips())))
    _count_grams(store)


def _count_grams(store: HistoryStore) -> None:
    _replace(store, "gram_counts", GR.gram_counts(store.read("grams")).sortWithinPartitions("gram"))


def ensure_grams(store: HistoryStore) -> None:
    """Index the store for substring search, if it isn't yet. From then on,
    ingest, edits and purges keep that index up to date."""
    ensure_index(store)
    if not (store.present("grams") and store.present("gram_counts")):
        _replace_grams(store)


def _replace_pairs(store: HistoryStore) -> None:
    _replace(store, "pairs", IX.index_layout(PA.pair_build(store.clips(), store.read("pair_words"))))


def ensure_pairs(store: HistoryStore, share: float = PA.FREQUENT) -> None:
    """Index the store's word pairs for phrase search, if they aren't yet. From then
    on, ingest, edits and purges keep that index up to date."""
    st = ensure_index(store)
    if not store.present("pair_words"):
        store.write_new("pair_words", PA.frequent_words(term_dictionary(store), st["n_docs"], share))
    if not store.present("pairs"):
        _replace_pairs(store)


def _carry_pairs(store: HistoryStore, out: HistoryStore, pairs: DataFrame) -> None:
    """Give ``out`` the word pairs ``pairs`` and those frequent words of ``store``
    that its rows still hold."""
    out.write_new("pairs", IX.index_layout(pairs))
    out.write_new("pair_words", store.read("pair_words").join(term_dictionary(out).select("term"), "term", "left_semi"))


def phrase_rows(store: HistoryStore, toks: list[str], prefix: bool = False) -> DataFrame:
    """(id, field, occurrences) of a phrase, by the word pairs if the store has them."""
    pairs = None
    if store.present("pairs") and store.present("pair_words"):
        pairs = PA.pairs_for(store.read("pairs"), store.read("pair_words"), toks)
    return SE.search_phrase(store.postings(), toks, prefix, pairs)


def extend(store: HistoryStore, name: str) -> HistoryStore:
    """A new store that begins with the rows and the index of ``store``, read where
    they are. What it is given later goes to its own folder."""
    st = ensure_index(store)
    out = new_store(store.spark, name, {t: store.present(t) for t in ("clips", "blobs", "rejects", "postings")})
    out.put_terms(term_dictionary(store), whole=True)
    out.put_stats(**st)
    return out


def rows_that_may_hold(store: HistoryStore, pattern: str) -> DataFrame:
    """The history rows to test for a substring ``pattern``: with an index for
    substring search only those that may match, otherwise all."""
    history = store.clips()
    if not store.present("gram_counts"):
        return history
    ids = GR.may_match(store.read("grams"), store.read("gram_counts"), pattern, store.stats()["n_docs"])
    return history if ids is None else RS.rows_of(history, materialize(ids))


def ensure_index(store: HistoryStore) -> dict[str, int]:
    """The store's statistics, building the index first if it has none."""
    st = store.stats()
    return st if st is not None else rebuild_index(store)


def index_new_rows(store: HistoryStore) -> DataFrame:
    """Append postings of history rows above the index watermark and refresh
    the statistics. Returns the postings of those rows."""
    st = ensure_index(store)
    mark = st["indexed_id"]
    fresh = store.clips().where(F.col("id") > mark)
    postings = IX.index_build(fresh)
    # A cut-off run may have written some postings of a row, so they are matched one by one.
    posting = ["term", "id", "field"]
    written = store.postings().where(F.col("id") > mark).select(posting)
    store.append("postings", IX.index_layout(postings.join(written, posting, "left_anti")))
    if store.present("grams"):
        grams = GR.gram_build(fresh)
        # Counted first: a run cut off in between leaves counts too high, which only makes a gram look less rare.
        store.append("gram_counts", GR.gram_counts(grams))
        key = ["gram", "field", "id"]
        store.append("grams", GR.gram_layout(grams.join(store.read("grams").where(F.col("id") > mark), key, "left_anti")))
    if store.present("pairs"):
        pairs = PA.pair_build(fresh, store.read("pair_words"))
        written = store.read("pairs").where(F.col("id") > mark).select(posting)
        store.append("pairs", IX.index_layout(pairs.join(written, posting, "left_anti")))
    added = store.postings().where(F.col("id") > mark)
    known = store.terms() is not None
    store.put_terms(IX.term_dictionary(added if known else store.postings()), whole=not known)
    docs = fresh.agg(F.count(F.lit(1)), F.max("id")).first()
    toks = added.agg(F.sum("tf")).first()[0] or 0
    top = int(docs[1] or mark)
    store.put_stats(
        st["n_docs"] + int(docs[0]), st["n_tokens"] + int(toks), max(st["max_id"], top), max(mark, top)
    )
    return added


@dataclass
class IngestResult:
    """What an ingest stored: the new history rows (read back from the store)
    and the largest id issued before them."""

    new_rows: DataFrame
    start_id: int


def ingest_captures(
    store: HistoryStore,
    captures: DataFrame,
    rejects: DataFrame | None = None,
    identity: str = IN.COMPAT,
) -> IngestResult:
    """Store normalized captures: new blobs, quarantined rejects, new history
    rows numbered after the largest issued id, then their postings.

    ``captures`` (offer_id, ts, mime, text, metadata, url, blob) is staged
    once as Parquet in this run's scratch folder, so the blob and history
    steps read it instead of normalizing twice.
    """
    spark = store.spark
    st = ensure_index(store)
    scratch = store.scratch("staging")
    IN.fingerprint(captures, identity).write.parquet(scratch)
    staged = spark.read.parquet(scratch)

    store.append("blobs", IN.new_blobs(staged, store.blobs()))
    if rejects is not None:
        batch = materialize(rejects)
        fresh = anti_join_small(batch, store.rejects().select("offer_id"), ["offer_id"], batch.count())
        store.append("rejects", fresh)

    history = store.clips()
    start = IN.next_id(history, st["max_id"])
    stored = lambda hashes: store.clips_with("hash", hashes)
    numbered = IN.assign_ids(IN.insert_if_absent(staged, history, identity, stored, FEW_VALUES), start)
    store.append("clips", IN.as_history_rows(numbered).sortWithinPartitions("id"))
    index_new_rows(store)
    store.drop_own(scratch)
    return IngestResult(store.clips().where(F.col("id") > start), start)


def ingest_parts(store: HistoryStore, parts: DataFrame, identity: str = IN.COMPAT) -> IngestResult:
    """Batch ingest of long-form parts (offer_id, ts, mime, payload)."""
    return ingest_captures(store, OF.normalize_parts(parts), OF.offer_reject(parts), identity)


def restore_payloads(store: HistoryStore, ids: list[int]) -> DataFrame:
    """The original payloads of a few history rows. Files without one of the rows
    or of their images are skipped."""
    return RS.payload_restore(store.clips_with("id", ids), store.blobs())


@dataclass
class PurgeResult:
    """A purge's outcome: the new store, the number and ids of deleted rows,
    and the blobs removed because no surviving row used them."""

    store: HistoryStore
    deleted: int
    deleted_ids: DataFrame
    removed_blobs: DataFrame


def purge(store: HistoryStore, ids: DataFrame, name: str = "purged") -> PurgeResult:
    """Delete history rows by id into a new store: survivors, postings without
    the deleted rows, blobs no survivor needs, and updated statistics (max_id
    kept, so ids are never reused). The input store is left unchanged."""
    spark = store.spark
    st = ensure_index(store)
    history = store.clips()
    _, deleted = PG.split_history(history, ids)
    gone = materialize(deleted.select("id", "blob_hash"))
    n_gone = gone.count()
    # Counted ids are broadcast, so history and postings stay where and in the order they are.
    gone_ids = F.broadcast(gone.select("id")) if n_gone <= BROADCAST_KEYS else gone.select("id")
    survivors = history.join(gone_ids, "id", "left_anti")
    out = new_store(spark, name)
    if out.root == store.root:
        raise ValueError("a purge must write to a new location")
    out.write_new("clips", survivors.sortWithinPartitions("id"))
    removed = materialize(PG.blob_cascade(gone, survivors, store.blobs()))
    out.write_new("blobs", PG.surviving_blobs(store.blobs(), removed))
    old_postings = store.postings()
    out.write_new("postings", IX.index_delete(old_postings, gone_ids))
    if store.present("grams"):
        out.write_new("grams", store.read("grams").join(gone_ids, "id", "left_anti"))
        _count_grams(out)
    removed_postings = old_postings.join(gone_ids, "id", "left_semi")
    out.put_terms(IX.without_terms(term_dictionary(store), removed_postings), whole=True)
    toks = removed_postings.agg(F.sum("tf")).first()[0] or 0
    out.put_stats(st["n_docs"] - n_gone, st["n_tokens"] - int(toks), st["max_id"], st["indexed_id"])
    if store.present("pairs"):
        _carry_pairs(store, out, IX.index_delete(store.read("pairs"), gone_ids))
    out.write_new("rejects", store.rejects())
    return PurgeResult(out, n_gone, gone.select("id"), removed)


def trim(store: HistoryStore, budget: int | None = None, name: str = "trimmed") -> tuple[HistoryStore, DataFrame]:
    """Drop the oldest rows until the others take at most ``budget`` bytes (by
    default half of what all take), with their postings and images, into a new
    store. Returns it and its rows' sizes (id, time, bytes, total)."""
    sizes = materialize(RT.totals(store.clips(), store.blobs()))
    if budget is None:
        budget = int(sizes.agg(F.sum("bytes")).first()[0] or 0) // 2
    fits = F.col("total") <= F.lit(budget)
    return purge(store, sizes.where(~fits).select("id"), name).store, sizes.where(fits)


def merge(store: HistoryStore, older: DataFrame, older_blobs: DataFrame, name: str = "merged") -> HistoryStore:
    """A new store with an older history merged into ``store``. Rows in use keep
    their ids, contents keep their first capture time, and ``old_ids`` tells which
    rows of the older history each one stands for. Images and postings in use
    are read where they are; only what is new is written and indexed."""
    st = ensure_index(store)
    history = store.clips()
    kept, added = ME.merged_rows(history, older, IN.next_id(history, st["max_id"]))
    in_use = ("blobs", "rejects", "postings", "grams", "gram_counts", "pairs", "pair_words")
    out = new_store(store.spark, name, {t: found for t in in_use if (found := store.present(t))})
    rows = kept.unionByName(added)
    out.write_new("clips", rows.sortWithinPartitions("id"))
    out.write_new("old_ids", rows)
    fresh = older_blobs.join(store.blobs().select("blob_hash"), "blob_hash", "left_anti")
    out.append("blobs", fresh.groupBy("blob_hash").agg(F.first("content").alias("content")))
    out.put_terms(term_dictionary(store), whole=True)
    out.put_stats(**st)
    index_new_rows(out)
    return out


def wipe(store: HistoryStore, name: str = "wiped") -> tuple[HistoryStore, int]:
    """An empty store with the same schemas; statistics keep the largest id
    issued. Returns the new store and the number of rows the wipe removed."""
    count, top = store.clips().agg(F.count(F.lit(1)), F.max("id")).first()
    top = max(top or 0, (store.stats() or {}).get("max_id", 0))
    out = new_store(store.spark, name)
    for table in ("clips", "blobs", "postings", "rejects"):
        out.write_empty(table)
    out.put_terms(IX.term_dictionary(out.postings()), whole=True)
    out.put_stats(0, 0, top, top)
    return out, count


def apply_edits(store: HistoryStore, edits: DataFrame, name: str = "edited") -> HistoryStore:
    """A new store with ``edits`` (edit_id, edited_at, clip_id, text, metadata,
    url) applied: the edited history, postings in which only edited rows are
    indexed again, and fresh statistics. Blobs are read where they are; the
    input store is left unchanged."""
    st = ensure_index(store)
    # Written first: its size is then known, so joins broadcast it only while it is small.
    values = Scratch(store.spark, "edits").write(ED.last_values(edits), "values")
    out = new_store(store.spark, name, {t: store.present(t) for t in ("blobs", "rejects")})
    out.write_new("clips", ED.apply_values(store.clips(), values).sortWithinPartitions("id"))
    changed = out.clips().join(values.select("id"), "id", "left_semi")
    out.write_new("postings", IX.index_layout(IX.index_update(store.postings(), changed)))
    if store.present("grams"):
        kept = store.read("grams").join(changed.select("id"), "id", "left_anti")
        out.write_new("grams", GR.gram_layout(kept.unionByName(GR.gram_build(changed))))
        _count_grams(out)
    out.put_terms(IX.term_dictionary(out.postings()), whole=True)
    new = IX.corpus_stats(out.clips(), out.postings())
    out.put_stats(new["n_docs"], new["n_tokens"], max(st["max_id"], new["max_id"]), st["indexed_id"])
    if store.present("pairs"):
        kept = IX.index_delete(store.read("pairs"), changed)
        _carry_pairs(store, out, kept.unionByName(PA.pair_build(changed, store.read("pair_words"))))
    return out


def term_dictionary(store: HistoryStore) -> DataFrame:
    """The distinct terms of a store's index with their document counts. They
    are kept beside the postings and follow every change of them."""
    ensure_index(store)
    terms = store.terms()
    return IX.term_dictionary(store.postings()) if terms is None else terms


def audit(store: HistoryStore) -> DataFrame:
    """Faults (fault, item) of a store. With an index, ``postings`` names rows
    whose postings differ from their content and ``statistics`` wrong counts."""
    history, st = store.clips(), store.stats()
    faults = AU.content_faults(history, store.blobs())
    if st is None:
        return faults
    true = IX.corpus_stats(history, store.postings())
    wrong = [("statistics", k) for k in ("n_docs", "n_tokens") if st[k] != true[k]]
    wrong += [("statistics", "max_id")] if st["max_id"] < true["max_id"] else []
    return faults.unionByName(AU.index_faults(store.postings(), IX.index_build(history))).unionByName(
        store.spark.createDataFrame(wrong, "fault string, item string")
    )


def import_lines(store: HistoryStore, lines: DataFrame) -> None:
    """Add exported history rows (``line``, JSON) to a store and index it. Rows
    whose id is stored already add nothing; other lines are set aside."""
    rows, bad = imports.read_lines(lines)
    store.append("clips", rows.join(store.clips().select("id"), "id", "left_anti"))
    store.append("bad_lines", bad.join(store.read("bad_lines"), "line", "left_anti"))
    rebuild_index(store)


def compact(store: HistoryStore, name: str = "compacted") -> HistoryStore:
    """A new store with the same rows in fewer, larger files: history in id
    order, blobs by hash, postings by term, so searches skip most files. The
    input store is left whole and in use until readers move on."""
    st = ensure_index(store)
    out = new_store(store.spark, name, {"rejects": store.present("rejects")})
    orders = {"clips": ["id"], "blobs": ["blob_hash"], "postings": ["term", "id", "field"]}
    if store.present("grams"):
        orders |= {"grams": ["gram", "field", "id"], "gram_counts": ["gram"]}
    for table, order in orders.items():
        sizes = store.files(table)
        files = max(1, min(len(sizes), -(-sum(sizes) // FILE_BYTES)))
        out.write_new(table, store.read(table).repartitionByRange(files, *order).sortWithinPartitions(*order))
    out.put_terms(term_dictionary(store), whole=True)
    out.put_stats(**st)
    if store.present("pairs"):
        ensure_pairs(out)
    return out
