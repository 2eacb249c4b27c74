"""Streaming ingest: file-by-file triggers, restart and replay."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cliplake.operators import index as IX
from cliplake.operators import ingest as IN
from cliplake.operators import offers as OF
from cliplake.operators import search as SE
from cliplake.streaming import offers as ST
from cliplake.streaming import watch as WA
from cliplake.sources.store import new_store

CONTENT = ["hash", "text", "mime", "metadata", "url", "blob_hash"]


def split_offers(src: str, pieces: int):
    """The offers table cut into pieces in arrival order (test input)."""
    table = pq.read_table(src)
    step = (table.num_rows + pieces - 1) // pieces
    return [table.slice(k * step, step) for k in range(pieces)]


def arrive(folder: str, pieces, start: int) -> None:
    for k, piece in enumerate(pieces, start=start):
        pq.write_table(piece, os.path.join(folder, f"offers-{k:03d}.parquet"))


def drain(query):
    query.awaitTermination()
    assert query.exception() is None


def test_stream_with_restart_equals_one_batch(spark, data_dir):
    src = f"{data_dir}/sf0.01/offers.parquet"
    pieces = split_offers(src, 4)
    incoming = tempfile.mkdtemp(prefix="offers-in-")
    store = new_store(spark, "t-stream")
    ckpt = store.path("_checkpoint")
    arrive(incoming, pieces[:2], 0)
    drain(ST.start_ingest(store, incoming, ckpt, files_per_trigger=1, available_now=True))
    first = store.clips().count()
    arrive(incoming, pieces[2:], 2)
    drain(ST.start_ingest(store, incoming, ckpt, files_per_trigger=1, available_now=True))
    drain(ST.start_ingest(store, incoming, ckpt, files_per_trigger=1, available_now=True))
    streamed = store.clips()
    n = streamed.count()
    assert 0 < first < n

    offers = spark.read.parquet(src)
    batch = IN.fingerprint(OF.normalize(ST.once_per_offer(offers)))
    expected = IN.first_per_hash(batch, CONTENT[1:])
    assert streamed.select(*CONTENT).exceptAll(expected.select(*CONTENT)).count() == 0
    assert expected.select(*CONTENT).exceptAll(streamed.select(*CONTENT)).count() == 0
    ids = sorted(r.id for r in streamed.select("id").collect())
    assert ids == list(range(1, n + 1))
    indexed = store.postings().select("id").distinct().count()
    assert store.stats()["indexed_id"] == n and indexed <= n
    rejects = store.rejects().count()
    assert rejects == ST.rejected_offers(ST.once_per_offer(offers)).count()


def test_stream_normalize_once_per_offer(spark, data_dir):
    src = f"{data_dir}/sf0.01/offers.parquet"
    base = tempfile.mkdtemp(prefix="norm-")
    drain(ST.start_normalize(spark, src, f"{base}/out", f"{base}/ckpt", available_now=True))
    out = spark.read.parquet(f"{base}/out")
    assert out.count() == out.select("offer_id").distinct().count()
    expected = OF.normalize(ST.once_per_offer(spark.read.parquet(src)))
    assert out.select("offer_id").exceptAll(expected.select("offer_id")).count() == 0
    assert expected.select("offer_id").exceptAll(out.select("offer_id")).count() == 0
    assert out.where(F.col("mime").isNull()).count() == 0


def test_watched_captures_equal_a_search_for_all_words(spark, data_dir):
    """Offers arrive in pieces, some again after a restart."""
    folder = f"{data_dir}/sf0.001"
    pieces = split_offers(f"{folder}/offers.parquet", 3)
    base, incoming = tempfile.mkdtemp(prefix="watch-"), tempfile.mkdtemp(prefix="offers-in-")
    queries = spark.read.parquet(f"{folder}/search_queries.parquet")
    for k, arriving in enumerate([pieces[:2], [pieces[0], pieces[2]]]):
        arrive(incoming, arriving, 2 * k)
        drain(WA.start_watch(spark, incoming, queries, f"{base}/out", f"{base}/ckpt", files_per_trigger=1, available_now=True))
    got = sorted((r.query_id, r.offer_id) for r in spark.read.parquet(f"{base}/out").collect())

    captures = OF.normalize(ST.once_per_offer(spark.read.parquet(f"{folder}/offers.parquet")))
    postings = IX.index_build(captures.withColumnRenamed("offer_id", "id")).persist()
    expected = []
    for q in queries.collect():
        words = [toks for toks in SE.fold_words(spark, SE.split_words(q.query)) if toks] if q.query else []
        if words:
            expected += [(q.query_id, r.id) for r in SE.search_all_terms(postings, SE.query_phrases(words)).collect()]
    assert got and got == sorted(expected)
