"""Live offers to stored, searchable history rows.

Offers (offer_id, ts, parts map) are read as a file stream in arrival order.
Each micro-batch runs the batch jobs unchanged inside ``foreachBatch``:
normalize, quarantine rejects, store new blobs, deduplicate against the whole
stored history (not against streaming state, which would never forget deleted
content and grows without bound), number new rows after the largest issued
id, and index them before the batch commits.

A micro-batch may be replayed after a failure; every append is anti-joined
against its target and postings follow the index watermark, so a replay adds
nothing twice. Errors propagate and fail the batch, so no row is dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cliplake import schema as S
from cliplake.functions import mime as M
from cliplake.operators import offers as OF
from cliplake.plans import jobs
from cliplake.sources import fs, tables
from cliplake.sources.store import HistoryStore


# A trigger takes files of about this size together, unless a number of files is asked for.
BYTES_PER_TRIGGER = 1 << 30
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_offers(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Offers as a stream from a folder (or a single Parquet file), oldest file first."""
    src = fs.single_file_glob(path) if fs.is_file(spark, path) else path
    reader = spark.readStream.schema(S.OFFERS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    return reader.parquet(src)


def rejected_offers(offers: DataFrame) -> DataFrame:
    """Offers (empty maps included) without a primary or URL format, with
    their offered formats sorted by code point."""
    usable = F.array(*[F.lit(m) for m in M.PRIMARY_MIMES + M.URL_MIMES])
    mimes = F.array_sort(F.coalesce(F.map_keys("parts"), F.array().cast("array<string>")))
    return offers.select("offer_id", "ts", mimes.alias("mimes")).where(~F.arrays_overlap("mimes", usable))


def once_per_offer(batch: DataFrame) -> DataFrame:
    """One row per offer_id within a micro-batch (repeat deliveries are copies)."""
    return batch.dropDuplicates(["offer_id"])


def ingest_batch(store: HistoryStore, batch: DataFrame) -> None:
    """Store one micro-batch of offers into the history store."""
    offers = once_per_offer(batch)
    jobs.ingest_captures(store, OF.normalize(offers), rejected_offers(offers))


def start_ingest(
    store: HistoryStore,
    source: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream. ``checkpoint`` keeps the stream's progress;
    restarting with the same checkpoint and store resumes without loss or
    duplicates."""
    stream = read_offers(store.spark, source, files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, epoch: ingest_batch(store, df)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def write_batch(rows: DataFrame, sink: str, epoch: int) -> None:
    """Write a micro-batch's rows to a folder of its own in ``sink``. A batch that
    is repeated after a failure writes the same folder again."""
    rows.write.mode("overwrite").parquet(f"{sink}/batch={epoch}")


def read_batches(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """All rows that ``write_batch`` wrote to ``sink``."""
    return tables.read(spark, [f"{sink}/{name}" for name in fs.children(spark, sink)], schema)


def start_once_per_offer(
    spark: SparkSession,
    source: str,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start a stream that hands each offer to ``write`` once, however often it is
    delivered. The ids seen so far are streaming state, kept on disk by RocksDB
    and in ``checkpoint``, so a trigger's cost doesn't grow with the output."""
    offers = read_offers(spark, source, files_per_trigger).dropDuplicates(["offer_id"])
    writer = offers.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, _ROCKSDB)  # a query keeps the settings it starts with
    try:
        return writer.start()
    finally:
        spark.conf.unset(_STATE_STORE) if before is None else spark.conf.set(_STATE_STORE, before)


def start_normalize(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start a stream that writes normalized captures of arriving offers to ``sink``."""
    write = lambda batch, epoch: write_batch(OF.normalize(batch), sink, epoch)
    return start_once_per_offer(spark, source, write, checkpoint, files_per_trigger, available_now)
