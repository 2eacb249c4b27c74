"""Deterministic sharded WARC archives of web pages.

Pages are sorted by id into shards of about equal size. A task writes its
shards as files that roll at a compressed size, each under a temporary name
until it is complete. A manifest, written last by Spark, lists the files that
belong to the archive; readers open no others, so files of failed or repeated
tasks do no harm. The same pages always give the same files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliplake.operators.skew import join_lookup
from cliplake.sources import fs

SHARD_BYTES = 32 << 20
FILE_BYTES = 32 << 20
BUCKETS = 4096
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, bytes long"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record_id(page_id: int | None, serial: int = 0) -> str:
    """A record's URN: a version 8 UUID that holds the page's id, or for a page
    without one its ``serial`` number."""
    value = serial if page_id is None else (1 << 70) | (page_id % 2**64)
    high, low = value >> 62, value & (2**62 - 1)
    return f"<urn:uuid:{uuid.UUID(int=(high >> 12) << 80 | 8 << 76 | (high & 0xFFF) << 64 | 2 << 62 | low)}>"


def page_of(urn: str) -> int | None:
    value = uuid.UUID(urn[10:-1]).int
    value = ((value >> 80) << 12 | (value >> 64) & 0xFFF) << 62 | value & (2**62 - 1)
    page_id = value % 2**64
    return None if not value >> 70 else page_id - (page_id >> 63 << 64)


def _record(page: dict, notes: dict[tuple, int], serial: int, date: str) -> bytes:
    """One record with headers and digests made anew from the page. ``notes``
    holds the page that a page id and payload digest refer to, if any."""
    payload = page["payload"].encode()
    refers_to = notes.get((page["page_id"], hashlib.sha1(payload).digest()))
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    digest = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    url = " ".join((page["url"] or "about:blank").split()).replace(" ", "%20")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {record_id(page['page_id'], serial)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: {digest(payload)}",
        f"WARC-Block-Digest: {digest(block)}",
        *([f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {IDENTICAL}"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Roller:
    """Writes the records of a shard to files of bounded compressed size."""

    def __init__(self, root: str, shard: int, most: int):
        self.store, self.folder = arrow_fs.FileSystem.from_uri(root)
        self.shard, self.most, self.count, self.file = shard, most, 0, None

    def add(self, record: bytes) -> Iterator[dict]:
        if self.file is None:
            self.name = f"shard-{self.shard:06d}-{self.count:04d}.warc.gz"
            self.temporary = f"{self.folder}/{self.name}.{uuid.uuid4().hex}.tmp"
            self.file, self.records, self.size = self.store.open_output_stream(self.temporary), 0, 0
        member = gzip.compress(record, 6, mtime=0)
        self.file.write(member)
        self.records, self.size = self.records + 1, self.size + len(member)
        if self.size >= self.most:
            yield from self.close()

    def close(self) -> Iterator[dict]:
        if self.file is not None:
            self.file.close()
            self.store.move(self.temporary, f"{self.folder}/{self.name}")
            self.file, self.count = None, self.count + 1
            yield {"file": self.name, "records": self.records, "bytes": self.size}


def _shard_starts(sizes: DataFrame, shard_bytes: int) -> list[int]:
    """The first page id of every shard but the first, for ``sizes`` (``page_id``,
    ``size``). Ids are counted in ranges; a range too large for a shard is
    counted again in finer ones, so outlying ids don't matter."""
    low, high, total = sizes.agg(F.min("page_id"), F.max("page_id"), F.sum("size")).first()
    if low is None:
        return []
    most = max(shard_bytes, total // BUCKETS)

    def ranges(low: int, high: int) -> Iterator[tuple[int, int]]:
        width = (high - low) // BUCKETS + 1
        bucket = F.expr(f"(cast(page_id as decimal(20, 0)) - ({low})) div {width}").alias("bucket")
        held = sizes.where(F.col("page_id").between(low, high)).groupBy(bucket).agg(F.sum("size")).collect()
        for number, size in sorted(map(tuple, held)):
            first = low + number * width
            if size > most and width > 1:
                yield from ranges(first, min(high, first + width - 1))
            else:
                yield first, size

    starts, filled = [], 0
    for first, size in ranges(low, high):
        if filled and filled + size > shard_bytes:
            starts.append(first)
            filled = 0
        filled += size
    return starts


def _revisits(keys: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) of pages whose payload a page with a smaller
    id has too. Only ids and digests are shuffled, and a payload that many
    pages have does not meet in one task."""
    first = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    first = first.where("refers_to < last").drop("last")
    return join_lookup(keys, first, "digest", "inner").where("refers_to < page_id").select("page_id", "digest", "refers_to").distinct()


def write_archive(
    pages: DataFrame,
    root: str,
    date: str = "2026-01-01T00:00:00Z",
    shard_bytes: int = SHARD_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``payload`` of ``pages`` as WARC files
    under ``root``, a new folder that all executors reach, and return the manifest.

    Of pages with equal payloads, the one with the smallest id is stored and
    the others refer to it (rows that share that id are all stored). A NULL
    payload is empty. Pages without an id are stored whole, spread over all
    shards. Very long pages and repeated rows are records like any other; no
    pages make an archive without files. Other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("payload", F.lit("")).alias("payload"))
    scratch = fs.Scratch(pages.sparkSession, "warc-keys")
    keys = pages.select("page_id", F.unhex(F.sha1("payload")).alias("digest"), (F.octet_length("payload") + 500).cast("long").alias("size"))
    keys = scratch.write(keys.where("page_id IS NOT NULL"), "keys")
    starts = _shard_starts(keys, shard_bytes)
    revisits = scratch.write(_revisits(keys.drop("size")), "revisits")
    before = F.size(F.filter(F.array(*map(F.lit, starts)).cast("array<long>"), lambda start: start <= F.col("page_id")))
    anywhere = F.pmod(F.xxhash64("payload", "url"), F.lit(len(starts) + 1)).cast("int")
    # What a page refers to travels to its shard as a row of its own, so payloads are shuffled once.
    notes = revisits.select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("payload"), "digest", "refers_to")
    both = notes.unionByName(pages, allowMissingColumns=True)
    sharded = (
        both.withColumn("shard", F.when(F.col("page_id").isNull(), anywhere).otherwise(before))
        .repartitionById(len(starts) + 1, F.col("shard"))
        .sortWithinPartitions("shard", "page_id", F.col("refers_to").desc_nulls_last(), "url", "payload")
    )
    store, folder = arrow_fs.FileSystem.from_uri(root)
    store.create_dir(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller, notes, unnamed, schema = None, {}, 0, pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])
        for batch in batches:
            for row in range(batch.num_rows):
                page = {name: batch.column(i)[row].as_py() for i, name in enumerate(batch.schema.names)}
                if roller is None or roller.shard != page["shard"]:
                    if roller and (done := list(roller.close())):
                        yield pa.RecordBatch.from_pylist(done, schema)
                    roller = _Roller(root, page["shard"], file_bytes)
                if page["refers_to"] is not None:
                    notes = {key: to for key, to in notes.items() if key[0] == page["page_id"]}
                    notes[page["page_id"], page["digest"]] = page["refers_to"]
                    continue
                unnamed += page["page_id"] is None
                serial = page["shard"] << 40 | unnamed
                if done := list(roller.add(_record(page, notes, serial, date))):
                    yield pa.RecordBatch.from_pylist(done, schema)
        if roller and (done := list(roller.close())):
            yield pa.RecordBatch.from_pylist(done, schema)

    sharded.mapInArrow(write, MANIFEST).write.parquet(f"{root}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{root}/manifest")


def _headers(stream, end: bytes = b"\r\n") -> dict[str, str]:
    out = {}
    while (line := stream.readline()) not in (end, b""):
        name, _, value = line.decode().partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def _records(stream) -> Iterator[dict]:
    """Records of one archive file; a payload that does not match its digest fails."""
    while stream.readline():  # the version line; nothing at the end of the file
        head = _headers(stream)
        left = int(head["content-length"])
        stream.readline()  # the HTTP status line
        http = _headers(stream)
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        size = int(http["content-length"])
        if head["warc-type"] == "response":
            payload = stream.read(size)
            if len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest or size > left:
                raise ValueError(f"damaged record {head['warc-record-id']}")
        stream.read(4)
        yield {
            "page_id": page_of(head["warc-record-id"]),
            "url": head["warc-target-uri"],
            "payload_bytes": size,
            "payload_digest": digest,
            "record_type": head["warc-type"],
            "refers_to": page_of(head["warc-refers-to"]) if "warc-refers-to" in head else None,
        }


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The records of the files that the manifest under ``root`` lists."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{root}/manifest")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = arrow_fs.FileSystem.from_uri(root)
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64())
        schema = pa.schema(list(zip((part.split()[0] for part in RECORDS.split(", ")), kinds)))
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows = []
                with store.open_input_stream(f"{folder}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for record in _records(stream):
                        rows.append(record)
                        if len(rows) == 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = manifest.select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(read, RECORDS)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every web page, then list the records read back from the files."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", F.col("html").alias("payload"))
    root = fs.run_folder(spark, "warc")
    write_archive(pages, root)
    return read_archive(spark, root).drop("url")
