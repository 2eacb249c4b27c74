"""Fixed schemas of the engine's tables and the constants shared across jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Captures as long-form parts: one row per offered format.
OFFER_PARTS = T.StructType(
    [
        T.StructField("offer_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("mime", T.StringType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

# Whole captures: one row per offer, format -> bytes (NULL value = failed read).
OFFERS = T.StructType(
    [
        T.StructField("offer_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("parts", T.MapType(T.StringType(), T.BinaryType())),
    ]
)

# The stored history, one row per distinct content.
CLIPS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("hash", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("mime", T.StringType()),
        T.StructField("metadata", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("blob_path", T.StringType()),
        T.StructField("blob_hash", T.StringType()),
    ]
)
CLIP_COLUMNS = [f.name for f in CLIPS.fields]

# Image bytes stored once per content hash.
BLOBS = T.StructType(
    [
        T.StructField("blob_hash", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Positional inverted index: one row per (term, id, field).
POSTINGS = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("field", T.StringType()),
        T.StructField("tf", T.IntegerType()),
        T.StructField("positions", T.ArrayType(T.IntegerType())),
        T.StructField("doc_len", T.IntegerType()),
    ]
)
POSTING_COLUMNS = [f.name for f in POSTINGS.fields]

# One-row corpus statistics. max_id is the largest id ever issued, so ids are
# never reused after a delete or wipe; indexed_id is the largest id whose
# postings are in the index.
STATS = T.StructType(
    [
        T.StructField("n_docs", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("max_id", T.LongType()),
        T.StructField("indexed_id", T.LongType()),
    ]
)

# Offers set aside because they carry no usable format.
REJECTS = T.StructType(
    [
        T.StructField("offer_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("mimes", T.ArrayType(T.StringType())),
    ]
)

DELETE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("clip_id", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Edits of history rows made outside ingest; a NULL text, metadata or url keeps the stored one.
CLIP_EDITS = T.StructType(
    [
        T.StructField("edit_id", T.LongType()),
        T.StructField("edited_at", T.TimestampType()),
        T.StructField("clip_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("metadata", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

# Index terms with the number of rows that hold them, in any field and in each.
TERMS = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("docs", T.LongType()),
        T.StructField("text_docs", T.LongType()),
        T.StructField("metadata_docs", T.LongType()),
        T.StructField("url_docs", T.LongType()),
    ]
)

# Which fields of which rows hold a string of three characters, and how many do.
GRAMS = T.StructType(
    [T.StructField("gram", T.StringType()), T.StructField("field", T.StringType()), T.StructField("id", T.LongType())]
)
GRAM_COUNTS = T.StructType([T.StructField("gram", T.StringType()), T.StructField("n", T.LongType())])

SEARCH_QUERIES = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("query", T.StringType()),
        T.StructField("max_rows", T.IntegerType()),
    ]
)

# Indexed fields, in the order positions and document lengths are counted.
FIELDS = ("text", "metadata", "url")

# Result limit when none is given.
DEFAULT_LIMIT = 40
