"""Readers for the engine's tables under their fixed schemas.

Missing tables read as empty DataFrames with the right columns, and missing
columns read as their defaults, so older files stay readable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cliplake import schema as S
from cliplake.sources import fs


def read(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Read Parquet under ``schema``; paths without data are skipped."""
    if isinstance(paths, str):
        paths = [paths]
    present = [p for p in paths if fs.has_parquet(spark, p)]
    if not present:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*present)


def clean_history(df: DataFrame) -> DataFrame:
    """History rows with defaults filled: NULL hash, text, mime,
    metadata, url and blob_path read as '', NULL blob_hash reads as '0'."""
    empty = F.lit("")
    return df.select(
        F.col("id").cast("long").alias("id"),
        F.col("time"),
        F.coalesce("hash", empty).alias("hash"),
        F.coalesce("text", empty).alias("text"),
        F.coalesce("mime", empty).alias("mime"),
        F.coalesce("metadata", empty).alias("metadata"),
        F.coalesce("url", empty).alias("url"),
        F.coalesce("blob_path", empty).alias("blob_path"),
        F.coalesce("blob_hash", F.lit("0")).alias("blob_hash"),
    )


def history_scan(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The stored history under its fixed schema, with defaults filled."""
    return clean_history(read(spark, paths, S.CLIPS))


def history_with(spark: SparkSession, paths: str | Sequence[str], column: str, values: Sequence) -> DataFrame:
    """The history rows whose ``column`` is one of a few ``values``. Defaults are
    filled after the filter, so it reaches the Parquet scan."""
    rows = read(spark, paths, S.CLIPS)
    wanted = F.col(column).isin(list(values))
    # A missing value reads as the empty string.
    return clean_history(rows.where(wanted | F.col(column).isNull() if "" in values else wanted))


def offer_parts(spark: SparkSession, path: str) -> DataFrame:
    return read(spark, path, S.OFFER_PARTS)


def offers(spark: SparkSession, path: str) -> DataFrame:
    return read(spark, path, S.OFFERS)


def blobs(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return read(spark, paths, S.BLOBS)


def delete_requests(spark: SparkSession, path: str) -> DataFrame:
    return read(spark, path, S.DELETE_REQUESTS)


def clip_edits(spark: SparkSession, path: str) -> DataFrame:
    return read(spark, path, S.CLIP_EDITS)


def search_queries(spark: SparkSession, path: str) -> DataFrame:
    return read(spark, path, S.SEARCH_QUERIES)


def in_folder(folder: str, table: str) -> str:
    """Path of ``table`` in a folder of ``<table>.parquet`` files."""
    return f"{folder.rstrip('/')}/{table}.parquet"
