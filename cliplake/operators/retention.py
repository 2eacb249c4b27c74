"""Which history rows fit into a size budget, newest first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliplake.operators.ordering import running_total
from cliplake.schema import FIELDS


def row_bytes(history: DataFrame, blobs: DataFrame) -> DataFrame:
    """(id, time, bytes): the bytes of each row's fields. An image counts once,
    for the newest row that shows it."""
    shown = history.where("blob_hash IS NOT NULL AND blob_hash <> '0'")
    newest = shown.groupBy("blob_hash").agg(F.max(F.struct("time", "id")).alias("row"))
    sizes = blobs.groupBy("blob_hash").agg(F.max(F.octet_length("content")).alias("image"))
    images = newest.join(sizes, "blob_hash").groupBy("row.id").agg(F.sum("image").alias("image"))
    text = sum((F.coalesce(F.octet_length(f), F.lit(0)).cast("long") for f in FIELDS), F.lit(0).cast("long"))
    rows = history.select("id", "time", text.alias("text_bytes")).join(images, "id", "left")
    return rows.select("id", "time", (F.col("text_bytes") + F.coalesce("image", F.lit(0))).alias("bytes"))


def totals(history: DataFrame, blobs: DataFrame) -> DataFrame:
    """``row_bytes`` with ``total``: the bytes of a row and all newer ones."""
    newest_first = [F.col("time").desc(), F.col("id").desc()]
    return running_total(row_bytes(history, blobs), newest_first, "bytes", "total")
