"""History rows from JSON Lines as the desktop tool exports them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CLIP = (
    "id long, time string, hash decimal(20,0), text string, mime string, metadata string, "
    "url string, blob_path string, blob_hash decimal(20,0), _broken string"
)
_TIME = r"^\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(\.\d{1,9})?([Zz]|[+-]\d\d:\d\d)\z"


def _hex(number: Column) -> Column:
    return F.lower(F.conv(number.cast("string"), 10, 16))


def _is_hash(number: Column) -> Column:
    return number.between(F.lit(0).cast("decimal(20,0)"), F.lit(str(2**64 - 1)).cast("decimal(20,0)"))


def read_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(history rows, lines set aside) of ``lines`` (``line``).

    A line counts if it is a JSON object with an id, an RFC 3339 time and an
    unsigned 64-bit hash. Times are cut to microseconds, and blob paths to their
    last two parts. Other missing keys read as '', a missing blob hash as '0'.
    """
    options = {"columnNameOfCorruptRecord": "_broken"}
    read = lines.select("line", F.from_json("line", _CLIP, options).alias("c")).select("line", "c.*")
    micros = F.regexp_replace(F.upper("time"), r"(\.\d{6})\d+", "$1").try_cast("timestamp")
    read = read.withColumn("time", F.when(F.col("time").rlike(_TIME), micros))
    blob = F.coalesce("blob_hash", F.lit(0).cast("decimal(20,0)"))
    valid = F.col("_broken").isNull() & F.col("id").isNotNull() & F.col("time").isNotNull() & _is_hash(F.col("hash")) & _is_hash(blob)
    valid = F.coalesce(valid, F.lit(False))
    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    rows = read.where(valid).select(
        "id",
        "time",
        _hex(F.col("hash")).alias("hash"),
        *[text(c) for c in ("text", "mime", "metadata", "url")],
        F.substring_index(F.coalesce("blob_path", F.lit("")), "/", -2).alias("blob_path"),
        _hex(blob).alias("blob_hash"),
    )
    return rows.distinct(), read.where(~valid).select("line").distinct()
