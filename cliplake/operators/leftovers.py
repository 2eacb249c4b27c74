"""Deleted secrets that other history rows still hold.

A secret may have been copied in another format, inside a longer text, or again
after its deletion. White space is no difference: both sides are compared with
every run of it as one space.

Scale notes: testing every row for every secret would pair them all. Each secret
is instead looked up by an anchor, the eight characters of it that the fewest
other secrets share (a shorter secret is its own anchor). So secrets that begin
alike, as keys do, don't meet the same rows, and only rows with a secret's anchor are tested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliplake.functions.text import simplify
from cliplake.schema import FIELDS

ANCHOR = 8
BROADCAST_BYTES = 64 << 20


def _plain(text: Column) -> Column:
    return simplify(F.make_valid_utf8(F.coalesce(text, F.lit(""))))


def _runs(text: Column, size: int) -> Column:
    """The distinct strings of ``size`` characters in a text."""
    every = lambda c: F.transform(
        F.slice(c, F.lit(1), F.greatest(F.size(c) - (size - 1), F.lit(0))),
        lambda x, i: F.concat(x, *[F.get(c, i + k) for k in range(1, size)]),
    )
    # As a lambda's variable, the array of characters is made once per text.
    return F.array_distinct(F.transform(F.array(F.split(text, "")), every)[0])


def deleted_secrets(history: DataFrame, requests: DataFrame, reason: str = "secret") -> DataFrame:
    """(secret, clip_id): the distinct texts deleted for ``reason``, with the
    smallest id of a row that was one."""
    ids = requests.where((F.col("reason") == reason) & F.col("clip_id").isNotNull()).select(F.col("clip_id").alias("id")).distinct()
    texts = history.join(ids, "id", "left_semi").select("id", _plain(F.col("text")).alias("secret"))
    return texts.where("secret <> ''").groupBy("secret").agg(F.min("id").alias("clip_id"))


def anchors(secrets: DataFrame) -> DataFrame:
    """(anchor, clip_id): the string by which each secret is looked up."""
    short = secrets.where(F.length("secret") <= ANCHOR).select(F.col("secret").alias("anchor"), "clip_id")
    runs = secrets.where(F.length("secret") > ANCHOR).select("clip_id", F.explode(_runs(F.col("secret"), ANCHOR)).alias("anchor"))
    shared = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
    rarest = runs.join(shared, "anchor").groupBy("clip_id").agg(F.min(F.struct("n", "anchor"))["anchor"].alias("anchor"))
    return short.unionByName(rarest.select("anchor", "clip_id"))


def holders(history: DataFrame, secrets: DataFrame) -> DataFrame:
    """(id, secrets, clip_id) of the rows that hold any of ``secrets`` in a
    field: how many, and the smallest ``clip_id`` among them."""
    known = anchors(secrets)
    lengths, size = known.agg(F.collect_set(F.length("anchor")), F.sum(F.octet_length("anchor") + 32)).first()
    fields = F.array(*[F.struct(F.lit(f).alias("field"), _plain(F.col(f)).alias("value")) for f in FIELDS])
    values = history.select("id", F.inline(fields)).where("value <> ''")
    runs = F.flatten(F.array(*[_runs(F.col("value"), n) for n in sorted(lengths)])) if lengths else F.array().cast("array<string>")
    places = values.select("id", "field", F.explode(runs).alias("anchor"))
    found = places.join(F.broadcast(known) if (size or 0) <= BROADCAST_BYTES else known, "anchor").select("id", "field", "clip_id")
    tested = found.join(secrets, "clip_id").join(values, ["id", "field"]).where(F.contains("value", "secret"))
    held = tested.select("id", "clip_id").distinct()
    return held.groupBy("id").agg(F.count(F.lit(1)).alias("secrets"), F.min("clip_id").alias("clip_id"))
