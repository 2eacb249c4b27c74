"""URL lists that change over time.

Dated additions and removals of list entries become validity intervals. Every
capture is then judged by the entries that were valid when it was fetched, so
an entry added later, or removed before, does not count.

An entry is a domain (``ads.example``, which covers its subdomains) or a domain
with the beginning of a path (``example.org/private/``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cliplake.llm.columns import unused

BROADCAST_BYTES = 64 << 20
_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)"
_PATH = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)"


def _host(host: Column) -> Column:
    """Hosts are compared without case and final dots."""
    return F.lower(F.regexp_replace(host, r"\.+$", ""))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Intervals ``[valid_from, valid_to)`` of list entries.

    ``changes`` has ``list``, ``entry``, ``added`` (false: removed) and
    ``changed_at``. Entries get their host in lower case; paths keep theirs. Of
    changes at the same time, an addition wins. An open interval has a NULL
    ``valid_to``; changes without a time or entry are left out.
    """
    entry = F.concat(_host(F.substring_index("entry", "/", 1)), F.regexp_extract("entry", r"^[^/]*(.*)$", 1))
    once = (
        changes.where("entry IS NOT NULL AND changed_at IS NOT NULL AND added IS NOT NULL")
        .groupBy("list", entry.alias("entry"), "changed_at")
        .agg(F.max("added").alias("added"))
    )
    history = Window.partitionBy("list", "entry").orderBy("changed_at")
    turns = once.withColumn("before", F.lag("added", 1, False).over(history)).where("added <> before")
    return (
        turns.withColumn("valid_to", F.lead("changed_at").over(history))
        .where("added")
        .select("list", "entry", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def _places(url: Column, labels: int, steps: int) -> Column:
    """Every entry that would cover a URL: its host and parent domains of at most
    ``labels`` labels, each alone and with the path's beginnings of at most
    ``steps`` steps, with and without a slash at the end."""
    names = F.split(_host(F.regexp_extract(url, _HOST, 1)), r"\.")
    path = F.split(F.regexp_replace(F.regexp_extract(url, _PATH, 1), "^$", "/"), "/")
    domains = F.transform(
        F.sequence(F.greatest(F.size(names) - labels + 1, F.lit(1)), F.size(names)),
        lambda k: F.array_join(F.slice(names, k, F.size(names)), "."),
    )
    beginnings = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.least(F.size(path), F.lit(steps + 1))),
            lambda k: F.when(k == F.size(path), F.array(F.array_join(path, "/"))).otherwise(
                F.array(F.array_join(F.slice(path, 1, k), "/"), F.concat(F.array_join(F.slice(path, 1, k), "/"), F.lit("/")))
            ),
        )
    )
    return F.array_distinct(F.flatten(F.transform(domains, lambda d: F.transform(beginnings, lambda b: F.concat(d, b)))))


def filter_urls(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` with ``blocked_by``: the entries valid when each was fetched.

    ``blocked_by`` is a sorted array of (``entry``, ``list``, ``valid_from``),
    empty for allowed captures. A path covers what lies below it, not other names
    that begin alike. A capture without a URL, host or time matches nothing;
    repeated rows are all returned. An input column named ``blocked_by`` is
    replaced.

    Each distinct capture looks up the few entries that could cover it, as of its
    fetch time, so neither a host with many captures nor one with many entries
    gathers anywhere.
    """
    captures = captures.drop("blocked_by")
    intervals = validity_intervals(changes)
    labels, steps, size = intervals.agg(
        F.max(F.size(F.split(F.substring_index("entry", "/", 1), r"\."))),
        F.max(F.size(F.split("entry", "/")) - 1),
        F.sum(F.octet_length("entry") + F.coalesce(F.octet_length("list"), F.lit(0)) + 64),
    ).first()
    asked_url, asked_at = unused(captures, "_url", "_at")
    asked = captures.select(F.col(url).alias(asked_url), F.col(fetched_at).alias(asked_at)).distinct()
    asked = asked.where(F.col(asked_at).isNotNull() & F.rlike(asked_url, F.lit(_HOST)))
    places = asked.select(asked_url, asked_at, F.explode(_places(F.col(asked_url), labels or 1, steps or 0)).alias("entry"))
    listed = F.broadcast(intervals) if (size or 0) <= BROADCAST_BYTES else intervals
    valid = (F.col("valid_from") <= F.col(asked_at)) & (F.col("valid_to").isNull() | (F.col(asked_at) < F.col("valid_to")))
    found = (
        places.join(listed, "entry")
        .where(valid)
        .groupBy(asked_url, asked_at)
        .agg(F.sort_array(F.collect_list(F.struct("entry", "list", "valid_from"))).alias("blocked_by"))
    )
    same = (captures[url] == found[asked_url]) & (captures[fetched_at] == found[asked_at])
    none = F.array().cast(found.schema["blocked_by"].dataType)
    return captures.join(found, same, "left").select(
        *[captures[c] for c in captures.columns], F.coalesce(found["blocked_by"], none).alias("blocked_by")
    )
