"""Connected components of a link table, without bringing links together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliplake.sources import fs


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node points at one smaller node, which points at none."""
    up = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    down = edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    nodes = up.unionByName(down).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    with fs.dropping_shuffles(edges.sparkSession):
        return nodes.where("up + down > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) for every end of a
    link (``a``, ``b``).

    Every node is linked to the smallest of its neighbours in turn (alternately
    the larger and the smaller ones are moved) until all point at the smallest
    of their component. Each step is a grouped minimum and a join.
    """
    scratch, step = fs.Scratch(links.sparkSession, "components"), 0
    edges = scratch.write(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "0"
    )
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u")
        moved = (
            smaller.select("u", F.col("m").alias("v"))
            .unionByName(smaller.select(F.col("v").alias("u"), F.col("m").alias("v")))
            .where("u <> v")
            .distinct()
        )
        edges = scratch.write(moved, str(step + 1))
        scratch.drop(str(step))
        step += 1
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )


def merge(parts: DataFrame, links: DataFrame) -> DataFrame:
    """``parts`` (``id``, ``component``) after joining the components that
    ``links`` (``a``, ``b``) connect. Only links between components are followed."""
    side = lambda end: parts.select(F.col("id").alias(end), F.col("component").alias(f"part_{end}"))
    between = links.join(side("a"), "a").join(side("b"), "b").select(F.col("part_a").alias("a"), F.col("part_b").alias("b"))
    joined = components(between).select(F.col("id").alias("component"), F.col("component").alias("whole"))
    return parts.join(joined, "component", "left").select("id", F.coalesce("whole", "component").alias("component"))
