"""Ordering, consecutive numbering and top-n.

Consecutive numbers over a total order are computed without a window over the
whole table (which would run in a single task): rows are range-partitioned and
sorted, each partition is counted, and every row's number is the count of all
earlier partitions plus its place within its own partition. The per-partition
counts table has one row per partition, so broadcasting it is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cliplake.sources.fs import ensure_checkpoint_dir, materialize

# Above this many rows, top-n is computed by distributed numbering instead of
# Spark's in-memory TakeOrderedAndProject.
TOP_N_IN_MEMORY = 100_000


def _order_exprs(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    start: int | Column = 0,
    name: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... in ``order`` (ascending unless
    the Column says otherwise). ``order`` must be a total order.

    The sorted rows are checkpointed to the session's checkpoint folder, so the
    partition contents that the counts describe are the ones numbered, even if
    an executor is lost and tasks rerun.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    exprs = _order_exprs(order)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *exprs)
        .sortWithinPartitions(*exprs)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    ordered = materialize(ordered)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = ordered.join(F.broadcast(offsets), "_part").withColumn(
        name, (start_col + F.col("_before") + (F.col("_seq") - F.col("_first")) + 1).cast("long")
    )
    return numbered.drop("_part", "_seq", "_first", "_before")


def running_total(df: DataFrame, order: Sequence[Column | str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over a row and all before it in
    ``order`` (a total order). As in ``number_rows``, each partition adds up its
    own rows and starts from the sum of those before it."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    exprs = _order_exprs(order)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialize(df.repartitionByRange(n, *exprs).withColumn("_part", F.spark_partition_id()))
    sums = ordered.groupBy("_part").agg(F.sum(value).alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part").orderBy(*exprs).rowsBetween(Window.unboundedPreceding, 0)
    own = ordered.withColumn("_own", F.sum(value).over(within))
    total = (F.col("_before") + F.col("_own")).cast("long").alias(name)
    return own.join(F.broadcast(offsets), "_part").select(*df.columns, total)


def top_n(df: DataFrame, order: Sequence[Column | str], n: int | None, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` = 1..n.

    n = None means the default of 40; n = 0 gives no rows; a negative n keeps
    every row. ``order`` must be a total order.
    """
    from cliplake.schema import DEFAULT_LIMIT

    if n is None:
        n = DEFAULT_LIMIT
    exprs = _order_exprs(order)
    if n == 0:
        return df.limit(0).withColumn(rank, F.lit(None).cast("int"))
    if 0 < n <= TOP_N_IN_MEMORY:
        # Sort with limit runs as a per-partition top-n and a merge of n rows,
        # so the window below ranks at most n rows.
        limited = df.orderBy(*exprs).limit(n)
        return limited.withColumn(rank, F.row_number().over(Window.orderBy(*exprs)))
    ranked = number_rows(df, exprs, 0, rank).withColumn(rank, F.col(rank).cast("int"))
    return ranked if n < 0 else ranked.where(F.col(rank) <= n)


def rank_within_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group in ``order`` (a total order
    within the group).

    Unlike a window partitioned by the group, a group holding a large share of
    the rows is spread over many tasks: rows are range-partitioned on (group,
    order), so one group may span several partitions, and each row's rank is
    the group's row count in earlier partitions plus its place in its own.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    exprs = [F.col(g) for g in group] + _order_exprs(order)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *exprs)
        .sortWithinPartitions(*exprs)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    ordered = materialize(ordered)
    keys = list(group) + ["_part"]
    counts = ordered.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = ordered.join(offsets, keys).withColumn(
        name, (F.col("_before") + (F.col("_seq") - F.col("_first")) + 1).cast("int")
    )
    return ranked.drop("_part", "_seq", "_first", "_before")


def keep_top(ranked: DataFrame, limit: Column, rank: str = "rank") -> DataFrame:
    """Rows with rank <= limit; a negative limit keeps all, 0 keeps none."""
    return ranked.where((limit < 0) | (F.col(rank) <= limit))
