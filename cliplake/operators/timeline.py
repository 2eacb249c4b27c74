"""How the history stood at every moment.

A stored row lasts from its capture until the earliest request to delete it, and
its fields change with every edit. Both may be logged late or out of order, so
all times come from the records, never from their arrival.

Scale notes: one window order per history row serves all steps, so rows are
shuffled and sorted once. Only edited rows enter it; the others have one span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cliplake.operators import ingest as IN
from cliplake.schema import FIELDS


def with_ends(history: DataFrame, requests: DataFrame) -> DataFrame:
    """``history`` with ``ended``: when a row was first asked to be deleted, its
    own time at the earliest; NULL for rows that still last."""
    first = requests.where("clip_id IS NOT NULL").groupBy(F.col("clip_id").alias("id")).agg(F.min("requested_at").alias("_asked"))
    asked = first.withColumn("_named", F.lit(True))
    ended = F.when(F.col("_named"), F.greatest("_asked", "time"))
    return history.join(asked, "id", "left").select(*history.columns, ended.alias("ended"))


def spans(history: DataFrame, edits: DataFrame) -> DataFrame:
    """Rows of ``with_ends`` as their versions, each with ``valid_from`` and
    ``valid_to`` (NULL while it lasts). Versions of zero length are left out, and
    an edit that changes nothing starts none."""
    edits = edits.where("clip_id IS NOT NULL").select(F.col("clip_id").alias("id"), "edited_at", "edit_id", *FIELDS)
    edited = edits.select("id").distinct()
    whole = history.join(edited, "id", "left_anti").where("ended IS NULL OR ended > time")
    whole = whole.withColumn("valid_from", F.col("time")).withColumnRenamed("ended", "valid_to")

    fixed = [c for c in history.columns if c not in ("id", *FIELDS)]
    changed = history.join(edited, "id", "left_semi")
    starts = changed.select("id", F.lit(0).alias("turn"), F.col("time").alias("edited_at"), F.lit(0).cast("long").alias("edit_id"), *FIELDS, F.struct(*fixed).alias("row"))
    turns = starts.unionByName(edits.withColumn("turn", F.lit(1)), allowMissingColumns=True)
    order = Window.partitionBy("id").orderBy("turn", "edited_at", "edit_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    values = F.struct(*FIELDS)
    states = (
        turns.select("id", "turn", "edited_at", "edit_id", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in (*FIELDS, "row")])
        .where("row IS NOT NULL")  # edits of unknown rows
        .withColumn("valid_from", F.greatest("edited_at", "row.time"))
        .withColumn("_next", F.lead("valid_from").over(order))
        .where("(_next IS NULL OR _next > valid_from) AND (row.ended IS NULL OR valid_from < row.ended)")
        .withColumn("_before", F.lag(values).over(order))
        .where(F.col("_before").isNull() | (F.col("_before") != values))
        .withColumn("valid_to", F.coalesce(F.lead("valid_from").over(order), "row.ended"))
    )
    versions = states.select("id", *FIELDS, *[F.col(f"row.{c}").alias(c) for c in fixed if c != "ended"], "valid_from", "valid_to")
    return whole.unionByName(versions)


def created_rows(captures: DataFrame, history: DataFrame, start: int) -> DataFrame:
    """History rows that fingerprinted ``captures`` created: per fingerprint the
    first capture that no row of ``history`` (see ``with_ends``) stood for. They are numbered
    after ``start``."""
    lasting = F.max(F.col("ended").isNull())
    stored = history.groupBy("hash").agg(F.when(~lasting, F.max("ended")).alias("_gone"), F.lit(True).alias("_stored"))
    free = captures.drop("blob").join(stored, "hash", "left").where("_stored IS NULL OR ts > _gone")
    firsts = IN.first_per_hash(free, [*IN.FIELDS, "blob_hash", "blob_path"])
    return IN.as_history_rows(IN.assign_ids(firsts, start))


def timeline(history: DataFrame, edits: DataFrame, requests: DataFrame, captures: DataFrame, start: int) -> DataFrame:
    """All versions of all rows: those of the stored history with its edits and
    deletions, and those that captures created."""
    rows = with_ends(history, requests)
    created = created_rows(captures, rows, start)
    lasting = created.withColumn("valid_from", F.col("time")).withColumn("valid_to", F.lit(None).cast("timestamp"))
    columns = ["id", "valid_from", "valid_to", *[c for c in history.columns if c != "id"]]
    return spans(rows, edits).unionByName(lasting).select(*columns)
