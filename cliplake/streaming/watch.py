"""Standing queries over arriving captures.

Each micro-batch is indexed like the history, and all standing queries are
answered on that small index together. A capture matches a query when it holds
all of its words, as in a search of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cliplake.functions.text import tokens
from cliplake.operators import index as IX
from cliplake.operators import offers as OF
from cliplake.plans import batch_search as BS
from cliplake.sources.fs import materialize
from cliplake.streaming import offers as ST


def standing_queries(queries: DataFrame) -> DataFrame:
    """(query_id, words) of the queries with any word that has a token."""
    words = F.filter("words", lambda w: F.size(tokens(w)) > 0)
    return BS.classify(queries).select("query_id", words.alias("words")).where(F.size("words") > 0)


def matches(captures: DataFrame, standing: DataFrame) -> DataFrame:
    """(query_id, offer_id, ts): which normalized captures hold all words of
    which standing queries."""
    # The time goes along with the id, so the matches need no join to get it.
    rows = captures.withColumn("id", F.struct("offer_id", "ts"))
    hits = BS.rows_with_all_words(standing, materialize(IX.index_build(rows)))
    return hits.select("query_id", "id.offer_id", "id.ts")


def start_watch(
    spark: SparkSession,
    source: str,
    queries: DataFrame,
    sink: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start a stream that writes the matches of arriving offers to ``sink``.
    ``checkpoint`` keeps its progress: a restart neither loses nor repeats any."""
    standing = standing_queries(queries)

    def write(batch: DataFrame, epoch: int) -> None:
        captures = OF.normalize(batch).drop("blob").persist()
        ST.write_batch(matches(captures, standing), sink, epoch)
        captures.unpersist()

    return ST.start_once_per_offer(spark, source, write, checkpoint, files_per_trigger, available_now)
