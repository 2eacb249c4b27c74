"""Export formats: simple tab-separated lines, JSON Lines, one JSON array,
and user-defined format strings. Line writers write plain text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliplake.functions.json import json_array as _array_text
from cliplake.functions.text import preview


def simple_lines(history: DataFrame) -> DataFrame:
    """(id, line): id, a tab, mime, a tab and the row's one-line preview."""
    p = preview(F.col("text"), F.col("blob_path"), F.col("metadata"))
    return history.select("id", F.concat_ws("\t", F.col("id").cast("string"), F.col("mime"), p).alias("line"))


def custom_lines(history: DataFrame, fmt: str, columns: list[Column]) -> DataFrame:
    """(id, line): ``fmt`` with each '%s' filled by the string form of the
    matching column expression, in order. Any other '%' stays as it is."""
    texts = fmt.split("%s")
    if len(texts) != len(columns) + 1:
        raise ValueError(f"the format has {len(texts) - 1} placeholders for {len(columns)} columns")
    filled = [F.lit(texts[0])]
    for column, text in zip(columns, texts[1:]):
        filled += [F.coalesce(column.cast("string"), F.lit("")), F.lit(text)]
    return history.select("id", F.concat(*filled).alias("line"))


def write_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write the ``line`` column as text files under ``folder`` (one line per
    row, files sorted by id) and return the (id, line) rows."""
    lines.sortWithinPartitions("id").select("line").write.mode("errorifexists").text(folder)
    return lines


def json_array(ranked: DataFrame) -> DataFrame:
    """One row, ``json``: the (rank, json) rows as a JSON array in rank order;
    '[]' when there are none. Meant for limited results (at most a few
    thousand rows), which fit in one value."""
    items = F.sort_array(F.collect_list(F.struct("rank", "json")))
    return ranked.agg(_array_text(F.transform(items, lambda x: x["json"])).alias("json"))
