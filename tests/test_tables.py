"""Reading the history under its fixed schema."""

import datetime as dt
import tempfile

from cliplake import schema as S
from cliplake.sources import tables


def test_missing_columns_and_nulls_read_as_defaults(spark):
    folder = tempfile.mkdtemp(prefix="old-history-")
    old = spark.createDataFrame(
        [(1, dt.datetime(2025, 7, 1), "a1", "hello", "text/plain"), (2, dt.datetime(2025, 7, 2), "a2", None, "image/png")],
        "id long, time timestamp, hash string, text string, mime string",
    )
    old.write.mode("overwrite").parquet(f"{folder}/clips")
    rows = {r.id: r for r in tables.history_scan(spark, f"{folder}/clips").collect()}
    assert (rows[1].metadata, rows[1].url, rows[1].blob_path, rows[1].blob_hash) == ("", "", "", "0")
    assert rows[2].text == ""


def test_missing_table_reads_empty_with_columns(spark):
    df = tables.history_scan(spark, "/nonexistent/clips.parquet")
    assert df.columns == S.CLIP_COLUMNS
    assert df.count() == 0
