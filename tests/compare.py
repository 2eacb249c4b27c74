"""Helpers to compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

TABLES = ("offer_parts", "offers", "clips", "blobs", "delete_requests", "search_queries")


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of(df, cols: list[str]) -> list[tuple]:
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def same(spark_df, duck_cols: list[str], duck_rows: list[tuple]) -> tuple[list, list]:
    assert sorted(spark_df.columns) == sorted(duck_cols), (spark_df.columns, duck_cols)
    got = rows_of(spark_df, duck_cols)
    exp = sorted((tuple(norm(v) for v in r) for r in duck_rows), key=repr)
    return got, exp
