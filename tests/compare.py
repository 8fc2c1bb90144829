"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb


def register_raw(con: duckdb.DuckDBPyConnection, folder: str, tables) -> None:
    for t in tables:
        con.sql(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", v.normalize())
    if isinstance(v, float):
        return ("num", decimal.Decimal(repr(round(v, 9))).normalize())
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", decimal.Decimal(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duckdb(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall())


def assert_same(spark_df, con, sql: str, name: str) -> None:
    cols = spark_df.columns
    duck_cols = [d[0] for d in con.sql(sql).description]
    assert cols == duck_cols, f"{name}: columns differ\n{cols}\n{duck_cols}"
    left, right = rows_of_spark(spark_df), rows_of_duckdb(con, sql)
    only_spark = left - right
    only_duck = right - left
    assert not only_spark and not only_duck, (
        f"{name}: {sum(only_spark.values())} rows only in Spark, {sum(only_duck.values())} only in DuckDB\n"
        f"spark: {list(only_spark)[:3]}\nduckdb: {list(only_duck)[:3]}"
    )
