"""Comparing Spark results with DuckDB expected-result SQL as bags of rows."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("person_feed", "token_feed", "roster", "roster_changes", "contacts", "landing_files", "person_arrivals",
          "token_arrivals")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        # DuckDB structs arrive as dicts in field order, like Spark rows.
        return tuple(_norm(x) for x in v.values())
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def assert_same_bag(df: DataFrame, con, sql: str, ordered: bool = False) -> int:
    names, expected = duck_rows(con, sql)
    got = spark_rows(df)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (df.columns, names)
    if ordered:
        assert got == expected
    else:
        diff_a = collections.Counter(got) - collections.Counter(expected)
        diff_b = collections.Counter(expected) - collections.Counter(got)
        assert not diff_a and not diff_b, (list(diff_a.items())[:5], list(diff_b.items())[:5])
    return len(got)
