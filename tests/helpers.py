"""Shared helpers: bag comparison of rows and DuckDB over the stored tables."""

from __future__ import annotations

from collections import Counter

import duckdb
from pyspark.sql import Row

from cohortlens.sources.tables import TABLE_NAMES, table_path


def _value(x):
    if isinstance(x, float):
        return round(x, 9)
    if isinstance(x, Row):
        return tuple(_value(y) for y in x)
    if isinstance(x, dict):
        return tuple(_value(y) for y in x.values())
    return x


def bag(rows) -> Counter:
    return Counter(tuple(_value(x) for x in r) for r in rows)


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(location, name)}')")
    return con


def sql_bag(con, sql: str, columns: list[str]) -> Counter:
    return bag(con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall())
