"""Helpers to compare Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

INPUT_TABLES = (
    "profile_cases", "applications", "partner_hits", "application_updates", "posts", "hit_sources",
    "case_table_history",
)


def normalise(value):
    """A hashable, order-free form of a cell: maps become sorted pairs, floats 12 significant digits."""
    if isinstance(value, dict):
        items = [(normalise(k), normalise(v)) for k, v in value.items()]
        return ("map", tuple(sorted(items, key=repr)))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.12g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in row) for row in df.collect()), key=repr)


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(normalise(v) for v in row) for row in rel.fetchall()), key=repr)
