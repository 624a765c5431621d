"""Comparison helpers: DuckDB over the raw Parquet tables, and value
normalization so that Spark and DuckDB rows compare as sorted multisets."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

SOURCES = ("raw_customers", "raw_orders", "exchange_rates", "rate_quotes", "customer_events")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the raw sources of ``source_dir`` as views."""
    con = duckdb.connect()
    for name in SOURCES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def norm(v):
    """Comparable form of a value from Spark or DuckDB."""
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    return v


def key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=key)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=key)
