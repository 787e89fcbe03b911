"""Comparison of Spark results with DuckDB statements over the same Parquet feeds."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import Row


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet feed of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value, sort_lists: bool = True):
    """A hashable, order-free form of a cell: floats to 9 significant digits, decimals as floats."""
    if isinstance(value, Row):
        value = value.asDict(recursive=False)
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dict):
        return tuple(sorted(((str(k), normalize(v, sort_lists)) for k, v in value.items()), key=repr))
    if isinstance(value, (list, tuple)):
        items = [normalize(v, sort_lists) for v in value]
        return tuple(sorted(items, key=repr)) if sort_lists else tuple(items)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def spark_rows(df, sort_lists: bool = True) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(normalize(v, sort_lists) for v in row) for row in rows]


def duck_rows(con, sql: str, sort_lists: bool = True) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    columns = [c for c in rel.columns]
    return columns, [tuple(normalize(v, sort_lists) for v in row) for row in rel.fetchall()]


def assert_same_rows(df, con, sql: str, sort_lists: bool = True) -> None:
    """Same columns in the same order and the same multiset of rows."""
    s_cols, s_rows = spark_rows(df, sort_lists)
    d_cols, d_rows = duck_rows(con, sql, sort_lists)
    assert s_cols == d_cols, f"columns differ:\n{s_cols}\n{d_cols}"
    s_sorted, d_sorted = sorted(s_rows, key=repr), sorted(d_rows, key=repr)
    if s_sorted != d_sorted:
        only_s = [r for r in s_sorted if r not in d_sorted][:5]
        only_d = [r for r in d_sorted if r not in s_sorted][:5]
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows\nonly spark: {only_s}\nonly duckdb: {only_d}")
