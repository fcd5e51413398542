"""Helpers to compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections.abc import Iterable

from pyspark.sql import DataFrame

SOURCE_TABLES = ("country", "category", "city", "address", "renter", "staff", "store", "film",
                 "film_category", "inventory", "rental", "payment")


def duckdb_connection(folder: str, tables: Iterable[str] = SOURCE_TABLES):
    """An in-memory DuckDB with one view per extract of ``folder``."""
    import duckdb
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()),
                  key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0)
                                      for x in t))


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()),
                  key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0)
                                      for x in t))
    return names, rows


def diff(df: DataFrame, con, sql: str, limit: int = 5) -> str | None:
    """None when ``df`` and the SQL agree on columns and rows (as multisets)."""
    names, expected = sql_rows(con, sql)
    if list(df.columns) != names:
        return f"columns differ: {df.columns} vs {names}"
    got = rows_of(df)
    if got == expected:
        return None
    from collections import Counter
    g, e = Counter(got), Counter(expected)
    extra = list((g - e).elements())[:limit]
    missing = list((e - g).elements())[:limit]
    return (f"{len(got)} rows vs {len(expected)} expected; "
            f"unexpected {extra}; missing {missing}")
