"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck_connect(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table under ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return float('%.9g' % v)
    if isinstance(v, decimal.Decimal):
        return float('%.9g' % float(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    return (
        f"{sum(only_a.values())} rows only in Spark, e.g. {list(only_a)[:limit]}\n"
        f"{sum(only_b.values())} rows only in SQL, e.g. {list(only_b)[:limit]}"
    )
