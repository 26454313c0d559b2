"""Compare a Spark result with a DuckDB statement of the same result, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "ticker_universe", "api_responses", "staged_bars", "stage_objects", "file_footers",
    "daily_bars", "load_results", "load_runs", "run_logs", "market_holidays", "events",
    "lineitem", "supplier",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def _key(row):
    """Sort key; floats are coarsened so that values equal within tolerance sort together."""
    return tuple(
        (x is None, str(type(x)), f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row
    )


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def diff(spark_df, con, sql: str, max_show: int = 5) -> str | None:
    """None when equal (floats within a relative 1e-9); otherwise a short description."""
    names, expected = rows_of_duck(con, sql)
    if [n.lower() for n in names] != [n.lower() for n in spark_df.columns]:
        return f"columns differ: spark={spark_df.columns} sql={names}"
    got = rows_of_spark(spark_df)
    a, b = sorted(got, key=_key), sorted(expected, key=_key)
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return None
    sa, sb = set(a), set(b)
    only_spark = [r for r in a if r not in sb][:max_show]
    only_sql = [r for r in b if r not in sa][:max_show]
    return (f"rows spark={len(a)} sql={len(b)}; only in spark: {only_spark}; "
            f"only in sql: {only_sql}")
