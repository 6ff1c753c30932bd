"""Compare a Spark DataFrame with DuckDB SQL over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["markets", "instruments", "trading_days", "daily_bars", "quote_file_lines", "index_fetches", "index_file_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", v)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return ("2num", float(v))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("3ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("3date", v.isoformat())
    return ("4str", str(v))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] != "2num":
        return a == b
    x, y = a[1], b[1]
    if math.isinf(x) or math.isinf(y):
        return x == y
    return abs(x - y) <= max(abs_, rel * max(abs(x), abs(y)))


def _sort_key(row):
    out = []
    for v in row:
        if v[0] == "2num":
            out.append((v[0], round(v[1], 6) if not math.isinf(v[1]) else v[1]))
        else:
            out.append(v)
    return out


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str, cols: list[str]) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in data]


def compare(df, con, sql: str, rel: float = 1e-6, abs_: float = 1e-6) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal as multisets)."""
    cols, left = rows_of_spark(df)
    right = rows_of_duck(con, sql, cols)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    left.sort(key=_sort_key)
    right.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        bad = [c for c, x, y in zip(cols, a, b) if not _close(x, y, rel, abs_)]
        if bad:
            problems.append(f"row {i}: {bad}: spark={a} sql={b}")
            if len(problems) > 5:
                break
    return problems
