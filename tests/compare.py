"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["reading_lines", "topic_records", "word_lines", "state_ops", "sensor_temps"]


def duck_connection(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    return v


def rows_of_spark(df, columns: list[str]):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql: str, columns: list[str]):
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in data]


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def _coarse(row):
    return tuple("~" if isinstance(v, float) else
                 (tuple("~" if isinstance(x, float) else x for x in v) if isinstance(v, tuple) else v)
                 for v in row)


def multiset_diff(left, right, digits: int = 6, rel: float = 1e-9):
    """Rows only on the left and only on the right.  Rows equal after
    rounding floats to ``digits`` match; the rest match when all non-float
    parts are equal and floats agree within ``rel``."""
    a = Counter(tuple(_norm(v, 12) for v in r) for r in left)
    b = Counter(tuple(_norm(v, 12) for v in r) for r in right)
    only_a, only_b = a - b, b - a
    if not only_a or not only_b:
        return only_a, only_b
    pool: dict = {}
    for row, n in only_b.items():
        pool.setdefault(_coarse(row), []).extend([row] * n)
    left_over: Counter = Counter()
    for row, n in only_a.items():
        cands = pool.get(_coarse(row), [])
        for _ in range(n):
            hit = next((i for i, c in enumerate(cands) if _close(row, c, rel)), None)
            if hit is None:
                left_over[row] += 1
            else:
                cands.pop(hit)
    right_over = Counter(r for rows in pool.values() for r in rows)
    return left_over, right_over


def compare(df, con, sql: str, digits: int = 6):
    """Returns (only_in_spark, only_in_duckdb) Counters; both empty when equal."""
    columns = df.columns
    return multiset_diff(rows_of_spark(df, columns), rows_of_duck(con, sql, columns), digits)
