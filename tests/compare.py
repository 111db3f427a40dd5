"""Row-set comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("inspections", "count_responses", "page_responses", "panel_requests")


def duckdb_with_tables(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def normalise_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _close(a: tuple, b: tuple) -> bool:
    """Equal rows but for the last rounded digit of their fractions."""
    return all(x == y or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-8))
               for x, y in zip(a, b))


def _drop_rounding_pairs(missing: Counter, extra: Counter) -> None:
    for row in list(missing):
        twin = next((other for other in extra if extra[other] == missing[row] and _close(row, other)), None)
        if twin is not None:
            del missing[row], extra[twin]


def assert_same_rows(df, con, sql: str) -> None:
    names, expected = duck_rows(con, sql)
    assert list(df.columns) == names, f"columns differ: {df.columns} vs {names}"
    got = normalise_rows(spark_rows(df))
    want = normalise_rows(expected)
    missing = want - got
    extra = got - want
    _drop_rounding_pairs(missing, extra)
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
