"""Compare a Spark DataFrame with a DuckDB query as multisets of rows.

Timestamps are compared as UTC instants, floats with a relative tolerance, NaN equal to NaN and null equal
to null. Rows are matched after sorting on all columns.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["payloads", "fetch_attempts", "places"]


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(scale_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(scale_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, bool):
        return (4, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return (5, tuple(_norm(x) for x in v.tolist()))
    return (6, str(v))


def _rows_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def _rows_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = rel.fetchall()
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in got]


def _close(a, b, rel=1e-9) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] == 5:
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(df, con, sql: str, rel: float = 1e-9) -> int:
    """Assert that ``df`` and the DuckDB query return the same multiset of rows; return the row count."""
    columns = df.columns
    left = sorted(_rows_spark(df), key=repr)
    right = sorted(_rows_duck(con, sql, columns), key=repr)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    bad = [(a, b) for a, b in zip(left, right) if not all(_close(x, y, rel) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} vs duckdb {bad[0][1]}"
    return len(left)
