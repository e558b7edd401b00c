"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["block_docs", "tx_docs", "tx_json", "block_feed", "stored_blocks"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, Decimal):
        return (2, v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, Decimal(repr(round(v, 9))).normalize() if round(v, 9) != 0 else Decimal(0))
    if isinstance(v, int):
        return (2, Decimal(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (6, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (6, tuple(_norm(x) for x in v.values()))
    return (7, str(v))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_matches(df, sql: str, data_dir: str, columns: list[str] | None = None) -> int:
    """Assert the DataFrame and the SQL give the same multiset of rows."""
    con = duck(data_dir)
    res = con.execute(sql)
    expected_cols = [d[0] for d in res.description]
    expected = res.fetchall()
    if columns is not None:
        assert expected_cols == columns, expected_cols
    assert df.columns == expected_cols, (df.columns, expected_cols)
    got = normalise(df.collect())
    want = normalise(expected)
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")
    return len(got)
