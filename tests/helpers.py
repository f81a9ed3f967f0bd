"""Comparison helpers for tests."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        from decimal import Decimal

        if isinstance(v, Decimal):
            return round(float(v), 9)
    except ImportError:
        pass
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(folder: str, sql: str) -> Counter:
    con = duckdb.connect()
    for f in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW \"{f.stem}\" AS SELECT * FROM read_parquet('{f}')")
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())
