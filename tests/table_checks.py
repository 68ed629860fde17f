"""Compare results with DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

TABLES = (
    "coo_lines",
    "keyed_lines",
    "stage_runs",
    "dense_left",
    "dense_right",
    "entry_updates",
    "lineitem",
    "part",
    "nation",
    "embeddings",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _is_num(x) -> bool:
    return isinstance(x, (int, float, Decimal)) and not isinstance(x, bool)


def _plain(x):
    if isinstance(x, datetime) and x.tzinfo is not None:
        return x.astimezone(timezone.utc).replace(tzinfo=None)
    return x


def _sort_key(row):
    out = []
    for x in row:
        x = _plain(x)
        if x is None:
            out.append((0, ""))
        elif _is_num(x):
            f = float(x)
            out.append((1, "nan") if math.isnan(f) else (2, round(f, 6)))
        else:
            out.append((3, str(x)))
    return tuple(out)


def _same(a, b) -> bool:
    a, b = _plain(a), _plain(b)
    if _is_num(a) and _is_num(b):
        x, y = float(a), float(b)
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    return a == b


def assert_rows_equal(got: list, want: list, columns: list[str]):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = sorted((tuple(r) for r in got), key=_sort_key)
    w = sorted((tuple(r) for r in want), key=_sort_key)
    for a, b in zip(g, w):
        if not all(_same(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"row differs over {columns}: {a} != {b}")
