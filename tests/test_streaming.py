"""Streaming jobs on small made-up inputs, including restarts."""

import collections

import pytest
import datetime as dt
from matweave.streaming.updates import (
    UPDATES_SCHEMA,
    run_entry_snapshot_stream,
    run_incremental_product_stream,
    run_windowed_counts_stream,
)

T0 = dt.datetime(2026, 2, 2, 10, 0, tzinfo=dt.timezone.utc)


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


# Made-up updates: copies of ids 2 and 5 (one far later), a null delta, a late arrival.
UPDATES_A = [
    (1, "M", 0, 0, 1.0, _at(0), _at(1)),
    (2, "M", 0, 1, 2.0, _at(5), _at(6)),
    (2, "M", 0, 1, 2.0, _at(5), _at(6)),
    (3, "N", 0, 0, 3.0, _at(7), _at(8)),
    (4, "N", 1, 0, None, _at(9), _at(10)),
    (5, "N", 1, 0, 4.0, _at(10), _at(200)),
]
UPDATES_B = [
    (5, "N", 1, 0, 4.0, _at(10), _at(200)),
    (6, "M", 0, 0, -1.0, _at(300), _at(301)),
    (7, "N", 0, 1, 0.5, _at(302), _at(303)),
]


def _land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def _snapshot(rows):
    seen, snap = set(), collections.defaultdict(lambda: [0.0, 0])
    for uid, m, i, j, d, _, _ in rows:
        if uid in seen:
            continue
        seen.add(uid)
        if d is not None:
            snap[(m, i, j)][0] += d
            snap[(m, i, j)][1] += 1
    return {k: tuple(v) for k, v in snap.items()}


def test_entry_snapshot_applies_each_update_once_across_restarts(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "store")
    _land(spark, UPDATES_A, UPDATES_SCHEMA, f"{src}/a")
    first = {(r.matrix, r.i, r.j): (r.v, r.updates) for r in run_entry_snapshot_stream(spark, f"{src}/*", root).collect()}
    assert first == _snapshot(UPDATES_A)
    _land(spark, UPDATES_B, UPDATES_SCHEMA, f"{src}/b")
    second = {(r.matrix, r.i, r.j): (r.v, r.updates) for r in run_entry_snapshot_stream(spark, f"{src}/*", root).collect()}
    assert second == _snapshot(UPDATES_A + UPDATES_B)


def test_incremental_product_equals_product_of_entries(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "store")
    _land(spark, UPDATES_A, UPDATES_SCHEMA, f"{src}/a")
    _land(spark, UPDATES_B, UPDATES_SCHEMA, f"{src}/b")
    got = {(r.i, r.j): r.v for r in run_incremental_product_stream(spark, f"{src}/*", root, files_per_batch=1).collect()}
    snap = _snapshot(UPDATES_A + UPDATES_B)
    want = collections.defaultdict(float)
    for (m, i, k), (a, _) in snap.items():
        if m != "M":
            continue
        for (n, k2, j), (b, _) in snap.items():
            if n == "N" and k2 == k:
                want[(i, j)] += a * b
    assert got == dict(want)


def test_windowed_counts_split_late_updates(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "store")
    _land(spark, UPDATES_A, UPDATES_SCHEMA, f"{src}/a")
    _land(spark, UPDATES_B, UPDATES_SCHEMA, f"{src}/b")
    got = {
        (r.matrix, r.window_start.replace(tzinfo=None)): (r.updates, r.delta_sum, r.late_dropped)
        for r in run_windowed_counts_stream(spark, f"{src}/*", root, files_per_batch=1).collect()
    }
    ten = dt.datetime(2026, 2, 2, 10, 0)
    fifteen = dt.datetime(2026, 2, 2, 15, 0)
    assert got[("M", ten)] == (2, 3.0, 0)
    assert got[("N", ten)] == (2, 3.0, 1)
    assert got[("M", fifteen)] == (1, -1.0, 0)
    assert got[("N", fifteen)] == (1, 0.5, 0)


# Made-up coordinate files: a repeated line, an invalid line and a file that is re-landed.
FILE_1 = [(1, "M", "landing/m/d=2026-02-02/a.csv", 1, "0,0,1", _at(0)),
          (2, "M", "landing/m/d=2026-02-02/a.csv", 2, "0,1,2", _at(0)),
          (3, "M", "landing/m/d=2026-02-02/a.csv", 3, "i,j,v", _at(0))]
FILE_2 = [(4, "N", "landing/n/d=2026-02-02/b.csv", 1, "0,0,5", _at(1)),
          (5, "N", "landing/n/d=2026-02-02/b.csv", 2, "1,0,7", _at(1)),
          (6, "N", "landing/n/d=2026-02-02/b.csv", 3, "1,0,7", _at(1))]
FILE_3 = [(7, "M", "landing/m/d=2026-02-03/c.csv", 1, "2,0,-1", _at(60))]
