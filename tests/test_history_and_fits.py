"""Product history, file withdrawal, price effects, components and recommendations on small made-up rows."""

import collections
import datetime as dt

import numpy as np
import pytest

from matweave.operators.audit import spoiled_cells
from matweave.operators.effects import two_way_effects
from matweave.operators.history import product_history
from matweave.operators.products import SkewPolicy
SPLIT = SkewPolicy(rows_per_task=3, pairs_per_task=10)
INF, NAN = float("inf"), float("nan")


def _hour(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, 1) + dt.timedelta(hours=n)


def test_history_of_busy_cells(spark):
    # Sums of these changes are exact, so only terms that no longer live could leave an error behind.
    rng = np.random.default_rng(4)
    sides = []
    for _ in range(2):
        places = [(int(i), int(j), int(t)) for i, j, t in rng.integers(0, [3, 2, 40], (60, 3))]
        sides.append([(i, j, t, float(rng.choice([1, -2, 0.5, 2.0**40, -(2.0**40)]))) for i, j, t in places])
    sides[0].append((2, 1, 30, INF))
    want = {}
    for i in range(3):
        for j in range(2):
            for t in range(40):
                terms, changed = [], False
                for k in range(3):
                    m = [r for r in sides[0] if r[:2] == (i, k) and r[2] <= t]
                    n = [r for r in sides[1] if r[:2] == (k, j) and r[2] <= t]
                    if m and n:
                        terms.append(sum(r[3] for r in m) * sum(r[3] for r in n))
                        changed |= any(r[2] == t for r in m + n)
                if changed:
                    want[i, j, _hour(t)] = (sum(terms), sum(map(abs, terms)))
    frames = [spark.createDataFrame([(i, j, _hour(t), v) for i, j, t, v in side], "i long, j long, at timestamp, delta double") for side in sides]
    rows = product_history(*frames, policy=SPLIT).collect()
    assert len(rows) == len(want) and {(r.i, r.j, r.valid_from) for r in rows} == want.keys()
    for r in rows:
        v, size = want[r.i, r.j, r.valid_from]
        assert r.v == pytest.approx(v, abs=1e-9 * size if size < INF else 0, nan_ok=True)
        later = [t for i, j, t in want if (i, j) == (r.i, r.j) and t > r.valid_from]
        assert r.valid_to == min(later, default=None)


def test_effects_solve_the_normal_equations(spark):
    rng = np.random.default_rng(3)
    rows = [(int(p) ** 2, int(s), float(100 * s + p + rng.normal())) for p, s in zip(rng.integers(0, 30, 300), rng.integers(0, 8, 300))]
    rows += [(-1, 50, 1e4), (-1, 50, 1e4), (-2, 51, -3.0)]
    parts, suppliers = (sorted({r[n] for r in rows}) for n in (0, 1))
    x = np.zeros((len(rows), 1 + len(parts) + len(suppliers)))
    for n, (p, s, _) in enumerate(rows):
        x[n, [0, 1 + parts.index(p), 1 + len(parts) + suppliers.index(s)]] = 1
    penalty = np.eye(x.shape[1])
    penalty[0, 0] = 0
    want = np.linalg.solve(x.T @ x + penalty, x.T @ np.array([r[2] for r in rows]))[1 + len(parts):]
    found = {r.supplier: r for r in two_way_effects(spark.createDataFrame(rows, "part long, supplier long, value double")).collect()}
    got = np.array([found[s].effect for s in suppliers])
    assert np.abs(got - want).max() < 1e-6 * np.abs(want).max()
    assert [found[s].lines for s in suppliers] == [sum(r[1] == s for r in rows) for s in suppliers]


@pytest.mark.parametrize("rows", [[], [(1, 1, 5.0)], [(1, 1, 5.0), (2, 2, 5.0)]])
def test_effects_of_equal_or_no_prices_are_zero(spark, rows):
    found = two_way_effects(spark.createDataFrame(rows, "part long, supplier long, value double")).collect()
    assert [(r.effect, r.lines) for r in found] == [(0.0, 1)] * len(rows)


def test_spoiled_cells_of_repeated_entries(spark):
    m = [(0, 0, 0, NAN), (1, 0, 0, INF), (2, 1, 0, 1.0), (3, 1, 1, 2.0), (4, 5, 9, NAN)]
    n = [(10, 0, 0, 1.0), (11, 0, 1, 1.0), (12, 0, 1, 2.0), (13, 1, 7, -INF)]
    frames = [spark.createDataFrame(side, "line_id long, i long, j long, v double") for side in (m, n)]
    assert {tuple(r) for r in spoiled_cells(*frames, policy=SPLIT).collect()} == {(0, 2, 0), (1, 2, 0), (13, 1, 1)}
