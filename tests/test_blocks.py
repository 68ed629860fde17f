"""Products summed in blocks of rows give the cells of plain sums, and move fewer rows."""

import collections

import pytest

from matweave.operators import blocks
from matweave.operators.audit import row_sparsity
from matweave.operators.products import DEFAULT_POLICY, SkewPolicy, block_number, column_gram, multiply

#: Every row is counted, products of over 50 terms take blocks, and rows of over 300 are kept out of them.
BLOCKS = SkewPolicy(rows_per_task=1000, terms_per_task=50, terms_per_block=300)


def _cells(a, b):
    cells = collections.defaultdict(float)
    for i, k, v in a:
        for rk, j, w in b:
            if k == rk:
                cells[i, j] += v * w
    return cells


def test_blocks_give_every_cell(spark):
    inf, nan = float("inf"), float("nan")
    odd = [(70, 0, inf), (71, 1, nan), (72, 2, -0.0), (-3, 1, 2.0), (2**40, 99, 1.0), (5, 1, 1.0), (5, 1, 2.0)]
    a = [(i, i * k % 7, float(k - 2)) for i in range(60) for k in range(6)] + odd
    a += [(1000, k, 1.0) for k in range(7) for _ in range(9)]  # a long row
    b = [(k, j, float(j % 5 - 2)) for k in range(7) for j in range(-5, 35)]
    left, right = (spark.createDataFrame(rows, "i long, j long, v double") for rows in (a, b))
    product = multiply(left, right, policy=BLOCKS)
    assert "FlatMapGroupsInArrow" in product._jdf.queryExecution().toString()
    rows = product.collect()
    want = _cells(a, b)
    assert len(rows) == len(want)
    for i, j, v in rows:
        assert v == pytest.approx(want[i, j], nan_ok=True) and str(v) != "-0.0", (i, j)


def test_blocks_of_larger_products_are_not_larger():
    for terms in (3e8, 2e9, 1e10):
        assert terms / block_number(terms, DEFAULT_POLICY) <= 4_000_000


def test_gram_of_columns_sums_a_pair_of_columns_once(spark):
    m = [(i, j * (i % 3 + 1) - 4, float((i + j) % 5 - 2)) for i in range(40) for j in range(8)]
    m += [(i, -9, 1.0) for i in range(40)] + [(3, 7, float("inf")), (3, 7, 1.0), (4, 50, float("nan"))]  # -9: a long column
    frame = spark.createDataFrame(m, "i long, j long, v double")
    want = _cells([(j, i, v) for i, j, v in m], m)
    for policy in (BLOCKS, DEFAULT_POLICY):
        gram = column_gram(frame, policy)
        rows = gram.collect()
        assert len(rows) == len(want)
        for i, j, v in rows:
            assert v == pytest.approx(want[i, j], nan_ok=True), (i, j)
    plan = column_gram(frame, BLOCKS)._jdf.queryExecution().toString()
    assert "FlatMapGroupsInArrow" in plan and "low" in plan


def test_null_values_and_text_indices_keep_their_sums(spark):
    a = spark.createDataFrame([(i, 0, None if i % 2 else 1.0) for i in range(80)], "i long, j long, v double")
    b = spark.createDataFrame([(0, j, 2.0) for j in range(3)], "i long, j long, v double")
    got = {(r.i, r.j): r.v for r in multiply(a, b, policy=BLOCKS).collect()}
    assert got == {(i, j): None if i % 2 else 2.0 for i in range(80) for j in range(3)}
    text = a.where("v = 1").selectExpr("cast(i as string) AS i", "j", "v")
    assert multiply(text, b, policy=BLOCKS).count() == 120


def test_a_row_goes_on_over_slices_and_batches(monkeypatch):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(blocks, "SLICE", 7)
    b = sorted((k, j, float(k + j)) for k in range(4) for j in range(k, 9))
    a = sorted((i, k, float(i - k)) for i in range(5) for k in range(5) for _ in range(i))
    rows = [(False, *r) for r in b] + [(True, *r) for r in a]
    parts = [rows[n : n + 11] for n in range(0, len(rows), 11)]
    batches = [pa.RecordBatch.from_arrays([pa.array(np.array(c)) for c in zip(*p)], ["left", "x", "y", "v"]) for p in parts]
    got = [tuple(r.values()) for out in blocks.sum_block(iter(batches)) for r in out.to_pylist()]
    assert len(got) == len({r[:2] for r in got})
    assert {(i, j): v for i, j, v in got} == _cells(a, b)


def test_tasks_that_unite_columns_follow_their_number(spark):
    a = spark.range(40).selectExpr("id AS i", "id % 4 AS j", "1D AS v")
    b = spark.range(4000).selectExpr("id % 4 AS i", "id * 64 AS j", "1D AS v")
    found = row_sparsity(a, b, BLOCKS)
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().toString()
    assert {(r.cells, r.terms) for r in found.collect()} == {(1000, 1000)}
