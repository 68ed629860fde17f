"""Randomised laws of the sparse product, checked against NumPy."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from matweave.operators.products import multiply, multiply_chain, transpose

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def entries(rows, cols):
    cell = st.tuples(st.integers(0, rows - 1), st.integers(0, cols - 1), st.integers(-4, 4))
    return st.lists(cell, max_size=25)


def _df(spark, rows):
    data = [(n, i, j, float(v)) for n, (i, j, v) in enumerate(rows)]
    return spark.createDataFrame(data, "line_id long, i long, j long, v double")


def _dense(rows, shape):
    a = np.zeros(shape)
    for i, j, v in rows:
        a[i, j] += v
    return a


def _to_dense(df, shape):
    a = np.zeros(shape)
    for r in df.collect():
        a[r.i, r.j] += r.v
    return a


@SETTINGS
@given(entries(4, 5), entries(5, 3))
def test_product_equals_numpy(spark, a, b):
    got = _to_dense(multiply(_df(spark, a), _df(spark, b), "line_id", "line_id"), (4, 3))
    assert np.array_equal(got, _dense(a, (4, 5)) @ _dense(b, (5, 3)))


@SETTINGS
@given(entries(3, 4), entries(4, 3), entries(3, 2))
def test_transpose_and_associativity(spark, a, b, c):
    da, db, dc = _df(spark, a), _df(spark, b), _df(spark, c)
    ab_t = _to_dense(transpose(multiply(da, db)), (3, 3))
    bt_at = _to_dense(multiply(transpose(db), transpose(da)), (3, 3))
    assert np.array_equal(ab_t, bt_at)
    chained = _to_dense(multiply_chain(da, db, dc), (3, 2))
    assert np.array_equal(chained, _dense(a, (3, 4)) @ _dense(b, (4, 3)) @ _dense(c, (3, 2)))


@SETTINGS
@given(entries(4, 4))
def test_identity_and_split_entries(spark, a):
    ident = [(k, k, 1) for k in range(4)]
    got = _to_dense(multiply(_df(spark, a), _df(spark, ident)), (4, 4))
    assert np.array_equal(got, _dense(a, (4, 4)))
    split = [(i, j, part) for i, j, v in a for part in (v - 1, 1)]
    b = [(0, 0, 2), (1, 2, 3), (3, 1, -1)]
    assert np.array_equal(
        _to_dense(multiply(_df(spark, split), _df(spark, b)), (4, 4)),
        _to_dense(multiply(_df(spark, a), _df(spark, b)), (4, 4)),
    )


@SETTINGS
@given(entries(4, 5), entries(5, 3))
def test_repartitioning_changes_nothing(spark, a, b):
    da, db = _df(spark, a), _df(spark, b)
    base = _to_dense(multiply(da, db), (4, 3))
    moved = _to_dense(multiply(da.repartition(7), db.repartition(3, "i")), (4, 3))
    assert np.array_equal(base, moved)
