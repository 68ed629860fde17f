"""Hand-worked cases for the sparse products, orderings and text forms."""

import math

import pytest

from matweave.operators.products import multiply
from matweave.plans.products import outer_product

INF = float("inf")

CASES = {
    "basic": (
        [(0, 0, 1), (0, 1, 2), (1, 0, 3), (1, 1, 4)],
        [(0, 0, 5), (0, 1, 6), (1, 0, 7), (1, 1, 8)],
        {(0, 0): 19, (0, 1): 22, (1, 0): 43, (1, 1): 50},
        {},
    ),
    "unmatched": (
        [(0, 0, 2), (0, 2, 3), (1, 1, 4)],
        [(0, 1, 5), (2, 1, -1), (3, 0, 7)],
        {(0, 1): 7},
        {(1, None): None, (None, 0): None},
    ),
    "cancellation": ([(0, 0, 1), (0, 1, 1)], [(0, 0, 2), (1, 0, -2)], {(0, 0): 0.0}, {}),
    "duplicates": ([(0, 0, 1), (0, 0, 2)], [(0, 0, 10)], {(0, 0): 30}, {}),
    "precision": (
        [(0, 0, 16777216), (0, 1, 1), (0, 2, 1)],
        [(0, 0, 1), (1, 0, 1), (2, 0, 1)],
        {(0, 0): 16777218},
        {},
    ),
    "non_finite": ([(0, 0, INF), (0, 1, 1)], [(1, 0, 1)], {(0, 0): 1}, {(0, None): None}),
    "empty_operand": ([(0, 0, 1)], [], {}, {(0, None): None}),
}


def _df(spark, rows):
    data = [(n, i, j, float(v)) for n, (i, j, v) in enumerate(rows)]
    return spark.createDataFrame(data, "line_id long, i long, j long, v double")


@pytest.mark.parametrize("name", list(CASES))
def test_product_and_outer_product(spark, name):
    m_rows, n_rows, want, extra = CASES[name]
    m, n = _df(spark, m_rows), _df(spark, n_rows)
    got = {(r.i, r.j): r.v for r in multiply(m, n, "line_id", "line_id").collect()}
    assert got == want
    outer = {(r.i, r.j): r.v for r in outer_product(m, n).collect()}
    assert outer == {**want, **extra}


def test_zero_cell_is_positive_zero(spark):
    m = _df(spark, [(0, 0, -1)])
    n = _df(spark, [(0, 0, 0)])
    (row,) = multiply(m, n, "line_id", "line_id").collect()
    assert row.v == 0.0 and math.copysign(1.0, row.v) == 1.0


@pytest.mark.parametrize(
    "line,strict,lenient",
    [
        ("0,1,2.5,x", (0, 1, 2.5), ("0", "1", 2.5)),
        ("0,1", None, ("0", "1", None)),
        ("0,1,abc", None, ("0", "1", None)),
        ("0,,2.5", None, ("0", None, 2.5)),
        ("", None, (None, None, None)),
        ("a,b,2.5", None, ("a", "b", 2.5)),
        ("01,1,2.5", (1, 1, 2.5), ("01", "1", 2.5)),
        ("0,1,1e3", (0, 1, 1000.0), ("0", "1", 1000.0)),
        ("0, 1,2.5", (0, 1, 2.5), ("0", " 1", 2.5)),
        ("3000000000,1,2.5", (3000000000, 1, 2.5), ("3000000000", "1", 2.5)),
        ("99999999999999999999,1,2", None, ("99999999999999999999", "1", 2.0)),
        ("１,2,3", None, ("１", "2", 3.0)),
        ("1;2;3", None, ("1;2;3", None, None)),
        ("1,2,-Infinity\r", (1, 2, -INF), ("1", "2", -INF)),
    ],
)
def test_line_rules(spark, line, strict, lenient):
    from matweave.functions.parsing import lenient_fields, strict_fields

    df = spark.createDataFrame([(line,)], "line string")
    s = df.select(*[c.alias(n) for n, c in strict_fields("line").items()]).first()
    assert (tuple(s[:3]) if s.valid else None) == strict
    lz = df.select(*[c.alias(n) for n, c in lenient_fields("line").items()]).first()
    assert tuple(lz) == lenient


def test_outer_pairs_and_partial_products(spark):
    from matweave.operators.products import join_outer, partial_products

    m, n = _df(spark, CASES["unmatched"][0]), _df(spark, CASES["unmatched"][1])
    pairs = {tuple(r) for r in join_outer(m, n).collect()}
    assert pairs == {
        (0, 1, 0, 2.0, 5.0),
        (0, 1, 2, 3.0, -1.0),
        (1, None, 1, 4.0, None),
        (None, 0, 3, None, 7.0),
    }
    inner = [p for p in join_outer(m, n).collect() if p.lv is not None and p.rv is not None]
    products = sorted(tuple(r) for r in partial_products(spark.createDataFrame(inner)).collect())
    assert products == [(0, 1, -3.0), (0, 1, 10.0)]


@pytest.mark.parametrize("fmt", ["parquet", "text"])
def test_two_pass_product_through_either_stage_format(spark, tmp_path, fmt):
    from matweave.plans.products import two_pass_product

    m, n = _df(spark, CASES["basic"][0]), _df(spark, CASES["basic"][1])
    got = two_pass_product(spark, m, n, str(tmp_path / "stage"), str(tmp_path / "out"), fmt)
    assert {(r.i, r.j): r.v for r in got.collect()} == CASES["basic"][2]
    assert (tmp_path / "stage" / "_STAGE_COMPLETE").exists()


def test_incomplete_stage_is_refused(spark, tmp_path):
    from matweave.plans.products import read_stage

    spark.range(3).write.parquet(str(tmp_path / "stage"))  # a stage without its completion marker
    with pytest.raises(RuntimeError):
        read_stage(spark, str(tmp_path / "stage"))
