"""The skew-aware join: forced splitting of heavy keys gives the plain join's rows."""

import collections

import pytest

from matweave.operators.products import DEFAULT_POLICY, SkewPolicy, _heavy_keys, _sampled_counts, cell_terms, key_counts, multiply, skew_join

TINY = SkewPolicy(rows_per_task=40, pairs_per_task=500, max_splits=16)


def _sides(spark):
    # made-up operands: key 0 is hot on both sides, key 1 only on the left, 7 has no partner
    left = [(n, 0, n % 5) for n in range(300)] + [(1000 + n, 1, n) for n in range(120)] + [(2000, 7, 1)]
    right = [(n, 0, n % 3) for n in range(200)] + [(500 + n, 1, 2) for n in range(3)] + [(900, 2, 2)]
    left_df = spark.createDataFrame(left, "lid long, k long, a long")
    right_df = spark.createDataFrame(right, "rid long, rk long, b long")
    return left_df, right_df


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_forced_split_equals_plain_join(spark, how):
    left, right = _sides(spark)
    if how != "inner":
        right = right.select("rk").distinct()
    plain = skew_join(left, right, "k", "rk", how, SkewPolicy(enabled=False))
    split = skew_join(left, right, "k", "rk", how, TINY, spread_left=["lid"], spread_right=None)
    assert _bag(split.select(*plain.columns)) == _bag(plain)


def test_hot_key_with_few_partners_is_split_by_its_pairs(spark):
    left = spark.range(300_000).selectExpr("id % 2 * id AS k")  # half of the rows have key 0
    right = spark.range(40).selectExpr("0L AS rk")  # 6 million pairs, hardly any sampled row
    (key,) = _heavy_keys(_sampled_counts(left, right, "k", "rk", DEFAULT_POLICY), DEFAULT_POLICY, True).collect()
    assert key["_hk"] == 0 and 150_000 * 40 / (key["_ls"] * key["_rs"]) <= DEFAULT_POLICY.pairs_per_task


def test_key_counts(spark):
    left, right = _sides(spark)
    got = {r.k: (r.left_rows, r.right_rows, r.pairs) for r in key_counts(left, right, "k", "rk").collect()}
    assert got[0] == (300, 200, 60000) and got[1] == (120, 3, 360) and got[7] == (1, 0, 0) and got[2] == (0, 1, 0)


def test_forced_split_product_on_tables(spark, odd_dir):
    from matweave.sources.tables import matrix_entries

    m = matrix_entries(spark, odd_dir, "M")
    n = matrix_entries(spark, odd_dir, "N")
    plain = {(r.i, r.j): r.v for r in multiply(m, n, "line_id", "line_id", SkewPolicy(enabled=False)).collect()}
    forced = SkewPolicy(rows_per_task=200, pairs_per_task=2000, max_splits=32)
    split = {(r.i, r.j): r.v for r in multiply(m, n, "line_id", "line_id", forced).collect()}
    assert split.keys() == plain.keys()
    for key, v in plain.items():
        w = split[key]
        assert v == w or (v != v and w != w) or abs(v - w) <= 1e-9 * max(1.0, abs(v))


def test_sampled_detection_still_gives_the_plain_join(spark):
    left, right = _sides(spark)
    sampled = SkewPolicy(rows_per_task=100, pairs_per_task=1000, max_splits=16, sample_hits=50)
    assert sampled.sample_fraction == 0.5
    plain = skew_join(left, right, "k", "rk", "inner", SkewPolicy(enabled=False))
    split = skew_join(left, right, "k", "rk", "inner", sampled, spread_left=["lid"])
    assert _bag(split.select(*plain.columns)) == _bag(plain)


def _expected(a, b):
    cells = collections.defaultdict(float)
    for i, k, v in a:
        for rk, j, w in b:
            if k == rk:
                cells[i, j] += v * w
    return cells


def test_tasks_of_a_product_follow_its_terms(spark):
    a = [(i, i * k % 7, float(k - 2)) for i in range(60) for k in range(6)]
    b = [(k, j, float(j % 5 - 2)) for k in range(7) for j in range(40)]
    left, right = (spark.createDataFrame(rows, "i long, j long, v double") for rows in (a, b))
    terms = cell_terms(left, right, SkewPolicy(terms_per_task=400))
    assert terms.rdd.getNumPartitions() == len(a) * 40 // 400  # more than the session's 8
    product = multiply(left, right, policy=SkewPolicy(terms_per_task=400))
    assert {(r.i, r.j): r.v for r in product.collect()} == _expected(a, b)


def test_merged_copies_keep_nan_infinities_and_huge_values(spark):
    inf, nan = float("inf"), float("nan")
    values = [[1.0, -2.0], [1.0, 1.0], [inf, 3.0], [inf, -inf], [0.0, 5.0], [-0.0], [nan, 1.0], [1e308, 1e308], [1e200, 1e200, 2.0]]
    partners = [[0.25, -0.5], [inf], [0.0], [1e-10, 1e-10], [-1e-300], [4.0, -4.0]]
    a = [(i, 0, v) for i, row in enumerate(values) for v in row]
    b = [(0, j, v) for j, column in enumerate(partners) for v in column]
    left, right = (spark.createDataFrame(rows, "i long, j long, v double") for rows in (a, b))
    got = {(r.i, r.j): r.v for r in multiply(left, right).collect()}
    want = _expected(a, b)
    assert got.keys() == want.keys()
    for cell, v in want.items():
        assert got[cell] == pytest.approx(v, rel=1e-12, abs=1e-280, nan_ok=True), cell
