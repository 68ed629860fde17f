"""Jobs around the stored product: layout, audit, size and current state."""

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F
from matweave.operators.audit import audit_rows, implied_row_totals, row_sparsity
from matweave.operators.products import SkewPolicy, multiply
from matweave.plans import stored_products as S
from matweave.session import fresh_dir
from matweave.sources.buckets import open_buckets, with_bucket, write_buckets
#: Small limits, so that common keys are split over tasks.
SPLIT = SkewPolicy(rows_per_task=3, pairs_per_task=10)


def _coo(spark, rows):
    return spark.createDataFrame([(n, i, j, float(v)) for n, (i, j, v) in enumerate(rows)], "line_id long, i long, j long, v double")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_buckets_follow_the_size_of_the_product(spark):
    m, n = _coo(spark, [(i, 0, 1) for i in range(60)]), _coo(spark, [(0, j, 1) for j in range(10)])
    assert S.bucket_number(m, n, terms_per_bucket=20) == 30
    assert S.bucket_number(m, n) == S.bucket_number(m, n.limit(0)) == S.BUCKETS


def test_partitioned_product(spark, check_sql, odd_dir):
    found = S.matmul_text_partitioned_output(spark, odd_dir, 4)
    check_sql(found.drop("bucket"), S.MATMUL_TEXT_PARTITIONED_OUTPUT_SQL, odd_dir)
    assert found.groupBy("i").agg(F.count_distinct("bucket").alias("n")).where("n > 1").isEmpty()


def test_buckets_depend_on_the_row_alone_and_spare_shuffles(spark):
    rows = [(i * 977 - 10**15 * (i % 3), j, i + j) for i in range(1200) for j in range(2)]
    tables = []
    for n, part in enumerate((rows, rows[::-1][:1800])):
        name, path = f"cells_{fresh_dir(spark, 'x')[-32:]}", f"{fresh_dir(spark, 'buckets')}/cells"
        tables.append((write_buckets(_coo(spark, part), name, path, 6), path))
    where = [{r.i: r.bucket for r in with_bucket(t).collect()} for t, _ in tables]
    assert all(where[0][i] == b for i, b in where[1].items())
    sizes = collections.Counter(where[0].values())
    assert set(sizes) == set(range(6)) and all(100 <= n <= 400 for n in sizes.values())
    again = open_buckets(spark, f"again_{tables[0][1].split('/')[-2]}", tables[0][1], 6)
    assert again.count() == len(rows)
    for table in (tables[0][0], again):
        assert "Exchange" not in _plan(table.groupBy("i").agg(F.sum("v")))
    joined = tables[0][0].hint("merge").join(tables[1][0].select("i", F.col("v").alias("w")), "i")
    assert "Exchange" not in _plan(joined)


def test_bucket_number_must_be_positive(spark):
    with pytest.raises(ValueError):
        write_buckets(_coo(spark, [(0, 0, 1)]), "never", "never", 0)


INF, NAN = float("inf"), float("nan")
LEFT = [(0, 0, 2), (0, 1, 3), (1, 0, INF), (2, 1, 1e200), (3, 2, 1), (4, 9, 5), (5, 3, 1), (6, 0, -4), (6, 0, 4), (7, 4, 1)]
RIGHT = [(0, 0, 1), (0, 1, 0), (0, 2, -3), (1, 0, 1e200), (1, 1, -1e200), (2, 0, NAN), (3, 0, INF), (3, 1, 2), (4, 5, 1e-3)]


def test_implied_totals_follow_each_term(spark):
    terms = collections.defaultdict(list)
    for i, k, a in LEFT:
        for k2, _, b in RIGHT:
            if k == k2:
                with np.errstate(all="ignore"):
                    terms[i].append(np.float64(a) * np.float64(b))
    got = {r.i: r.total for r in implied_row_totals(_coo(spark, LEFT), _coo(spark, RIGHT), SPLIT).collect()}
    with np.errstate(all="ignore"):
        want = {i: (float(np.sum(t)), float(np.sum(np.abs(t)))) for i, t in terms.items()}
    assert got.keys() == want.keys()
    for i, (total, size) in want.items():
        assert got[i] == pytest.approx(total, abs=1e-9 * size if size < INF else 0, nan_ok=True), i


def test_audit_finds_lost_and_doubled_cells(spark):
    m, n = _coo(spark, LEFT), _coo(spark, RIGHT)
    written = multiply(m, n).collect()
    matches = lambda rows: {r.i: r.matches for r in audit_rows(spark.createDataFrame(rows, "i long, j long, v double"), m, n).collect()}
    assert all(matches(written).values())
    cell = next(r for r in written if (r.i, r.j) == (7, 5))
    assert {i for i, ok in matches([r for r in written if r != cell]).items() if not ok} == {7}
    assert {i for i, ok in matches([*written, cell, (8, 8, 1.0)]).items() if not ok} == {7, 8}


def test_row_sparsity_counts_each_column_once(spark):
    rng = np.random.default_rng(2)
    left = [(int(i), int(k), 0) for i, k in rng.integers(0, 6, (60, 2))]
    right = [(int(k), int(j) * 37 - 2000, 1) for k, j in rng.integers(0, 6, (80, 2)) * [1, 30]] + [(0, -(2**63), 1), (0, 2**63 - 1, 1)]
    pairs = [(i, j) for i, k, _ in left for k2, j, _ in right if k == k2]
    want = {i: (len({j for i2, j in pairs if i2 == i}), sum(i2 == i for i2, _ in pairs)) for i, _ in pairs}
    found = row_sparsity(_coo(spark, left), _coo(spark, right), SPLIT)
    assert {r.i: (r.cells, r.terms) for r in found.collect()} == want


def test_repeated_updates_change_nothing(spark, small_dir, tmp_path):
    for name in ("coo_lines", "entry_updates"):
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        (df.unionByName(df) if name == "entry_updates" else df).write.parquet(str(tmp_path / f"{name}.parquet"))
    key = lambda r: (r.i, r.j)
    once, twice = (sorted(S.product_of_files_and_updates(spark, d).collect(), key=key) for d in (small_dir, str(tmp_path)))
    assert [(r.i, r.j, r.terms) for r in once] == [(r.i, r.j, r.terms) for r in twice]
    assert np.allclose([r.v for r in once], [r.v for r in twice], equal_nan=True)
