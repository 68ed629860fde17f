"""Sparse product jobs compared with their reference SQL on small tables."""

import pytest

from matweave.plans import products as P

CASES = [
    (P.matmul_text, P.MATMUL_TEXT_SQL),
    (P.join_pairs_table, P.JOIN_PAIRS_SQL),
    (P.chain_product_mng, P.CHAIN_PRODUCT_MNG_SQL),
    (P.matrix_square, P.MATRIX_SQUARE_SQL),
    (P.matrix_cube, P.MATRIX_CUBE_SQL),
    (P.gram_of_columns, P.GRAM_OF_COLUMNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, check_sql, small_dir, job, sql):
    check_sql(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_odd_tables(spark, check_sql, odd_dir, job, sql):
    check_sql(job(spark, odd_dir), sql, odd_dir)


MORE = [
    (P.matmul_outer_numeric, P.MATMUL_OUTER_NUMERIC_SQL),
    (P.sort_cells_text_order, P.SORT_CELLS_TEXT_ORDER_SQL),
    (P.matmul_sorted_export, P.MATMUL_SORTED_EXPORT_SQL),
    (P.matmul_two_pass_staged, P.MATMUL_TWO_PASS_STAGED_SQL),
    (P.trace_of_square, P.TRACE_OF_SQUARE_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_more_products_match_reference_sql(spark, check_sql, odd_dir, job, sql):
    check_sql(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("which", ["small", "mid"])
def test_cell_count_estimate_within_two_percent(spark, small_dir, mid_dir, which):
    base = small_dir if which == "small" else mid_dir
    exact_cells = P.matmul_text(spark, base).count()
    exact_terms = P.join_pairs_table(spark, base).count()
    got = P.approx_product_cell_count(spark, base).collect()[0]
    assert got.terms == exact_terms
    assert abs(got.cells_estimate - exact_cells) <= 0.02 * exact_cells


def test_frobenius_norm_counts(spark, odd_dir):
    """Zero tests on float sums depend on summation order; allow near-zero cells."""
    from table_checks import duck

    got = P.frobenius_norm_of_product(spark, odd_dir).collect()[0]
    con = duck(odd_dir)
    norm, cells, nonzero = con.execute(P.FROBENIUS_NORM_OF_PRODUCT_SQL).fetchone()
    near_zero = con.execute(P.PRODUCT + " SELECT count(*) FROM prod WHERE abs(v) < 1e-9").fetchone()[0]
    assert got.cells == cells
    assert abs(got.nonzero_cells - nonzero) <= near_zero
    assert (got.norm != got.norm and norm != norm) or abs(got.norm - norm) <= 1e-9 * norm


def _tied(a, b):
    return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


@pytest.mark.parametrize(
    "job,sql,group",
    [(P.top_cells_per_row, P.TOP_CELLS_PER_ROW_SQL, "i"), (P.top_cells_global, P.TOP_CELLS_GLOBAL_SQL, None)],
    ids=["per_row", "global"],
)
def test_top_cells_tie_aware(spark, odd_dir, job, sql, group):
    """Float sums of equal cells can differ in the last bit with summation order,
    so cells whose values tie within 1e-9 may trade ranks; values per rank must match."""
    from table_checks import duck

    got = job(spark, odd_dir)
    con = duck(odd_dir)
    want = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert got.columns == names
    rows = [r.asDict() for r in got.collect()]
    ref = [dict(zip(names, r)) for r in want]
    key = (lambda r: (r[group], r["rank"])) if group else (lambda r: r["rank"])
    by_key = {key(r): r for r in ref}
    assert len(rows) == len(ref)
    for r in rows:
        w = by_key[key(r)]
        assert _tied(r["v"], w["v"]), (r, w)
        if r["j"] != w["j"] or r.get("i") != w.get("i"):
            same = [x for x in ref if (not group or x[group] == r[group]) and _tied(x["v"], r["v"])]
            assert len(same) > 1, (r, w)


def test_product_split_plan_matches_exact_counts(spark, mid_dir):
    from matweave.plans.entries import join_work_by_inner_index

    plan = P.product_split_plan(spark, mid_dir).collect()
    work = {r.k: (r.m_entries, r.n_entries, r.terms) for r in join_work_by_inner_index(spark, mid_dir).collect()}
    assert plan
    for r in plan:
        assert (r.m_entries, r.n_entries, r.terms) == work[r.k]
        assert r.m_buckets >= 1 and r.n_buckets >= 1
    heaviest = max(work.items(), key=lambda kv: kv[1][0])[0]
    assert heaviest in {r.k for r in plan}
