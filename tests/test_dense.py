"""Dense-row jobs: reference SQL, hand-worked cases and the large-operand path."""

import pytest
from matweave.plans import dense as Dn

CASES = [
    (Dn.dense_pair_products, Dn.DENSE_PAIR_PRODUCTS_SQL),
    (Dn.row_dot_pivot_long, Dn.ROW_DOT_PIVOT_LONG_SQL),
    (Dn.pivot_first_rows, Dn.PIVOT_FIRST_ROWS_SQL),
    (Dn.dense_top_matches, Dn.DENSE_TOP_MATCHES_SQL),
    (Dn.dense_to_coo, Dn.DENSE_TO_COO_SQL),
    (Dn.dense_column_gram, Dn.DENSE_COLUMN_GRAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_reference_sql(spark, check_sql, odd_dir, job, sql):
    check_sql(job(spark, odd_dir), sql, odd_dir)


def test_wide_pivot_has_one_column_per_right_label(spark, odd_dir):
    wide = Dn.row_dot_pivot_wide(spark, odd_dir)
    from matweave.sources.tables import read_table

    labels = {r[0] for r in read_table(spark, odd_dir, "dense_right").select("y0").distinct().collect()}
    assert wide.columns == ["a"] + [str(x) for x in sorted(labels)]
    assert wide.count() == read_table(spark, odd_dir, "dense_left").select("x0").distinct().count()
