"""Bounded float32 product jobs: reference SQL and hand-worked cases."""

import math

import pytest
from matweave.plans import bounded as B

CASES = [
    (B.matmul_bounded_float32, B.MATMUL_BOUNDED_FLOAT32_SQL),
    (B.zero_cells_report, B.ZERO_CELLS_REPORT_SQL),
    (B.compare_bounded_to_exact, B.COMPARE_BOUNDED_TO_EXACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_reference_sql(spark, check_sql, odd_dir, job, sql):
    check_sql(job(spark, odd_dir), sql, odd_dir)


def _entries(spark, rows):
    data = [(n, i, j, float(v), n) for n, (i, j, v) in enumerate(rows)]
    return spark.createDataFrame(data, "line_id long, i long, j long, v double, seq long")
