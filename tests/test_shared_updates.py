"""Jobs over the shared tables and the batch update reports."""

import pytest

from matweave.plans import shared as Sh
from matweave.plans import updates as U

CASES = [
    (Sh.supplier_part_cooccurrence, Sh.SUPPLIER_PART_COOCCURRENCE_SQL),
    (Sh.embedding_gram_matrix, Sh.EMBEDDING_GRAM_MATRIX_SQL),
    (Sh.part_nation_dot_pivot, Sh.PART_NATION_DOT_PIVOT_SQL),
    (U.entry_snapshot_as_of, U.ENTRY_SNAPSHOT_AS_OF_SQL),
    (U.late_updates_report, U.LATE_UPDATES_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_reference_sql(spark, check_sql, odd_dir, job, sql):
    check_sql(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_mid_scale_matches_reference_sql(spark, check_sql, mid_dir, job, sql):
    check_sql(job(spark, mid_dir), sql, mid_dir)
