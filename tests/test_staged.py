"""Staged-run jobs compared with their reference SQL, and restart behaviour."""

import pytest

from matweave.plans import staged as S

CASES = [
    (S.read_keyed_lines, S.READ_KEYED_LINES_SQL),
    (S.stage_run_status, S.STAGE_RUN_STATUS_SQL),
    (S.orphan_stage_files, S.ORPHAN_STAGE_FILES_SQL),
    (S.resume_staged_product, S.RESUME_STAGED_PRODUCT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_reference_sql(spark, check_sql, odd_dir, job, sql):
    check_sql(job(spark, odd_dir), sql, odd_dir)


def test_resume_skips_runs_already_written(spark, odd_dir, tmp_path):
    out = str(tmp_path / "resume")
    first = S.resume_runs(spark, odd_dir, out).count()
    again = S.resume_runs(spark, odd_dir, out).count()
    assert first == again > 0
