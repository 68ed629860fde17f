"""Physical plans of the core product: the shape we rely on at scale."""

import pytest

from matweave.operators.products import multiply
from matweave.sources.tables import matrix_entries, strict_entries, with_strict_parse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_product_plan_has_partial_sum_and_no_cartesian_or_python(spark, small_dir):
    m = matrix_entries(spark, small_dir, "M")
    n = matrix_entries(spark, small_dir, "N")
    plan = _plan(multiply(m, n, "line_id", "line_id"))
    assert "partial_sum" in plan
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_scan_pushes_matrix_filter_and_prunes_columns(spark, small_dir):
    m = matrix_entries(spark, small_dir, "M").select("i", "j", "v")
    text = m._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(matrix), EqualTo(matrix,M)]" in text or "In(matrix, [M])" in text
    assert "ReadSchema: struct<line_id:bigint,matrix:string,line:string>" in text
    assert "ingested_at" not in text.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("parse", [strict_entries, with_strict_parse])
def test_a_line_is_split_once(spark, parse):
    lines = spark.createDataFrame([(1, "M", "1,2,3.5"), (2, "M", "x")], "line_id long, matrix string, line string")
    plan = parse(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
