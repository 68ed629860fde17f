"""Infinite, NaN, cancelling and tied values in the jobs, and operands too long for their short paths."""

import datetime as dt

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from matweave.plans import products as P
from matweave.plans import staged
from matweave.plans.bounded import COMPARE_BOUNDED_TO_EXACT_SQL, compare_bounded_to_exact
from matweave.session import fresh_dir
from matweave.streaming.updates import UPDATES_SCHEMA, run_incremental_product_stream

AT = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
INF, NAN = float("inf"), float("nan")


@pytest.fixture
def landed(tmp_path):
    """Write made-up lines as table coo_lines and return the folder."""

    def write(**lines: list[str]) -> str:
        rows = [(name, line) for name, own in lines.items() for line in own]
        columns = {"line_id": range(len(rows)), "matrix": [r[0] for r in rows], "path": ["f"] * len(rows)}
        columns |= {"line_no": range(len(rows)), "line": [r[1] for r in rows], "ingested_at": [AT] * len(rows)}
        pq.write_table(pa.table({k: list(v) for k, v in columns.items()}), tmp_path / "coo_lines.parquet")
        return str(tmp_path)

    return write


def test_finite_sum_that_overflows_float32_is_listed(spark, landed, check_sql):
    folder = landed(M=["0,0,1e20", "1,0,1"], N=["0,0,1e20", "0,1,1"])
    found = compare_bounded_to_exact(spark, folder)
    assert [(r.i, r.j, r.bounded) for r in found.collect()] == [(0, 0, INF)]
    check_sql(found, COMPARE_BOUNDED_TO_EXACT_SQL, folder)


def test_cancelling_terms_give_a_zero_cell(spark, landed, check_sql):
    folder = landed(M=["0,0,0.1", "0,1,0.2", "0,2,-0.3", "1,0,1e-30"], N=["0,0,1", "1,0,1", "2,0,1"])
    found = P.frobenius_norm_of_product(spark, folder)
    assert tuple(found.first())[1:] == (2, 1)
    check_sql(found, P.FROBENIUS_NORM_OF_PRODUCT_SQL, folder)


def test_values_apart_by_rounding_tie(spark, landed, check_sql):
    folder = landed(M=["0,0,0.1", "0,1,0.2", "0,2,0.3", "0,3,inf"], N=["0,5,1", "1,5,1", "2,4,1", "3,6,-infinity"])
    found = P.top_cells_per_row(spark, folder)
    assert [r.j for r in found.orderBy("rank").collect()][:2] == [4, 5]
    check_sql(found, P.TOP_CELLS_PER_ROW_SQL, folder)


@pytest.mark.parametrize("copies", [["1", "-1"], ["0", "2"], ["3", "4"], ["NaN", "1"]])
def test_trace_multiplies_before_it_sums(spark, landed, check_sql, copies):
    folder = landed(G=["0,1,Infinity", *(f"1,0,{v}" for v in copies), "2,2,3", "2,2,1"])
    check_sql(P.trace_of_square(spark, folder), P.TRACE_OF_SQUARE_SQL, folder)


def test_streamed_cell_recovers_from_nan(spark, tmp_path):
    steps = [[(1, "M", 0, 0, INF), (2, "N", 0, 0, 0.0), (3, "N", 0, 1, 2.0)], [(4, "N", 0, 0, 1.0), (5, "M", 1, 0, 1.0)]]
    for n, rows in enumerate(steps):
        batch = spark.createDataFrame([(*r, AT, AT) for r in rows], UPDATES_SCHEMA)
        batch.coalesce(1).write.parquet(str(tmp_path / "src" / str(n)))
    found = run_incremental_product_stream(spark, str(tmp_path / "src" / "*"), str(tmp_path / "store"), files_per_batch=1)
    assert {(r.i, r.j): r.v for r in found.collect()} == {(0, 0): INF, (0, 1): INF, (1, 0): 1.0, (1, 1): 2.0}


def test_each_finished_run_has_its_own_output(spark, odd_dir):
    out = fresh_dir(spark, "runs")
    first = {tuple(r) for r in staged.resume_runs(spark, odd_dir, out).select("run_id", "i", "j").collect()}
    folders = spark.read.parquet(*staged._finished_writes(spark, f"{out}/sums")).select(F.regexp_extract(F.input_file_name(), r"run_id=(\d+)/", 1))
    assert {int(r[0]) for r in folders.distinct().collect()} == {r[0] for r in first}
    assert {tuple(r) for r in staged.resume_runs(spark, odd_dir, out).select("run_id", "i", "j").collect()} == first
