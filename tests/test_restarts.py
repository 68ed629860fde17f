"""Loads and restarts that come in pieces, and values at the edges of their types."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from matweave.operators.products import distinct_count_sketch
from matweave.plans import staged
from matweave.session import fresh_dir

LINES = "line_id long, matrix string, path string, line_no long, line string"


def test_restart_ignores_half_written_sums(spark, odd_dir):
    out = fresh_dir(spark, "restart")
    whole = staged.resume_runs(spark, odd_dir, fresh_dir(spark, "whole"))
    spark.createDataFrame([(0, 0, 1.0, 1)], "i long, j long, v double, run_id long").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{out}/sums/{uuid.uuid4().hex}")
    key = lambda df: sorted(tuple(r) for r in df.select("run_id", "i", "j").collect())
    assert key(staged.resume_runs(spark, odd_dir, out)) == key(whole)


def test_cell_count_estimate_of_long_columns(spark):
    for seed in range(3):
        a = spark.range(20000).select((F.col("id") * 7 + seed).alias("i"), (F.col("id") % 3).alias("j"))
        b = spark.range(6).select((F.col("id") % 3).alias("i"), (F.col("id") % 2).alias("j"))
        estimate = distinct_count_sketch(a, b).agg(F.sum("estimate")).first()[0]
        exact = a.withColumnRenamed("j", "k").join(b.withColumnRenamed("i", "k"), "k").select("i", "j").distinct().count()
        assert abs(estimate - exact) <= 0.02 * exact
