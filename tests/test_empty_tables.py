"""Every job runs on tables that have the right schemas but no rows."""

import os

import pytest

from matweave.__main__ import jobs


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    out = tmp_path_factory.mktemp("empty")
    for name in os.listdir(small_dir):
        spark.read.parquet(os.path.join(small_dir, name)).limit(0).coalesce(1).write.parquet(str(out / name))
    return str(out)


@pytest.mark.parametrize("name", list(jobs()))
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    df = jobs()[name](spark, empty_dir)
    assert df.count() >= 0
