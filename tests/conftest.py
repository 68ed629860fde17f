"""Shared fixtures: a local Spark session, table folders and a DuckDB checker.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from matweave.session import local_session
from table_checks import assert_rows_equal, duck

def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session(app="matweave-tests", checkpoint_dir=work, driver_memory="6g")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    root = data_root()
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        odd = os.path.join(root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    return odd


@pytest.fixture
def check_sql():
    """Compare a DataFrame with the rows of a DuckDB query over ``base_dir``."""

    def run(df, sql: str, base_dir: str):
        con = duck(base_dir)
        want = con.execute(sql).fetchall()
        names = [d[0] for d in con.description]
        assert df.columns == names, f"columns {df.columns} != {names}"
        got = [tuple(r) for r in df.collect()]
        assert_rows_equal(got, want, names)
        return len(got)

    return run
