"""matweave: distributed sparse and dense matrix products on Spark DataFrames.

A sparse matrix is a DataFrame of coordinate entries ``(i, j, v)``. Products are
equi-joins on the shared inner index followed by grouped sums, so Catalyst plans
them and Spark distributes them. The package is organised as:

* ``functions``  column expressions: line parsing rules and number formatting
* ``sources``    reading the landing tables and writing text outputs
* ``operators``  the matrix operators (joins, products, reductions, dense ops)
* ``plans``      runnable jobs: each takes ``(spark, base_dir)`` and returns a DataFrame
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
