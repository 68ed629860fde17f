"""Bounded float32 product jobs over the M and N coordinate lines.

The shape is ``(m, n, p) = (1000, 5000, 300)``; for a repeated coordinate only
the latest line counts (greatest ``ingested_at``, then ``path``, ``line_no``,
``line_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.operators.bounded import Shape, bounded_product, prepare_operands, zero_cells
from matweave.operators.products import multiply
from matweave.plans.entry_sql import ENTRIES
from matweave.session import fresh_dir, work_root
from matweave.sources.tables import coordinate_lines, strict_entries
from matweave.sources.text import read_coo, write_coo

#: Shape of the bounded product: M is 1000 x 5000 and N is 5000 x 300.
SHAPE = Shape(m=1000, n=5000, p=300)
#: Columns that rank repeated lines of one coordinate, most significant first.
LATEST_ORDER = ("ingested_at", "path", "line_no", "line_id")


def bounded_operands(spark: SparkSession, base_dir: str, shape: Shape = SHAPE) -> tuple[DataFrame, DataFrame]:
    """M and N clipped to ``shape``, one entry per coordinate (the latest line)."""
    keep = ("line_id",) + LATEST_ORDER[:3]
    m = strict_entries(coordinate_lines(spark, base_dir, ["M"]), keep)
    n = strict_entries(coordinate_lines(spark, base_dir, ["N"]), keep)
    mc, nc = prepare_operands(m, n, shape, LATEST_ORDER)
    # Each operand is read several times (pairs, NaN cells, evaluated cells).
    work_root(spark)
    return mc.checkpoint(eager=True), nc.checkpoint(eager=True)


def matmul_bounded_float32(spark: SparkSession, base_dir: str) -> DataFrame:
    """Float32 ``M . N`` within the shape; zero cells dropped, written as ``i,j,v`` text."""
    mc, nc = bounded_operands(spark, base_dir)
    out = fresh_dir(spark, "matmul_bounded_float32")
    write_coo(bounded_product(mc, nc, SHAPE), out)
    back = read_coo(spark, out)
    return back.select("i", "j", F.col("v").cast("float").alias("v"))


def zero_cells_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evaluated cells of the bounded float32 product whose value is exactly zero."""
    mc, nc = bounded_operands(spark, base_dir)
    return zero_cells(mc, nc, SHAPE)


def _present_nonzero(x):
    return x.isNotNull() & ((x != 0.0) | F.isnan(x))


def _infinite(x):
    return x.isin(float("inf"), float("-inf"))


def _finite(x):
    return ~F.isnan(x) & ~_infinite(x)


def compare_bounded_to_exact(spark: SparkSession, base_dir: str, tolerance: float = 1e-6) -> DataFrame:
    """Cells where the float32 bounded product and a double product disagree."""
    mc, nc = bounded_operands(spark, base_dir)
    bounded = bounded_product(mc, nc, SHAPE).select("i", "j", F.col("v").cast("double").alias("bounded"))
    exact = multiply(mc, nc).withColumnRenamed("v", "exact")
    both = exact.join(bounded, ["i", "j"], "full_outer")
    e, b = F.col("exact"), F.col("bounded")
    only_one = (e.isNull() & _present_nonzero(b)) | (b.isNull() & _present_nonzero(e))
    both_present = e.isNotNull() & b.isNotNull()
    one_nan = both_present & (F.isnan(e) != F.isnan(b))
    far = both_present & _finite(e) & _finite(b) & (F.abs(e - b) > tolerance * F.greatest(F.lit(1.0), F.abs(e)))
    unequal_inf = both_present & (_infinite(e) | _infinite(b)) & ~F.isnan(e) & ~F.isnan(b) & (e != b)
    return both.where(only_one | one_nan | far | unequal_inf).select("i", "j", "exact", "bounded")


_BOUNDED_BASE = (
    ENTRIES
    + """,
mb AS (
  SELECT i, j, v FROM entries WHERE matrix = 'M' AND i >= 0 AND i < 1000 AND j >= 0 AND j < 5000
  QUALIFY row_number() OVER (PARTITION BY i, j ORDER BY ingested_at DESC, path DESC, line_no DESC, line_id DESC) = 1),
nb AS (
  SELECT i, j, v FROM entries WHERE matrix = 'N' AND i >= 0 AND i < 5000 AND j >= 0 AND j < 300
  QUALIFY row_number() OVER (PARTITION BY i, j ORDER BY ingested_at DESC, path DESC, line_no DESC, line_id DESC) = 1),
pairs AS (
  SELECT mb.i, nb.j, mb.j AS k, CAST(mb.v AS FLOAT) * CAST(nb.v AS FLOAT) AS term
  FROM mb JOIN nb ON mb.j = nb.i),
folded AS (
  SELECT i, j, list_reduce(list_prepend(CAST(0 AS FLOAT), list(term ORDER BY k)), lambda acc, x: acc + x) AS v
  FROM pairs GROUP BY i, j),
nan_cells AS (
  SELECT mb.i, r.j FROM mb, range(300) r(j)
  WHERE (isnan(mb.v) OR isinf(mb.v)) AND NOT EXISTS (SELECT 1 FROM nb WHERE nb.i = mb.j AND nb.j = r.j)
  UNION
  SELECT r.i, nb.j FROM nb, range(1000) r(i)
  WHERE (isnan(nb.v) OR isinf(nb.v)) AND NOT EXISTS (SELECT 1 FROM mb WHERE mb.i = r.i AND mb.j = nb.i)),
cells AS (
  SELECT coalesce(f.i, c.i) AS i, coalesce(f.j, c.j) AS j,
    CASE WHEN c.i IS NOT NULL THEN CAST('nan' AS FLOAT) ELSE f.v END AS v
  FROM folded f FULL JOIN nan_cells c ON f.i = c.i AND f.j = c.j),
evaluated AS (
  SELECT DISTINCT i, r.j FROM mb, range(300) r(j)
  UNION
  SELECT DISTINCT r.i, j FROM nb, range(1000) r(i))"""
)

MATMUL_BOUNDED_FLOAT32_SQL = _BOUNDED_BASE + "\nSELECT i, j, v FROM cells WHERE isnan(v) OR v <> 0"

ZERO_CELLS_REPORT_SQL = (
    _BOUNDED_BASE
    + """
SELECT e.i, e.j FROM evaluated e
WHERE NOT EXISTS (SELECT 1 FROM cells c WHERE c.i = e.i AND c.j = e.j AND (isnan(c.v) OR c.v <> 0))"""
)

COMPARE_BOUNDED_TO_EXACT_SQL = (
    _BOUNDED_BASE
    + """,
b AS (SELECT i, j, CAST(v AS DOUBLE) AS v FROM cells WHERE isnan(v) OR v <> 0),
e AS (SELECT mb.i, nb.j, sum(mb.v * nb.v) AS v FROM mb JOIN nb ON mb.j = nb.i GROUP BY mb.i, nb.j),
both_sides AS (
  SELECT coalesce(e.i, b.i) AS i, coalesce(e.j, b.j) AS j, e.v AS exact, b.v AS bounded
  FROM e FULL JOIN b ON e.i = b.i AND e.j = b.j)
SELECT i, j, exact, bounded FROM both_sides
WHERE (exact IS NULL AND (isnan(bounded) OR bounded <> 0))
   OR (bounded IS NULL AND (isnan(exact) OR exact <> 0))
   OR (exact IS NOT NULL AND bounded IS NOT NULL AND isnan(exact) <> isnan(bounded))
   OR (exact IS NOT NULL AND bounded IS NOT NULL AND isfinite(exact) AND isfinite(bounded)
       AND abs(exact - bounded) > 1e-6 * greatest(1.0, abs(exact)))
   OR ((isinf(exact) OR isinf(bounded)) AND NOT isnan(exact) AND NOT isnan(bounded) AND exact <> bounded)"""
)
