"""Dense-matrix jobs: ``dense_left`` (A) and ``dense_right`` (B) as integer rows.

Each row's first column is both a value and the row's label.  Products are
64-bit after widening, so INT values near the limits do not overflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.operators import dense as D
from matweave.sources.tables import read_table

LEFT_COLS = ("x0", "x1", "x2", "x3")
RIGHT_COLS = ("y0", "y1", "y2", "y3")
#: Number of left labels shown by the first-rows view.
FIRST_LABELS = 20
#: Right labels kept per left label by the match report.
TOP_MATCHES = 5


def _left(spark, base_dir):
    return read_table(spark, base_dir, "dense_left")


def _right(spark, base_dir):
    return read_table(spark, base_dir, "dense_right")


def dense_pair_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dot product of every dense_left row with every dense_right row."""
    left = _left(spark, base_dir).select(F.col("row_id").alias("left_id"), F.col("x0").alias("a"), *LEFT_COLS)
    right = _right(spark, base_dir).select(F.col("row_id").alias("right_id"), F.col("y0").alias("c"), *RIGHT_COLS)
    pairs = D.pair_rows(left, right, LEFT_COLS, RIGHT_COLS, keep_left=["left_id", "a"], keep_right=["right_id", "c"])
    return pairs.select("left_id", "right_id", "a", "c", "product")


def row_dot_pivot_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """``A . Bᵀ`` in long form, summed per (left label, right label)."""
    return D.grouped_dots(_left(spark, base_dir), _right(spark, base_dir), "x0", "y0", LEFT_COLS, RIGHT_COLS)


def pivot_first_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-form rows of the first twenty left labels in ascending order (null first)."""
    return D.first_labels(row_dot_pivot_long(spark, base_dir), "a", FIRST_LABELS)


def row_dot_pivot_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """``A . Bᵀ`` as a wide table: one row per left label, one column per right label.

    The right labels are listed first (a small distinct query), so the pivot
    does not scan twice; ``spark.sql.pivotMaxValues`` bounds the width.
    """
    width = int(spark.conf.get("spark.sql.pivotMaxValues"))
    found = _right(spark, base_dir).select("y0").distinct().orderBy("y0").limit(width + 1).collect()
    if len(found) > width:
        raise ValueError(f"more than {width} right labels; use row_dot_pivot_long for a table this wide")
    labels = [r[0] for r in found]
    long = row_dot_pivot_long(spark, base_dir)
    return D.pivot_wide(long, "a", "c", "product", labels).orderBy(F.asc_nulls_first("a"))


def dense_top_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each left label, the five right labels with the largest summed dot product."""
    long = row_dot_pivot_long(spark, base_dir).where(F.col("a").isNotNull() & F.col("product").isNotNull())
    top = D.top_per_group(long, "a", [F.desc("product"), F.asc("c")], TOP_MATCHES)
    return top.select("a", "rank", "c", "product")


def dense_to_coo(spark: SparkSession, base_dir: str) -> DataFrame:
    """dense_left rows as coordinate entries ``(row_id, p, value)`` without nulls and zeros."""
    return D.to_coo(_left(spark, base_dir), "row_id", LEFT_COLS)


def dense_column_gram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ``Xᵀ . X`` of the dense_left columns as DECIMAL(38,0)."""
    return D.column_gram(_left(spark, base_dir), LEFT_COLS)


_DOTS = """
WITH pairs AS (
  SELECT l.row_id AS left_id, r.row_id AS right_id, l.x0 AS a, r.y0 AS c,
    CAST(l.x0 AS BIGINT) * r.y0 + CAST(l.x1 AS BIGINT) * r.y1 + CAST(l.x2 AS BIGINT) * r.y2
      + CAST(l.x3 AS BIGINT) * r.y3 AS product
  FROM dense_left l CROSS JOIN dense_right r),
long AS (SELECT a, c, CAST(sum(product) AS BIGINT) AS product FROM pairs GROUP BY a, c)"""

DENSE_PAIR_PRODUCTS_SQL = _DOTS + "\nSELECT left_id, right_id, a, c, product FROM pairs"

ROW_DOT_PIVOT_LONG_SQL = _DOTS + "\nSELECT a, c, product FROM long"

PIVOT_FIRST_ROWS_SQL = (
    _DOTS
    + """,
firsts AS (SELECT a FROM (SELECT DISTINCT a FROM long) ORDER BY a NULLS FIRST LIMIT 20)
SELECT l.a, l.c, l.product FROM long l
WHERE EXISTS (SELECT 1 FROM firsts f WHERE f.a IS NOT DISTINCT FROM l.a)"""
)

DENSE_TOP_MATCHES_SQL = (
    _DOTS
    + """
SELECT a, CAST(rank AS INTEGER) AS rank, c, product FROM (
  SELECT a, c, product, row_number() OVER (PARTITION BY a ORDER BY product DESC, c ASC) AS rank
  FROM long WHERE a IS NOT NULL AND product IS NOT NULL)
WHERE rank <= 5"""
)

DENSE_TO_COO_SQL = """
SELECT row_id, p, value FROM (
  SELECT row_id, 0 AS p, CAST(x0 AS BIGINT) AS value FROM dense_left
  UNION ALL SELECT row_id, 1, x1 FROM dense_left
  UNION ALL SELECT row_id, 2, x2 FROM dense_left
  UNION ALL SELECT row_id, 3, x3 FROM dense_left)
WHERE value IS NOT NULL AND value <> 0"""

DENSE_COLUMN_GRAM_SQL = """
WITH x AS (
  SELECT row_id, 0 AS p, CAST(x0 AS HUGEINT) AS v FROM dense_left
  UNION ALL SELECT row_id, 1, x1 FROM dense_left
  UNION ALL SELECT row_id, 2, x2 FROM dense_left
  UNION ALL SELECT row_id, 3, x3 FROM dense_left),
ps AS (SELECT * FROM (VALUES (0), (1), (2), (3)) t(p))
SELECT a.p, b.p AS q,
  (SELECT CAST(sum(x1.v * x2.v) AS DECIMAL(38,0)) FROM x x1 JOIN x x2 ON x1.row_id = x2.row_id
   WHERE x1.p = a.p AND x2.p = b.p) AS v
FROM ps a CROSS JOIN ps b"""
