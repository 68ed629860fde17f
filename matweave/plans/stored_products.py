"""Jobs around the stored product ``M . N``: its layout, its audit, its size and its current state."""

from __future__ import annotations

import uuid
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matweave.functions.parsing import positive_zero
from matweave.operators.audit import audit_rows, row_sparsity, spoiled_cells
from matweave.operators.entries import non_finite
from matweave.operators.products import deal_terms, join_pairs, key_counts, multiply
from matweave.plans.entries import consolidate_duplicates
from matweave.plans.entry_sql import ENTRIES, PRODUCT
from matweave.plans.ingest import read_entries
from matweave.plans.products import operands, product_from_lines
from matweave.plans.updates import snapshot, updates
from matweave.session import fresh_dir
from matweave.sources.buckets import with_bucket, write_buckets
from matweave.sources.tables import coordinate_lines, strict_entries

#: Fewest buckets of the partitioned product, if the caller names no number.
BUCKETS = 16
#: Most partial products, on average, whose cells such a bucket holds.
TERMS_PER_BUCKET = 4_000_000


def bucket_number(m: DataFrame, n: DataFrame, terms_per_bucket: int = TERMS_PER_BUCKET) -> int:
    """Buckets for ``M . N``: one task writes and sorts a bucket, so their number follows that of partial products."""
    terms = key_counts(m, n, "j", "i").agg(F.sum(F.col("pairs").cast("double"))).first()[0] or 0
    return max(BUCKETS, ceil(terms / terms_per_bucket))


def matmul_text_partitioned_output(spark: SparkSession, base_dir: str, buckets: int | None = None) -> DataFrame:
    """``M . N`` written in ``buckets`` of its row index, with the bucket of each cell; by default, as many as its size needs.

    The table stays registered in the session as ``product_<id>``, so later sums and joins by row read it
    without a shuffle.
    """
    ops = operands(spark, base_dir, "partitioned_product", ["M", "N"])
    if buckets is None:
        buckets = bucket_number(ops["M"], ops["N"])
    product = multiply(ops["M"], ops["N"], "line_id", "line_id")
    name = f"product_{uuid.uuid4().hex}"
    return with_bucket(write_buckets(product, name, f"{fresh_dir(spark, 'partitioned_product')}/cells", buckets))


def verify_written_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write ``M . N`` as text and compare each row's total in the files with the one its inputs imply."""
    out = fresh_dir(spark, "verify_written_product")
    written = product_from_lines(spark, coordinate_lines(spark, base_dir, ["M", "N"]), out)
    return audit_rows(written, *(read_entries(spark, f"{out}/ingested", [m]) for m in "MN"))


def product_row_sparsity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells and partial products of each row of ``M . N``, to size its partitions before it is run."""
    ops = operands(spark, base_dir, "product_row_sparsity", ["M", "N"])
    return row_sparsity(ops["M"], ops["N"])


def spoiled_cell_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines that make cells of ``M . N`` NaN or infinite, and how many: which to repair first."""
    path = f"{fresh_dir(spark, 'spoiled_cell_sources')}/entries"
    columns = ("line_id", "matrix", "path", "line_no")
    strict_entries(coordinate_lines(spark, base_dir, ["M", "N"]), columns).write.parquet(path)
    entries = spark.read.parquet(path)
    m, n = (entries.where(F.col("matrix") == name).select("line_id", "i", "j", "v") for name in "MN")
    spoilt = entries.where(non_finite(F.col("v"))).select(*columns, "v")
    return spoilt.join(spoiled_cells(m, n), "line_id")


def product_of_files_and_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current ``M . N``: each entry is its landed value plus all changes streamed to it.

    Entries whose value is zero still exist.  Written as a table with the number of terms of each cell.
    """
    landed = consolidate_duplicates(spark, base_dir)
    streamed = snapshot(updates(spark, base_dir)).drop("updates")
    named = landed.unionByName(streamed).where(F.col("matrix").isin("M", "N"))
    root = fresh_dir(spark, "files_and_updates")
    named.groupBy("matrix", "i", "j").agg(F.sum("v").alias("v")).write.parquet(f"{root}/entries")
    entries = spark.read.schema("matrix string, i long, j long, v double").parquet(f"{root}/entries")
    m, n = (entries.where(F.col("matrix") == name).select("i", "j", "v") for name in "MN")
    pairs = deal_terms(join_pairs(m, n).select("i", "j", "term"), m, n)
    cells = pairs.groupBy("i", "j").agg(positive_zero(F.sum("term")).alias("v"), F.count("*").alias("terms"))
    cells.write.parquet(f"{root}/product")
    return spark.read.schema("i long, j long, v double, terms long").parquet(f"{root}/product")


MATMUL_TEXT_PARTITIONED_OUTPUT_SQL = PRODUCT + "\nSELECT i, j, v FROM prod"

VERIFY_WRITTEN_PRODUCT_SQL = (
    PRODUCT
    + """,
implied AS (
  SELECT m.i, sum(m.v * n.v) AS total FROM entries m JOIN entries n ON m.j = n.i
  WHERE m.matrix = 'M' AND n.matrix = 'N' GROUP BY m.i),
written AS (SELECT i, count(*) AS cells, sum(v) AS total FROM prod GROUP BY i)
SELECT i, cells, w.total AS written_total, e.total AS expected_total, true AS matches
FROM written w JOIN implied e USING (i)"""
)

PRODUCT_ROW_SPARSITY_SQL = (
    ENTRIES
    + """
SELECT m.i, count(DISTINCT n.j) AS cells, count(*) AS terms
FROM entries m JOIN entries n ON m.j = n.i
WHERE m.matrix = 'M' AND n.matrix = 'N' GROUP BY m.i"""
)

SPOILED_CELL_SOURCES_SQL = (
    ENTRIES
    + """,
pairs AS (
  SELECT m.line_id AS ml, m.v AS mv, n.line_id AS nl, n.v AS nv, m.i, n.j FROM entries m JOIN entries n ON m.j = n.i
  WHERE m.matrix = 'M' AND n.matrix = 'N'),
spoils AS (
  SELECT ml AS line_id, i, j FROM pairs WHERE NOT isfinite(mv)
  UNION SELECT nl, i, j FROM pairs WHERE NOT isfinite(nv)),
cells AS (SELECT *, count(*) OVER (PARTITION BY i, j) AS sources FROM spoils)
SELECT line_id, matrix, path, line_no, v, count(*) AS cells, count(*) FILTER (WHERE sources = 1) AS alone
FROM cells JOIN (SELECT line_id, matrix, path, line_no, v FROM entries) USING (line_id)
GROUP BY line_id, matrix, path, line_no, v"""
)

PRODUCT_OF_FILES_AND_UPDATES_SQL = (
    ENTRIES
    + """,
changes AS (SELECT DISTINCT ON (update_id) * FROM entry_updates),
both_sources AS (
  SELECT matrix, i, j, sum(v) AS v FROM entries GROUP BY matrix, i, j
  UNION ALL
  SELECT matrix, i, j, sum(delta) FROM changes WHERE delta IS NOT NULL GROUP BY matrix, i, j),
current_entries AS (SELECT matrix, i, j, sum(v) AS v FROM both_sources GROUP BY matrix, i, j)
SELECT m.i, n.j, CASE WHEN sum(m.v * n.v) = 0 THEN 0.0 ELSE sum(m.v * n.v) END AS v, count(*) AS terms
FROM current_entries m JOIN current_entries n ON m.j = n.i
WHERE m.matrix = 'M' AND n.matrix = 'N' GROUP BY m.i, n.j"""
)
